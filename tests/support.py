"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from tarnhouse.operators.schemas import create_local_df

FIRST_ARRIVAL = datetime(2024, 6, 1)
NON_UTC_TIMEZONE = "Pacific/Auckland"


def data_folder(scale: str) -> Path:
    """Return the raw table directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds the tables sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"]) / scale


def read_raw(folder: Path | str, table: str) -> list[dict]:
    """Read a raw table as a list of dicts."""
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def get_latest_order_lines(folder: Path | str) -> list[dict]:
    """Return the most recently extracted record for each order line."""
    oldest_first = sorted(
        read_raw(folder, "order_extracts"), key=lambda row: row["extract_no"]
    )
    return list({row["line_id"]: row for row in oldest_first}.values())


def query_tables(folder: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the raw tables in a folder."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return a result's rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted(map(tuple, result), key=_sort_key)


def _sort_key(row: tuple) -> list[tuple]:
    def normalize(value: object) -> object:
        if isinstance(value, float):
            return float(f"{value:.9g}")
        return repr(value) if isinstance(value, list | dict) else value

    return [(0, 0) if value is None else (1, normalize(value)) for value in row]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def find_first_difference(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> str | None:
    """Describe the first mismatch, or return None. Ignores row order and compares floats with a tolerance."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, pa.Table) and actual.column_names != expected.column_names:
        return f"columns {actual.column_names} instead of {expected.column_names}"
    actual_rows = to_sorted_rows(actual)
    expected_rows = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if len(actual_row) != len(expected_row) or not all(
            map(_values_match, actual_row, expected_row)
        ):
            return f"{actual_row} instead of {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    return (
        None
        if len(actual_rows) == len(expected_rows)
        else f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    )


def assert_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | Iterable[Sequence]
) -> None:
    """Assert that two results contain the same rows, in any order."""
    difference = find_first_difference(actual, expected)
    assert difference is None, difference


def evaluate(
    spark: SparkSession, expression: Column, values: Sequence, schema: str = "x string"
) -> list:
    """Evaluate an expression for each value or tuple of values, preserving input order."""
    rows = [
        (i, *(value if isinstance(value, tuple) else [value]))
        for i, value in enumerate(values)
    ]
    result_df = create_local_df(spark, rows, f"place int, {schema}").select(
        "place", expression.alias("result")
    )
    return [result for _, result in to_sorted_rows(result_df)]


def get_final_plan(rows: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


def count_shuffled_values(rows: DataFrame) -> Counter[str]:
    """Execute a DataFrame and count the shuffled values per column name."""

    def count_in_subtree(node) -> Counter[str]:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_in_subtree(node.plan())
        children, columns = node.children(), node.output()
        counts = sum(
            (count_in_subtree(children.apply(i)) for i in range(children.size())),
            Counter(),
        )
        if node.nodeName() == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            counts.update(
                {
                    columns.apply(i).name(): records_written
                    for i in range(columns.size())
                }
            )
        return counts

    rows.collect()
    return count_in_subtree(rows._jdf.queryExecution().executedPlan())


def write_raw(
    folder: Path, table: str, rows: Sequence[Mapping], **defaults: object
) -> str:
    """Write a raw table with its real schema. Missing columns fall back to ``defaults``, then to null."""
    schema = pq.read_schema(data_folder("sf0.001") / f"{table}.parquet")
    folder.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([defaults | dict(row) for row in rows], schema),
        folder / f"{table}.parquet",
    )
    return str(folder)


def make_landing_files(feed: str, *contents: str) -> list[dict]:
    """Build ``landing_files`` rows with arrival times one minute apart."""
    return [
        {
            "file_path": f"{feed}/20240601/{feed}_{i}",
            "feed": feed,
            "file_name": f"{feed}_{i}",
            "arrived_at": FIRST_ARRIVAL + timedelta(minutes=i),
            "content": content,
        }
        for i, content in enumerate(contents)
    ]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def interrupted(owner: object, method: str, at_call: int = 1) -> Iterator[None]:
    """Inject a failure into call number ``at_call`` of a method and expect the ``with`` block to raise."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def inject_failure(*args, **kwargs):
        if next(call_counter) == at_call:
            raise SimulatedCrash("interrupted")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="interrupted|Not built"
    ):
        patch.setattr(owner, method, inject_failure)
        yield
