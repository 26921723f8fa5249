"""Running Python inside Spark's tasks, over Arrow, on a few rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

# So many rows at most are Python objects at once, however large Spark's batches are.
_ROWS_PER_BATCH = 256
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 * 1024**2


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark send Python small batches from now on, unless the session has its own limit on their bytes.

    A batch of texts would else have tens of megabytes, and be held several times over outside the JVM's heap. The
    limit has to outlast the call, as Spark reads it only when the rows are computed.
    """
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)


def _iter_rows(columns: Sequence[pa.Array]) -> Iterator[tuple]:
    for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
        yield from zip(
            *(column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns),
            strict=True,
        )


def _iter_batches(items: Iterable) -> Iterator[list]:
    items = iter(items)
    while portion := list(islice(items, _ROWS_PER_BATCH)):
        yield portion


def _get_function_name(function: Callable) -> str:
    """What plans and event logs call a function, which may have arguments bound to it."""
    return getattr(function, "func", function).__name__.lstrip("_")


def _map_partitions(
    rows: DataFrame, name: str, convert: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    layout = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for portion in _iter_batches(
            convert(row for batch in batches for row in _iter_rows(batch.columns))
        ):
            columns = zip(zip(*portion, strict=True), layout.types, strict=True)
            yield pa.record_batch(
                [pa.array(values, kind) for values, kind in columns], layout
            )

    run.__name__ = name
    _limit_arrow_batch_size(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def map_rows(
    rows: DataFrame, function: Callable[..., Iterable[tuple]], schema: str
) -> DataFrame:
    """Replace each row by the rows that ``function(*values)`` gives."""

    def convert(partition: Iterator[tuple]) -> Iterator[tuple]:
        for row in partition:
            yield from function(*row)

    return _map_partitions(rows, _get_function_name(function), convert, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    function: Callable[..., Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Replace each group by the rows that ``function(key, rows)`` gives; the caller must bound the groups.

    Unlike ``applyInArrow``, this sends many small groups in one batch.
    """
    width = len(keys)

    def convert(partition: Iterator[tuple]) -> Iterator[tuple]:
        for key, group in groupby(partition, lambda row: row[:width]):
            yield from function(key, (row[width:] for row in group))

    gathered = (
        rows.select(*keys, *values).repartition(*keys).sortWithinPartitions(*keys)
    )
    return _map_partitions(gathered, _get_function_name(function), convert, schema)


def make_udf(
    function: Callable, returns: str, together: bool = False
) -> Callable[..., Column]:
    """Make a function of values into one of columns. The table's other columns stay in the JVM.

    With ``together``, the function takes a few rows at once, as a sequence per column, and gives a result for each.
    """
    kind = to_arrow_type(DataType.fromDDL(returns))

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for portion in _iter_batches(_iter_rows(batch.flatten())):
                results = (
                    function(*zip(*portion, strict=True))
                    if together
                    else [function(*row) for row in portion]
                )
                yield pa.array(results, kind)

    run.__name__ = _get_function_name(function)
    _limit_arrow_batch_size(SparkSession.active())
    # The optimizer would copy a deterministic function into every filter on its result, and so run it again.
    once = arrow_udf(run, returns).asNondeterministic()
    return lambda *columns: once(struct(*columns))
