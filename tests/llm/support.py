"""Synthetic documents and shared brute-force reference helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tarnhouse.operators.schemas import create_local_df

SYLLABLES = "ka lo mi ren tu sha vé on ist ber ñu dal".split()
# Names that operators use for temporary columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "others row size draw plan match encoded repeats statistics root bucket key home start weight count rank "
    "position queue run file folder address token point unit _place _slice _lookup_0 a.b"
).split()


def generate_words(count: int, seed: object) -> list[str]:
    """Generate ``count`` synthetic words from random syllables."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_prose(count: int, seed: object) -> str:
    """Generate ``count`` words of synthetic text, with ten words per sentence and three sentences per line."""
    words = generate_words(count, seed)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, count, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CLASHING_COLUMNS``, using its name as a literal value."""
    return df.withColumns({name: lit(name) for name in CLASHING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame with IDs, texts, any ``extra_schema`` columns and the clashing columns."""
    schema = "doc_id long, text string" + (f", {extra_schema}" if extra_schema else "")
    return with_clashing_columns(
        create_local_df(spark, list(rows), schema).repartition(3)
    )


def assert_columns_preserved(df: DataFrame) -> None:
    """Assert that the clashing columns are unchanged."""
    assert df.select(
        *(f"`{name}`" for name in CLASHING_COLUMNS)
    ).distinct().collect() == [tuple(CLASHING_COLUMNS)]


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
