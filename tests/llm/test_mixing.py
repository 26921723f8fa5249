"""Tests for source mixing against hand-computed targets."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tarnhouse.llm.columns import word_count
from tarnhouse.llm.mixing import (
    mix_sources,
    named_weights,
    plan_mix,
    round_robin_weights,
    with_copy_counts,
)
from tests.llm.support import assert_columns_preserved, documents
from tests.support import assert_rows


def corpus(spark, sizes_by_source: dict[str | None, list[int]]):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return documents(
        spark, ((doc_id, *row) for doc_id, row in enumerate(rows)), "source string"
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # 1000 words with weights 5, 2, 1, 5, 2: capping "Z" at 30 and "é" at 0 pushes "a" over its cap of 300.
    docs_df = corpus(spark, {"Z": [10], "a": [100], "b": [490], "é": [0], None: [400]})
    plan_df = plan_mix(docs_df, round_robin_weights((5, 2, 1))).select(
        "source", "weight", "target"
    )
    assert_rows(
        plan_df,
        [
            ("Z", 5, 30),
            ("a", 2, 300),
            ("b", 1, 670 / 3),
            ("é", 5, 0),
            (None, 2, 1340 / 3),
        ],
    )


def test_sampling_is_deterministic_and_within_half_a_document_of_target(spark):
    rng = random.Random(0)
    weight_fn = named_weights({"hot": 3, "small": 1, None: 0.5})
    doc_counts = {"hot": 3000, "small": 400, None: 30, "unwanted": 20}
    docs_df = corpus(
        spark,
        {
            source: rng.choices(range(21), k=count)
            for source, count in doc_counts.items()
        },
    )
    mixed_df = with_copy_counts(docs_df, weight_fn)
    totals_df = mixed_df.groupBy("target").agg(
        F.sum(word_count() * col("copies")), F.min("copies"), F.max("copies")
    )
    for target, sampled_words, min_copies, max_copies in totals_df.collect():
        assert abs(sampled_words - target) <= 10 and max_copies <= min(
            3, min_copies + 1
        )
    rerun_df = with_copy_counts(docs_df.repartition(7), weight_fn)
    assert_rows(
        rerun_df.select("doc_id", "copies"), mixed_df.select("doc_id", "copies")
    )


def test_mix_upsamples_whole_rows_up_to_max_epochs(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c " * 50_000, None),
        (2, None, "x"),
        (3, "", "wordless"),
    ]
    docs_df = documents(spark, rows, "source string")
    mixed_df = mix_sources(docs_df, round_robin_weights([1]), budget=10, max_epochs=2)
    assert mixed_df.columns == docs_df.columns
    assert_rows(mixed_df.select("doc_id", "text", "source"), rows[:4] * 2)
    assert_columns_preserved(mixed_df)


@pytest.mark.parametrize("weights", [[], [-1], [float("nan")]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        round_robin_weights(weights)
