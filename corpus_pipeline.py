"""Build a tokenized training corpus: quality filtering, document and passage deduplication, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the input tables. All but the last
preserve their input columns. Edge cases are handled by each stage's underlying operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tarnhouse.llm.jobs import SOURCE_WEIGHTS
from tarnhouse.llm.mixing import mix_sources, round_robin_weights
from tarnhouse.llm.near_copies import drop_near_duplicates
from tarnhouse.llm.quality_rules import drop_low_quality
from tarnhouse.llm.repeats import drop_duplicate_passages
from tarnhouse.llm.scratch import scratch_tables
from tarnhouse.llm.tokenization import read_model, tokenize
from tarnhouse.operators.staging import stage
from tarnhouse.sources.inputs import Inputs


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, which are calibrated on the ``labels`` table."""
    return drop_low_quality(docs, Inputs(spark, sf_dir)["labels"])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cut out the passages that still occur more than once, and count ``n_chars`` anew."""
    return drop_duplicate_passages(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words; repeated documents keep their id."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token ids and record whether they round-trip."""
    return tokenize(docs, read_model(spark), verify=True).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the result as Parquet between stages."""
    *upstream_stages, (_, final_transform) = STAGES
    docs = Inputs(spark, sf_dir)["documents"]
    with scratch_tables(spark, "corpus") as materialize:
        for _, transform in upstream_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return stage(final_transform(spark, docs, sf_dir), "corpus")
