"""Job entry points for the corpus operators. Each reads its tables from a directory and returns per-row results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, sha2, xxhash64

from tarnhouse.llm.collisions import CollisionSearch
from tarnhouse.llm.columns import literal_table, text_bytes, word_count
from tarnhouse.llm.licenses import MIN_SIMILARITY, scan_licenses
from tarnhouse.llm.minhash import MinHash
from tarnhouse.llm.mixing import (
    MAX_EPOCHS,
    named_weights,
    round_robin_weights,
    with_copy_counts,
)
from tarnhouse.llm.near_copies import find_near_duplicates
from tarnhouse.llm.near_vectors import find_near_duplicate_vectors
from tarnhouse.llm.quality_classifier import (
    TRAINING_ROWS,
    classify_quality,
    train_classifier,
)
from tarnhouse.llm.quality_rules import evaluate_quality
from tarnhouse.llm.repeats import MIN_BYTES, cut_duplicate_spans
from tarnhouse.llm.sharding import assign_shards
from tarnhouse.llm.tokenization import read_model, tokenize
from tarnhouse.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from tarnhouse.sources.inputs import Inputs

# Default weights, assigned to sources round-robin when no per-source weights are given.
SOURCE_WEIGHTS = (5, 2, 1)
# Default URL filter rules.
URL_RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


def quality_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute quality metrics per document, then apply base rules and isolation forests calibrated on ``labels``."""
    inputs = Inputs(spark, input_dir)
    evaluated = evaluate_quality(inputs["documents"], inputs["labels"])
    main_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )
    return evaluated.select(*main_cols, *evaluated.drop(*main_cols).columns)


def file_licenses(
    spark: SparkSession, input_dir: str, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Detect the licence of each row in ``files`` from its header or the nearest licence file up the directory tree."""
    return scan_licenses(
        Inputs(spark, input_dir)["files"], min_similarity=min_similarity
    )


def quality_scores(
    spark: SparkSession, input_dir: str, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """Score each document with a weakly supervised classifier trained on heuristic votes instead of manual labels."""
    docs = Inputs(spark, input_dir)["documents"]
    scored = classify_quality(docs, train_classifier(docs, training_rows=training_rows))
    return scored.select("doc_id", "quality_score", "kept")


def embedding_duplicates(
    spark: SparkSession, input_dir: str, min_cosine: float = 0.98
) -> DataFrame:
    """Cluster near-duplicate embeddings within each label by cosine similarity, and mark one per cluster as kept."""
    return find_near_duplicate_vectors(
        Inputs(spark, input_dir)["embeddings"], CollisionSearch(min_cosine)
    )


def source_mix(
    spark: SparkSession,
    input_dir: str,
    weights: Mapping[str, float] | None = None,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Report how many words each document contributes to a weighted source mix, including repeats."""
    source_weights = {
        source: float(weight) for source, weight in (weights or {}).items()
    }
    weight_fn = (
        named_weights(source_weights)
        if source_weights
        else round_robin_weights(SOURCE_WEIGHTS)
    )
    docs = Inputs(spark, input_dir)["documents"].withColumn("size", word_count())
    sampled_words = (col("size") * col("copies")).alias("taken")
    mix = with_copy_counts(docs, weight_fn, budget, max_epochs, seed)
    return mix.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicates(
    spark: SparkSession, input_dir: str, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Cluster near-duplicate documents using MinHash over word shingles, and mark one per cluster as kept."""
    return find_near_duplicates(
        Inputs(spark, input_dir)["documents"], MinHash(threshold, shingle_words)
    )


def document_tokens(
    spark: SparkSession, input_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token IDs, and verify that they decode to the original text."""
    encoded = tokenize(
        Inputs(spark, input_dir)["documents"],
        read_model(spark, model_path),
        verify=True,
    )
    return encoded.select("doc_id", "n_tokens", "round_trip", "token_ids")


def shard_manifest(spark: SparkSession, input_dir: str, shards: int = 8) -> DataFrame:
    """Build a manifest of each document's shard, slot, size and checksum, co-locating identical texts if they fit.

    ``size`` is the text length in bytes plus one separator. ``law`` names the balancing criterion: row counts, which
    differ by at most one. ``grown_shard`` is null because placement depends on shard load, so a document's shard in a
    larger hash ring can't be derived from its key.
    """
    doc_metadata = Inputs(spark, input_dir)["documents"].select(
        "doc_id",
        (length(text_bytes()).cast("long") + 1).alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        xxhash64("text").alias("text_hash"),
    )
    balance_by = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(doc_metadata, shards, key="text_hash")
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def url_verdicts(
    spark: SparkSession, input_dir: str, rules: Mapping[str, str] = URL_RULES
) -> DataFrame:
    """Allow or block each page by its longest matching URL pattern. ``rules`` maps patterns to verdicts."""
    rules_df = literal_table(spark, rules.items(), "rule string, verdict string")
    return apply_url_rules(Inputs(spark, input_dir)["pages"], rules_df).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def repeated_passages(
    spark: SparkSession, input_dir: str, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Tell what each document loses when all passages that occur more than once go, and a digest of the rest."""
    size = length(text_bytes()).cast("long")
    return cut_duplicate_spans(Inputs(spark, input_dir)["documents"], min_bytes).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


CORPUS_JOBS = (
    quality_verdicts,
    quality_scores,
    file_licenses,
    url_verdicts,
    near_duplicates,
    embedding_duplicates,
    repeated_passages,
    source_mix,
    document_tokens,
    shard_manifest,
)
