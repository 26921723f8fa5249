"""Mix sources to target weights by capped water-filling, using only native Spark expressions.

A source upsampled to 2.3 times its word count contributes every document twice, and a seeded random sample a third
time. The sample is cut off by cumulative word count rather than by probability, so each source is within half a
document of its target.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tarnhouse.llm.columns import (
    attach,
    array_literal,
    literal_table,
    unique_column_name,
    word_count,
)
from tarnhouse.llm.scratch import Materializer, scratch_tables
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.ordering import number_rows
from tarnhouse.operators.staging import stage

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

MAX_EPOCHS = 3
_DRAW_BITS, _BITS_PER_PASS = 60, 10


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches documents with a null source."""
    _validate_weights([*weights.values(), default_weight])

    def add_weights(sources: DataFrame) -> DataFrame:
        weights_df = literal_table(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return lookup(sources, weights_df, "source", match_nulls=True).fillna(
            float(default_weight), "weight"
        )

    return add_weights


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted by name in code point order, nulls last."""
    _validate_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(sources, "place", [col("source").asc_nulls_last()])
        weight = array_literal(list(weights), "array<double>")[
            ((col("place") - 1) % len(weights)).cast("int")
        ]
        return numbered.withColumn("weight", weight).drop("place")

    return add_weights


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "Give at least one weight, and only finite ones that are not negative."
        )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the ``source_size``, ``weight``, ``target`` word count and sampling plan for each ``source``.

    ``budget`` times the total word count is allocated by weight, with each source capped at ``max_epochs`` times its
    own size. If every source is capped, the mix falls short of the budget. Each document is included ``epochs`` times,
    plus once more if its sampling hash is at most ``last_draw``. A null source is treated as a source of its own.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget can't be negative, and a source must be allowed one epoch."
        )
    with scratch_tables(docs.sparkSession, "mix") as materialize:
        doc_sizes = materialize(
            docs.select(
                "source", word_count().alias("size"), _sampling_hash(seed).alias("draw")
            )
        )
        aggregates = F.sum("size").alias("source_size"), count("*").alias("documents")
        sources = materialize(
            weighting(materialize(doc_sizes.groupBy("source").agg(*aggregates)))
        )
        total_words, max_doc_count = sources.agg(
            F.sum("source_size"), F.max("documents")
        ).first()

        size = col("source_size")
        word_cap = col("source_size") * float(max_epochs)
        target = least(
            word_cap,
            col("weight")
            * _solve_words_per_weight(sources, word_cap, budget * (total_words or 0)),
        )
        epochs = zeroifnull(floor(try_divide(target, size)))
        targets = sources.withColumns({"target": target, "epochs": epochs})
        remainders = sources.select("source", (target - epochs * size).alias("wanted"))
        cutoffs = _find_sampling_cutoffs(
            doc_sizes, remainders, max_doc_count or 0, materialize
        )
        return stage(lookup(targets, cutoffs, "source", match_nulls=True), "mix")


def _solve_words_per_weight(
    sources: DataFrame, word_cap: Column, word_budget: float
) -> float:
    """Solve for words per unit of weight. Each pass clamps sources to their cap and redistributes the excess."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = word_cap <= col("weight") * words_per_weight
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, word_cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (word_budget - (capped_words or 0)) / uncapped_weight
        )
        prev_num_capped = num_capped


def _find_sampling_cutoffs(
    doc_sizes: DataFrame,
    remainders: DataFrame,
    max_doc_count: int,
    materialize: Materializer,
) -> DataFrame:
    """Find each source's sampling hash cutoff, at which the cumulative document size is closest to ``wanted``.

    Uses radix selection to avoid sorting a source. Each pass sums sizes by a longer hash prefix and refines only the
    bin where the running total crosses the target. The final pass groups by the full hash.
    """
    num_passes = max(1, math.ceil(max_doc_count.bit_length() / _BITS_PER_PASS))
    shifts = [*range(_DRAW_BITS, 0, -_BITS_PER_PASS)[:num_passes], 0]
    remaining, size = col("wanted"), col("size")
    cutoff_bins = remainders.withColumn("bin", lit(0).cast("long"))
    for coarse_shift, fine_shift in zip(shifts, shifts[1:], strict=False):
        binned = doc_sizes.withColumn("bin", shiftright("draw", coarse_shift))
        candidates = lookup(
            binned,
            cutoff_bins.drop("size"),
            ["source", "bin"],
            "inner",
            match_nulls=True,
        )
        bins = candidates.groupBy(
            "source", remaining, shiftright("draw", fine_shift).alias("bin")
        ).agg(F.sum(size).alias("size"))
        preceding_size = (
            F.sum(size).over(Window.partitionBy("source").orderBy("bin")) - size
        )
        cutoff_bins = materialize(
            bins.withColumn("wanted", remaining - preceding_size).filter(
                (remaining > 0) & (remaining <= size)
            )
        )
    return cutoff_bins.select(
        "source", (col("bin") - (2 * remaining < size).cast("long")).alias("last_draw")
    )


def with_copy_counts(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, and its source's ``source_size`` and ``target``.

    The result is deterministic for a given seed, regardless of row order or partitioning. Null text counts as zero
    words, and a source with no words gets zero copies. Rows with the same id and text get the same copy count.
    """
    plan_col = unique_column_name(docs, "plan")
    plan = col(plan_col)
    extra_copy = when(_sampling_hash(seed) <= plan["last_draw"], 1).otherwise(0)
    new_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": plan["epochs"] + extra_copy,
    }
    with_plan = attach(
        docs,
        plan_mix(docs, weighting, budget, max_epochs, seed),
        {"source": col("source")},
        plan_col,
    )
    return with_plan.withColumns(new_columns).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Build the mix by repeating each row, unchanged, the number of times given by ``with_copy_counts``."""
    packed = docs.select("doc_id", "text", "source", struct("*").alias("row"))
    with_counts = with_copy_counts(packed, weighting, budget, max_epochs, seed)
    return with_counts.select(inline(array_repeat("row", col("copies").cast("int"))))
