"""Quality filtering on text statistics: two fixed base rules, then isolation forests with calibrated thresholds.

Each family of related ratios has its own forest and threshold. An anomaly that the labels show to be harmless, such
as a repeated line, therefore neither rejects a document nor masks a harmful anomaly, and every rejection has a reason.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    lit,
    posexplode,
    when,
    xxhash64,
)

from tarnhouse.llm.columns import (
    sample_lowest_hashes,
    pack_extra_columns,
    text_bytes,
    unpack_extra_columns,
)
from tarnhouse.llm.isolation_forest import IsolationForest
from tarnhouse.llm.scratch import scratch_tables
from tarnhouse.llm.tasks import make_udf
from tarnhouse.llm.text_statistics import (
    measure_texts,
    ratio_arrays,
    rule_ratios,
    text_statistics,
)
from tarnhouse.operators.joins import lookup
from tarnhouse.operators.staging import stage

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
# Ratios grouped by family, each mapped to its smallest meaningful difference.
RULE_FAMILIES = {
    "characters": {
        "word_length": 2.0,
        "symbols": 0.1,
        "capitals": 0.1,
        "punctuation": 0.05,
    },
    "repetition": {"repeated_lines": 0.1, "repeated_words": 0.1},
}
# Words can be too short as well as too long. For all other ratios, unusually low values are not penalized.
_TWO_SIDED_RATIOS = ("word_length",)
_SCORE_STEPS = 1000


@dataclass(frozen=True)
class ForestSettings:
    """Forests are trained on at most ``sample_rows`` labelled documents; thresholds are calibrated on all of them.

    ``loss_cost`` is the cost of rejecting a good document, relative to the cost of keeping a bad one.
    """

    trees: int = 200
    tree_rows: int = 64
    sample_rows: int = 10_000
    loss_cost: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class AnomalyRule:
    """Rejects a text if its ``ratios``, clipped from below at ``floors``, have an anomaly score above the threshold."""

    ratios: tuple[str, ...]
    floors: np.ndarray
    forest: IsolationForest
    threshold: float = 1.0

    def score(self, statistics: Column) -> Column:
        """Return the anomaly score for a struct column of text statistics."""
        forest = self.forest
        floors = self.floors
        ratios = rule_ratios(statistics)

        @arrow_udf("double")
        def anomaly(points: pa.Array) -> pa.Array:
            return pa.array(
                forest.anomaly(
                    np.maximum(
                        points.flatten().to_numpy().reshape(-1, len(floors)), floors
                    )
                )
            )

        return anomaly(array(*(ratios[name] for name in self.ratios)))

    def rejects(self, ratios: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return a boolean mask of the texts whose ratios score above the threshold."""
        points = np.column_stack([ratios[name] for name in self.ratios])
        return self.forest.anomaly(np.maximum(points, self.floors)) > self.threshold


def fails_base_rules(
    statistics: Column | Mapping[str, np.ndarray],
) -> Column | np.ndarray:
    """Return whether a text is too short or too repetitive."""
    word_count = statistics["n_words"]
    return (word_count < MIN_WORDS) | (
        100 * statistics["n_repeat_words"] > MAX_REPEATED_PERCENT * word_count
    )


def fit_rules(
    stats_df: DataFrame, labels: DataFrame, settings: ForestSettings
) -> dict[str, AnomalyRule]:
    """Fit one rule per family from ``doc_id``, ``statistics`` and the labels' ``quality`` (1 = good, 0 = bad).

    Null and other label values are ignored, and a document with conflicting labels counts as good. If no document is
    labelled, no rules are returned; if none is labelled bad, the rules reject nothing.
    """
    targets = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("good"))
    )
    statistics = col("statistics")
    with scratch_tables(stats_df.sparkSession, "quality") as materialize:
        labelled = materialize(
            lookup(
                stats_df.select("doc_id", "statistics"), targets, "doc_id", "inner"
            ).distinct()
        )
        hashed = labelled.withColumn(
            "draw", xxhash64(lit(settings.seed), "doc_id", statistics)
        )
        sample = (
            sample_lowest_hashes(hashed, settings.sample_rows)
            .withColumns(rule_ratios(statistics))
            .toArrow()
        )
        if not len(sample):
            return {}
        rules = {
            family: _fit_anomaly_rule(sample, ratios, settings)
            for family, ratios in RULE_FAMILIES.items()
        }
        score_bins = array(
            *(ceil(rule.score(statistics) * _SCORE_STEPS) for rule in rules.values())
        )
        scored = labelled.filter(~fails_base_rules(statistics)).select(
            posexplode(score_bins), "good"
        )
        counts = scored.groupBy("pos", "col", "good").count().collect()
    return {
        family: replace(
            rule,
            threshold=find_best_threshold(
                (row[1:] for row in counts if row[0] == index), settings
            ),
        )
        for index, (family, rule) in enumerate(rules.items())
    }


def _fit_anomaly_rule(
    sample: pa.Table, ratios: Mapping[str, float], settings: ForestSettings
) -> AnomalyRule:
    points = np.column_stack([sample[name].to_numpy() for name in ratios])
    floors = np.where(
        np.isin(list(ratios), _TWO_SIDED_RATIOS), 0, np.median(points, axis=0)
    )
    forest = IsolationForest(
        points, settings.trees, settings.tree_rows, list(ratios.values()), settings.seed
    )
    return AnomalyRule(tuple(ratios), floors, forest)


def find_best_threshold(
    counts: Iterable[tuple[int, bool, int]], settings: ForestSettings
) -> float:
    """Return the median of the minimum-cost thresholds, given document counts per score bin and label."""
    bad_counts, good_counts = histogram = np.zeros((2, _SCORE_STEPS + 1))
    for score_bin, is_good, doc_count in counts:
        histogram[int(is_good), score_bin] = doc_count
    if not bad_counts.any():
        return 1.0
    cost = bad_counts.cumsum() + settings.loss_cost * (
        good_counts.sum() - good_counts.cumsum()
    )
    best_bins = np.flatnonzero(cost == cost.min())
    return (
        1.0
        if best_bins[-1] == _SCORE_STEPS
        else float(best_bins[len(best_bins) // 2] / _SCORE_STEPS)
    )


def apply_rules(stats_df: DataFrame, rules: Mapping[str, AnomalyRule]) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``rejected_for`` and each ``<family>_anomaly``, computed from ``statistics``."""
    statistics = col("statistics")
    null_score = lit(None).cast("double")
    scores = {
        f"{name}_anomaly": (
            rules[name].score(statistics) if name in rules else null_score
        )
        for name in RULE_FAMILIES
    }
    reason = when(fails_base_rules(statistics), "base")
    for family, rule in rules.items():
        reason = reason.when(col(f"{family}_anomaly") > rule.threshold, family)
    result_cols = {
        "base_failed": fails_base_rules(statistics),
        "kept": reason.isNull(),
        "rejected_for": reason,
    }
    return stats_df.withColumns(scores).withColumns(result_cols)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, the ``TextStatistics`` fields and the columns added by ``apply_rules``.

    The result depends only on the full text, so identical texts get the same result regardless of id. Null and
    empty texts have all-zero counts and fail the base rules. A score equal to the threshold passes.
    """
    stats_df = stage(
        docs.select("doc_id", text_statistics().alias("statistics")), "statistics"
    )
    evaluated = apply_rules(stats_df, fit_rules(stats_df, labels, settings))
    return evaluated.select(
        "doc_id", "statistics.*", *evaluated.drop("doc_id", "statistics").columns
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns. Texts are read twice but never shuffled."""
    rules = fit_rules(
        docs.select("doc_id", text_statistics().alias("statistics")), labels, settings
    )
    passes = make_udf(partial(_passes_rules, rules), "boolean", together=True)
    return unpack_extra_columns(
        pack_extra_columns(docs)
        .withColumn("kept", passes(text_bytes()))
        .filter("kept"),
        docs.columns,
    )


def _passes_rules(
    rules: Mapping[str, AnomalyRule], texts: Sequence[bytes]
) -> np.ndarray:
    """Compute statistics and apply the rules in one UDF, to avoid a second long-lived Python worker per task."""
    statistics = measure_texts(texts)
    ratios = ratio_arrays(statistics)
    return ~np.any(
        [
            fails_base_rules(statistics),
            *(rule.rejects(ratios) for rule in rules.values()),
        ],
        axis=0,
    )
