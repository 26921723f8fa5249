"""A weakly supervised quality classifier: a linear model over hashed features, trained on label model posteriors.

The classifier uses words, word shapes and repetition rather than the labelling functions' ratios, so it can also
score texts on which those functions abstain or disagree.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod, xxhash64

from tarnhouse.llm.columns import sample_lowest_hashes, text_bytes
from tarnhouse.llm.scratch import scratch_tables
from tarnhouse.llm.tasks import make_udf, map_groups
from tarnhouse.llm.text_statistics import text_statistics
from tarnhouse.llm.weak_labels import LabelModel, prose_labellers, sigmoid

NUM_FEATURES = 2**16
TRAINING_ROWS = 20_000
_ROWS_PER_SHARD = 2500
_STEPS = 200
_STEP_SIZE = 2.0
_MOMENTUM = 0.95
_WEIGHT_DECAY = 1e-4
# A word shape preserves punctuation and maps every other character to its character class.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)
# The leading indices are reserved for unhashed features: log2 buckets of text length, then consecutive duplicate
# words, and bigrams that occur at least 2, 4, 8, ... times.
_LENGTH_FEATURES, _PLAIN_FEATURES = 32, 64


def extract_hashed_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sparse feature indices and values. Each value is ``sqrt(feature count / word count)``."""
    words, shapes = (
        np.fromiter(map(xxhash.xxh3_64_intdigest, form.split()), np.uint64)
        for form in (text, text.translate(_CHAR_SHAPE_TABLE))
    )
    _, bigram_counts = np.unique(
        words[:-1] * np.uint64(3) + words[1:], return_counts=True
    )
    hashed = np.concatenate([words, shapes >> np.uint64(32)]) % np.uint64(
        NUM_FEATURES - _PLAIN_FEATURES
    )
    occurrences = [
        np.full(len(words), len(words).bit_length()),
        np.full(np.count_nonzero(words[1:] == words[:-1]), _LENGTH_FEATURES),
        *(
            np.full(
                bigram_counts[bigram_counts >= 2**power].sum(), _LENGTH_FEATURES + power
            )
            for power in range(1, int(bigram_counts.max(initial=0)).bit_length())
        ),
        _PLAIN_FEATURES + hashed.astype(np.int64),
    ]
    indices, counts = np.unique(
        np.concatenate(occurrences).astype(np.int32), return_counts=True
    )
    return indices, np.sqrt(counts / max(1, len(words)), dtype=np.float32)


@dataclass(frozen=True)
class QualityClassifier:
    """Feature ``weights``, and the estimated ``accuracies`` of the labelling functions used in training."""

    weights: np.ndarray
    accuracies: Mapping[str, float]

    def quality(self, text: bytes) -> float:
        """Return the probability that a text is high quality, or 0 if it has no words."""
        indices, values = extract_hashed_features(text)
        return float(sigmoid(self.weights[indices] @ values)) if len(indices) else 0.0


def train_classifier(
    docs: DataFrame,
    labellers: Callable[[Column], Mapping[str, Column]] = prose_labellers,
    training_rows: int = TRAINING_ROWS,
    seed: int = 0,
) -> QualityClassifier:
    """Fit the label model on all documents, then train the classifier on ``training_rows`` distinct texts.

    The sample is split into shards that are fitted independently, and their weights are averaged. The result does not
    depend on ids, row order or partitioning. If no document contains a word, all weights are 0.
    """
    votes = labellers(col("statistics"))
    text_hash = xxhash64(lit(seed), "text").alias("draw")
    stats_df = docs.select(text_hash, text_statistics().alias("statistics")).filter(
        col("statistics.n_words") > 0
    )
    weights = np.zeros(NUM_FEATURES)
    with scratch_tables(docs.sparkSession, "classifier") as materialize:
        votes_df = materialize(
            stats_df.select("draw", array(*votes.values()).alias("votes"))
        )
        pattern_counts = {
            tuple(row["votes"]): row["count"]
            for row in votes_df.groupBy("votes").count().collect()
        }
        if not pattern_counts:
            return QualityClassifier(weights, {})
        label_model = LabelModel.fit(pattern_counts)
        sample = materialize(sample_lowest_hashes(votes_df.distinct(), training_rows))
        num_rows, max_hash = sample.agg(count("*"), F.max("draw")).first()
        texts = (
            docs.select(text_hash, text_bytes().alias("text"))
            .filter(col("draw") <= max_hash)
            .dropDuplicates(["draw"])
        )
        shards = texts.join(sample, "draw").withColumn(
            "shard", pmod("draw", math.ceil(num_rows / _ROWS_PER_SHARD))
        )
        models = map_groups(
            shards,
            ["shard"],
            ["draw", "votes", "text"],
            partial(_fit_shard, label_model),
            "w binary",
        )
        weights = np.mean(
            [np.frombuffer(packed) for (packed,) in sorted(models.collect())], axis=0
        )
    return QualityClassifier(
        weights, dict(zip(votes, label_model.accuracies.tolist(), strict=True))
    )


def _fit_shard(
    label_model: LabelModel, shard: tuple, rows: Iterable[tuple]
) -> Iterator[tuple[bytes]]:
    """Fit a logistic regression on soft labels, using gradient descent with momentum."""
    _, votes, indices, values = zip(
        *sorted((*row[:2], *extract_hashed_features(row[2])) for row in rows),
        strict=True,
    )
    targets = label_model.posterior(np.array(votes))
    lengths = np.array([len(row_indices) for row_indices in indices])
    indices, values, starts = (
        np.concatenate(indices, dtype=np.intp),
        np.concatenate(values),
        lengths.cumsum() - lengths,
    )
    weights = np.zeros(NUM_FEATURES)
    velocity = np.zeros(NUM_FEATURES)
    for _ in range(_STEPS):
        errors = sigmoid(np.add.reduceat(weights[indices] * values, starts)) - targets
        gradient = np.bincount(
            indices, np.repeat(errors, lengths) * values, NUM_FEATURES
        ) / len(targets)
        velocity = _MOMENTUM * velocity - _STEP_SIZE * (
            gradient + _WEIGHT_DECAY * weights
        )
        weights += velocity
    yield (weights.tobytes(),)


def classify_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Add ``quality_score`` and ``kept`` (true if the score is at least ``min_score``) without a shuffle.

    The score depends only on the full text. It is 0 for a text that is null or has no words.
    """
    score = make_udf(classifier.quality, "double")(text_bytes())
    return docs.withColumn("quality_score", score).withColumn(
        "kept", col("quality_score") >= min_score
    )
