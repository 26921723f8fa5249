"""Weak supervision: labelling functions and a label model that estimates their accuracy from agreement alone."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tarnhouse.llm.text_statistics import rule_ratios

BAD, GOOD, ABSTAIN = 0, 1, 2
_MOST_ITERATIONS, _SETTLED = 1000, 1e-9


def vote(bad: Column, good: Column | None = None) -> Column:
    """Build a labelling function that votes ``BAD`` if ``bad`` holds, else ``GOOD`` if ``good`` does, else abstains."""
    return (
        when(bad, BAD)
        .when(lit(False) if good is None else good, GOOD)
        .otherwise(ABSTAIN)
    )


def prose_labellers(statistics: Column) -> dict[str, Column]:
    """Return overlapping heuristics that separate prose from low-quality text, given a struct of text statistics."""
    ratios = rule_ratios(statistics)
    word_length = ratios["word_length"]
    sentence_ratio = ratios["sentence_lines"]
    punct_ratio = ratios["punctuation"]
    repetition_ratio = ratios["repeated_words"]
    noise_score = ratios["symbols"] + ratios["capitals"] + repetition_ratio
    num_unrepeated = statistics["n_words"] - statistics["n_repeat_words"]
    return {
        "substance": vote(
            bad=num_unrepeated < 3,
            good=(num_unrepeated >= 50) & (repetition_ratio < 0.5),
        ),
        "word_length": vote(
            bad=~word_length.between(3, 7), good=word_length.between(4, 6)
        ),
        "symbols": vote(bad=ratios["symbols"] > 0.1),
        "capitals": vote(bad=ratios["capitals"] > 0.3),
        "punctuation": vote(
            bad=punct_ratio > 0.1, good=punct_ratio.between(0.005, 0.07)
        ),
        "sentences": vote(bad=sentence_ratio < 0.8, good=sentence_ratio >= 0.95),
        "repeated_lines": vote(bad=ratios["repeated_lines"] > 0.3),
        "repeated_words": vote(bad=repetition_ratio > 0.4, good=repetition_ratio < 0.1),
        "noise": vote(bad=noise_score > 0.35, good=noise_score < 0.15),
    }


def sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class LabelModel:
    """Label model with class priors ``shares`` and conditional probabilities ``chances[true_label, labeller, vote]``.

    Accuracy is modelled per class (Dawid and Skene, 1979), since most labellers detect only one kind of bad text.
    """

    shares: np.ndarray
    chances: np.ndarray

    @classmethod
    def fit(cls, pattern_counts: Mapping[tuple[int, ...], int]) -> LabelModel:
        """Fit the model to vote pattern counts by expectation-maximisation, initialised from a majority vote."""
        votes, counts = (
            np.array(values)
            for values in zip(*sorted(pattern_counts.items()), strict=True)
        )
        p_good = ((votes == GOOD).sum(axis=1) + 0.5) / (
            (votes != ABSTAIN).sum(axis=1) + 1
        )
        for _ in range(_MOST_ITERATIONS):
            class_counts = np.stack([1 - p_good, p_good]) * counts
            vote_counts = np.tensordot(class_counts, np.eye(3)[votes], axes=1) + 1
            model = cls(
                (class_counts.sum(axis=1) + 1) / (counts.sum() + 2),
                vote_counts / vote_counts.sum(axis=2, keepdims=True),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if np.abs(p_good - prev_p_good).max() < _SETTLED:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that a document is good, for each row of votes.

        Only ``BAD`` votes can lower the probability. Otherwise, even a clean corpus would be split into two classes.
        """
        log_ratios = np.log(self.chances[GOOD] / self.chances[BAD])
        log_ratios = np.where(
            np.arange(3) == BAD, np.minimum(log_ratios, 0), np.maximum(log_ratios, 0)
        )
        total_log_ratio = log_ratios[np.arange(votes.shape[1]), votes].sum(axis=1)
        return sigmoid(np.log(self.shares[GOOD] / self.shares[BAD]) + total_log_ratio)

    @property
    def accuracies(self) -> np.ndarray:
        """Estimated accuracy of each labeller, excluding abstentions."""
        joint = self.shares[:, None, None] * self.chances
        return (joint[BAD, :, BAD] + joint[GOOD, :, GOOD]) / joint[
            :, :, [BAD, GOOD]
        ].sum(axis=(0, 2))
