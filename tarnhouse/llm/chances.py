"""Probability helpers for deriving the parameters of randomised searches."""

from __future__ import annotations

import math
from itertools import accumulate


def min_trials_required(p_success: float, miss_probability: float) -> int:
    """Return the fewest independent trials for which P(all trials fail) is at most ``miss_probability``."""
    return (
        1
        if p_success >= 1
        else max(1, math.ceil(math.log(miss_probability) / math.log1p(-p_success)))
    )


def binomial_quantile(trials: int, p_success: float, tail_probability: float) -> int:
    """Return the largest k such that P(fewer than k successes) is below ``tail_probability``."""
    pmf = (
        math.comb(trials, k) * p_success**k * (1 - p_success) ** (trials - k)
        for k in range(trials)
    )
    return sum(cdf < tail_probability for cdf in accumulate(pmf))
