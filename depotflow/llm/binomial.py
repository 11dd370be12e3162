"""Exact binomial tail probabilities and the Clopper-Pearson confidence bound."""

import math

import numpy as np


def binomial_log_cdf(events: int, trials: int, rate: float) -> np.ndarray:
    """Return log P(X <= k) for k from 0 to `events`. `rate` must be strictly between 0 and 1."""
    k = np.arange(events)
    log_pmf_ratios = np.log((trials - k) / (k + 1)) + math.log(rate) - math.log1p(-rate)
    return np.logaddexp.accumulate(
        trials * math.log1p(-rate) + np.append(0, np.cumsum(log_pmf_ratios))
    )


def clopper_pearson_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the event rate.

    At any higher rate, the probability of observing at most `events` events is below `alpha`.
    """
    if events >= trials:
        return 1.0
    low, high = 0.0, 1.0
    while high - low > 1e-10:
        rate = (low + high) / 2
        if binomial_log_cdf(events, trials, rate)[-1] > math.log(alpha):
            low = rate
        else:
            high = rate
    return high
