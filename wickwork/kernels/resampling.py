"""Per-task bootstrap kernel for `plans.confidence.estimate_mean_profit_intervals`."""

import numpy as np
import pandas as pd

# Keeps the estimated 5th percentile between the true 2nd and 8th by eight standard errors.
NUM_RESAMPLES = 4000
_VALUES_PER_BLOCK = 256


def resample_means(
    seeds: pd.Series, values: pd.Series, counts: pd.Series
) -> pd.DataFrame:
    """Bootstrap each run's mean profit: its 5th and 95th percentiles and probability of loss.

    Each run is a histogram of profits in cents. Sampling a count for each distinct value makes the
    cost independent of the number of trades.
    """
    results = []
    for seed, cents, weights in zip(seeds, values, counts):
        totals = _resampled_totals(
            cents, weights, np.random.default_rng(int(seed) % 2**64)
        )
        low, high = np.quantile(totals, [0.05, 0.95], method="inverted_cdf") / (
            100 * weights.sum()
        )
        results.append((low, high, np.mean(totals < 0)))
    return pd.DataFrame(results, columns=["low_mean", "high_mean", "loss_chance"])


def _resampled_totals(
    values: np.ndarray, counts: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Return each resample's total, splitting its multinomial draw across blocks of values."""
    remaining_trades = counts.sum()
    remaining_draws = np.full(NUM_RESAMPLES, remaining_trades)
    totals = np.zeros(NUM_RESAMPLES, np.int64)
    for start in range(0, len(values), _VALUES_PER_BLOCK):
        block = slice(start, start + _VALUES_PER_BLOCK)
        block_trades = counts[block].sum()
        block_draws = rng.binomial(remaining_draws, block_trades / remaining_trades)
        totals += (
            rng.multinomial(block_draws, counts[block] / block_trades) @ values[block]
        )
        remaining_draws -= block_draws
        remaining_trades -= block_trades
    return totals
