"""Closed-form statistics on counts. Counts are converted to doubles so products cannot overflow."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cap the log odds so the probability never rounds to exactly 0 or 1 in double precision.
_MAX_LOG_ODDS = 30.0


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a non-null `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def logistic(log_odds: Column) -> Column:
    """Convert log odds to a probability strictly between 0 and 1."""
    return 1 / (1 + F.exp(-clamp(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS)))


def log_loss(is_positive: Column, probability: Column) -> Column:
    """Return the log loss of a single binary prediction, using the natural logarithm."""
    return -F.log(F.when(is_positive, probability).otherwise(1 - probability))


def wilson_lower(successes: Column, trials: Column, z: float) -> Column:
    """Return the lower bound of the Wilson score interval, without continuity correction."""
    n = trials.cast("double")
    p = successes / n
    margin = z * F.sqrt(p * (1 - p) / n + z * z / (4 * n * n))
    return (p + z * z / (2 * n) - margin) / (1 + z * z / n)


def two_share_z(
    successes: Column, trials: Column, base_successes: Column, base_trials: Column
) -> Column:
    """Return the pooled two-proportion z-score against a baseline, or null if the variance is 0."""
    pooled_p = (successes + base_successes) / (trials + base_trials)
    standard_error = F.sqrt(pooled_p * (1 - pooled_p) * (1 / trials + 1 / base_trials))
    return F.try_divide(
        successes / trials - base_successes / base_trials, standard_error
    )


def binomial_quantile(trials: Column, p: Column, level: float) -> Column:
    """Approximate a quantile of Binomial(`trials`, `p`) using the Cornish-Fisher expansion.

    With the skewness term and a continuity correction, the result is within 1 of the exact
    quantile at typical confidence levels. The cost is independent of the number of trials.
    """
    z = NormalDist().inv_cdf(level)
    stddev = F.sqrt(trials * p * (1 - p))
    estimate = trials * p + z * stddev + (z * z - 1) * (1 - 2 * p) / 6
    quantile = clamp(F.ceil(estimate - 0.5), 0, trials)
    return F.when(stddev > 0, quantile).otherwise(F.ceil(trials * p))
