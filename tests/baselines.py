"""Reference statistics and baselines used to validate the analyses and models."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np

from tallywell.schema import questions_except


def exact_binomial_quantile(trials: int, successes: int, quantile: float) -> int:
    """Compute a binomial quantile for p = `successes / trials` by summing the PMF."""
    if successes in (0, trials):
        return successes
    success_rate = successes / trials
    pmf = (
        math.exp(
            math.lgamma(trials + 1)
            - math.lgamma(k + 1)
            - math.lgamma(trials - k + 1)
            + k * math.log(success_rate)
            + (trials - k) * math.log1p(-success_rate)
        )
        for k in range(trials + 1)
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf >= quantile)


def filter_labelled(rows):
    """Return the rows with a Yes or No treatment label."""
    return [row for row in rows if row["treatment"] in ("Yes", "No")]


def mean_log_loss(rows, probabilities):
    """Compute the mean log loss of predicted treatment probabilities on labelled rows."""
    likelihoods = [
        p if row["treatment"] == "Yes" else 1 - p
        for row, p in zip(rows, probabilities, strict=True)
    ]
    return -np.log(likelihoods).mean()


def baseline_probabilities(train, test, *questions):
    """Return each test row's smoothed treatment rate from training rows matching on `questions`."""

    def group_key(row):
        return tuple(row[question] for question in questions)

    row_counts = Counter(map(group_key, train))
    treated_counts = Counter(
        group_key(row) for row in train if row["treatment"] == "Yes"
    )
    return [
        (treated_counts[group_key(row)] + 1) / (row_counts[group_key(row)] + 2)
        for row in test
    ]


def assert_determined_by_other_answers(rows, target, column):
    """Assert that rows with identical answers, ignoring `target`, have the same `column` value."""
    outcomes = {
        (tuple(row[q] for q in questions_except(target)), row[column]) for row in rows
    }
    assert len(outcomes) == len(dict(outcomes))
