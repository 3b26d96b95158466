"""Small, interpretable logistic regression models of treatment on a few binary features.

With k binary features, the counts of at most 2^k feature patterns are sufficient statistics for
a table of any size. They are aggregated in one scan, then Newton's method finds the exact optimum.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.answers import is_yes, is_yes_or_no
from tallywell.functions.measures import response_count, totals
from tallywell.functions.regions import world_region
from tallywell.operators.relational import create_literal_df
from tallywell.scratch import cut_lineage

# Each feature is 1 if its question has exactly this answer, and 0 otherwise.
EXPLAINING_INPUTS = {
    "gender": "Female",
    "mood_swings": "High",
    "self_employed": "Yes",
    "family_history": "Yes",
    "growing_stress": "Yes",
    "changes_habits": "Yes",
    "mental_health_history": "Yes",
    "coping_struggles": "Yes",
    "work_interest": "Yes",
    "social_weakness": "Yes",
    "mental_health_interview": "Yes",
    "care_options": "Yes",
}
PORTABLE_INPUTS = {
    "family_history": "Yes",
    "mental_health_history": "Yes",
    "care_options": "Yes",
    "growing_stress": "Yes",
    "self_employed": "Yes",
}

_MAX_NEWTON_STEPS = 200


def treatment_effects(
    fact: DataFrame, inputs: Mapping[str, str] = EXPLAINING_INPUTS
) -> DataFrame:
    """Return the adjusted treatment `odds_ratio` for each feature and for the intercept.

    `responses` counts the rows where the feature is 1. Ratios are null unless both labels occur.
    """
    counts = _pattern_counts(fact, inputs).toArrow().sort_by("pattern")
    patterns, responses, treated = (column.to_numpy() for column in counts.columns)
    design = _design_matrix(patterns, len(inputs))
    coefficients = fit_ridge_logistic(design, responses, treated)
    terms = ["intercept", *inputs]
    odds_ratios = (
        [None] * len(terms) if coefficients is None else np.exp(coefficients).tolist()
    )
    return create_literal_df(
        fact.sparkSession,
        zip(terms, (responses @ design).tolist(), odds_ratios, strict=True),
        "term string, responses bigint, odds_ratio double",
    )


def cross_validate_by_region(
    fact: DataFrame, countries: DataFrame, inputs: Mapping[str, str] = PORTABLE_INPUTS
) -> DataFrame:
    """Run leave-one-region-out cross-validation and return the metrics for each world region.

    A fold's training counts are the global counts minus the held-out region's, so all folds share
    one scan and are fitted in parallel. Metrics are null unless the training data has both labels.
    """
    count_aggs = totals("responses", "treated")
    region_counts = cut_lineage(
        _pattern_counts(fact, inputs, by=["country"])
        .join(countries, "country", "left")
        .groupBy(world_region(), "pattern")
        .agg(*count_aggs)
    )
    global_counts = (
        region_counts.groupBy("pattern")
        .agg(*count_aggs)
        .toArrow()
        .to_pandas()
        .set_index("pattern")
    )
    n_features = len(inputs)

    def score_fold(test: pd.DataFrame) -> pd.DataFrame:
        train = global_counts.sub(
            test.set_index("pattern")[global_counts.columns], fill_value=0
        )
        coefs = fit_ridge_logistic(
            _design_matrix(train.index, n_features), *train.to_numpy().T
        )
        responses = test["responses"].to_numpy()
        treated = test["treated"].to_numpy()
        means = [None, None]
        if coefs is not None:
            log_odds = _design_matrix(test["pattern"], n_features) @ coefs
            sums = responses @ _probability(log_odds), _log_loss(
                log_odds, responses, treated
            )
            means = [total / responses.sum() for total in sums]
        return pd.DataFrame(
            [[test["world_region"].iloc[0], responses.sum(), treated.sum(), *means]]
        )

    return region_counts.groupBy("world_region").applyInPandas(
        score_fold,
        "world_region string, responses bigint, treated bigint, "
        "mean_probability double, log_loss double",
    )


def fit_ridge_logistic(
    design: np.ndarray, trials: np.ndarray, successes: np.ndarray
) -> np.ndarray | None:
    """Minimize the summed log loss plus half the squared coefficients, excluding the intercept.

    Returns None unless both successes and failures occur, as the intercept would be infinite.
    """
    if not 0 < successes.sum() < trials.sum():
        return None
    penalty_mask = np.r_[0.0, np.ones(design.shape[1] - 1)]
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _probability(design @ coefficients)
        gradient = design.T @ (trials * probs - successes) + penalty_mask * coefficients
        hessian = (design.T * (trials * probs * (1 - probs))) @ design + np.diag(
            penalty_mask
        )
        step = np.linalg.solve(hessian, gradient)
        # Damp the step: changing each log odds by at most 1 guarantees that the loss decreases.
        max_change = np.abs(design @ step).max()
        coefficients -= step / max(max_change, 1.0)
        if max_change < 1e-10:
            break
    # With very large counts, rounding error keeps steps above 1e-10, but far below this tolerance.
    if not max_change < 1e-4:
        raise ArithmeticError(f"The fit did not converge in {_MAX_NEWTON_STEPS} steps")
    return coefficients


def _pattern_counts(
    fact: DataFrame, inputs: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Count `responses` and `treated` per `pattern`, a bitmask with one bit per feature."""
    pattern = sum(
        F.when(F.col(question) == answer, 1 << bit).otherwise(0)
        for bit, (question, answer) in enumerate(inputs.items())
    )
    return (
        fact.where(is_yes_or_no("treatment"))
        .groupBy(*by, pattern.alias("pattern"))
        .agg(response_count(), F.count_if(is_yes("treatment")).alias("treated"))
    )


def _design_matrix(patterns: Sequence[int], width: int) -> np.ndarray:
    bits = (np.asarray(patterns)[:, None] >> np.arange(width)) & 1
    return np.column_stack([np.ones(len(bits), int), bits])


def _probability(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _log_loss(log_odds: np.ndarray, trials: np.ndarray, successes: np.ndarray) -> float:
    return trials @ np.logaddexp(0, log_odds) - successes @ log_odds
