"""Internal consistency of the symptom score, which assumes its items measure one construct."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.answers import SYMPTOM_SIGNS
from tallywell.operators.relational import create_literal_df

_SCHEMA = (
    "question string, responses bigint, prevalence double, rest_correlation double, "
    "alpha_without double, alpha double"
)


def scale_reliability(fact: DataFrame) -> DataFrame:
    """Compute `prevalence`, item-rest correlation and Cronbach's alpha for each symptom item.

    `alpha` covers the full scale. An item whose `alpha_without` exceeds it reduces reliability.
    Only responses that answer every item are used. Statistics undefined at zero variance are null.

    A single scan counts the 64 possible patterns of six items. All statistics use those counts.
    """
    bits = [
        (F.col(question) == answer).cast("int")
        for question, answer in SYMPTOM_SIGNS.items()
    ]
    bitmask = sum(F.shiftleft(bit, index) for index, bit in enumerate(bits))
    counts = dict(fact.groupBy(bitmask).count().collect())
    counts.pop(None, None)

    num_responses = sum(counts.values())
    weights = np.array(list(counts.values()), float)
    indicators = (np.array(list(counts), int)[:, None] >> np.arange(len(bits))) & 1
    rows = []
    with np.errstate(divide="ignore", invalid="ignore"):
        means = weights @ indicators / num_responses
        covariances = (indicators.T * weights) @ indicators / num_responses - np.outer(
            means, means
        )
        for item_index, question in enumerate(SYMPTOM_SIGNS):
            rest_mask = np.arange(len(bits)) != item_index
            rest_covariances = covariances[rest_mask][:, rest_mask]
            stddev_product = np.sqrt(
                covariances[item_index, item_index] * rest_covariances.sum()
            )
            correlation = covariances[item_index, rest_mask].sum() / stddev_product
            stats = (
                means[item_index],
                correlation,
                _cronbach_alpha(rest_covariances),
                _cronbach_alpha(covariances),
            )
            rows.append(
                (
                    question,
                    num_responses,
                    *(x if np.isfinite(x) else None for x in stats),
                )
            )
    return create_literal_df(fact.sparkSession, rows, _SCHEMA)


def _cronbach_alpha(covariances: np.ndarray) -> float:
    num_items = len(covariances)
    return num_items / (num_items - 1) * (1 - covariances.trace() / covariances.sum())
