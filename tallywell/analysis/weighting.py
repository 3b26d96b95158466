"""Survey weights that calibrate each country's self-selected sample to its population."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.measures import response_count, stress_counts

MARGINS = ("gender", "occupation", "self_employed")
RAKING_ITERATIONS = 20


def raking_weights(
    fact: DataFrame,
    targets: DataFrame,
    margins: Sequence[str] = MARGINS,
    iterations: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Compute the per-response `weight` for each country and combination of `margins` answers.

    A response is included only if its country has a positive target share for each of its answers.
    """
    return _rake_cells(fact, targets, margins, iterations).select(
        "country",
        *margins,
        "responses",
        "weight",
        (F.col("weight") * F.col("stressed")).alias("weighted_stressed"),
    )


def weighted_stress(
    fact: DataFrame,
    targets: DataFrame,
    margins: Sequence[str] = MARGINS,
    iterations: int = RAKING_ITERATIONS,
) -> DataFrame:
    """Compute each country's unweighted and weighted stress rates over the raked responses.

    Unequal weights reduce precision. `effective_answers` is Kish's effective sample size (the size
    of an equally precise unweighted sample), and `standard_error` is derived from it.
    """
    weight = F.col("weight")
    answered = F.col("answered")
    rate = F.col("weighted_rate")
    weighted_answers = F.sum(weight * answered)
    return (
        _rake_cells(fact, targets, margins, iterations)
        .where(answered > 0)
        .groupBy("country")
        .agg(
            F.sum(answered).alias("answered"),
            (F.sum("stressed") / F.sum(answered)).alias("sample_rate"),
            (F.sum(weight * F.col("stressed")) / weighted_answers).alias(
                "weighted_rate"
            ),
            (weighted_answers**2 / F.sum(weight * weight * answered)).alias(
                "effective_answers"
            ),
        )
        .withColumn(
            "standard_error", F.sqrt(rate * (1 - rate) / F.col("effective_answers"))
        )
    )


def _rake_cells(
    fact: DataFrame, targets: DataFrame, margins: Sequence[str], iterations: int
) -> DataFrame:
    """Run iterative proportional fitting on aggregated cell counts.

    Responses in a cell share a weight, and only answers with a target form cells. Each country's
    group therefore stays small regardless of response count, and all iterations run in one UDF call.
    """
    cells_df = fact.groupBy("country", *margins).agg(response_count(), *stress_counts())
    for question in margins:
        shares_df = targets.where(
            (F.col("question") == question) & (F.col("target_share") > 0)
        )
        renamed_shares_df = shares_df.selectExpr(
            "country", f"answer AS {question}", f"target_share AS {question}_share"
        )
        cells_df = cells_df.join(renamed_shares_df, ["country", question])

    def rake_country(country_pdf: pd.DataFrame) -> pd.DataFrame:
        responses = country_pdf["responses"].to_numpy(float)
        margin_targets = []
        for question in margins:
            answer_codes, _ = pd.factorize(country_pdf[question])
            shares = (
                country_pdf[f"{question}_share"]
                .groupby(answer_codes)
                .first()
                .to_numpy()
            )
            margin_targets.append(
                (answer_codes, responses.sum() * shares / shares.sum())
            )
        weights = np.ones(len(country_pdf))
        for answer_codes, target_totals in margin_targets * iterations:
            weights *= (target_totals / np.bincount(answer_codes, weights * responses))[
                answer_codes
            ]
        return country_pdf.assign(weight=weights)

    return cells_df.groupBy("country").applyInPandas(
        rake_country, f"{cells_df.schema.toDDL()}, weight double"
    )
