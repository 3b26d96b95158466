"""Confidence intervals for the treatment gap."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.statistics import binomial_quantile, wilson_lower
from tallywell.operators.grouping import top_n_per_group
from tallywell.reports.breakdowns import treatment_gap


def priority_segments(fact: DataFrame, top_n: int = 3, z: float = 1.96) -> DataFrame:
    """Return each country's top occupations by the Wilson lower bound of their treatment gap.

    Ranking by the lower bound prevents a tiny sample (1 of 1) from outranking 90 of 100.
    """
    segment_keys = ["country", "occupation"]
    gaps_df = (
        treatment_gap(fact.dropna(subset=segment_keys), segment_keys)
        .filter(F.col("untreated") > 0)
        .withColumn("gap_lower", wilson_lower(F.col("untreated"), F.col("at_risk"), z))
    )
    order_by = [F.desc("gap_lower"), F.desc("at_risk"), F.asc("occupation")]
    return top_n_per_group(gaps_df, ["country"], order_by, top_n, "priority").select(
        "country",
        "priority",
        "occupation",
        "at_risk",
        "untreated",
        "gap_rate",
        "gap_lower",
    )


def gap_intervals(
    fact: DataFrame,
    dimensions: Sequence[str],
    confidence: float = 0.95,
    min_at_risk: int = 30,
) -> DataFrame:
    """Return each group's treatment gap and percentile bootstrap interval (`gap_low`, `gap_high`).

    Resampling n binary outcomes gives a binomial count. The interval is computed directly from
    that distribution, so it needs no resampling passes and has no Monte Carlo error.
    """
    trials, rate = F.col("at_risk"), F.col("gap_rate")
    tail = (1 - confidence) / 2
    low, high = (
        binomial_quantile(trials, rate, level) / trials for level in (tail, 1 - tail)
    )
    return (
        treatment_gap(fact, dimensions)
        .filter(trials >= max(min_at_risk, 1))
        .withColumns(
            {"gap_low": F.least(low, rate), "gap_high": F.greatest(high, rate)}
        )
    )
