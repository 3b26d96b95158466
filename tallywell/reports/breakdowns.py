"""Counts and rates by demographic group. Each report uses one scan with map-side aggregation."""

import operator
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.answers import (
    SYMPTOM_SIGNS,
    indoor_day_range,
    is_yes,
    symptom_score,
)
from tallywell.functions.measures import (
    gap_counts,
    gap_rate,
    response_count,
    stress_counts,
    stress_rate,
    totals,
)
from tallywell.operators.joins import join_null_safe

MOOD_LEVELS = ("Low", "Medium", "High")
HIGH_SYMPTOM_SCORE = 4

# Care funnel stages in order, each mapped to the question that must be answered Yes.
FUNNEL_STAGES = {
    "stressed": "growing_stress",
    "with_options": "care_options",
    "treated": "treatment",
    "would_disclose": "mental_health_interview",
}


def response_breakdown(
    fact: DataFrame, dimensions: Sequence[str], question: str
) -> DataFrame:
    """Count `responses` per group and answer, with each answer's share of its group."""
    answer_counts = fact.groupBy(*dimensions, question).agg(response_count())
    group_totals = answer_counts.groupBy(*dimensions).agg(
        F.sum("responses").alias("group_rows")
    )
    share = (F.col("responses") / F.col("group_rows")).alias("answer_share")
    return join_null_safe(answer_counts, group_totals, dimensions).select(
        *answer_counts.columns, share
    )


def treatment_gap(fact: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute the share of stressed respondents without treatment in each group."""
    return fact.groupBy(*dimensions).agg(*gap_counts()).select("*", gap_rate())


def mood_crosstab(fact: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count each group's responses by mood swing level, including other and missing values."""
    mood = F.col("mood_swings")
    return fact.groupBy(*dimensions).agg(
        *(
            F.count_if(mood == level).alias(f"mood_{level.lower()}")
            for level in MOOD_LEVELS
        ),
        F.count_if(~mood.isin(*MOOD_LEVELS)).alias("mood_other"),
        F.count_if(mood.isNull()).alias("mood_missing"),
        response_count(),
    )


def care_funnel(fact: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Count respondents per group who pass each of the `FUNNEL_STAGES` and all earlier stages."""
    conditions = accumulate(map(is_yes, FUNNEL_STAGES.values()), operator.and_)
    stage_counts = (
        F.count_if(cond).alias(name) for name, cond in zip(FUNNEL_STAGES, conditions)
    )
    return fact.groupBy(*dimensions).agg(response_count(), *stage_counts)


def indoor_days_outcomes(fact: DataFrame) -> DataFrame:
    """Compute stress and social weakness rates by range of days spent indoors.

    Rows are counted per label first, so each label is parsed once rather than once per response.
    """
    label_counts = fact.groupBy("days_indoors").agg(
        response_count(),
        *stress_counts(),
        F.count("social_weakness").alias("social_answered"),
        F.count_if(is_yes("social_weakness")).alias("socially_weak"),
    )
    return (
        label_counts.groupBy(indoor_day_range(F.col("days_indoors")).alias("days"))
        .agg(*totals(*label_counts.columns[1:]))
        .select(
            "days.*",
            "responses",
            stress_rate(),
            F.try_divide("socially_weak", "social_answered").alias(
                "social_weakness_rate"
            ),
        )
    )


def symptom_burden(fact: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Summarize the symptom score distribution per group.

    There are only seven scores, so a histogram gives exact quantiles without sorting any rows.
    """
    score, scored = F.col("score"), F.col("scored")
    scores = range(len(SYMPTOM_SIGNS) + 1)
    histogram = (
        fact.withColumn("score", symptom_score())
        .groupBy(*dimensions)
        .agg(
            response_count(),
            F.count(score).alias("scored"),
            F.avg(score).alias("mean_score"),
            F.count_if(score >= HIGH_SYMPTOM_SCORE).alias("high"),
            *(F.count_if(score <= level).alias(f"up_to_{level}") for level in scores),
        )
    )

    def percentile(percent: int) -> Column:
        candidates = (
            F.when(100 * F.col(f"up_to_{s}") >= percent * scored, s) for s in scores
        )
        return F.when(scored > 0, F.coalesce(*candidates))

    return histogram.select(
        *dimensions,
        "responses",
        "scored",
        "mean_score",
        percentile(50).alias("median_score"),
        percentile(90).alias("p90_score"),
        F.try_divide("high", "scored").alias("high_share"),
    )
