"""Stratified comparisons that adjust for demographic composition.

Strata include the free-text occupation, so their cardinality can be high. Joins operate only on
per-stratum aggregates; raw responses are scanned once and never joined or shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.answers import is_yes, is_yes_or_no
from tallywell.functions.measures import stress_counts, stress_rate, totals
from tallywell.operators.joins import join_null_safe
from tallywell.operators.relational import filter_not_null
from tallywell.scratch import cut_lineage

TREATMENT_FACTORS = (
    "family_history",
    "mental_health_history",
    "growing_stress",
    "coping_struggles",
    "care_options",
    "self_employed",
)

# Maps each cell of a 2x2 contingency table to its (factor answer, treatment answer).
_CONTINGENCY_CELLS = {
    "a": ("Yes", "Yes"),
    "b": ("Yes", "No"),
    "c": ("No", "Yes"),
    "d": ("No", "No"),
}


def standardized_stress_rates(
    fact: DataFrame, strata: Sequence[str] = ("gender", "occupation")
) -> DataFrame:
    """Compare each country's observed stress with that expected from global per-stratum rates.

    Uses indirect standardization: `stress_ratio` is observed over expected, and
    `adjusted_rate` is that ratio times the global rate.
    """
    count_aggs = totals("answered", "stressed")
    counts_df = cut_lineage(
        filter_not_null(fact, "growing_stress")
        .groupBy("country", *strata)
        .agg(*stress_counts())
    )
    stratum_rates_df = (
        counts_df.groupBy(*strata).agg(*count_aggs).select(*strata, stress_rate())
    )
    global_rate = counts_df.agg(*count_aggs).select(stress_rate()).scalar()
    ratio = F.try_divide("stressed", "expected_stressed")
    return (
        join_null_safe(counts_df, stratum_rates_df, strata)
        .groupBy("country")
        .agg(
            *count_aggs,
            F.sum(F.col("answered") * F.col("stress_rate")).alias("expected_stressed"),
        )
        .withColumns({"stress_ratio": ratio, "adjusted_rate": ratio * global_rate})
    )


def treatment_odds_ratios(
    fact: DataFrame,
    factors: Sequence[str] = TREATMENT_FACTORS,
    strata: Sequence[str] = ("country", "gender", "occupation"),
) -> DataFrame:
    """Compute crude and stratified (Mantel-Haenszel) treatment odds ratios for each factor."""
    contingency_df = fact.groupBy(*strata).agg(
        *(
            F.count_if(
                (F.col(factor) == exposure) & (F.col("treatment") == treatment)
            ).alias(f"{factor}_{cell}")
            for factor in factors
            for cell, (exposure, treatment) in _CONTINGENCY_CELLS.items()
        )
    )

    def summarize_factor(factor: str) -> Column:
        counts = [F.col(f"{factor}_{cell}") for cell in _CONTINGENCY_CELLS]
        a, b, c, d = (count.cast("double") for count in counts)
        n = sum(counts)
        crude = F.try_divide(F.sum(a) * F.sum(d), F.sum(b) * F.sum(c))
        adjusted = F.try_divide(
            F.sum(F.try_divide(a * d, n)), F.sum(F.try_divide(b * c, n))
        )
        return F.struct(
            F.lit(factor).alias("factor"),
            F.coalesce(F.sum(n), F.lit(0)).alias("responses"),
            crude.alias("crude_odds_ratio"),
            adjusted.alias("adjusted_odds_ratio"),
        )

    return contingency_df.agg(
        F.array([summarize_factor(f) for f in factors]).alias("all")
    ).select(F.inline("all"))


def care_access_uplift(
    fact: DataFrame, strata: Sequence[str] = ("gender", "occupation", "family_history")
) -> DataFrame:
    """Estimate treatment uplift per country if stressed respondents without care options had them.

    Each such respondent is assigned the global treatment rate of peers in the same stratum who
    know of care options. Respondents in strata with no such peers are excluded.
    """
    has_access = is_yes("care_options")
    is_treated = is_yes("treatment")
    lacks_access = F.col("care_options").isin("No", "Not sure")
    counts_df = cut_lineage(
        fact.filter(is_yes("growing_stress") & is_yes_or_no("treatment"))
        .groupBy("country", *strata)
        .agg(
            F.count_if(has_access).alias("peers"),
            F.count_if(has_access & is_treated).alias("treated_peers"),
            F.count_if(lacks_access).alias("without_access"),
            F.count_if(lacks_access & is_treated).alias("treated"),
        )
    )
    peer_rates_df = (
        counts_df.filter(F.col("peers") > 0)
        .groupBy(*strata)
        .agg((F.sum("treated_peers") / F.sum("peers")).alias("peer_rate"))
    )
    expected = F.sum(F.col("without_access") * F.col("peer_rate"))
    return (
        join_null_safe(
            counts_df.filter(F.col("without_access") > 0), peer_rates_df, strata
        )
        .groupBy("country")
        .agg(*totals("without_access", "treated"), expected.alias("expected_treated"))
        .withColumn("uplift_ratio", F.try_divide("expected_treated", "treated"))
    )
