"""Rank wellness interventions by estimated treatment gap reduction per country and occupation.

Each intervention removes one barrier covered by the survey. Its effect is estimated as the
difference in treatment rate between stressed respondents without and with that barrier in the same
stratum. Its gain in a segment is that effect times the number of respondents facing the barrier.
The estimates are observational: use them to choose where to run a trial, not to replace one.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.answers import is_yes, is_yes_or_no
from tallywell.functions.measures import gap_counts, gap_rate, response_count, totals
from tallywell.functions.regions import world_region
from tallywell.operators.grouping import top_n_per_group
from tallywell.operators.joins import broadcast_if_small, join_null_safe
from tallywell.scratch import cut_lineage


class Barrier(NamedTuple):
    """A survey question and the answers that indicate a barrier is present or absent."""

    question: str
    facing: tuple[str, ...]
    free: tuple[str, ...]


INTERVENTIONS = {
    "publicise_care_options": Barrier("care_options", ("No", "Not sure"), ("Yes",)),
    "reduce_stigma": Barrier("mental_health_interview", ("No", "Maybe"), ("Yes",)),
    "cover_self_employed": Barrier("self_employed", ("Yes",), ("No",)),
}

# Comparisons are stratified by these columns in addition to country and occupation.
_CONFOUNDERS = ("gender", "family_history", "mental_health_history")
# The weight at which an estimate and its prior contribute equally. A comparison's variance is at
# most 0.25 / weight, so this assumes true effects differ by about 5 percentage points.
_PRIOR_WEIGHT = 100.0


def intervention_plan(
    fact: DataFrame,
    countries: DataFrame,
    interventions: Mapping[str, Barrier] = INTERVENTIONS,
    top_n: int = 100,
) -> DataFrame:
    """Return the best `intervention` for each country and occupation with a positive gain.

    `reachable` counts respondents facing the barrier, `effect` is the increase in their treatment
    probability, `newly_treated` is the additional number treated and `gap_after` is the remaining
    gap. `adults_helped` scales the gain to the adult population, if available in `countries`.

    Segments are never merged, even if small, unlisted or null. `priority` ranks each country's
    `top_n` segments and is null for the rest.
    """
    segment_keys = ["country", "occupation"]
    counts_df = _stratum_counts(fact, interventions)
    barrier_counts_df = counts_df.select(*counts_df.columns[:-1], F.inline("barriers"))
    reachable_untreated = F.col("reachable") - F.col("treated")
    candidates_df = barrier_counts_df.groupBy(*segment_keys, "intervention").agg(
        *totals("at_risk", "untreated", "reachable", "treated")
    )
    candidates_df = join_null_safe(
        candidates_df,
        _estimate_effects(barrier_counts_df),
        ["intervention", "occupation"],
    )
    candidates_df = candidates_df.withColumn(
        "newly_treated",
        F.least(F.col("reachable") * F.col("effect"), reachable_untreated),
    )
    gain = F.col("newly_treated")
    best_df = top_n_per_group(
        candidates_df.filter(gain > 0),
        segment_keys,
        [gain.desc(), "intervention"],
        1,
        "best",
    )
    best_df = cut_lineage(best_df)
    top_segments_df = top_n_per_group(
        best_df, ["country"], [gain.desc(), "occupation"], top_n, "priority"
    )
    sample_sizes_df = counts_df.groupBy("country").agg(
        F.sum("responses").alias("sampled")
    )
    country_lookup_df = broadcast_if_small(
        sample_sizes_df.join(countries, "country", "left")
    )
    ranked_df = join_null_safe(
        best_df, top_segments_df.select(*segment_keys, "priority"), segment_keys, "left"
    )
    adult_population = F.when(F.col("adult_population") > 0, F.col("adult_population"))
    return join_null_safe(ranked_df, country_lookup_df, ["country"]).select(
        world_region(),
        "country",
        "priority",
        "occupation",
        "intervention",
        "at_risk",
        "untreated",
        gap_rate(),
        "reachable",
        "effect",
        "newly_treated",
        ((F.col("untreated") - gain) / F.col("at_risk")).alias("gap_after"),
        (adult_population * gain / F.col("sampled")).alias("adults_helped"),
    )


def _stratum_counts(fact: DataFrame, interventions: Mapping[str, Barrier]) -> DataFrame:
    """Aggregate all per-stratum counts for the intervention plan in a single scan."""
    is_eligible = is_yes("growing_stress") & is_yes_or_no("treatment")
    is_treated = is_yes("treatment")

    def build_counts_struct(name: str, barrier: Barrier) -> Column:
        is_exposed = is_eligible & F.col(barrier.question).isin(*barrier.facing)
        is_unexposed = is_eligible & F.col(barrier.question).isin(*barrier.free)
        return F.struct(
            F.lit(name).alias("intervention"),
            F.count_if(is_exposed).alias("reachable"),
            F.count_if(is_exposed & is_treated).alias("treated"),
            F.count_if(is_unexposed).alias("peers"),
            F.count_if(is_unexposed & is_treated).alias("treated_peers"),
        )

    barriers = F.array(
        [build_counts_struct(*intervention) for intervention in interventions.items()]
    )
    strata = fact.groupBy("country", "occupation", *_CONFOUNDERS)
    return cut_lineage(
        strata.agg(response_count(), *gap_counts(), barriers.alias("barriers"))
    )


def _estimate_effects(barrier_counts_df: DataFrame) -> DataFrame:
    """Estimate the Mantel-Haenszel risk difference per intervention and occupation.

    To stabilize small samples, each occupation's effect is shrunk towards the overall effect,
    which is itself shrunk towards zero.
    """
    exposed = F.col("reachable").cast("double")
    unexposed = F.col("peers").cast("double")
    cross_product_diff = F.col("treated_peers") * exposed - F.col("treated") * unexposed
    stratum_size = F.greatest(exposed + unexposed, F.lit(1.0))
    weighted_sums_df = barrier_counts_df.groupBy("intervention", "occupation").agg(
        F.sum(cross_product_diff / stratum_size).alias("excess"),
        F.sum(exposed * unexposed / stratum_size).alias("weight"),
    )
    overall_effect = (F.sum("excess") / (F.sum("weight") + _PRIOR_WEIGHT)).alias(
        "overall"
    )
    overall_effects_df = F.broadcast(
        weighted_sums_df.groupBy("intervention").agg(overall_effect)
    )
    smoothed_numerator = F.col("excess") + _PRIOR_WEIGHT * F.col("overall")
    effect = (smoothed_numerator / (F.col("weight") + _PRIOR_WEIGHT)).alias("effect")
    joined_df = weighted_sums_df.join(overall_effects_df, "intervention")
    return joined_df.select("intervention", "occupation", effect)
