"""Cubes and rollups, aggregated from counts at the finest grain."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.answers import is_yes
from tallywell.functions.measures import (
    response_count,
    stress_counts,
    stress_rate,
    totals,
)
from tallywell.functions.regions import world_region
from tallywell.operators.grouping import aggregate_with_subtotals

# Maps each dashboard filter column to the flag that marks subtotals across all its values.
CUBE_FILTERS = {
    "country": "all_countries",
    "gender": "all_genders",
    "occupation": "all_occupations",
}


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """Compute the key measures for every combination of `CUBE_FILTERS`, plus the grand total."""
    counts = fact.groupBy(*CUBE_FILTERS).agg(
        response_count(),
        *stress_counts(),
        F.count("treatment").alias("treatment_answered"),
        F.count_if(is_yes("treatment")).alias("treated"),
    )
    sizes = range(len(CUBE_FILTERS), 0, -1)
    grouping_sets = [
        keys for size in sizes for keys in combinations(CUBE_FILTERS, size)
    ]
    return aggregate_with_subtotals(
        counts, grouping_sets, totals(*counts.columns[len(CUBE_FILTERS) :])
    ).select(
        *CUBE_FILTERS,
        *(F.col(f"all_{name}").alias(flag) for name, flag in CUBE_FILTERS.items()),
        "responses",
        stress_rate(),
        F.try_divide("treated", "treatment_answered").alias("treatment_rate"),
    )


def region_rollup(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Roll up responses, stress rate and population coverage to country, region and world level.

    Every country in `countries` appears, even without responses. Unmatched countries share one row
    with a null country. `per_100k_adults` includes only countries with a known population in both
    its numerator and denominator.
    """
    counts = fact.groupBy(F.col("country").alias("given")).agg(
        response_count(), *stress_counts()
    )
    has_population = F.col("adult_population") > 0
    enriched = counts.join(
        countries, F.col("given") == F.col("country"), "full"
    ).select(
        world_region(),
        "country",
        "responses",
        "answered",
        "stressed",
        F.when(has_population, F.col("responses")).alias("covered"),
        F.when(has_population, F.col("adult_population")).alias("adults"),
    )
    grouping_sets = [["world_region", "country"], ["world_region"]]
    geo_level = F.when(F.col("all_world_region"), "world").when(
        F.col("all_country"), "region"
    )
    return aggregate_with_subtotals(
        enriched, grouping_sets, totals(*enriched.columns[2:])
    ).select(
        geo_level.otherwise("country").alias("geo_level"),
        "world_region",
        "country",
        "responses",
        stress_rate(),
        F.try_divide(100_000.0 * F.col("covered"), "adults").alias("per_100k_adults"),
    )
