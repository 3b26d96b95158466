"""Extracts for external use, with small groups suppressed to preserve anonymity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.answers import is_yes
from tallywell.functions.measures import response_count, totals
from tallywell.scratch import cut_lineage
from tallywell.sources.exports import write_csv

MIN_GROUP_SIZE = 10


def anonymized_counts(
    fact: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return anonymized stress and treatment counts per country, occupation and gender.

    Groups below `min_group_size` are merged into one `pooled` row per country, which is suppressed
    if it is still too small.
    """
    meets_min_size = F.col("responses") >= min_group_size
    return (
        fact.groupBy("country", "occupation", "gender")
        .agg(
            response_count(),
            F.count_if(is_yes("growing_stress")).alias("stressed"),
            F.count_if(is_yes("treatment")).alias("treated"),
        )
        .groupBy(
            "country",
            F.when(meets_min_size, F.col("occupation")).alias("occupation"),
            F.when(meets_min_size, F.col("gender")).alias("gender"),
            (~meets_min_size).alias("pooled"),
        )
        .agg(*totals("responses", "stressed", "treated"))
        .filter(meets_min_size)
    )


def publish_extract(
    fact: DataFrame, path: str, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Overwrite the CSV extract at `path` with `anonymized_counts` and return the rows written."""
    extract = cut_lineage(anonymized_counts(fact, min_group_size))
    write_csv(extract, path)
    return extract
