"""Core metric definitions shared by reports, analyses and streaming jobs.

Each metric is a pair of counts, additive across tasks, days and batches, and a rate computed
after aggregation. A rate is null when its denominator is 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.functions.answers import is_at_risk, is_untreated, is_yes


def response_count(alias: str = "responses") -> Column:
    """Return an aggregate for the row count."""
    return F.count("*").alias(alias)


def stress_counts() -> list[Column]:
    """Return aggregates counting who `answered` the stress question and who is `stressed`."""
    return [
        F.count("growing_stress").alias("answered"),
        F.count_if(is_yes("growing_stress")).alias("stressed"),
    ]


def stress_rate() -> Column:
    """Return the stress rate: `stressed` divided by `answered`."""
    return F.try_divide("stressed", "answered").alias("stress_rate")


def gap_counts() -> list[Column]:
    """Return aggregates counting `at_risk` respondents and the `untreated` subset."""
    return [
        F.count_if(is_at_risk()).alias("at_risk"),
        F.count_if(is_untreated()).alias("untreated"),
    ]


def gap_rate() -> Column:
    """Return the treatment gap: `untreated` divided by `at_risk`."""
    return F.try_divide("untreated", "at_risk").alias("gap_rate")


def totals(*count_columns: str) -> list[Column]:
    """Return aggregates that sum each count column under its own name, defaulting to 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns]
