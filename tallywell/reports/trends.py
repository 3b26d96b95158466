"""Stress rate trends. Window functions run over daily or monthly aggregates, not raw responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.answers import is_yes
from tallywell.functions.measures import stress_counts, stress_rate, totals
from tallywell.functions.statistics import two_share_z
from tallywell.functions.times import day_number, period_start, utc_day, utc_month
from tallywell.operators.relational import filter_not_null


def stress_trend(
    fact: DataFrame, grains: Sequence[str] = ("day", "week", "month")
) -> DataFrame:
    """Compute the stress rate per `grain` and `period`. Null timestamps form a null period."""
    daily_counts = fact.groupBy(utc_day("created_at").alias("day")).agg(
        *stress_counts()
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start(F.col("day"), grain).alias("period"),
        )
        for grain in grains
    ]
    return (
        daily_counts.select(F.inline(F.array(periods)), "answered", "stressed")
        .groupBy("grain", "period")
        .agg(*totals("answered", "stressed"))
        .select("*", stress_rate())
    )


def rolling_stress_rate(fact: DataFrame, dimension: str, days: int = 28) -> DataFrame:
    """Compute the stress rate over trailing calendar `days` for each group and day with responses."""
    window = (
        Window.partitionBy(dimension)
        .orderBy("day")
        .rangeBetween(1 - days, Window.currentRow)
    )
    return (
        filter_not_null(fact, "created_at")
        .groupBy(dimension, day_number("created_at").alias("day"))
        .agg(*stress_counts())
        .select(
            dimension,
            F.date_from_unix_date("day").alias("event_date"),
            F.sum("answered").over(window).alias("answered"),
            F.sum("stressed").over(window).alias("stressed"),
        )
        .select("*", stress_rate())
    )


def detect_monthly_shifts(
    fact: DataFrame, dimension: str, critical_z: float = 2.58
) -> DataFrame:
    """Run a two-proportion z-test of each group's stress rate against the previous calendar month.

    `shift` is `up` or `down` where the absolute z-score reaches `critical_z`, which defaults to the
    1% significance level.
    """
    counts = F.struct("month_start", "answered", "stressed")
    prior = F.lag(counts).over(Window.partitionBy(dimension).orderBy("month_start"))
    z = two_share_z(
        *map(F.col, ("stressed", "answered", "prior.stressed", "prior.answered"))
    )
    shift = (
        F.when(z >= critical_z, "up").when(z <= -critical_z, "down").otherwise("none")
    )
    return (
        fact.dropna(subset=["created_at", "growing_stress"])
        .groupBy(dimension, utc_month("created_at").alias("month_start"))
        .agg(*stress_counts())
        .withColumn("prior", prior)
        .filter(F.add_months("prior.month_start", 1) == F.col("month_start"))
        .select(
            dimension,
            "month_start",
            "answered",
            F.col("prior.answered").alias("prior_answered"),
            stress_rate(),
            (F.col("prior.stressed") / F.col("prior.answered")).alias("prior_rate"),
            z.alias("z_score"),
            shift.alias("shift"),
        )
    )


def trend_slopes(fact: DataFrame, dimension: str, min_answers: int = 30) -> DataFrame:
    """Compute the least-squares slope of each group's stress rate, as the change per 30 days.

    Groups with fewer than `min_answers` answers or fewer than two distinct days are excluded.
    """
    slope = F.regr_slope(is_yes("growing_stress").cast("double"), F.col("day"))
    return (
        fact.dropna(subset=["created_at", dimension, "growing_stress"])
        .withColumn("day", day_number("created_at"))
        .groupBy(dimension)
        .agg(
            *stress_counts(),
            F.date_from_unix_date(F.min("day")).alias("first_day"),
            F.date_from_unix_date(F.max("day")).alias("last_day"),
            (30 * slope).alias("slope_per_30_days"),
        )
        .filter(
            (F.col("answered") >= min_answers)
            & (F.col("first_day") < F.col("last_day"))
        )
        .select(
            dimension,
            "answered",
            stress_rate(),
            "first_day",
            "last_day",
            "slope_per_30_days",
        )
    )
