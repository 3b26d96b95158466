"""Stress monitors that refresh a small result table after every micro-batch.

They keep one row of counts per country and day in Spark's state store. State grows with the number
of days rather than responses, so no watermark is needed and late rows are always counted.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywell.functions.answers import is_yes
from tallywell.functions.measures import (
    response_count,
    stress_counts,
    stress_rate,
    totals,
)
from tallywell.functions.times import utc_day
from tallywell.scratch import materialize_parquet
from tallywell.session import session_setting
from tallywell.sources.lake import replace_parquet
from tallywell.streaming.watch import start_query

ALERT_WINDOW_DAYS = 14
ALERT_MIN_ANSWERS = 10
ALERT_MARGIN = Fraction(15, 100)

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MAX_STATE_PARTITIONS = 16


def start_stress_monitor(
    responses: DataFrame, result_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain response, treatment and stress counts per `event_date` and country."""
    daily_df = responses.groupBy(
        utc_day("created_at").alias("event_date"), "country"
    ).agg(
        response_count(),
        F.count_if(is_yes("treatment")).alias("treated"),
        *stress_counts()
    )

    def write_batch(counts_df: DataFrame, _batch_id: int) -> None:
        replace_parquet(counts_df.select("*", stress_rate()), result_dir)

    return _start_count_query(daily_df, write_batch, checkpoint_dir, every)


def compute_stress_baselines(snapshot: DataFrame) -> DataFrame:
    """Materialize stress counts per country so that batches do not rescan the snapshot."""
    return materialize_parquet(snapshot.groupBy("country").agg(*stress_counts()))


def start_stress_alerts(
    responses: DataFrame,
    baselines: DataFrame,
    result_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the `compute_active_alerts` result, removing alerts that later rows invalidate."""
    daily_df = (
        responses.dropna(subset=["created_at", "country", "growing_stress"])
        .groupBy("country", utc_day("created_at").alias("event_date"))
        .agg(*stress_counts())
    )

    def write_batch(counts_df: DataFrame, _batch_id: int) -> None:
        replace_parquet(compute_active_alerts(counts_df, baselines), result_dir)

    return _start_count_query(daily_df, write_batch, checkpoint_dir, every)


def compute_active_alerts(
    daily_df: DataFrame,
    baselines: DataFrame,
    window_days: int = ALERT_WINDOW_DAYS,
    min_answers: int = ALERT_MIN_ANSWERS,
    margin: Fraction = ALERT_MARGIN,
) -> DataFrame:
    """Return the sliding windows where a country's stress rate is at least `margin` above baseline.

    Windows are summed from daily counts, so a response is counted once rather than once per window.
    Rates are compared as exact fractions to avoid floating-point errors at the threshold.
    """

    def to_decimal(column: str) -> Column:
        return F.col(column).cast("decimal(16,0)")

    baseline_df = baselines.filter(F.col("answered") > 0).selectExpr(
        "country", "answered AS base_answered", "stressed AS base_stressed"
    )
    window_starts = F.sequence(F.date_sub("event_date", window_days - 1), "event_date")
    diff_numerator = to_decimal("stressed") * to_decimal("base_answered") - to_decimal(
        "base_stressed"
    ) * to_decimal("answered")
    diff_denominator = to_decimal("answered") * to_decimal("base_answered")
    return (
        daily_df.withColumn("window_start", F.explode(window_starts))
        .groupBy("country", "window_start")
        .agg(*totals("answered", "stressed"))
        .filter(F.col("answered") >= min_answers)
        .join(baseline_df, "country")
        .filter(
            diff_numerator * margin.denominator >= diff_denominator * margin.numerator
        )
        .withColumn("baseline_rate", F.col("base_stressed") / F.col("base_answered"))
        .drop("base_answered", "base_stressed")
    )


def _start_count_query(
    daily_df: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    every: str | None,
) -> StreamingQuery:
    """Start a complete-mode query with a capped number of state partitions.

    Each state partition writes files in every batch, and these counts need only a few partitions.
    Responses are still read and counted by one task per input split.
    """
    spark = daily_df.sparkSession
    num_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), _MAX_STATE_PARTITIONS
    )
    with session_setting(spark, _SHUFFLE_PARTITIONS_KEY, str(num_partitions)):
        return start_query(daily_df, on_batch, checkpoint_dir, every, "complete")
