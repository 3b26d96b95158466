"""Delivery latency metrics for the live feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.measures import response_count
from tallywell.functions.times import seconds_between
from tallywell.operators.grouping import earliest_per_key
from tallywell.operators.relational import filter_not_null
from tallywell.schema import MESSAGE_ORDER

LATE_AFTER_SECONDS = 24 * 3600

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def arrival_status(late_after_seconds: int = LATE_AFTER_SECONDS) -> Column:
    """Classify a message as `undated`, `future`, `late` or `on_time`."""
    delay = seconds_between("created_at", "received_at")
    return (
        F.when(F.col("created_at").isNull(), "undated")
        .when(delay < 0, "future")
        .when(delay > late_after_seconds, "late")
        .otherwise("on_time")
    )


def delivery_delay_quantiles(
    feed: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return per-country quantiles of the seconds from response submission to first receipt.

    Quantiles are approximated with mergeable sketches to avoid sorting a large group in one task.
    """
    messages = filter_not_null(feed, "response_id").select(
        "response_id",
        *MESSAGE_ORDER,
        "country",
        seconds_between("created_at", "received_at").alias("delay"),
    )
    probabilities = [p / 100 for p in percentiles]
    return (
        filter_not_null(
            earliest_per_key(messages, ["response_id"], MESSAGE_ORDER), "delay"
        )
        .groupBy("country")
        .agg(
            response_count(),
            F.percentile_approx("delay", probabilities, _QUANTILE_ACCURACY).alias("at"),
        )
        .select(
            "country",
            "responses",
            *(
                F.get("at", index).alias(f"p{p}_seconds")
                for index, p in enumerate(percentiles)
            ),
        )
    )
