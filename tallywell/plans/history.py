"""Response version history (SCD Type 2), for reproducing figures as of a past date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.answers import is_withdrawal
from tallywell.operators.grouping import latest_per_key
from tallywell.operators.relational import filter_not_null
from tallywell.schema import FACT_COLUMNS


def response_history(feed_df: DataFrame) -> DataFrame:
    """Return one row per response version, with `valid_from` and `valid_to` (null if current).

    A withdrawal closes the previous version without creating a new one. When a response's messages
    share a `received_at`, only the highest `message_id` is kept.

    A response can have any number of messages, so they are chunked by minute to avoid sorting them
    all in one task. `valid_to` is the next `received_at` in the same minute, falling back to the
    earliest one in the response's next non-empty minute.
    """
    version_keys = ["response_id", "received_at"]
    chunk_keys = ["response_id", "minute"]
    messages_df = filter_not_null(feed_df, "response_id").withColumn(
        "minute", F.floor(F.unix_seconds("received_at") / 60)
    )
    next_start = F.lead("start").over(
        Window.partitionBy("response_id").orderBy("minute")
    )
    chunk_bounds_df = (
        messages_df.groupBy(*chunk_keys)
        .agg(F.min("received_at").alias("start"))
        .select(*chunk_keys, next_start.alias("next_start"))
    )
    next_in_minute = F.lead("received_at").over(
        Window.partitionBy(*chunk_keys).orderBy("received_at")
    )
    return (
        latest_per_key(messages_df, version_keys, ["message_id"])
        .join(chunk_bounds_df, chunk_keys)
        .withColumn("valid_to", F.coalesce(next_in_minute, "next_start"))
        .filter(~is_withdrawal())
        .withColumnRenamed("received_at", "valid_from")
        .select("response_id", "message_id", "valid_from", "valid_to", *FACT_COLUMNS)
    )
