"""An append-only Parquet table of deduplicated feed messages, partitioned by received date.

Duplicates can arrive arbitrarily late, so a watermark would miss some, and streaming state would
grow unbounded without one. Each batch is deduplicated against the table itself instead. Duplicates
share the original's `received_at`, so only the partitions for the batch's dates need checking.
This also makes appends idempotent: replaying all or part of a batch is safe.
"""

from pyspark.sql import DataFrame, SparkSession

from tallywell.filesystem import exists, make_folder
from tallywell.functions.times import utc_day
from tallywell.operators.joins import MAX_BROADCAST_BYTES

DAY_COLUMN = "received_date"

# Each ID takes 16 bytes as a row, plus another 16 in the hash table.
MAX_BROADCAST_IDS = MAX_BROADCAST_BYTES // 32


def append_new_messages(
    batch: DataFrame, folder: str, max_broadcast_ids: int = MAX_BROADCAST_IDS
) -> None:
    """Append the rows of `batch` whose `message_id` is not already in the table.

    For small batches, the IDs are broadcast to filter out unmatched stored IDs before the shuffle.
    """
    spark = batch.sparkSession
    make_folder(spark, folder)
    messages = batch.withColumn(DAY_COLUMN, utc_day("received_at"))
    rows_per_day = dict(messages.groupBy(DAY_COLUMN).count().collect())
    if not rows_per_day:
        return
    if exists(spark, f"{folder}/_temporary"):
        # Any write also commits the completed task files of a killed write. Commit them now with
        # an empty append so that deduplication sees them.
        _append(messages.limit(0), folder)
    new_messages = messages.dropDuplicates(["message_id"])
    partition_paths = sorted(f"{folder}/{DAY_COLUMN}={day}" for day in rows_per_day)
    if existing_paths := [path for path in partition_paths if exists(spark, path)]:
        existing_ids = spark.read.schema("message_id bigint").parquet(*existing_paths)
        if sum(rows_per_day.values()) <= max_broadcast_ids:
            existing_ids = existing_ids.join(
                batch.select("message_id").hint("broadcast"), "message_id", "semi"
            )
        new_messages = new_messages.join(existing_ids, "message_id", "left_anti")
    _append(new_messages.hint("rebalance", DAY_COLUMN), folder)


def read_messages(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read the stored messages with the given DDL `schema`. The table may be empty."""
    return spark.read.schema(schema).parquet(folder).drop(DAY_COLUMN)


def _append(messages: DataFrame, folder: str) -> None:
    messages.write.mode("append").partitionBy(DAY_COLUMN).parquet(folder)
