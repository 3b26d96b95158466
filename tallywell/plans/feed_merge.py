"""Upsert feed messages into a Parquet table that holds the latest message per response.

The latest message always wins, and withdrawals are kept as tombstones that
`read_current_responses` filters out. The result is therefore independent of batching, delivery
order and duplicates.

The table is partitioned by id range, and a merge rewrites only the partitions its batch affects.
They are fully staged before overwriting the existing ones, and the next merge completes an
interrupted overwrite. If all affected partitions are empty, no data can be lost, so the batch is
written without staging.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.filesystem import exists, make_folder, rename, touch
from tallywell.functions.answers import is_withdrawal
from tallywell.functions.statistics import clamp
from tallywell.operators.checks import check_not_null
from tallywell.operators.grouping import latest_per_key
from tallywell.operators.joins import broadcast_if_small
from tallywell.operators.relational import filter_not_null
from tallywell.schema import MESSAGE_ORDER, QUESTIONS
from tallywell.sources.lake import replace_parquet, replace_partitions
from tallywell.sources.message_log import append_new_messages

ROWS_PER_RANGE = 4_000_000

# Ranges beyond this limit share partitions, which keeps file listing manageable for any ids.
_MAX_PARTITIONS = 1 << 16
_SCHEMA = (
    "response_id bigint, message_id bigint, received_at timestamp, withdrawn boolean, "
    f"created_at timestamp, {' string, '.join(QUESTIONS)} string, id_range int"
)
# Table readers ignore paths that start with an underscore.
_LAYOUT = "_merge/layout"
_PENDING = "_merge/pending"


def merge_feed(
    batch: DataFrame,
    table_dir: str,
    quarantine_dir: str,
    rows_per_range: int = ROWS_PER_RANGE,
) -> None:
    """Upsert a batch of responses and withdrawals, quarantining rows with a null `response_id`."""
    spark = batch.sparkSession
    append_new_messages(check_not_null(batch, "response_id"), quarantine_dir)
    make_folder(spark, table_dir)
    _apply_pending_merge(spark, table_dir)
    messages = filter_not_null(batch, "response_id")
    if messages.isEmpty():
        return

    incoming_df = messages.withColumn(
        "id_range", _id_range(messages, table_dir, rows_per_range)
    )
    affected_ranges = [
        row.id_range for row in incoming_df.select("id_range").distinct().collect()
    ]
    existing_df = _read_merged_table(spark, table_dir).filter(
        F.col("id_range").isin(affected_ranges)
    )
    if existing_df.isEmpty():
        replace_partitions(_latest_per_response(incoming_df), table_dir, "id_range")
        return
    replace_parquet(
        _upsert_messages(existing_df, incoming_df), f"{table_dir}/{_PENDING}"
    )
    touch(spark, f"{table_dir}/{_PENDING}/_COMPLETE")
    _apply_pending_merge(spark, table_dir)


def read_current_responses(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the latest message for each response, excluding withdrawn responses."""
    return (
        _read_merged_table(spark, table_dir)
        .filter(~is_withdrawal())
        .drop("withdrawn", "id_range")
    )


def _read_merged_table(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SCHEMA).parquet(folder)


def _latest_per_response(messages: DataFrame) -> DataFrame:
    return latest_per_key(messages, ["response_id"], MESSAGE_ORDER).hint(
        "rebalance", "id_range"
    )


def _upsert_messages(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Upsert by `response_id`. Unmatched existing rows are copied, unshuffled for a small batch."""
    ids_df = broadcast_if_small(incoming_df.select("response_id").distinct())
    candidates_df = incoming_df.unionByName(
        existing_df.join(ids_df, "response_id", "left_semi")
    )
    return existing_df.join(ids_df, "response_id", "left_anti").unionByName(
        _latest_per_response(candidates_df)
    )


def _id_range(messages: DataFrame, table_dir: str, rows_per_range: int) -> Column:
    """Return the partition key. The range width is set once, from the first batch's id spacing."""
    spark = messages.sparkSession
    layout_dir = f"{table_dir}/{_LAYOUT}"
    if not exists(spark, f"{layout_dir}/_COMPLETE"):
        quartiles = F.percentile_approx(
            F.col("response_id").cast("double"), [0.25, 0.75]
        )
        spacing = (quartiles[1] - quartiles[0]) / (F.count("*") / 2)
        width = clamp(spacing * rows_per_range, rows_per_range, 2.0**62).cast("bigint")
        replace_parquet(messages.agg(width.alias("width")), layout_dir)
        touch(spark, f"{layout_dir}/_COMPLETE")
    stored_width = spark.read.schema("width bigint").parquet(layout_dir).first().width
    return F.pmod(
        F.expr(f"response_id DIV {stored_width}"), F.lit(_MAX_PARTITIONS)
    ).cast("int")


def _apply_pending_merge(spark: SparkSession, table_dir: str) -> None:
    pending_dir = f"{table_dir}/{_PENDING}"
    if exists(spark, f"{pending_dir}/_COMPLETE"):
        replace_partitions(
            _read_merged_table(spark, pending_dir), table_dir, "id_range"
        )
        rename(spark, f"{pending_dir}/_COMPLETE", f"{pending_dir}/_APPLIED")
