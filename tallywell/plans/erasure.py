"""Erase the answers of withdrawn responses from the message log.

Erasure applies to the withdrawal message and every earlier message for the same response. Message
metadata is retained, so a redelivered message is still detected as a duplicate and is not stored.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.filesystem import exists
from tallywell.functions.answers import is_withdrawal
from tallywell.operators.joins import broadcast_if_small
from tallywell.schema import FACT_COLUMNS, MESSAGE_ORDER, QUESTIONS
from tallywell.scratch import cut_lineage
from tallywell.sources.lake import replace_partitions
from tallywell.sources.message_log import DAY_COLUMN, append_new_messages
from tallywell.sources.rewrite import recover_pending_rewrite, rewrite_via_staging

METADATA_COLUMNS = ("message_id", "response_id", "received_at", "withdrawn", "erased")

# The feed stream adds `event_date` and `arrival`. Erase both, as they reveal the response time.
_ERASED_COLUMNS = (*FACT_COLUMNS, "event_date", "arrival")
_SCHEMA = (
    "message_id bigint, response_id bigint, received_at timestamp, withdrawn boolean, "
    f"erased boolean, created_at timestamp, {' string, '.join(QUESTIONS)} string, "
    f"event_date date, arrival string, {DAY_COLUMN} date"
)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the message log, defaulting the `erased` flag to false."""
    if not exists(spark, log_dir):
        raise FileNotFoundError(f"There is no message log at {log_dir}")
    return spark.read.schema(_SCHEMA).parquet(log_dir).fillna(False, "erased")


def erase_withdrawn(spark: SparkSession, log_dir: str) -> int:
    """Apply pending erasures, rewriting only affected partitions; return the newly erased count."""
    staging_dir = f"{log_dir}/_erasure"
    recover_pending_rewrite(
        spark, staging_dir, lambda staged_df: append_new_messages(staged_df, log_dir)
    )

    log_df = read_log(spark, log_dir)
    order_key = F.struct(*MESSAGE_ORDER)
    withdrawals_df = (
        log_df.filter(is_withdrawal())
        .groupBy("response_id")
        .agg(F.max(order_key).alias("last"))
    )
    joined_df = log_df.join(
        broadcast_if_small(cut_lineage(withdrawals_df)), "response_id", "left"
    )
    should_erase = (order_key <= F.col("last")).eqNullSafe(True)
    pending_counts = dict(
        joined_df.filter(should_erase & ~F.col("erased"))
        .groupBy(DAY_COLUMN)
        .count()
        .collect()
    )

    def overwrite_log_partitions(staged_df: DataFrame) -> None:
        replace_partitions(staged_df.hint("rebalance", DAY_COLUMN), log_dir, DAY_COLUMN)

    if pending_counts:
        masked_columns = {
            name: F.when(~should_erase, F.col(name)) for name in _ERASED_COLUMNS
        }
        affected_df = joined_df.filter(F.col(DAY_COLUMN).isin(list(pending_counts)))
        erased_df = affected_df.withColumns(
            {**masked_columns, "erased": should_erase}
        ).select(*log_df.columns)
        rewrite_via_staging(erased_df, staging_dir, overwrite_log_partitions)
    return sum(pending_counts.values())
