"""Streaming jobs that append to a table with exactly-once semantics."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallywell.filesystem import make_folder
from tallywell.functions.answers import is_withdrawal, is_yes
from tallywell.functions.times import utc_day
from tallywell.learning.answer_model import AnswerModel
from tallywell.quality.feed import arrival_status
from tallywell.schema import as_fact
from tallywell.scratch import cut_lineage, stored_briefly
from tallywell.sources.archives import (
    as_archives,
    rejected_archives,
    parse_response_blocks,
    unpack_text,
)
from tallywell.sources.folders import list_hidden_files, scan_skipped_files
from tallywell.sources.lake import replace_parquet
from tallywell.sources.message_log import append_new_messages
from tallywell.streaming.watch import BATCH_BYTES, start_query, read_archive_stream

log = logging.getLogger(__name__)

OUTREACH_THRESHOLD = 0.5


def start_archive_ingest(
    spark: SparkSession,
    input_dir: str,
    table_dir: str,
    rejected_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> StreamingQuery:
    """Append responses from new archives in `input_dir`, recording archives with none as rejected.

    Each micro-batch writes its own partition in both output folders and overwrites it on retry.
    The file source skips empty and hidden files, so each batch scans for new ones separately and
    records them in the checkpoint folder.
    """
    skipped_dir = make_folder(spark, f"{checkpoint_dir}/passed_over")
    if hidden := list_hidden_files(spark, input_dir, "zip"):
        log.warning(
            "%s starts no batch, because of its name; it goes with the next one",
            hidden[0],
        )

    def find_new_skipped_archives(session: SparkSession, batch_id: int) -> DataFrame:
        seen_df = session.read.schema("archive_id string, batch_no long").parquet(
            skipped_dir
        )
        scanned_df = as_archives(scan_skipped_files(session, input_dir, "zip"))
        return scanned_df.join(
            seen_df.filter(seen_df.batch_no < batch_id), "archive_id", "left_anti"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition = f"batch_no={batch_id}"
        skipped_df = cut_lineage(
            find_new_skipped_archives(batch_df.sparkSession, batch_id)
        )
        if not skipped_df.isEmpty():
            replace_parquet(
                skipped_df.select("archive_id"), f"{skipped_dir}/{partition}"
            )
            batch_df = batch_df.unionByName(skipped_df)
        with stored_briefly(unpack_text(batch_df)) as blocks:
            replace_parquet(
                as_fact(parse_response_blocks(blocks)), f"{table_dir}/{partition}"
            )
            rejected_df = replace_parquet(
                rejected_archives(blocks), f"{rejected_dir}/{partition}"
            )
        if count := rejected_df.count():
            log.warning(
                "%d archives gave no responses; see %s/%s",
                count,
                rejected_dir,
                partition,
            )

    return start_query(
        read_archive_stream(spark, input_dir, batch_bytes),
        write_batch,
        checkpoint_dir,
        every,
    )


def add_arrival_status(messages: DataFrame) -> DataFrame:
    """Add each message's `event_date` and its `arrival` status."""
    return messages.withColumns(
        {"event_date": utc_day("created_at"), "arrival": arrival_status()}
    )


def start_feed_ingest(
    feed: DataFrame, table_dir: str, checkpoint_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append messages tagged by `add_arrival_status`, deduplicating with no time limit."""

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_messages(add_arrival_status(batch_df), table_dir)

    return start_query(feed, write_batch, checkpoint_dir, every)


def score_messages(messages: DataFrame, model: AnswerModel) -> DataFrame:
    """Predict the `probability` of treatment for each message, excluding withdrawals.

    `outreach` flags stressed respondents whose probability is below `OUTREACH_THRESHOLD`.
    """
    scored_df = model.with_probability(
        messages.filter(~is_withdrawal()), "Yes", "probability"
    )
    needs_outreach = is_yes("growing_stress") & (
        F.col("probability") < OUTREACH_THRESHOLD
    )
    return scored_df.select(
        "message_id",
        "response_id",
        "received_at",
        "probability",
        needs_outreach.eqNullSafe(True).alias("outreach"),
    )


def start_treatment_scoring(
    feed: DataFrame,
    model_path: str,
    table_dir: str,
    checkpoint_dir: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one score per message, using the model loaded from `model_path` at job startup."""
    model = AnswerModel.load(feed.sparkSession, model_path)

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        append_new_messages(score_messages(batch_df, model), table_dir)

    return start_query(feed, write_batch, checkpoint_dir, every)
