"""Run each streaming job against a replay of a table from a dataset folder.

The table is replayed in several batches. After each one, the job resumes from its checkpoint,
processes the new data and stops, as it would under a scheduler. The stored result is then returned.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.filesystem import make_folder
from tallywell.learning.treatment import fit_treatment_model
from tallywell.schema import FACT_COLUMNS, FACT_SCHEMA
from tallywell.scratch import scratch_folder
from tallywell.session import session_setting
from tallywell.sources.dataset import read_fact, read_table
from tallywell.sources.message_log import read_messages
from tallywell.sources.replay import deliver_archives, deliver_rows
from tallywell.streaming import ingest, live_gap, monitors
from tallywell.streaming.watch import read_feed_stream, read_response_stream

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def stream_archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the responses from each incoming archive to a fact table."""
    input_dir, table_dir, checkpoint_dir = _create_work_dirs(spark)
    rejected_dir = scratch_folder(spark)
    make_folder(spark, table_dir)
    # Each batch has many files; cap parallelism so Spark does not start a listing task per file.
    with session_setting(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    ):
        for _ in deliver_archives(
            read_table(spark, data_dir, "landing_archives"), input_dir
        ):
            query = ingest.start_archive_ingest(
                spark, input_dir, table_dir, rejected_dir, checkpoint_dir
            )
            query.awaitTermination()
    fact_df = spark.read.schema(f"archive_id string, {FACT_SCHEMA.toDDL()}").parquet(
        table_dir
    )
    return fact_df.select(F.col("archive_id").cast("bigint"), *FACT_COLUMNS)


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and deduplicate feed messages, flagging late arrivals and invalid timestamps."""
    input_dir, table_dir, checkpoint_dir = _create_work_dirs(spark)
    for _ in deliver_rows(read_table(spark, data_dir, "response_feed"), input_dir):
        ingest.start_feed_ingest(
            read_feed_stream(spark, input_dir), table_dir, checkpoint_dir
        ).awaitTermination()
    return read_messages(
        spark,
        table_dir,
        "message_id bigint, response_id bigint, received_at timestamp, withdrawn boolean, "
        "created_at timestamp, event_date date, arrival string",
    )


def stream_treatment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a treatment model, then use it to score each feed message once."""
    input_dir, table_dir, checkpoint_dir = _create_work_dirs(spark)
    model_path = scratch_folder(spark)
    fit_treatment_model(read_fact(spark, data_dir)).save(spark, model_path)
    for _ in deliver_rows(read_table(spark, data_dir, "response_feed"), input_dir):
        feed = read_feed_stream(spark, input_dir)
        ingest.start_treatment_scoring(
            feed, model_path, table_dir, checkpoint_dir
        ).awaitTermination()
    schema = (
        "message_id bigint, response_id bigint, probability double, outreach boolean"
    )
    return read_messages(spark, table_dir, schema)


def stream_stress_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily response, stress and treatment counts per country."""
    input_dir, result_dir, checkpoint_dir = _create_work_dirs(spark)
    for _ in deliver_rows(read_table(spark, data_dir, "survey_responses"), input_dir):
        responses = read_response_stream(spark, input_dir)
        monitors.start_stress_monitor(
            responses, result_dir, checkpoint_dir
        ).awaitTermination()
    return spark.read.parquet(result_dir)


def stream_stress_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alerts for 14-day windows where a country's stress rate is well above baseline."""
    input_dir, result_dir, checkpoint_dir = _create_work_dirs(spark)
    baselines = monitors.compute_stress_baselines(
        read_fact(spark, data_dir, "previous_responses")
    )
    for _ in deliver_rows(read_table(spark, data_dir, "survey_responses"), input_dir):
        responses = read_response_stream(spark, input_dir)
        monitors.start_stress_alerts(
            responses, baselines, result_dir, checkpoint_dir
        ).awaitTermination()
    return spark.read.parquet(result_dir)


def stream_treatment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each country's treatment gap as submissions, amendments and withdrawals arrive."""
    input_dir, result_dir, state_dir = _create_work_dirs(spark)
    for _ in deliver_rows(read_table(spark, data_dir, "response_feed"), input_dir):
        live_gap.start_treatment_gap(
            read_feed_stream(spark, input_dir), result_dir, state_dir
        ).awaitTermination()
    return spark.read.parquet(result_dir)


def _create_work_dirs(spark: SparkSession) -> tuple[str, str, str]:
    work_dir = scratch_folder(spark)
    return f"{work_dir}/inbox", f"{work_dir}/output", f"{work_dir}/state"
