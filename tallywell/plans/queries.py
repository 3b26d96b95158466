"""End-to-end batch jobs that run against a dataset directory.

For file-based jobs, the dataset's deliveries are first restored as files. Each run uses its own
directories and database under the shared scratch directory and returns the data it wrote there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.operators.joins import broadcast_if_small, join_null_safe
from tallywell.operators.relational import union_with_source
from tallywell.plans import (
    compaction,
    erasure,
    feed_merge,
    history,
    intake,
    marts,
    models,
    refresh,
)
from tallywell.plans.model_checks import check_models
from tallywell.plans.validated_load import load_validated_files
from tallywell.schema import FACT_COLUMNS, SNAPSHOT_SCHEMA, as_fact, as_raw
from tallywell.scratch import scratch_folder
from tallywell.sources import warehouse
from tallywell.sources.dataset import read_fact, read_table, table_path
from tallywell.sources.landing import to_distributed_pages
from tallywell.sources.message_log import append_new_messages
from tallywell.sources.replay import (
    split_into_batches,
    restore_archives,
    restore_exports,
)
from tallywell.sources.warehouse import scratch_database

_QUARTER_DAY_MICROS = 6 * 3600 * 10**6


def archive_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the downloaded archives and report the shape of every CSV in them."""
    work_dir = scratch_folder(spark)
    download_dir = _restore_archives_to_scratch(spark, data_dir)
    report = intake.verify_archives(
        spark, download_dir, f"{work_dir}/landing", f"{work_dir}/report"
    )
    return report.shapes.withColumn("archive_id", F.col("archive_id").cast("bigint"))


def csv_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV exports into the Parquet lake."""
    return intake.csv_to_lake(
        spark, _restore_exports_to_scratch(spark, data_dir), scratch_folder(spark)
    )


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports with strict validation and return the quarantined lines."""
    work_dir = scratch_folder(spark)
    lines = read_table(spark, data_dir, "survey_csv_lines")
    return intake.load_with_quarantine(
        lines, f"{work_dir}/lake", f"{work_dir}/quarantine"
    ).quarantined


def csv_load_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed survey files of all form versions into a common schema."""
    pages = to_distributed_pages(read_table(spark, data_dir, "landing_files"))
    return intake.load_by_name(pages, scratch_folder(spark))


def validated_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid landed survey files and return the validation result for every file."""
    files = read_table(spark, data_dir, "landing_files")
    return load_validated_files(
        files, _scratch_raw_table_name(spark), scratch_folder(spark)
    )


def archive_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the downloaded archives into the lake and then the date-partitioned raw table."""
    lake_path = scratch_folder(spark)
    rejected_path = scratch_folder(spark)
    download_dir = _restore_archives_to_scratch(spark, data_dir)
    table = _scratch_raw_table_name(spark)
    return refresh.load_archives_to_warehouse(
        spark, download_dir, lake_path, table, rejected_path
    )


def lake_truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the previous snapshot in the raw table with the current one from the lake."""
    table = _load_previous_snapshot(spark, data_dir)
    lake_path = scratch_folder(spark)
    refresh.write_lake(read_fact(spark, data_dir), lake_path)
    return refresh.load_raw_table(spark, lake_path, table)


def changed_days_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the raw table from the previous to the current snapshot, writing only changed days."""
    table = _load_previous_snapshot(spark, data_dir)
    return refresh.refresh_changed_days(read_fact(spark, data_dir), table)


def partition_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a raw table loaded in six-hour batches and count the files per date partition."""
    table = _scratch_raw_table_name(spark)
    responses = as_raw(read_fact(spark, data_dir))
    warehouse.create_partitioned_table(spark, table)
    time_of_day = F.pmod(
        F.unix_micros(warehouse.TIME_COLUMN), F.lit(4 * _QUARTER_DAY_MICROS)
    )
    quarter_of_day = F.coalesce(F.floor(time_of_day / _QUARTER_DAY_MICROS), F.lit(0))
    for batch_index in range(4):
        warehouse.append_days(responses.filter(quarter_of_day == batch_index), table)
    file_counts = broadcast_if_small(
        compaction.compact_table(spark, table).drop("row_count")
    )
    return join_null_safe(
        as_fact(spark.table(table)), file_counts, [warehouse.DAY_COLUMN]
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the lake, raw table, staging view and fact table from the CSV exports."""
    csv_path = _restore_exports_to_scratch(spark, data_dir)
    return refresh.full_refresh(
        spark, csv_path, scratch_folder(spark), scratch_database(spark)
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each layer before a refresh, after an interruption, and after resuming."""
    lake_path = scratch_folder(spark)
    database = scratch_database(spark)
    stats_by_phase = {}

    refresh.write_lake(read_fact(spark, data_dir, "previous_responses"), lake_path)
    refresh.continue_refresh(spark, lake_path, database)
    stats_by_phase["before"] = refresh.describe_layers(spark, lake_path, database)

    refresh.write_lake(read_fact(spark, data_dir), lake_path)
    refresh.continue_refresh(spark, lake_path, database, stop_after="raw")
    stats_by_phase["stopped"] = refresh.describe_layers(spark, lake_path, database)

    refresh.continue_refresh(spark, lake_path, database)
    stats_by_phase["finished"] = refresh.describe_layers(spark, lake_path, database)
    return union_with_source(stats_by_phase, "phase")


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all layers from the current snapshot and reconcile them by day."""
    lake_path = scratch_folder(spark)
    database = scratch_database(spark)
    refresh.write_lake(read_fact(spark, data_dir), lake_path)
    refresh.continue_refresh(spark, lake_path, database)
    return refresh.reconcile_layers(spark, lake_path, database)


def staging_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the staging view, which exposes the raw table's 17 columns unchanged."""
    return models.build_staging(spark, _create_snapshot_database(spark, data_dir))


def fact_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the current snapshot onto the fact schema without materializing it."""
    return models.fact_projection(read_table(spark, data_dir, "survey_responses"))


def cte_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly treatment gap model, written in SQL as a chain of CTEs."""
    database = _create_snapshot_database(spark, data_dir)
    models.build_models(spark, database)
    return marts.publish_monthly_gap(spark, database)


def build_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging view and the fact table from the raw table."""
    database = _create_snapshot_database(spark, data_dir)
    models.build_models(spark, database)
    return models.read_model(spark, database, "mart")


def models_run_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all models, run the declared data tests and report the results."""
    return models.run_and_test(spark, _create_snapshot_database(spark, data_dir))


def published_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the raw table, then test the staging view and fact table without rebuilding them."""
    database = scratch_database(spark)
    table = models.raw_table_name(database)
    warehouse.create_partitioned_table(spark, table, SNAPSHOT_SCHEMA)
    previous_snapshot = read_table(spark, data_dir, "previous_responses")
    warehouse.truncate_load(previous_snapshot, table, "submitted_at")
    models.build_models(spark, database)
    warehouse.truncate_load(
        read_table(spark, data_dir, "survey_responses"), table, "submitted_at"
    )
    codebook = read_table(spark, data_dir, "answer_codebook")
    return check_models(
        spark, database, codebook, read_table(spark, data_dir, "countries")
    )


def staging_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the responses with answers normalized to their canonical spelling."""
    codebook = read_table(spark, data_dir, "answer_codebook")
    return marts.publish_standardized(
        read_fact(spark, data_dir), codebook, scratch_database(spark)
    )


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the star schema and return its facts joined to both dimensions."""
    return marts.publish_star(
        read_fact(spark, data_dir), scratch_database(spark)
    ).flattened()


def daily_answer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the answer counts per day and question."""
    return marts.publish_daily_summary(
        read_fact(spark, data_dir), scratch_database(spark)
    )


def feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed in two chronological batches and return the current responses."""
    work_dir = scratch_folder(spark)
    feed = read_fact(spark, data_dir, "response_feed")
    for batch in split_into_batches(feed, "received_at", 2):
        feed_merge.merge_feed(batch, f"{work_dir}/responses", f"{work_dir}/quarantine")
    return feed_merge.read_current_responses(spark, f"{work_dir}/responses")


def withdrawal_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feed to a message log, erase withdrawn responses' answers, and return the log."""
    log_path = scratch_folder(spark)
    append_new_messages(read_fact(spark, data_dir, "response_feed"), log_path)
    erasure.erase_withdrawn(spark, log_path)
    return erasure.read_log(spark, log_path).select(
        *erasure.METADATA_COLUMNS, *FACT_COLUMNS
    )


def response_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize every version of each response in the feed, with its validity interval."""
    versions = history.response_history(read_fact(spark, data_dir, "response_feed"))
    return warehouse.materialize_table(
        versions, f"{scratch_database(spark)}.response_history"
    )


def _restore_exports_to_scratch(spark: SparkSession, data_dir: str) -> str:
    lines = read_table(spark, data_dir, "survey_csv_lines")
    return restore_exports(lines, f"{scratch_folder(spark)}/csv exports")


def _restore_archives_to_scratch(spark: SparkSession, data_dir: str) -> str:
    return restore_archives(
        read_table(spark, data_dir, "landing_archives"), scratch_folder(spark)
    )


def _scratch_raw_table_name(spark: SparkSession) -> str:
    return models.raw_table_name(scratch_database(spark))


def _load_previous_snapshot(spark: SparkSession, data_dir: str) -> str:
    table = _scratch_raw_table_name(spark)
    warehouse.create_partitioned_table(spark, table)
    warehouse.truncate_load(
        as_raw(read_table(spark, data_dir, "previous_responses")), table
    )
    return table


def _create_snapshot_database(spark: SparkSession, data_dir: str) -> str:
    """Create a database with the current snapshot registered in place as its raw table."""
    database = scratch_database(spark)
    snapshot_path = table_path(data_dir, "survey_responses")
    warehouse.register_parquet_table(
        spark, models.raw_table_name(database), snapshot_path, SNAPSHOT_SCHEMA
    )
    return database
