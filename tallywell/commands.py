"""CLI commands. Each function's parameters define its command-line options.

A command returns a DataFrame to display, or None. It raises `DataTestError` if data tests fail.
"""

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from tallywell.catalogue import all_queries
from tallywell.learning.treatment import train_and_score
from tallywell.operators.checks import DataTestError
from tallywell.operators.relational import row_count, table_row_counts
from tallywell.plans import (
    compaction,
    erasure,
    feed_merge,
    intake,
    marts,
    models,
    refresh,
)
from tallywell.plans.model_checks import SURVEY_MODELS, check_models
from tallywell.plans.validated_load import load_validated_files
from tallywell.quality import exports, files
from tallywell.reports import extracts
from tallywell.schema import FEED_SCHEMA, as_fact
from tallywell.scratch import cut_lineage
from tallywell.sources import warehouse
from tallywell.sources.dataset import TABLE_SCHEMAS
from tallywell.sources.exports import read_export_lines
from tallywell.sources.lake import read_lake, replace_parquet
from tallywell.sources.landing import (
    read_files,
    read_headers,
    read_large_lines,
    read_pages,
    filter_survey_files,
)
from tallywell.streaming import ingest, live_gap, monitors
from tallywell.streaming.watch import read_feed_stream, read_response_stream

log = logging.getLogger(__name__)


def verify_archives(
    spark: SparkSession, downloads: str, landing: str, report: str
) -> DataFrame:
    """Extract the ZIP downloads into the landing directory and profile each CSV file."""
    return intake.verify_archives(spark, downloads, landing, report).shapes


def inspect_landing(spark: SparkSession, landing: str, report: str) -> DataFrame:
    """Profile, preview and infer column types for every CSV file in a directory."""
    pages_df = read_pages(spark, landing)
    replace_parquet(files.preview_files(pages_df), f"{report}/previews")
    replace_parquet(files.infer_column_types(pages_df), f"{report}/column_types")
    return replace_parquet(files.profile_files(pages_df), f"{report}/shapes")


def check_headers(spark: SparkSession, landing: str, report: str) -> DataFrame:
    """Report differences between each landed survey file's header and the expected header."""
    return replace_parquet(
        files.check_headers(filter_survey_files(read_headers(spark, landing))), report
    )


def audit_exports(spark: SparkSession, csv: str, report: str) -> DataFrame:
    """Report the data that a permissive load would silently drop from each export."""
    return replace_parquet(exports.audit_exports(read_export_lines(spark, csv)), report)


def csv_to_lake(
    spark: SparkSession,
    csv: str,
    lake: str,
    time_formats: tuple[str, ...] = ("iso",),
    strict_header: bool = False,
) -> DataFrame:
    """Overwrite the Parquet lake with the rows from CSV exports."""
    return row_count(intake.csv_to_lake(spark, csv, lake, time_formats, strict_header))


def load_strictly(
    spark: SparkSession, csv: str, lake: str, quarantine: str
) -> DataFrame:
    """Overwrite the lake with valid lines from CSV exports and quarantine malformed lines."""
    result = intake.load_with_quarantine(
        read_export_lines(spark, csv), lake, quarantine
    )
    return result.quarantined.groupBy("reason").count()


def load_by_name(spark: SparkSession, landing: str, output: str) -> DataFrame:
    """Write the landed survey files as Parquet, matching their columns by header name."""
    return row_count(intake.load_by_name(read_pages(spark, landing), output))


def load_validated(
    spark: SparkSession, landing: str, table: str, state: str
) -> DataFrame:
    """Append newly landed survey files that pass validation to the raw table."""
    small_files_df = read_files(spark, landing)
    large_lines_df = read_large_lines(spark, landing)
    status_df = load_validated_files(
        small_files_df, _in_database(spark, table), state, large_lines_df
    )
    if changed := status_df.filter("status = 'changed'").first():
        log.warning(
            "%s has changed since it was loaded, and was not loaded again",
            changed.file_id,
        )
    return status_df.groupBy("status").count()


def load_archives(
    spark: SparkSession, downloads: str, lake: str, table: str, rejected: str
) -> DataFrame:
    """Overwrite the lake and the raw table with the responses in the ZIP downloads."""
    table = _in_database(spark, table)
    return row_count(
        refresh.load_archives_to_warehouse(spark, downloads, lake, table, rejected)
    )


def load_lake(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """Overwrite the raw table with the contents of the lake."""
    return row_count(refresh.load_raw_table(spark, lake, _in_database(spark, table)))


def load_changed_days(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """Incrementally refresh the raw table from the lake, writing only changed daily partitions."""
    partitions_df = refresh.refresh_changed_days(
        read_lake(spark, lake), _in_database(spark, table)
    )
    return partitions_df.groupBy("refresh_action").count()


def compact(
    spark: SparkSession, table: str, rows_per_file: int = compaction.ROWS_PER_FILE
) -> DataFrame:
    """Compact the small files in each daily partition of the raw table."""
    partitions_df = compaction.compact_table(
        spark, _register_table(spark, table), rows_per_file
    )
    return partitions_df.groupBy().sum("files_before", "files_after")


def full_refresh(
    spark: SparkSession,
    csv: str,
    lake: str,
    database: str,
    time_formats: tuple[str, ...] = ("iso",),
) -> DataFrame:
    """Rebuild the lake, raw table, staging view and fact table from CSV exports."""
    return row_count(refresh.full_refresh(spark, csv, lake, database, time_formats))


def resume_refresh(spark: SparkSession, lake: str, database: str) -> DataFrame:
    """Resume a refresh that was interrupted after writing the lake."""
    refresh.continue_refresh(spark, lake, database)
    return refresh.describe_layers(spark, lake, database)


def build_models(
    spark: SparkSession, database: str, select: tuple[str, ...] = ("staging", "mart")
) -> None:
    """Build the staging view, the fact table or both from the raw table."""
    models.open_database(spark, database)
    models.build_models(spark, database, select)


def run_and_test(spark: SparkSession, database: str) -> None:
    """Build all models and run the declared data tests. Raise if any test fails."""
    models.open_database(spark, database)
    report_df = models.run_and_test(spark, database)
    report_df.show(report_df.count(), truncate=False)
    if not models.all_tests_passed(report_df):
        raise DataTestError("Not all data tests passed")


def test_models(
    spark: SparkSession,
    database: str,
    codebook: str,
    countries: str,
    only: tuple[str, ...] = SURVEY_MODELS,
) -> None:
    """Test the staging view and fact table without rebuilding them. Raise if any test fails."""
    models.open_database(spark, database)
    codebook_df = read_lake(spark, codebook, TABLE_SCHEMAS["answer_codebook"])
    countries_df = read_lake(spark, countries, TABLE_SCHEMAS["countries"])
    report_df = cut_lineage(
        check_models(spark, database, codebook_df, countries_df, only)
    )
    report_df.show(report_df.count(), truncate=False)
    if not models.all_tests_passed(report_df):
        raise DataTestError("Not all data tests passed")


def preview(spark: SparkSession, table: str, rows: int = files.PREVIEW_RECORDS) -> None:
    """Preview rows from a stored table or view."""
    warehouse.read_catalog_table(spark, _register_table(spark, table)).show(
        rows, truncate=40
    )


def reconcile(spark: SparkSession, lake: str, database: str, report: str) -> None:
    """Reconcile the lake, raw table, staging view and fact table by day. Raise on a mismatch."""
    models.open_database(spark, database)
    report_df = replace_parquet(refresh.reconcile_layers(spark, lake, database), report)
    if mismatch_count := report_df.filter("NOT reconciled").count():
        raise DataTestError(f"The layers differ on {mismatch_count} days; see {report}")


def row_counts(spark: SparkSession, database: str) -> DataFrame:
    """Return the row count of each table and view in a database, largest first."""
    models.open_database(spark, database)
    tables = spark.catalog.listTables(warehouse.quoted(database))
    names = [f"{database}.{table.name}" for table in tables if not table.isTemporary]
    if not names:
        raise FileNotFoundError(f"The database {database} holds no table")
    return table_row_counts(
        {name: warehouse.read_catalog_table(spark, name) for name in names}
    )


def publish_dashboard(
    spark: SparkSession, database: str, codebook: str | None = None
) -> DataFrame:
    """Publish the dashboard tables from the fact table, standardized if a codebook is given."""
    fact_df = _read_fact_table(spark, database)
    if codebook is not None:
        fact_df = marts.publish_standardized(
            fact_df, spark.read.parquet(codebook), database
        )
    return table_row_counts(marts.publish_dashboard(fact_df, database))


def publish_star(spark: SparkSession, database: str) -> DataFrame:
    """Publish a copy of the fact table as a star schema with keys to two dimension tables."""
    return table_row_counts(
        marts.publish_star(_read_fact_table(spark, database), database)._asdict()
    )


def publish_extract(spark: SparkSession, database: str, extract: str) -> DataFrame:
    """Export public counts from the fact table as CSV, with a minimum group size of ten."""
    return row_count(
        extracts.publish_extract(_read_fact_table(spark, database), extract)
    )


def merge_feed(
    spark: SparkSession, batch: str, output: str, quarantine: str
) -> DataFrame:
    """Merge a Parquet batch of feed messages into the table of current responses."""
    feed_merge.merge_feed(
        as_fact(read_lake(spark, batch, FEED_SCHEMA)), output, quarantine
    )
    return row_count(feed_merge.read_current_responses(spark, output))


def erase_withdrawn(spark: SparkSession, messages: str) -> None:
    """Erase the answers of withdrawn responses from the message log."""
    log.info("Erased %d messages", erasure.erase_withdrawn(spark, messages))


def train_model(spark: SparkSession, lake: str, model: str, test_from: str) -> None:
    """Train and save a treatment model, splitting the lake into train and test at a UTC date."""
    test_start = datetime.combine(date.fromisoformat(test_from), time(), UTC)
    train_and_score(as_fact(read_lake(spark, lake)), test_start, model)


def stream_archives(
    spark: SparkSession,
    inbox: str,
    output: str,
    rejected: str,
    state: str,
    every: str | None = None,
) -> None:
    """Append the responses from incoming archives to a Parquet table."""
    ingest.start_archive_ingest(
        spark, inbox, output, rejected, state, every
    ).awaitTermination()


def stream_feed(
    spark: SparkSession, inbox: str, output: str, state: str, every: str | None = None
) -> None:
    """Append incoming feed messages to a Parquet table without duplicates."""
    ingest.start_feed_ingest(
        read_feed_stream(spark, inbox), output, state, every
    ).awaitTermination()


def stream_scores(
    spark: SparkSession,
    inbox: str,
    model: str,
    output: str,
    state: str,
    every: str | None = None,
) -> None:
    """Score incoming feed messages with a saved treatment model."""
    feed_df = read_feed_stream(spark, inbox)
    ingest.start_treatment_scoring(
        feed_df, model, output, state, every
    ).awaitTermination()


def stream_gap(
    spark: SparkSession, inbox: str, output: str, state: str, every: str | None = None
) -> None:
    """Update each country's treatment gap as feed messages arrive."""
    live_gap.start_treatment_gap(
        read_feed_stream(spark, inbox), output, state, every
    ).awaitTermination()


def stream_stress(
    spark: SparkSession, inbox: str, output: str, state: str, every: str | None = None
) -> None:
    """Update the daily stress counts per country as responses arrive."""
    responses_df = read_response_stream(spark, inbox)
    monitors.start_stress_monitor(responses_df, output, state, every).awaitTermination()


def stream_alerts(
    spark: SparkSession,
    inbox: str,
    lake: str,
    output: str,
    state: str,
    every: str | None = None,
) -> None:
    """Maintain alerts for countries whose incoming stress rate exceeds their lake baseline."""
    baselines = monitors.compute_stress_baselines(as_fact(read_lake(spark, lake)))
    responses_df = read_response_stream(spark, inbox)
    monitors.start_stress_alerts(
        responses_df, baselines, output, state, every
    ).awaitTermination()


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a dataset directory, writing the full result if an output is given."""
    result_df = all_queries()[name](spark, data)
    return result_df if output is None else replace_parquet(result_df, output)


def _read_fact_table(spark: SparkSession, database: str) -> DataFrame:
    models.open_database(spark, database)
    return models.read_model(spark, database, "mart")


def _register_table(spark: SparkSession, table: str) -> str:
    """Register a table written by an earlier session in the current session's catalog."""
    models.open_database(
        spark, table.rpartition(".")[0] or spark.catalog.currentDatabase()
    )
    if warehouse.is_unregistered_table(spark, table):
        warehouse.register_existing_table(spark, table)
    return table


def _in_database(spark: SparkSession, table: str) -> str:
    if database := table.rpartition(".")[0]:
        warehouse.create_database(spark, database)
    return table
