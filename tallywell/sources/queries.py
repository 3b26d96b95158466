"""Queries that run the readers and writers on a dataset folder, writing to scratch storage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywell.functions.measures import response_count
from tallywell.functions.times import utc_day
from tallywell.schema import SNAPSHOT_SCHEMA, as_fact, as_raw
from tallywell.scratch import scratch_folder, materialize_parquet
from tallywell.sources import warehouse
from tallywell.sources.archives import parse_response_blocks, unpack_text
from tallywell.sources.dataset import read_fact, read_table, table_path
from tallywell.sources.exports import read_exports
from tallywell.sources.lake import read_lake, replace_parquet
from tallywell.sources.replay import restore_exports


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the CSV exports to files and read them with the declared schema."""
    lines = read_table(spark, data_dir, "survey_csv_lines")
    return read_exports(spark, restore_exports(lines, scratch_folder(spark)))


def zip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract typed responses from every readable archive."""
    return parse_response_blocks(
        materialize_parquet(
            unpack_text(read_table(spark, data_dir, "landing_archives"))
        )
    )


def parquet_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the previous lake snapshot with the current one and return the result."""
    lake_path = scratch_folder(spark)
    replace_parquet(_read_raw(spark, data_dir, "previous_responses"), lake_path)
    return replace_parquet(_read_raw(spark, data_dir), lake_path)


def parquet_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all snapshots matching a glob, using the declared schema."""
    return read_lake(
        spark, table_path(data_dir, "{previous,survey}_responses"), SNAPSHOT_SCHEMA
    )


def create_partitioned_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per partition of a loaded raw table after rerunning its idempotent creation."""
    table = _create_and_load_raw_table(spark, data_dir)
    warehouse.create_partitioned_table(spark, table)
    return spark.table(table).groupBy(warehouse.DAY_COLUMN).agg(response_count())


def truncate_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the previous snapshot in the date-partitioned raw table and return the result."""
    table = _create_and_load_raw_table(spark, data_dir, "previous_responses")
    warehouse.truncate_load(_read_raw(spark, data_dir), table)
    return spark.table(table)


def partition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each response's timestamp and UTC partition date."""
    timestamps = read_fact(spark, data_dir).select("created_at")
    return timestamps.withColumn(warehouse.DAY_COLUMN, utc_day("created_at"))


def partition_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read responses for March 2025 (UTC+05:30) from the raw table, using partition pruning."""
    start = datetime(2025, 2, 28, 18, 30, tzinfo=UTC)
    end = datetime(2025, 3, 31, 18, 30, tzinfo=UTC)
    return as_fact(
        warehouse.read_time_range(
            spark, _create_and_load_raw_table(spark, data_dir), start, end
        )
    )


def source_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot by catalog table name instead of by path."""
    return warehouse.read_catalog_table(spark, _register_source_table(spark, data_dir))


def materialize_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a view of the source table filtered to respondents who report growing stress."""
    source_table = _register_source_table(spark, data_dir)
    query = (
        f"SELECT * FROM {warehouse.quoted(source_table)} WHERE growing_stress = 'Yes'"
    )
    return warehouse.create_view(spark, query, f"{source_table}_stressed")


def materialize_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a snapshot table of the respondents who report growing stress."""
    source_table = _register_source_table(spark, data_dir)
    stressed_respondents = spark.table(source_table).filter("growing_stress = 'Yes'")
    return warehouse.materialize_table(stressed_respondents, f"{source_table}_stressed")


def _read_raw(
    spark: SparkSession, data_dir: str, table_name: str = "survey_responses"
) -> DataFrame:
    return as_raw(read_table(spark, data_dir, table_name))


def _create_and_load_raw_table(
    spark: SparkSession, data_dir: str, source_name: str = "survey_responses"
) -> str:
    table = f"{warehouse.scratch_database(spark)}.responses"
    warehouse.create_partitioned_table(spark, table)
    warehouse.truncate_load(_read_raw(spark, data_dir, source_name), table)
    return table


def _register_source_table(spark: SparkSession, data_dir: str) -> str:
    table = f"{warehouse.scratch_database(spark)}.responses"
    snapshot_path = table_path(data_dir, "survey_responses")
    warehouse.register_parquet_table(spark, table, snapshot_path, SNAPSHOT_SCHEMA)
    return table
