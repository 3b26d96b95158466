"""Warehouse tables and views in Spark's catalog, named `database.table`.

Each table is stored as Parquet in a folder of the same name under the database location. The
folders are the durable state: a session with an empty catalog re-registers them without data loss.
"""

import uuid
from collections.abc import Collection, Iterable
from datetime import date, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywell.filesystem import exists, glob, make_folder, qualify_path
from tallywell.functions.times import utc_day
from tallywell.operators.packing import with_packed_strings
from tallywell.schema import RAW_SCHEMA
from tallywell.scratch import scratch_folder
from tallywell.session import session_setting
from tallywell.sources.lake import PARTITION_OVERWRITE_MODE_CONF, replace_parquet

DAY_COLUMN = "event_date"
TIME_COLUMN = "Timestamp"


def quoted(name: str) -> str:
    """Quote each part of a dotted name as a SQL identifier."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def require_table(spark: SparkSession, name: str) -> None:
    """Raise `FileNotFoundError` if the table or view does not exist in the catalog."""
    if not spark.catalog.tableExists(quoted(name)):
        raise FileNotFoundError(f"There is no table {name}")


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a table or view by name, raising `FileNotFoundError` if it is not in the catalog."""
    require_table(spark, name)
    return spark.table(quoted(name))


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse folder."""
    statement = f"CREATE DATABASE IF NOT EXISTS {quoted(name)}"
    if location is None:
        spark.sql(statement)
    else:
        spark.sql(
            f"{statement} LOCATION :location",
            {"location": qualify_path(spark, location)},
        )


def scratch_database(spark: SparkSession) -> str:
    """Create an empty database in the shared scratch folder and return its name."""
    name = f"tallywell_{uuid.uuid4().hex}"
    create_database(spark, name, scratch_folder(spark))
    return name


def table_location(spark: SparkSession, table: str) -> str:
    """Return the storage location used when creating a table with this name."""
    database, _, name = table.rpartition(".")
    db_metadata = spark.catalog.getDatabase(
        quoted(database or spark.catalog.currentDatabase())
    )
    return f"{unquote(db_metadata.locationUri)}/{name.lower()}"


def is_unregistered_table(spark: SparkSession, table: str) -> bool:
    """Return whether the table's folder exists but the table is not registered in the catalog."""
    is_registered = spark.catalog.tableExists(quoted(table))
    return not is_registered and exists(spark, table_location(spark, table))


def register_parquet_table(
    spark: SparkSession, table: str, path: str, schema: StructType
) -> None:
    """Register existing Parquet data as an external table without copying it."""
    spark.catalog.createTable(
        quoted(table), qualify_path(spark, path), "parquet", schema
    )


def register_existing_table(spark: SparkSession, table: str) -> None:
    """Register a table from its existing files, inferring the schema and any date partitioning."""
    location = table_location(spark, table)
    existing_df = spark.read.parquet(location)
    if glob(spark, f"{location}/{DAY_COLUMN}=*"):
        create_partitioned_table(spark, table, existing_df.drop(DAY_COLUMN).schema)
    else:
        register_parquet_table(spark, table, location, existing_df.schema)


def create_partitioned_table(
    spark: SparkSession, table: str, schema: StructType = RAW_SCHEMA
) -> None:
    """Create a table with `schema` plus an `event_date` partition column, if it does not exist."""
    if spark.catalog.tableExists(quoted(table)):
        return
    location = table_location(spark, table)
    location_exists = exists(spark, location)
    make_folder(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({schema.toDDL()}, {DAY_COLUMN} DATE) "
        f"USING parquet PARTITIONED BY ({DAY_COLUMN}) LOCATION :location",
        {"location": location},
    )
    if location_exists:
        spark.catalog.recoverPartitions(quoted(table))


def _prepare_partitioned_write(
    rows: DataFrame, table: str, time_column: str
) -> DataFrame:
    """Add `event_date`, select the table's columns, and rebalance and sort for a partitioned write.

    Rebalancing colocates each date's rows, so that not every task writes to every partition, and
    splits dates that are too large for one task. Strings are packed for that shuffle and for the
    sort by date, which the writer would otherwise run on full-width rows.
    """
    columns = rows.sparkSession.table(quoted(table)).columns
    dated_df = rows.withColumn(DAY_COLUMN, utc_day(time_column)).select(*columns)
    return with_packed_strings(
        dated_df,
        lambda df: df.hint("rebalance", DAY_COLUMN).sortWithinPartitions(DAY_COLUMN),
    )


def truncate_load(rows: DataFrame, table: str, time_column: str = TIME_COLUMN) -> None:
    """Fully reload a date-partitioned table, dropping partitions that are not present in `rows`.

    A static overwrite truncates the table before writing. It is only used when the table or the
    input is empty, so a failed load preserves the existing rows.
    """
    spark = rows.sparkSession
    date_col = F.substring_index("partition", "=", -1).try_cast("date")
    table_dates = _distinct_values(
        spark.sql(f"SHOW PARTITIONS {quoted(table)}").select(date_col)
    )
    if table_dates and (
        incoming_dates := _distinct_values(rows.select(utc_day(time_column)))
    ):
        overwrite_date_partitions(rows, table, time_column)
        drop_days(spark, table, table_dates - incoming_dates)
    else:
        insert_overwrite(
            _prepare_partitioned_write(rows, table, time_column), table, "static"
        )


def overwrite_date_partitions(
    rows: DataFrame, table: str, time_column: str = TIME_COLUMN
) -> None:
    """Overwrite the date partitions present in `rows`, leaving all other partitions untouched."""
    insert_overwrite(
        _prepare_partitioned_write(rows, table, time_column), table, "dynamic"
    )


def _distinct_values(single_column_df: DataFrame) -> set:
    return {value for (value,) in single_column_df.distinct().collect()}


def insert_overwrite(rows: DataFrame, table: str, mode: str) -> None:
    """Write rows with `event_date` as a `static` or `dynamic` overwrite, without repartitioning."""
    spark = rows.sparkSession
    aligned_df = rows.select(*spark.table(quoted(table)).columns)
    with session_setting(spark, PARTITION_OVERWRITE_MODE_CONF, mode):
        aligned_df.write.insertInto(quoted(table), overwrite=True)


def drop_days(spark: SparkSession, table: str, days: Iterable[date | None]) -> None:
    """Drop date partitions from a table; None selects the partition for null timestamps.

    Dropping a partition leaves its files in place, and they would reappear when the table is
    re-registered, so each partition is first overwritten with an empty result.
    """
    name = quoted(table)
    nulls = ", ".join(
        "NULL" for column in spark.table(name).columns if column != DAY_COLUMN
    )
    with session_setting(spark, PARTITION_OVERWRITE_MODE_CONF, "static"):
        for day in days:
            partition = f"{DAY_COLUMN} = " + (
                "NULL" if day is None else f"'{day.isoformat()}'"
            )
            spark.sql(
                f"INSERT OVERWRITE {name} PARTITION ({partition}) SELECT {nulls} LIMIT 0"
            )
            spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition})")


def append_days(rows: DataFrame, table: str, time_column: str = TIME_COLUMN) -> None:
    """Append `rows` to a date-partitioned table, writing at least one new file per input date."""
    _prepare_partitioned_write(rows, table, time_column).write.insertInto(quoted(table))


def read_matching_partitions(
    rows: DataFrame, table: str, time_column: str = TIME_COLUMN
) -> DataFrame:
    """Read the table's partitions for the dates in `rows`, adding each row's source `file`."""
    days = _distinct_values(rows.select(utc_day(time_column)))
    existing_df = read_catalog_table(rows.sparkSession, table).filter(
        date_partition_filter(days)
    )
    return existing_df.withColumn("file", F.col("_metadata.file_path"))


def date_partition_filter(days: Collection[date | None]) -> Column:
    """Build a partition-pruning filter for `days`; None matches rows with a null timestamp."""
    dates = (
        ", ".join(f"DATE '{day.isoformat()}'" for day in days if day is not None)
        or "NULL"
    )
    return F.expr(f"{DAY_COLUMN} IN ({dates})") | (
        F.isnull(DAY_COLUMN) & F.lit(None in days)
    )


def append_missing_rows(
    rows: DataFrame,
    table: str,
    excluded_files: DataFrame | None = None,
    time_column: str = TIME_COLUMN,
) -> None:
    """Append the rows that are not already in the table, ignoring data in `excluded_files`.

    A killed write leaves completed task files behind, which the next write would commit along with
    its own. An empty append commits those files first.
    """
    append_days(rows.limit(0), table, time_column)
    rows.sparkSession.catalog.recoverPartitions(quoted(table))
    existing_df = read_matching_partitions(rows, table, time_column)
    if excluded_files is not None:
        existing_df = existing_df.join(excluded_files, "file", "left_anti")
    append_days(rows.exceptAll(existing_df.select(*rows.columns)), table, time_column)


def read_time_range(
    spark: SparkSession,
    table: str,
    start: datetime,
    end: datetime,
    time_column: str = TIME_COLUMN,
) -> DataFrame:
    """Read rows from `start` (inclusive) to `end` (exclusive), with partition pruning.

    Spark does not know that `event_date` is derived from the timestamp, so both are filtered.
    """
    if start.tzinfo is None or end.tzinfo is None:
        raise ValueError("The bounds of a time range need a time zone")
    lower_bound = F.lit(start)
    upper_bound = F.lit(end - timedelta(microseconds=1))
    return spark.table(quoted(table)).filter(
        F.col(DAY_COLUMN).between(utc_day(lower_bound), utc_day(upper_bound))
        & F.col(time_column).between(lower_bound, upper_bound)
    )


def create_view(spark: SparkSession, select_sql: str, name: str) -> DataFrame:
    """Create or replace a view over catalog tables. It reflects later reloads of those tables."""
    spark.sql(f"CREATE OR REPLACE VIEW {quoted(name)} AS {select_sql}")
    return spark.table(quoted(name))


def materialize_table(rows: DataFrame, name: str) -> DataFrame:
    """Save `rows` as a snapshot table and return it. On failure, the previous snapshot is kept."""
    spark = rows.sparkSession
    location = table_location(spark, name)
    is_registered = spark.catalog.tableExists(quoted(name))
    if is_registered and not _is_external_table_at(spark, name, location):
        raise FileExistsError(f"Will not replace {name}: it is no earlier snapshot")
    schema = replace_parquet(rows, location).schema
    if is_registered and spark.table(quoted(name)).schema == schema:
        spark.catalog.refreshTable(quoted(name))
    else:
        spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")
        register_parquet_table(spark, name, location, schema)
    return spark.table(quoted(name))


def _is_external_table_at(spark: SparkSession, table: str, folder: str) -> bool:
    """Return whether `table` is an external table at `folder`, so dropping it keeps its files."""
    describe_rows = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(table)}").collect()
    details = {row.col_name: row.data_type for row in describe_rows}
    is_external = details.get("Type") == "EXTERNAL"
    return is_external and qualify_path(spark, details["Location"]) == qualify_path(
        spark, folder
    )
