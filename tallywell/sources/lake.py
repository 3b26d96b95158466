"""Read and write Parquet folders, mainly the lake: the latest snapshot, stored unpartitioned."""

import uuid
import zlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywell.filesystem import (
    exists,
    glob,
    hadoop_path,
    qualify_path,
    require_replaceable,
    touch,
)
from tallywell.schema import RAW_SCHEMA
from tallywell.session import session_setting
from tallywell.sources.folders import load_existing

PARTITION_OVERWRITE_MODE_CONF = "spark.sql.sources.partitionOverwriteMode"

_MAX_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"


def replace_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet folder with `rows` using `overwrite_folder`, then read it back."""
    overwrite_folder(rows, path, "parquet")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_folder(
    rows: DataFrame, path: str, file_format: str, **options: str
) -> None:
    """Overwrite a folder with `rows`, without a shuffle.

    Existing files are only deleted once all new files are complete, so they survive a failed write.
    """
    require_replaceable(rows, path, file_format)
    path_exists = exists(rows.sparkSession, path)
    if not (path_exists and _overwrite_on_success(rows, path, file_format, options)):
        rows.write.save(path, file_format, "overwrite", **options)


def replace_partitions(rows: DataFrame, path: str, partition_column: str) -> None:
    """Overwrite only the partitions of a Parquet folder that are present in `rows`."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_column).parquet(path)


def read_lake(
    spark: SparkSession, path: str, schema: StructType | str = RAW_SCHEMA
) -> DataFrame:
    """Read `*.parquet` files. Raise `FileNotFoundError` if none exist or a write is incomplete."""
    if not exists(spark, f"{path}/_SUCCESS"):
        if exists(spark, f"{path}/_temporary") or glob(
            spark, _staging_prefix(spark, path) + "*"
        ):
            raise FileNotFoundError(f"The last write to {path} has not finished")
    reader = (
        spark.read.format("parquet")
        .schema(schema)
        .option("pathGlobFilter", "*.parquet")
    )
    return load_existing(reader, path)


def _overwrite_on_success(
    rows: DataFrame, path: str, file_format: str, options: Mapping[str, str]
) -> bool:
    """Stage `rows` and swap them into `path`. If empty, leave `path` unchanged and return False.

    A static overwrite clears the folder first, whereas a dynamic partition overwrite swaps files
    at commit time. The folder is therefore registered as the only partition of a temporary
    external table. Allowing two concurrent writers per task avoids a sort by partition.
    """
    spark = rows.sparkSession
    temp_name = f"replacing_{uuid.uuid4().hex}"
    fs, staging_path = hadoop_path(spark, _staging_prefix(spark, path) + temp_name)
    marker_path = hadoop_path(spark, f"{path}/_{temp_name}")[1]
    options_sql = ", ".join(f"'{option}' = :{option}_value" for option in options)
    option_params = {f"{option}_value": value for option, value in options.items()}
    using_clause = f"{file_format} OPTIONS ({options_sql})" if options else file_format
    try:
        fs.mkdirs(staging_path)
        fs.createNewFile(marker_path)
        spark.sql(
            f"CREATE TABLE {temp_name} ({rows.schema.toNullable().toDDL()}, {temp_name} INT) "
            f"USING {using_clause} PARTITIONED BY ({temp_name}) LOCATION :folder",
            {"folder": staging_path.toString(), **option_params},
        )
        spark.sql(
            f"ALTER TABLE {temp_name} ADD PARTITION ({temp_name} = 0) LOCATION :folder",
            {"folder": qualify_path(spark, path)},
        )
        with (
            session_setting(spark, PARTITION_OVERWRITE_MODE_CONF, "dynamic"),
            session_setting(spark, _MAX_CONCURRENT_WRITERS_CONF, "2"),
        ):
            rows.withColumn(temp_name, F.lit(0)).write.insertInto(
                temp_name, overwrite=True
            )
        if fs.exists(marker_path):
            return False
        touch(spark, f"{path}/_SUCCESS")
        return True
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {temp_name}")
        if fs.delete(marker_path, False) or exists(spark, f"{path}/_SUCCESS"):
            fs.delete(staging_path, True)


def _staging_prefix(spark: SparkSession, path: str) -> str:
    """Return the staging folder prefix for `path`. Leftover folders signal an interrupted swap."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    return f"{parent}/_{zlib.crc32(name.encode()):08x}_"
