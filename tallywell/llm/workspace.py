"""Materialize a corpus job's intermediate results to shared storage to survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.filesystem import hadoop_path
from tallywell.scratch import scratch_folder
from tallywell.session import session_setting

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small, even with multi-megabyte rows. Dictionary encoding does not help hashes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize `rows` to Parquet, clean up its shuffle files and read the result back."""
    spark = rows.sparkSession
    path = path or scratch_folder(spark)
    with session_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a `store` function that writes to a temporary directory, which is deleted on exit."""
    fs, temp_dir = hadoop_path(spark, scratch_folder(spark))
    try:
        yield lambda rows: store(rows, f"{temp_dir.toString()}/{uuid.uuid4().hex}")
    finally:
        fs.delete(temp_dir, True)


def add_row_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique row ID. Materialize the result before use, as a retry may change the IDs."""
    return rows.withColumn(name, F.monotonically_increasing_id())
