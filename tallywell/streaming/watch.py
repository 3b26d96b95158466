"""Create file stream sources and start streaming queries on them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallywell.schema import FEED_SCHEMA, SNAPSHOT_SCHEMA, as_fact
from tallywell.sources.archives import as_archives
from tallywell.sources.folders import whole_file_limit, with_small_content

# Maximum input size per micro-batch, so that a backlog is not processed all at once.
BATCH_BYTES = 256 << 30

# By default, Spark ignores files a week older than the newest, and moved files keep their mtime.
_MAX_FILE_AGE = "365000d"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_response_stream(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream responses from Parquet files in `folder`, using fact table column names."""
    return as_fact(
        _create_stream_reader(spark, batch_bytes)
        .schema(SNAPSHOT_SCHEMA)
        .parquet(folder)
    )


def read_feed_stream(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream feed messages from Parquet files in `folder`, using fact table column names."""
    return as_fact(
        _create_stream_reader(spark, batch_bytes).schema(FEED_SCHEMA).parquet(folder)
    )


def read_archive_stream(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream ZIP archives from a download folder, excluding empty and hidden files."""
    reader = (
        _create_stream_reader(spark, batch_bytes)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    files_df = reader.option("pathGlobFilter", "*.zip").load(folder)
    return as_archives(with_small_content(files_df, whole_file_limit(spark)))


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )


def start_query(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    checkpoint_dir: str,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a `foreachBatch` query. `on_batch` must be idempotent: a restart may replay a batch.

    If `every` is a trigger interval such as `1 minute`, the query keeps running. If it is None, the
    query processes all available data and stops.
    """
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(on_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint_dir).start()
