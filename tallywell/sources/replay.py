"""Replay input data stored in tables into the source folders of batch and streaming jobs.

Used to rerun a load or backfill a stream when the original files are no longer available.
Rows and bytes are written unchanged, and all writes run on the executors.
"""

import io
import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.filesystem import list_files, make_folder, rename, replace_file
from tallywell.schema import RAW_COLUMNS
from tallywell.scratch import scratch_folder
from tallywell.sources.folders import is_first_in_task

DELIVERIES = 3


def restore_exports(lines: DataFrame, folder: str) -> str:
    """Write numbered export lines to a new folder as CSV files with headers, and return their glob.

    Each task writes its input lines with its own header, so a large export is split into
    multiple files without a shuffle.
    """
    text = F.col("line_text")
    body = F.when(F.col("line_no") != 1, text).otherwise("")
    header = F.when(is_first_in_task(), ",".join(RAW_COLUMNS) + "\n").otherwise("")
    lines.select(F.concat(header, body)).write.option("maxRecordsPerFile", 0).text(
        folder
    )
    return f"{folder}/part-*"


def restore_archives(archives: DataFrame, folder: str) -> str:
    """Write each archive to a download folder as `<archive_id>.zip`, and return the folder."""
    target_dir = make_folder(archives.sparkSession, folder)

    def write_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["zip_bytes"]):
                replace_file(target_dir, name.as_py(), io.BytesIO(content.as_py()))
            yield batch.select(["name"])

    files_df = archives.select(
        F.concat("archive_id", F.lit(".zip")).alias("name"), "zip_bytes"
    )
    files_df.mapInArrow(write_archives, "name string").write.format("noop").mode(
        "append"
    ).save()
    return folder


def split_into_batches(
    df: DataFrame, time_column: str, num_batches: int
) -> list[DataFrame]:
    """Split `df` into two or more batches of roughly equal size by a non-null timestamp column."""
    timestamp = F.col(time_column)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    cutoffs = (
        df.agg(F.percentile_approx(F.unix_micros(timestamp), quantiles)).first()[0]
        or []
    )
    batches, remaining_df = [], df
    for cutoff in (F.timestamp_micros(F.lit(micros)) for micros in cutoffs):
        batches.append(remaining_df.filter(timestamp <= cutoff))
        remaining_df = remaining_df.filter(timestamp > cutoff)
    return [*batches, remaining_df]


def deliver_archives(
    archives: DataFrame, input_dir: str, num_batches: int = DELIVERIES
) -> Iterator[None]:
    """Write archives to a stream's input folder in download order, yielding after each batch."""
    for batch_df in split_into_batches(archives, "downloaded_at", num_batches):
        restore_archives(batch_df, input_dir)
        yield


def deliver_rows(
    df: DataFrame, input_dir: str, num_batches: int = DELIVERIES
) -> Iterator[None]:
    """Write `df` to a stream's input folder as Parquet, yielding after each batch.

    Rows are replayed in storage order, which matches arrival order, so late rows still arrive late.
    """
    spark = df.sparkSession
    staging_dir = scratch_folder(spark)
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_batches)).parquet(
        staging_dir
    )
    files = list_files(spark, staging_dir)
    bounds = [len(files) * i // num_batches for i in range(num_batches + 1)]
    make_folder(spark, input_dir)
    for start, end in pairwise(bounds):
        for file in files[start:end]:
            rename(spark, file, f"{input_dir}/{file.rpartition('/')[2]}")
        yield
