"""Read files into DataFrames: one row per small file, or one row per line for large files."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from tallywell.filesystem import (
    glob,
    input_file_table,
    is_folder,
    open_file,
    qualify_path,
    has_input_files,
)
from tallywell.operators.joins import broadcast_if_small
from tallywell.scratch import cut_lineage, materialize_parquet
from tallywell.session import clone_session

# Files above this size are never loaded as a single value.
MAX_WHOLE_FILE_BYTES = 32 << 20

_URI_SCHEME_PATTERN = r"^[^/]*/+"


def load_existing(reader: DataFrameReader, path: str) -> DataFrame:
    """Load `path`, or raise `FileNotFoundError` if `reader` finds no input files.

    With an explicit schema, Spark reads an empty folder as an empty table, which would cause
    an overwrite job to silently erase its output.
    """
    df = _load_or_raise(reader, path)
    if not has_input_files(df):
        raise FileNotFoundError(f"No input files in {path}")
    return df


def whole_file_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes for whole-file reads."""
    return min(
        MAX_WHOLE_FILE_BYTES,
        int(spark.conf.get("spark.sql.sources.binaryFile.maxLength")),
    )


def list_hidden_files(spark: SparkSession, folder: str, extension: str) -> list[str]:
    """List the top-level files in a folder that Spark skips as hidden or metadata files."""
    matches = glob(spark, f"{folder}/{{[_.]*,}}.{extension}")
    file_names = {
        path: path.rpartition("/")[2] for path in matches if not is_folder(spark, path)
    }
    return [
        path for path, name in file_names.items() if name[0] == "." or "=" not in name
    ]


def scan_folder(
    spark: SparkSession, folder: str, extension: str, max_bytes: int
) -> DataFrame:
    """Return the `file_path`, full `path` and `content` of each top-level file in a folder.

    `content` is null for `hidden` files, which Spark does not scan, and files above `max_bytes`.
    Raises `FileNotFoundError` if there is no file with this extension.
    """
    scan = _load_or_raise(_folder_reader(spark, "binaryFile", extension), folder)
    hidden_paths = list_hidden_files(spark, folder, extension)
    if not hidden_paths and not has_input_files(scan):
        raise FileNotFoundError(f"No input files in {folder}")
    files = with_small_content(scan, max_bytes).unionByName(
        _find_skipped_files(scan, hidden_paths)
    )
    return _filter_top_level_files(files, folder)


def scan_skipped_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return the `scan_folder` rows for empty and hidden files, which scans and streams skip."""
    scan = _load_or_raise(_folder_reader(spark, "binaryFile", extension), folder)
    return _filter_top_level_files(
        _find_skipped_files(scan, list_hidden_files(spark, folder, extension)), folder
    )


def with_small_content(binary_scan: DataFrame, max_bytes: int) -> DataFrame:
    """Select `path` and `content` from a scan or stream, with null content above `max_bytes`."""
    files = binary_scan.select(_input_file_path().alias("path"), "length", "content")
    is_small = F.col("length") <= max_bytes
    all_files = files.filter(is_small).union(
        files.filter(~is_small).withColumn("content", F.lit(None))
    )
    return all_files.select("path", "content", F.lit(False).alias("hidden"))


def read_whole_files(
    spark: SparkSession, folder: str, extension: str, max_bytes: int
) -> DataFrame:
    """Read `file_path` and `content` for `scan_folder` files not covered by `read_large_files`.

    Hidden files cannot be read in splits, so a task opens each one directly, regardless of size.
    """
    files = scan_folder(spark, folder, extension, max_bytes)
    scanned = files.select("file_path", "content").filter(F.col("content").isNotNull())
    if not list_hidden_files(spark, folder, extension):
        return scanned

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_file(row["path"]) as file:
                yield pa.record_batch(
                    {"file_path": [row["file_path"]], "content": [file.read()]}
                )

    return scanned.union(
        files.filter("hidden").mapInArrow(
            read_contents, "file_path string, content binary"
        )
    )


def read_large_files(
    spark: SparkSession, folder: str, extension: str, threshold_bytes: int
) -> DataFrame | None:
    """Read large files as rows of `file_path`, `file_bytes`, `line_no` and `line_text`.

    Lines are split on LF only, so any CR is preserved. A leading byte order mark is dropped.
    Returns None if no file exceeds `threshold_bytes`.
    """
    root = qualify_path(spark, folder)
    scan = _folder_reader(spark, "text", extension).option("lineSep", "\n").load(folder)
    is_top_level = ~_relative_path(root, _input_file_path()).contains("/")
    large_file_scan = scan.filter(
        is_top_level & (F.col("_metadata.file_size") > threshold_bytes)
    )
    if large_file_scan.isEmpty():
        return None
    lines = add_line_numbers(large_file_scan)
    return lines.select(
        _relative_path(root, F.col("path")), "file_bytes", "line_no", "line_text"
    )


def read_lines(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Read LF-delimited text as rows of `path`, `is_first` and `line_text`, without a shuffle.

    Text scans have no line numbers, so each split is assigned its own task. A file's first line
    is then the first row of the task that reads from offset 0. Splits keep their usual size.
    """

    def scan_text(session: SparkSession) -> DataFrame:
        reader = session.read.format("text").options(
            lineSep="\n", pathGlobFilter=pattern
        )
        return load_existing(reader, path)

    sql_conf = spark._jsparkSession.sessionState().conf()
    total_bytes = (
        scan_text(spark)._jdf.queryExecution().analyzed().stats().sizeInBytes()
    )
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism + 1
    min_bytes = sql_conf.filesOpenCostInBytes()
    max_bytes = sql_conf.filesMaxPartitionBytes()
    split_bytes = str(min(max(bytes_per_core, min_bytes), max_bytes))
    split_settings = {
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.openCostInBytes": split_bytes,
        "spark.sql.files.maxPartitionNum": str(2**31 - 1),
    }
    is_first = is_first_in_task() & (F.col("_metadata.file_block_start") == 0)
    return scan_text(clone_session(spark, split_settings)).select(
        _input_file_path().alias("path"),
        is_first.alias("is_first"),
        F.col("value").alias("line_text"),
    )


def is_first_in_task() -> Column:
    """Return whether a row is the first in its task. The ID's lower 33 bits hold the row index."""
    return F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0


def add_line_numbers(text_scan: DataFrame) -> DataFrame:
    """Convert a text scan to rows of `path`, `file_bytes`, `line_no` (1-based) and `line_text`.

    No task has to read a whole file: lines are numbered within each split, then offset by the
    line counts of the preceding splits. The lines are materialized in between so that both
    steps see the same splits.
    """
    lines = materialize_parquet(
        text_scan.select(
            _input_file_path().alias("path"),
            F.col("_metadata.file_size").alias("file_bytes"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("position"),
            F.col("value").alias("line_text"),
        )
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("path").orderBy("split"))
    split_offsets = cut_lineage(
        lines.groupBy("path", "split")
        .agg(F.count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "path", "split", (cumulative_lines - F.col("last_position")).alias("shift")
        )
    )
    return lines.join(broadcast_if_small(split_offsets), ["path", "split"]).select(
        "path",
        "file_bytes",
        (F.col("position") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def _load_or_raise(reader: DataFrameReader, path: str) -> DataFrame:
    try:
        return reader.load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"No input at {path}") from error


def _folder_reader(
    spark: SparkSession, file_format: str, extension: str
) -> DataFrameReader:
    """Build a reader for files with the given extension, with partition discovery disabled."""
    reader = spark.read.format(file_format)
    return reader.options(pathGlobFilter=f"*.{extension}", recursiveFileLookup=True)


def _find_skipped_files(binary_scan: DataFrame, hidden_paths: list[str]) -> DataFrame:
    """Return empty files, which the scan lists but produces no rows for, plus hidden files."""
    listed = input_file_table(binary_scan).select(
        _decode_uri(F.col("uri")).alias("path")
    )
    empty = listed.join(
        binary_scan.select("path"), _same_path(listed, binary_scan), "left_anti"
    )
    empty = empty.select(
        "path", F.lit(b"").alias("content"), F.lit(False).alias("hidden")
    )
    if not hidden_paths:
        return empty
    hidden = binary_scan.sparkSession.createDataFrame(pa.table({"path": hidden_paths}))
    empty = empty.join(hidden, _same_path(empty, hidden), "left_anti")
    return empty.union(hidden.select("path", F.lit(None), F.lit(True)))


def _same_path(left: DataFrame, right: DataFrame) -> Column:
    return F.regexp_replace(left.path, _URI_SCHEME_PATTERN, "") == F.regexp_replace(
        right.path, _URI_SCHEME_PATTERN, ""
    )


def _filter_top_level_files(files: DataFrame, folder: str) -> DataFrame:
    with_relative_path = files.select(
        _relative_path(qualify_path(files.sparkSession, folder), F.col("path")), "*"
    )
    return with_relative_path.filter(~F.col("file_path").contains("/"))


def _input_file_path() -> Column:
    """Return each row's source file path. Filters on it prune files without opening them."""
    return _decode_uri(F.col("_metadata.file_path"))


def _decode_uri(uri: Column) -> Column:
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def _relative_path(root: str, path: Column) -> Column:
    """Return `path` relative to `root` as `file_path`, handling both `file:/` and `file:///`."""
    prefix_length = F.length(
        F.regexp_replace(F.lit(root.rstrip("/") + "/"), _URI_SCHEME_PATTERN, "")
    )
    return F.substr(
        F.regexp_replace(path, _URI_SCHEME_PATTERN, ""), prefix_length + 1
    ).alias("file_path")
