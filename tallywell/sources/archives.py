"""Read ZIP archives as rows of `archive_id` and `zip_bytes`, falling back to `path` if null.

Only top-level members ending in `.csv` are extracted; for duplicate names, the last is used.
Extraction is all-or-nothing: a single checksum mismatch marks the archive `unreadable`.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.filesystem import make_folder
from tallywell.functions.csv_text import is_blank, split_lines
from tallywell.scratch import cut_lineage
from tallywell.sources import unzip
from tallywell.sources.exports import parse_lines
from tallywell.sources.folders import scan_folder, whole_file_limit


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all top-level `.zip` files in a download folder, regardless of size or name."""
    return as_archives(scan_folder(spark, folder, "zip", whole_file_limit(spark)))


def as_archives(files: DataFrame) -> DataFrame:
    """Convert `path` and `content` rows to archive rows, using the file stem as `archive_id`."""
    archive_id = F.regexp_extract("path", r"([^/]*)\.zip\z", 1).alias("archive_id")
    return files.select(archive_id, F.col("content").alias("zip_bytes"), "path")


def unpack_text(archives: DataFrame) -> DataFrame:
    """Extract CSV data in blocks, as rows of `archive_id`, `file_name`, `status` and `text`.

    An archive with status `unreadable` or `no_csv` produces one row with no file name or text.
    ZIP files are not splittable, so each is decompressed by a single task. Parsing is far more
    expensive, so materialize the blocks first to parse even the largest archive in parallel.
    """
    return _map_archives(archives, unzip.text_blocks, "text")


def parse_response_blocks(blocks: DataFrame) -> DataFrame:
    """Parse extracted text blocks into typed raw rows, retaining `archive_id`."""
    lines = blocks.select(
        "archive_id", F.explode(split_lines(F.col("text"))).alias("line_text")
    )
    return parse_lines(lines.filter(~is_blank(F.col("line_text"))), keep=["archive_id"])


def rejected_archives(unpacked: DataFrame) -> DataFrame:
    """Return the `archive_id` and `status` of archives from which no CSV was extracted."""
    return unpacked.filter(F.col("status") != unzip.OK).select("archive_id", "status")


def require_csv(unpacked: DataFrame) -> None:
    """Raise `FileNotFoundError` if no CSV was extracted from any archive."""
    if unpacked.filter(F.col("status") == unzip.OK).isEmpty():
        raise FileNotFoundError("No readable archive holds a CSV file")


def unpack_to_folder(archives: DataFrame, folder: str) -> DataFrame:
    """Extract CSV members to a landing folder, overwriting copies from previous runs.

    Returns a manifest of `archive_id`, `file_name`, `status` and the output `file_path`.
    """
    extract_members = partial(
        unzip.land_members, make_folder(archives.sparkSession, folder)
    )
    return cut_lineage(_map_archives(archives, extract_members, "file_path"))


def _map_archives(archives: DataFrame, map_func, output_column: str) -> DataFrame:
    id_type = archives.schema["archive_id"].dataType.simpleString()
    schema = (
        f"archive_id {id_type}, file_name string, status string, {output_column} string"
    )
    path = F.col("path") if "path" in archives.columns else F.lit("").alias("path")
    return archives.select("archive_id", "zip_bytes", path).mapInArrow(map_func, schema)
