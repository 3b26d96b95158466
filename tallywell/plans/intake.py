"""Ingest downloaded archives and CSV files into the landing directory and the data lake."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.csv_text import column_names, split_fields
from tallywell.functions.times import iso_timestamp
from tallywell.operators.relational import preview
from tallywell.quality.exports import classify_lines
from tallywell.quality.files import (
    PREVIEW_RECORDS,
    truncate_pages,
    preview_files,
    profile_files,
)
from tallywell.schema import FACT_COLUMNS, HEADER_NAMES, RAW_SCHEMA
from tallywell.scratch import cut_lineage
from tallywell.sources.archives import read_archives, require_csv, unpack_to_folder
from tallywell.sources.exports import parse_lines, read_exports
from tallywell.sources.lake import replace_parquet
from tallywell.sources.landing import read_pages, filter_survey_files

log = logging.getLogger(__name__)


class IntakeReport(NamedTuple):
    """File shapes and record previews returned by `verify_archives`."""

    shapes: DataFrame
    previews: DataFrame


class QuarantineLoadResult(NamedTuple):
    """Loaded rows and quarantined lines returned by `load_with_quarantine`."""

    loaded: DataFrame
    quarantined: DataFrame


def verify_archives(
    spark: SparkSession, download_dir: str, landing_dir: str, report_dir: str
) -> IntakeReport:
    """Extract the downloaded archives into the landing directory and profile the landed files.

    `shapes` holds the row and column counts of every CSV, plus a row for each archive that yielded
    no CSV. `previews` holds each CSV's first records. Both overwrite the previous report.
    Raises `FileNotFoundError` if no CSV is found.
    """
    manifest_df = unpack_to_folder(read_archives(spark, download_dir), landing_dir)
    require_csv(manifest_df)
    members_df = manifest_df.withColumnRenamed("file_path", "file_id")
    pages_df = cut_lineage(truncate_pages(read_pages(spark, landing_dir)))
    shapes_df = members_df.join(
        profile_files(pages_df).drop("file_name"), "file_id", "left"
    )
    previews_df = members_df.join(preview_files(pages_df), "file_id").drop("status")
    return IntakeReport(
        replace_parquet(shapes_df.drop("file_id"), f"{report_dir}/shapes"),
        replace_parquet(previews_df.drop("file_id"), f"{report_dir}/previews"),
    )


def csv_to_lake(
    spark: SparkSession,
    csv_path: str,
    lake_path: str,
    time_formats: Sequence[str] = ("iso",),
    strict_header: bool = False,
) -> DataFrame:
    """Overwrite the lake table with typed rows from the exports at `csv_path`, and return it.

    Missing input raises `FileNotFoundError` before any existing data is overwritten.
    """
    responses_df = read_exports(
        spark, csv_path, RAW_SCHEMA, time_formats, strict_header
    )
    first_rows = (
        preview(responses_df, PREVIEW_RECORDS)
        .select(F.to_json(F.struct("*")))
        .collect()
    )
    log.info(
        "First rows read from %s:\n%s",
        csv_path,
        "\n".join(row[0] for row in first_rows),
    )
    return replace_parquet(responses_df, lake_path)


def load_with_quarantine(
    lines_df: DataFrame, lake_path: str, quarantine_path: str
) -> QuarantineLoadResult:
    """Overwrite the lake table with the valid lines and the quarantine with the malformed ones.

    Quarantined lines keep their text and position and get a `reason`, for manual correction.
    """
    classified_df = classify_lines(lines_df)
    is_valid = F.col("reason").isNull()
    return QuarantineLoadResult(
        replace_parquet(parse_lines(classified_df.filter(is_valid)), lake_path),
        replace_parquet(classified_df.filter(~is_valid), quarantine_path),
    )


def load_by_name(pages_df: DataFrame, lake_path: str) -> DataFrame:
    """Overwrite a Parquet directory with the survey files' rows, matching columns by header name.

    Handles schema drift: columns may be reordered, added, removed or change case. Missing columns
    become null and unknown ones are dropped. Names are resolved once per page, and all layouts
    load in a single pass.
    """
    survey_pages_df = filter_survey_files(pages_df).withColumn(
        "names", column_names(F.col("header"))
    )
    indexes = F.array(
        [(F.array_position("names", name) - 1).cast("int") for name in HEADER_NAMES]
    )
    records_df = (
        survey_pages_df.select("file_id", indexes.alias("indexes"), "records")
        .select("file_id", "indexes", F.explode_outer("records").alias("record"))
        .filter(F.col("record").isNotNull())
        .withColumn("fields", split_fields(F.col("record")))
    )
    raw_timestamp, *answers = (
        F.get("fields", F.get("indexes", i)) for i in range(len(HEADER_NAMES))
    )
    parsed_df = records_df.select(
        "file_id", iso_timestamp(raw_timestamp), *(F.when(a != "", a) for a in answers)
    )
    return replace_parquet(parsed_df.toDF("file_id", *FACT_COLUMNS), lake_path)
