"""Entry points that run the audits and profiles on a dataset directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.csv_text import text_of_first_records
from tallywell.quality import exports, feed, files, responses
from tallywell.sources.dataset import read_fact, read_table
from tallywell.sources.landing import (
    filter_csv_files,
    require_csv_files,
    filter_survey_files,
    to_pages,
    to_distributed_pages,
)


def csv_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows and columns of each CSV in the landing folder."""
    return files.profile_files(to_pages(require_csv_files(_landed(spark, data_dir))))


def csv_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records of each CSV in the landing folder."""
    head_text = text_of_first_records(F.col("file_text"), 1 + files.PREVIEW_RECORDS)
    truncated_files = filter_csv_files(_landed(spark, data_dir)).withColumn(
        "file_text", head_text
    )
    return files.preview_files(to_pages(truncated_files))


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV in the landing folder."""
    return files.infer_column_types(
        to_distributed_pages(require_csv_files(_landed(spark, data_dir)))
    )


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the header of each landed survey file with the expected header."""
    return files.check_headers(filter_survey_files(_landed(spark, data_dir)))


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each export for silent data loss in the permissive load."""
    return exports.audit_exports(read_table(spark, data_dir, "survey_csv_lines"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp of each export line in any supported format."""
    return exports.recover_timestamps(read_table(spark, data_dir, "survey_csv_lines"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of every answer column."""
    return responses.column_profile(read_fact(spark, data_dir))


def repeated_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate responses, which may indicate double submissions."""
    return responses.find_duplicate_rows(read_fact(spark, data_dir))


def daily_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag missing days and daily volume anomalies."""
    return responses.check_daily_volume(read_fact(spark, data_dir))


def answer_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each question's answer distribution."""
    return responses.answer_drift(read_fact(spark, data_dir))


def breakoff_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count skips and survey breakoffs per question."""
    return responses.breakoff_profile(read_fact(spark, data_dir))


def approx_answer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct answer combinations per month and overall."""
    return responses.approx_distinct_profiles(read_fact(spark, data_dir))


def common_answer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspiciously frequent answer combinations."""
    return responses.find_frequent_profiles(read_fact(spark, data_dir))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the response delivery delay per country."""
    return feed.delivery_delay_quantiles(read_fact(spark, data_dir, "response_feed"))


def _landed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")
