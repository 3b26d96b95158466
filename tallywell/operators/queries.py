"""Queries that run each operator on a dataset directory with its standard parameters."""

from pyspark.sql import DataFrame, SparkSession

from tallywell.operators import checks, compare, relational
from tallywell.operators.sampling import stratified_sample
from tallywell.sources.dataset import read_fact, read_table

WAREHOUSE_TABLES = (
    "survey_responses",
    "previous_responses",
    "response_feed",
    "countries",
    "answer_codebook",
    "population_targets",
)


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses where `treatment` is "Yes"."""
    return relational.filter_equals(read_fact(spark, data_dir), "treatment", "Yes")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses with a non-null `created_at`."""
    return relational.filter_not_null(read_fact(spark, data_dir), "created_at")


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the previous and current snapshots, labelling each row with its `snapshot_name`."""
    snapshots = {
        "previous": read_fact(spark, data_dir, "previous_responses"),
        "current": read_fact(spark, data_dir),
    }
    return relational.union_with_source(snapshots, "snapshot_name")


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 latest responses in a deterministic order."""
    fact_df = read_fact(spark, data_dir)
    return relational.preview(
        fact_df, 100, relational.latest_first_order(fact_df, "created_at")
    )


def order_by_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all responses sorted by `created_at` descending."""
    return relational.order_by_desc(read_fact(spark, data_dir), "created_at")


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses."""
    return relational.row_count(read_fact(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each warehouse table, largest first."""
    tables = {name: read_table(spark, data_dir, name) for name in WAREHOUSE_TABLES}
    return relational.table_row_counts(tables)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate response ids in the feed."""
    return checks.check_unique(
        read_table(spark, data_dir, "response_feed"), "response_id"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses where `treatment` is null."""
    return checks.check_not_null(read_fact(spark, data_dir), "treatment")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the answers that are not accepted values in the codebook, with their counts."""
    codebook_df = read_table(spark, data_dir, "answer_codebook")
    return checks.check_accepted_values(read_fact(spark, data_dir), codebook_df)


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the response countries missing from `countries`, which cannot be shown on the map."""
    countries_df = read_table(spark, data_dir, "countries")
    return checks.check_relationships(
        read_fact(spark, data_dir), countries_df, "country"
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows added and removed between the previous and current snapshots."""
    previous_df = read_fact(spark, data_dir, "previous_responses")
    return compare.snapshot_diff(previous_df, read_fact(spark, data_dir), "created_at")


def stratified_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted, deterministic sample of 100 responses per country, for desktop tools."""
    return stratified_sample(read_fact(spark, data_dir), "country", 100)
