"""Read survey tables from a dataset folder, where each is stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from tallywell.schema import FEED_SCHEMA, SNAPSHOT_SCHEMA, as_fact

# Explicit schemas avoid launching a job to infer them from Parquet footers.
TABLE_SCHEMAS = {
    "survey_responses": SNAPSHOT_SCHEMA,
    "previous_responses": SNAPSHOT_SCHEMA,
    "response_feed": FEED_SCHEMA,
    "survey_csv_lines": "export_id bigint, line_no bigint, line_text string",
    "landing_files": "file_id bigint, file_path string, landed_at timestamp, file_text string",
    "landing_archives": (
        "archive_id bigint, archive_name string, downloaded_at timestamp, zip_bytes binary"
    ),
    "countries": "country string, world_region string, adult_population bigint",
    "answer_codebook": "question string, spelling string, answer string",
    "population_targets": "country string, question string, answer string, target_share double",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in a dataset folder."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table using its schema from `TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_fact(
    spark: SparkSession, data_dir: str, table_name: str = "survey_responses"
) -> DataFrame:
    """Read a response table with fact-table column names. Defaults to the current snapshot."""
    return as_fact(read_table(spark, data_dir, table_name))
