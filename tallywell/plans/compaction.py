"""Compact the small files left by appends to a date-partitioned table, without changing its data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallywell.operators.joins import broadcast_if_small, join_null_safe
from tallywell.scratch import cut_lineage
from tallywell.session import session_setting
from tallywell.sources import warehouse
from tallywell.sources.rewrite import recover_pending_rewrite, rewrite_via_staging
from tallywell.sources.warehouse import DAY_COLUMN

ROWS_PER_FILE = 1_000_000

_MAX_RECORDS_PER_FILE_CONF = "spark.sql.files.maxRecordsPerFile"


def compact_table(
    spark: SparkSession, table: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite only the date partitions that have more files than their row count requires.

    Returns each partition's `row_count`, `files_before` and `files_after`.
    """
    if rows_per_file < 1:
        raise ValueError("A file must be allowed at least one row")
    warehouse.require_table(spark, table)
    staging_dir = f"{warehouse.table_location(spark, table)}/_compaction"
    recover_pending_rewrite(
        spark,
        staging_dir,
        lambda staged_df: warehouse.append_missing_rows(staged_df, table),
    )

    before_df = _count_files_per_day(spark, table, "files_before")
    fragmented_df = before_df.filter(
        F.col("files_before") > F.ceil(F.col("row_count") / rows_per_file)
    )
    if days := [day for (day,) in fragmented_df.select(DAY_COLUMN).collect()]:
        df = warehouse.read_catalog_table(spark, table).filter(
            warehouse.date_partition_filter(days)
        )
        rewrite_via_staging(
            df,
            staging_dir,
            lambda staged_df: _write_compacted_files(staged_df, table, rows_per_file),
        )
    after_df = _count_files_per_day(spark, table, "files_after").drop("row_count")
    return join_null_safe(before_df, after_df, [DAY_COLUMN])


def _count_rows_per_file(df: DataFrame) -> DataFrame:
    file_path = F.col("_metadata.file_path").alias("file")
    return df.groupBy(DAY_COLUMN, file_path).agg(F.count("*").alias("row_count"))


def _count_files_per_day(
    spark: SparkSession, table: str, output_column: str
) -> DataFrame:
    files_by_day = _count_rows_per_file(
        warehouse.read_catalog_table(spark, table)
    ).groupBy(DAY_COLUMN)
    return cut_lineage(
        files_by_day.agg(
            F.sum("row_count").alias("row_count"), F.count("*").alias(output_column)
        )
    )


def _write_compacted_files(df: DataFrame, table: str, rows_per_file: int) -> None:
    """Overwrite date partitions with files of `rows_per_file` rows, plus one for the remainder.

    Each file is written by one task. Rows are numbered within chunks of the source files, so no
    task has to process a whole date partition.
    """
    row_index = F.col("_metadata.row_index")
    chunk_id = F.xxhash64(
        DAY_COLUMN, "_metadata.file_path", F.floor(row_index / rows_per_file)
    )
    chunked_df = df.select("*", chunk_id.alias("stretch"), row_index.alias("index"))
    cumulative_count = F.sum("count").over(
        Window.partitionBy(DAY_COLUMN).orderBy("stretch")
    )
    offsets_df = chunked_df.groupBy(DAY_COLUMN, "stretch").count()
    offsets_df = cut_lineage(
        offsets_df.select("stretch", (cumulative_count - F.col("count")).alias("skip"))
    )
    row_no = F.col("skip") + F.row_number().over(
        Window.partitionBy("stretch").orderBy("index")
    )
    with_offsets_df = chunked_df.join(broadcast_if_small(offsets_df), "stretch")
    output_df = with_offsets_df.withColumn("file_no", F.ceil(row_no / rows_per_file))
    with session_setting(
        df.sparkSession, _MAX_RECORDS_PER_FILE_CONF, str(rows_per_file)
    ):
        warehouse.insert_overwrite(
            output_df.repartition(DAY_COLUMN, "file_no"), table, "dynamic"
        )
