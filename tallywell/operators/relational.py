"""Filters, unions, previews and counts. None of these operators deduplicates rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame of literal rows via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows, strict=True)) or [()] * len(struct)
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), struct.names), struct
    )


def filter_equals(df: DataFrame, column: str, value: object) -> DataFrame:
    """Return the rows where `column` equals `value`. Null never matches."""
    return df.filter(F.col(column) == F.lit(value))


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is not null."""
    return df.filter(F.col(column).isNotNull())


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column position."""
    return reduce(DataFrame.union, tables)


def union_with_source(tables: Mapping[str, DataFrame], source_column: str) -> DataFrame:
    """Union tables by column position, prepending `source_column` with each row's table name."""
    return union_all(
        df.select(F.lit(name).alias(source_column), "*") for name, df in tables.items()
    )


def order_by_desc(df: DataFrame, column: str) -> DataFrame:
    """Sort by `column` descending, with nulls last.

    Ties are broken by input partition id, which lets the sort spread a skewed value or a
    heavily duplicated row across many tasks.
    """
    tagged_df = df.withColumn("_source", F.spark_partition_id())
    return tagged_df.orderBy(F.desc_nulls_last(column), "_source").drop("_source")


def preview(df: DataFrame, limit: int, order_by: Sequence[Column] = ()) -> DataFrame:
    """Return the first `limit` rows, deterministic and numbered by `row_no` if `order_by` is set.

    Each task keeps only its local top N rows, which avoids a full sort.
    """
    if not order_by:
        return df.limit(limit)
    row_no = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(row_no.alias("row_no"), "*")


def latest_first_order(df: DataFrame, time_column: str) -> list[Column]:
    """Return deterministic sort keys: time descending, then all other columns as tiebreakers."""
    tiebreakers = [
        F.asc_nulls_last(column) for column in df.columns if column != time_column
    ]
    return [F.desc_nulls_last(time_column), *tiebreakers]


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the exact `row_count`. On Parquet, no column data is read."""
    return df.agg(F.count("*").alias("row_count"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's exact `row_count` and `size_rank`, largest first."""
    counts_df = union_with_source(
        {name: row_count(df) for name, df in tables.items()}, "table_name"
    )
    ranked_df = preview(
        counts_df, len(tables), [F.desc("row_count"), F.asc("table_name")]
    )
    return ranked_df.select(
        "table_name", "row_count", F.col("row_no").alias("size_rank")
    )
