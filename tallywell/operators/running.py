"""Running counts over groups too large for one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 200_000


def running_count(
    df: DataFrame,
    group_column: str,
    order_column: str,
    condition: Column,
    output_column: str,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add `output_column`, the inclusive running count of rows matching `condition` per group.

    `order_column` must be an integer that is unique within its group. A plain window would send
    a whole group to one task, so the count is computed within chunks of `order_column` and then
    offset by the total of the preceding chunks.
    """
    chunked_df = df.withColumn("_chunk", F.floor(F.col(order_column) / chunk_rows))
    cumulative_count = F.sum("_count").over(
        Window.partitionBy(group_column).orderBy("_chunk")
    )
    offsets_df = (
        chunked_df.groupBy(group_column, "_chunk")
        .agg(F.count_if(condition).alias("_count"))
        .select(
            group_column,
            "_chunk",
            (cumulative_count - F.col("_count")).alias("_offset"),
        )
    )
    count_in_chunk = F.count_if(condition).over(
        Window.partitionBy(group_column, "_chunk").orderBy(order_column)
    )
    return chunked_df.join(offsets_df, [group_column, "_chunk"]).select(
        *df.columns, (F.col("_offset") + count_in_chunk).alias(output_column)
    )
