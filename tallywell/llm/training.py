"""Fold assignment and sampling of labelled rows for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string maps to `fold`, or null for a null ID."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def uniform_draw(column: str) -> Column:
    """Hash `column` to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(column), 11) / float(1 << 53)


def sample_to_byte_limit(
    df: DataFrame, group_by: str, sort_key: Column, max_bytes: int
) -> DataFrame:
    """Take each group's distinct rows in `sort_key` order until their text reaches `max_bytes`.

    Text is never truncated, so the last row may exceed the limit. Each group is sorted in a single
    task, so downsample to a bounded number of rows first.
    """
    window = Window.partitionBy(group_by).orderBy(sort_key, "text")
    prior_bytes = F.sum(F.octet_length("text")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_totals = df.distinct().withColumn("used", F.coalesce(prior_bytes, F.lit(0)))
    return with_totals.filter(F.col("used") < max_bytes).drop("used")
