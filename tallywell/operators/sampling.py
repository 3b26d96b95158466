"""Deterministic fixed-size stratified sampling, independent of file layout and partitioning.

Assigning each row a random priority and keeping the lowest per stratum gives a uniform sample.
However, duplicate rows would hash to the same priority, and numbering the duplicates would send
them all to one task. Priorities are therefore generated per *bucket* of rows, from its row count:
the lowest of n priorities (their order statistics) can be generated without generating all n.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.hashing import hash_fraction, row_hash
from tallywell.operators.grouping import top_n_per_group
from tallywell.operators.joins import broadcast_if_small, join_null_safe
from tallywell.scratch import cut_lineage

BUCKETS = 4096


def stratified_sample(
    df: DataFrame, stratum: str, size: int, seed: int = 0, buckets: int = BUCKETS
) -> DataFrame:
    """Sample `min(size, n)` of each stratum's n rows without replacement; null is its own stratum.

    Adds `stratum_rows` (n) and `sample_weight`, the number of rows each sampled row represents.

    Draws are first allocated to the stratum's hash buckets based on their row counts. Only rows
    in the selected buckets, about `size / buckets` of a large table, are then shuffled to sample
    within each bucket.
    """
    columns = df.columns
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(row_hash(columns, seed), F.lit(buckets))
    )
    bucket_keys = [stratum, "_bucket"]
    bucket_counts_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg(F.count("*").alias("_rows"))
        .withColumn("stratum_rows", F.sum("_rows").over(Window.partitionBy(stratum)))
    )
    allocations_df = cut_lineage(
        _sample_buckets(bucket_counts_df, bucket_keys, [stratum], size, seed)
        .groupBy(*bucket_keys, "stratum_rows")
        .agg(F.count("*").alias("_draws"))
    )
    row_counts_df = (
        join_null_safe(bucketed_df, broadcast_if_small(allocations_df), bucket_keys)
        .groupBy(*columns, "_bucket", "stratum_rows", "_draws")
        .agg(F.count("*").alias("_rows"))
    )
    sampled_df = _sample_buckets(
        row_counts_df, columns, bucket_keys, size, seed
    ).filter(F.col("_place") <= F.col("_draws"))
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return sampled_df.select(*columns, "stratum_rows", weight.alias("sample_weight"))


def _sample_buckets(
    counts_df: DataFrame,
    bucket_keys: Sequence[str],
    group_keys: Sequence[str],
    size: int,
    seed: int,
) -> DataFrame:
    """Return a bucket row for each of the `size` lowest priorities per group, ranked by `_place`.

    Priorities are exponentially distributed, so the spacing before the k-th lowest in a bucket of
    n rows is exponential with rate n - k + 1. A bucket whose minimum priority ranks outside the
    lowest `size` cannot be sampled, so it is pruned first.
    """

    def exponential_spacing() -> Column:
        return -F.log(hash_fraction([*bucket_keys, "_k"], seed)) / (
            F.col("_rows") - F.col("_k") + 1
        )

    min_priority_df = counts_df.withColumn("_k", F.lit(1).cast("bigint")).withColumn(
        "_ticket", exponential_spacing()
    )
    candidates_df = top_n_per_group(
        min_priority_df, group_keys, ["_ticket", *bucket_keys], size, "_place"
    )
    ranks = F.explode(F.sequence("_k", F.least("_rows", F.lit(size))))
    bucket_window = Window.partitionBy(
        *dict.fromkeys([*group_keys, *bucket_keys])
    ).orderBy("_k")
    exploded_df = candidates_df.withColumn("_k", ranks)
    priorities_df = exploded_df.withColumn(
        "_ticket", F.sum(exponential_spacing()).over(bucket_window)
    )
    return top_n_per_group(
        priorities_df, group_keys, ["_ticket", *bucket_keys], size, "_place"
    )
