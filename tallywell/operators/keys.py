"""Deterministic, hash-based surrogate keys.

A surrogate key is a hash of the natural key with a collision index in its low bits, so fact rows
can compute their keys without joining to the dimension. Among billions of natural keys a few
hashes will collide; only those get a non-zero collision index and need a lookup.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.hashing import row_hash
from tallywell.operators.joins import broadcast_if_small, join_null_safe

HASH_BITS = 56


def build_dimension(
    df: DataFrame, columns: Sequence[str], key: str, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Return one row per distinct combination of `columns`, with a unique surrogate `key`."""
    hashed = (
        df.select(*columns).distinct().withColumn(key, _hash_key(columns, hash_bits))
    )
    collision_index = F.row_number().over(Window.partitionBy(key).orderBy(*columns)) - 1
    return hashed.select((F.col(key) + collision_index).alias(key), *columns)


def attach_key(
    df: DataFrame, dimension: DataFrame, key: str, hash_bits: int = HASH_BITS
) -> DataFrame:
    """Add the surrogate `key` that matches each row in a materialized `dimension`."""
    columns = [column for column in dimension.columns if column != key]
    collisions = dimension.filter(F.shiftleft(key, hash_bits) != 0)
    if collisions.isEmpty():
        return df.withColumn(key, _hash_key(columns, hash_bits))
    joined = join_null_safe(df, broadcast_if_small(collisions), columns, "left")
    return joined.withColumn(key, F.coalesce(key, _hash_key(columns, hash_bits)))


def _hash_key(columns: Sequence[str], hash_bits: int) -> Column:
    return F.shiftleft(row_hash(columns), 64 - hash_bits)
