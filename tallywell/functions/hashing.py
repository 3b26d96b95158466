"""Row-level hash expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 52


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a null-aware 64-bit hash of the given columns.

    Spark's built-in hash skips nulls, so (Yes, null) and (null, Yes) collide. This is common
    when most answers are Yes or No, so the hash includes a null flag for each column.
    """
    values = [F.col(column) for column in columns]
    return F.xxhash64(F.lit(seed), *values, *(F.isnull(value) for value in values))


def hash_fraction(columns: Sequence[str], seed: int = 0) -> Column:
    """Hash the columns to a deterministic pseudorandom number strictly between 0 and 1."""
    bits = F.shiftrightunsigned(row_hash(columns, seed), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(1 << _MANTISSA_BITS)
