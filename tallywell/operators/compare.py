"""Compare two snapshots that have no primary key, using null-safe equality on all columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.hashing import row_hash
from tallywell.functions.times import on_days, utc_day
from tallywell.operators.relational import union_with_source

_FINGERPRINT_SEEDS = (1, 2)
_HASH_CHUNK_BITS = 16


def fingerprint(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum for testing whether two groups have the same multiset of rows.

    Each row is hashed to 128 bits and the hashes are summed, so the result is order-independent and
    duplicates do not cancel out. Summing in chunks avoids long overflow for up to 10^14 rows.
    """
    chunks = (
        F.shiftright(hash64, shift).bitwiseAND((1 << _HASH_CHUNK_BITS) - 1)
        for hash64 in [row_hash(columns, seed) for seed in _FINGERPRINT_SEEDS]
        for shift in range(0, 64, _HASH_CHUNK_BITS)
    )
    return F.array(*map(F.sum, chunks))


def compare_days(old: DataFrame, new: DataFrame, time_column: str) -> DataFrame:
    """Return `old_rows`, `new_rows` and `unchanged` for each `event_date` in either snapshot.

    Rows with a null timestamp form their own group. Only fingerprints are shuffled, not full rows.
    """
    daily_stats = (
        _union_snapshots(old, new)
        .groupBy(utc_day(time_column).alias("event_date"), "side")
        .agg(F.count("*").alias("rows"), fingerprint(new.columns).alias("fingerprint"))
    )

    def get_stat(side: str, column: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col(column)))

    return daily_stats.groupBy("event_date").agg(
        F.coalesce(get_stat("old", "rows"), F.lit(0)).alias("old_rows"),
        F.coalesce(get_stat("new", "rows"), F.lit(0)).alias("new_rows"),
        get_stat("old", "fingerprint")
        .eqNullSafe(get_stat("new", "fingerprint"))
        .alias("unchanged"),
    )


def collect_epoch_days(days: DataFrame) -> list[int | None]:
    """Collect `event_date` as epoch days. Expects distinct dates, which keeps the result small."""
    return [row[0] for row in days.select(F.unix_date("event_date")).collect()]


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts, `old_copies` and `new_copies`, differ."""
    side = F.col("side")
    return (
        _union_snapshots(old, new)
        .groupBy(*new.columns)
        .agg(
            F.count_if(side == "old").alias("old_copies"),
            F.count_if(side == "new").alias("new_copies"),
        )
        .filter(F.col("old_copies") != F.col("new_copies"))
    )


def snapshot_diff(old: DataFrame, new: DataFrame, time_column: str) -> DataFrame:
    """Compute `diff_rows`, optimized for successive snapshots where most days are unchanged.

    A first pass finds the days that changed, and only their rows are shuffled.
    """
    changed = collect_epoch_days(
        compare_days(old, new, time_column).filter(~F.col("unchanged"))
    )
    in_changed_days = on_days(F.col(time_column), changed)
    return diff_rows(old.filter(in_changed_days), new.filter(in_changed_days))


def _union_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    return union_with_source({"old": old.select(*new.columns), "new": new}, "side")
