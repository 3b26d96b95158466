"""Rewrite a table's partitions from its own rows without risking data loss.

Spark overwrites a partition by deleting it and moving the new one in, which is not atomic.
The new rows are therefore written to a staging table first, so a rerun can restore missing data.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallywell.filesystem import exists, rename, touch
from tallywell.sources.lake import replace_parquet

WriteFn = Callable[[DataFrame], None]


def rewrite_via_staging(rows: DataFrame, work_dir: str, write: WriteFn) -> None:
    """Stage `rows` in `work_dir`, then call `write` to write them to the target."""
    staged_df = replace_parquet(rows, work_dir)
    touch(rows.sparkSession, f"{work_dir}/_PENDING")
    _write_and_clear_staging(staged_df, work_dir, write)


def recover_pending_rewrite(
    spark: SparkSession, work_dir: str, restore: WriteFn
) -> None:
    """Call `restore` with the staged rows of an interrupted `rewrite_via_staging`, if any."""
    if exists(spark, f"{work_dir}/_PENDING"):
        _write_and_clear_staging(spark.read.parquet(work_dir), work_dir, restore)


def _write_and_clear_staging(kept: DataFrame, work_dir: str, write: WriteFn) -> None:
    """Write the staged rows, mark the rewrite as complete and truncate the staging table."""
    write(kept)
    rename(kept.sparkSession, f"{work_dir}/_PENDING", f"{work_dir}/_WRITTEN")
    replace_parquet(kept.limit(0), work_dir)
