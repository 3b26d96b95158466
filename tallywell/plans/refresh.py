"""Daily refresh of the lake, raw table, staging view and mart from a snapshot.

Each step fully overwrites its output, and only on success, so every job is idempotent.
Completed steps also write a marker file so that a large refresh can resume. Markers are stored in
the lake directory, so overwriting it with the next snapshot also resets the recorded progress.
"""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.filesystem import exists, touch
from tallywell.functions.answers import is_yes
from tallywell.functions.measures import totals
from tallywell.functions.times import on_days, utc_day
from tallywell.operators.compare import compare_days, collect_epoch_days, fingerprint
from tallywell.operators.relational import union_with_source
from tallywell.plans import models
from tallywell.plans.intake import csv_to_lake
from tallywell.schema import FACT_COLUMNS, RAW_COLUMNS, as_raw
from tallywell.scratch import cut_lineage, stored_briefly
from tallywell.sources import archives, warehouse
from tallywell.sources.lake import read_lake, replace_parquet

log = logging.getLogger(__name__)

LAYERS = ("lake", "raw", "staging", "mart")

_LAKE_MARKER = "_FINISHED_lake"


def write_lake(responses: DataFrame, lake_path: str) -> None:
    """Start a refresh by overwriting the lake with a snapshot."""
    replace_parquet(as_raw(responses).select(*RAW_COLUMNS), lake_path)
    touch(responses.sparkSession, f"{lake_path}/{_LAKE_MARKER}")


def load_raw_table(spark: SparkSession, lake_path: str, table: str) -> DataFrame:
    """Truncate and reload the raw table from the lake, creating the table if needed."""
    responses = read_lake(spark, lake_path)
    warehouse.create_partitioned_table(spark, table)
    warehouse.truncate_load(responses, table)
    return warehouse.read_catalog_table(spark, table)


def continue_refresh(
    spark: SparkSession, lake_path: str, database: str, stop_after: str = "models"
) -> None:
    """Run the pending steps (`raw`, then `models`) for the snapshot in the lake.

    Relies only on persisted state, so it can resume a refresh started by another process.
    """
    if not exists(spark, f"{lake_path}/{_LAKE_MARKER}"):
        raise FileNotFoundError(
            f"{lake_path} holds no complete snapshot: start the refresh anew"
        )
    steps: dict[str, Callable[[], object]] = {
        "raw": lambda: load_raw_table(
            spark, lake_path, models.raw_table_name(database)
        ),
        "models": lambda: models.build_models(spark, database),
    }
    if stop_after not in steps:
        raise ValueError(f"Unknown step {stop_after!r}: choose from {list(steps)}")
    models.open_database(spark, database)
    for step_name, run_step in steps.items():
        marker_path = f"{lake_path}/_FINISHED_{database}.{step_name}"
        if not exists(spark, marker_path):
            run_step()
            touch(spark, marker_path)
        if step_name == stop_after:
            return


def full_refresh(
    spark: SparkSession,
    csv_path: str,
    lake_path: str,
    database: str,
    time_formats: Sequence[str] = ("iso",),
) -> DataFrame:
    """Rebuild all four layers from the exports at `csv_path` and return the fact table."""
    csv_to_lake(spark, csv_path, lake_path, time_formats)
    touch(spark, f"{lake_path}/{_LAKE_MARKER}")
    continue_refresh(spark, lake_path, database)
    table = models.raw_table_name(database)
    log.info(
        "%s holds %d rows", table, warehouse.read_catalog_table(spark, table).count()
    )
    return models.read_model(spark, database, "mart")


def load_archives_to_warehouse(
    spark: SparkSession,
    download_dir: str,
    lake_path: str,
    table: str,
    rejected_path: str,
) -> DataFrame:
    """Overwrite the lake and raw table from the downloaded archives and return the table.

    Archives that are unreadable or contain no CSV are listed at `rejected_path`. If none contains
    a CSV, `FileNotFoundError` is raised before the lake or the table is modified.
    """
    archives_df = archives.read_archives(spark, download_dir)
    with stored_briefly(archives.unpack_text(archives_df)) as blocks:
        rejected_count = replace_parquet(
            archives.rejected_archives(blocks), rejected_path
        ).count()
        if rejected_count:
            log.warning(
                "%d archives gave no responses; see %s", rejected_count, rejected_path
            )
        archives.require_csv(blocks)
        write_lake(archives.parse_response_blocks(blocks), lake_path)
    return load_raw_table(spark, lake_path, table)


def refresh_changed_days(snapshot: DataFrame, table: str) -> DataFrame:
    """Sync the raw table to match `snapshot`, writing only the date partitions that differ.

    Returns each day's `old_rows`, `new_rows` and `refresh_action`. The plan is based on the current
    table contents, so a rerun completes an interrupted refresh and further reruns are no-ops.
    """
    spark = snapshot.sparkSession
    source_df = as_raw(snapshot).select(*RAW_COLUMNS)
    warehouse.create_partitioned_table(spark, table)
    action = (
        F.when(F.col("old_rows") == 0, "added")
        .when(F.col("new_rows") == 0, "dropped")
        .when(F.col("unchanged"), "kept")
        .otherwise("rewritten")
    )
    daily_diff = compare_days(
        warehouse.read_catalog_table(spark, table), source_df, warehouse.TIME_COLUMN
    )
    plan = cut_lineage(
        daily_diff.withColumn("refresh_action", action).drop("unchanged")
    )

    if days_to_write := collect_epoch_days(
        plan.filter(F.col("refresh_action").isin("added", "rewritten"))
    ):
        warehouse.overwrite_date_partitions(
            source_df.filter(on_days(F.col(warehouse.TIME_COLUMN), days_to_write)),
            table,
        )
    days_to_drop = (
        plan.filter(F.col("refresh_action") == "dropped").select("event_date").collect()
    )
    warehouse.drop_days(spark, table, [row.event_date for row in days_to_drop])
    return plan


def describe_layers(spark: SparkSession, lake_path: str, database: str) -> DataFrame:
    """Return each layer's row count, day count and latest response timestamp at call time."""
    daily_stats = (
        _union_layers(spark, lake_path, database)
        .groupBy("layer", utc_day("created_at").alias("day"))
        .agg(F.count("*").alias("row_count"), F.max("created_at").alias("latest_at"))
    )
    layer_placeholders = spark.range(1).select(
        F.explode(F.lit(list(LAYERS))).alias("layer")
    )
    return cut_lineage(
        daily_stats.unionByName(layer_placeholders, allowMissingColumns=True)
        .groupBy("layer")
        .agg(
            *totals("row_count"),
            F.count("day").alias("day_count"),
            F.max("latest_at").alias("latest_at"),
        )
    )


def count_layers_by_day(
    spark: SparkSession, lake_path: str, database: str
) -> DataFrame:
    """Return total, stressed and treated response counts per layer and day at call time."""
    return cut_lineage(
        _union_layers(spark, lake_path, database)
        .groupBy("layer", utc_day("created_at").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_yes("growing_stress")).alias("stressed"),
            F.count_if(is_yes("treatment")).alias("treated"),
        )
    )


def reconcile_layers(spark: SparkSession, lake_path: str, database: str) -> DataFrame:
    """Return daily row counts per layer and whether all layers' rows match, counting duplicates."""
    daily_stats = (
        _union_layers(spark, lake_path, database)
        .groupBy("layer", utc_day("created_at").alias("event_date"))
        .agg(F.count("*").alias("rows"), fingerprint(FACT_COLUMNS).alias("fingerprint"))
    )
    row_counts = [
        F.sum(F.when(F.col("layer") == layer, F.col("rows")).otherwise(0)).alias(
            f"{layer}_rows"
        )
        for layer in LAYERS
    ]
    is_reconciled = (F.count("*") == len(LAYERS)) & (
        F.min("fingerprint") == F.max("fingerprint")
    )
    return daily_stats.groupBy("event_date").agg(
        *row_counts, is_reconciled.alias("reconciled")
    )


def _union_layers(spark: SparkSession, lake_path: str, database: str) -> DataFrame:
    layer_dfs = (
        read_lake(spark, lake_path),
        warehouse.read_catalog_table(spark, models.raw_table_name(database)),
        models.read_model(spark, database, "staging"),
        models.read_model(spark, database, "mart"),
    )
    return union_with_source(
        dict(zip(LAYERS, map(models.fact_projection, layer_dfs))), "layer"
    )
