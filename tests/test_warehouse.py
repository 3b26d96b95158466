"""Tests for date-partitioned tables, views and snapshots."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallywell.schema import RAW_COLUMNS, as_raw
from tallywell.scratch import cut_lineage
from tallywell.sources import warehouse
from tallywell.sources.lake import replace_parquet
from tests.support import (
    assert_same_rows,
    at,
    make_fact_df,
    expect_injected_failure,
    recorded_stages,
    response,
    to_tuples,
    with_failing_row,
)

DAYS = ["2025-03-01 23:59:59", "2025-03-02", "2025-03-02", "2025-03-03", None]


def raw(spark, timestamps):
    return as_raw(make_fact_df(spark, map(response, timestamps)))


def read_timestamps(spark, table):
    return spark.table(table).select("Timestamp")


def to_timestamp_rows(timestamps):
    return [(at(timestamp),) for timestamp in timestamps]


@pytest.fixture
def table(spark, database):
    table_name = f"{database}.responses"
    warehouse.create_partitioned_table(spark, table_name)
    warehouse.truncate_load(raw(spark, DAYS), table_name)
    return table_name


def test_truncate_load_and_create_table_are_idempotent(spark, table):
    warehouse.truncate_load(raw(spark, DAYS), table)
    warehouse.create_partitioned_table(spark, table)
    assert_same_rows(read_timestamps(spark, table), to_timestamp_rows(DAYS))


@pytest.mark.parametrize("times", [["2025-03-02 12:00"], []])
def test_truncate_load_removes_partitions_missing_from_input(spark, table, times):
    warehouse.truncate_load(raw(spark, times), table)
    assert_same_rows(read_timestamps(spark, table), to_timestamp_rows(times))
    assert (
        spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "dynamic"
    )


def test_create_table_recovers_rows_of_unregistered_table(spark, table):
    spark.sql(f"DROP TABLE {table}")
    assert warehouse.is_unregistered_table(spark, table)
    warehouse.create_partitioned_table(spark, table)
    assert_same_rows(read_timestamps(spark, table), to_timestamp_rows(DAYS))


def test_reregistering_table_does_not_restore_dropped_partitions(spark, table):
    warehouse.drop_days(spark, table, [date(2025, 3, 2), None])
    assert_same_rows(
        read_timestamps(spark, table), to_timestamp_rows([DAYS[0], DAYS[3]])
    )
    spark.sql(f"DROP TABLE {table}")
    warehouse.create_partitioned_table(spark, table)
    assert_same_rows(
        read_timestamps(spark, table), to_timestamp_rows([DAYS[0], DAYS[3]])
    )


@pytest.mark.parametrize("appended", [0, 2, 4])
def test_resuming_interrupted_append_is_idempotent(spark, table, appended):
    new_times = ["2025-03-02", "2025-03-09", None, "2025-03-02"]
    existing_files_df = cut_lineage(
        warehouse.read_matching_partitions(raw(spark, new_times), table).select("file")
    )
    warehouse.append_days(raw(spark, new_times[:appended]), table)
    for _ in range(2):
        warehouse.append_missing_rows(raw(spark, new_times), table, existing_files_df)
        assert_same_rows(
            read_timestamps(spark, table), to_timestamp_rows(DAYS + new_times)
        )


def test_orphaned_task_files_from_killed_append_do_not_create_duplicates(
    spark, table, work
):
    new_df = raw(spark, ["2025-03-09"])
    task_dir = "_temporary/0/task_202503090000000000000000000000000_0001_m_000000"
    new_df.write.parquet(f"{work}/database/responses/{task_dir}/event_date=2025-03-09")
    warehouse.append_missing_rows(new_df.union(raw(spark, ["2025-03-10"])), table)
    spark.catalog.recoverPartitions(table)
    assert_same_rows(
        read_timestamps(spark, table),
        to_timestamp_rows([*DAYS, "2025-03-09", "2025-03-10"]),
    )


def test_failed_write_preserves_existing_data_and_leaves_no_orphaned_files(
    spark, table, work
):
    lake_path = f"{work}/lake"
    snapshot_table = f"{table}_kept"
    new_df = raw(spark, ["2025-04-01"])
    writers = {
        lake_path: replace_parquet,
        table: warehouse.truncate_load,
        snapshot_table: warehouse.materialize_table,
    }
    for target, write in writers.items():
        read = spark.read.parquet if target == lake_path else spark.table
        write(raw(spark, DAYS), target)
        files_before = set(work.rglob("*.parquet"))
        with expect_injected_failure():
            write(with_failing_row(new_df), target)
        assert_same_rows(read(target).select("Timestamp"), to_timestamp_rows(DAYS))
        assert set(work.rglob("*.parquet")) == files_before
        for df in (new_df, new_df.limit(0)):
            write(df, target)
            assert_same_rows(read(target).select("Timestamp"), df.select("Timestamp"))


def test_replace_parquet_does_not_sort_rows(spark, work):
    df = spark.range(100).union(spark.range(100, 200))
    replace_parquet(spark.range(1), f"{work}/lake")
    with recorded_stages(spark) as stages:
        stored_df = replace_parquet(df, f"{work}/lake")
    assert_same_rows(stored_df, df)
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.outputRecords()
    ] == [0]


@pytest.mark.parametrize("load", [warehouse.truncate_load, warehouse.append_days])
def test_load_shuffles_less_than_half_the_bytes_of_plain_repartition(
    spark, table, load
):
    timestamp_col, *question_cols = RAW_COLUMNS
    options = F.lit(["Yes", "No", "Maybe"])
    answers = [
        options[F.pmod(F.xxhash64("id", F.lit(q)), 3)].alias(q) for q in question_cols
    ]
    df = spark.range(0, 20_000, 1, 1).select(
        F.timestamp_seconds("id").alias(timestamp_col), *answers
    )
    with recorded_stages(spark) as baseline_stages:
        df.repartition(1).write.format("noop").mode("overwrite").save()
    with recorded_stages(spark) as load_stages:
        load(df, table)
    loaded_df = spark.table(table).filter("event_date = '1970-01-01'")
    assert_same_rows(loaded_df.select(*RAW_COLUMNS), df)
    load_bytes, baseline_bytes = (
        sum(stage.shuffleWriteBytes() for stage in stages)
        for stages in (load_stages, baseline_stages)
    )
    assert 0 < load_bytes < baseline_bytes / 2


def test_snapshot_allows_schema_change_but_does_not_overwrite_unrelated_table(
    spark, database
):
    warehouse.materialize_table(spark.range(2), f"{database}.kept")
    renamed_df = warehouse.materialize_table(
        spark.range(1).toDF("n"), f"{database}.kept"
    )
    assert renamed_df.columns == ["n"]
    spark.range(3).write.saveAsTable(f"{database}.foreign")
    with pytest.raises(FileExistsError):
        warehouse.materialize_table(spark.range(1), f"{database}.foreign")
    assert spark.table(f"{database}.foreign").count() == 3


def test_read_time_range_prunes_partitions(spark, table, work):
    for day in ("2025-03-01", "2025-03-03", "__HIVE_DEFAULT_PARTITION__"):
        (file,) = (work / "database" / "responses" / f"event_date={day}").glob(
            "*.parquet"
        )
        file.write_text("damaged on purpose")
    df = warehouse.read_time_range(spark, table, at("2025-03-02"), at("2025-03-03"))
    assert to_tuples(df.select("Timestamp")) == to_timestamp_rows(["2025-03-02"] * 2)


def test_read_time_range_requires_timezone_aware_bounds(spark):
    with pytest.raises(ValueError, match="time zone"):
        warehouse.read_time_range(spark, "any", datetime(2025, 3, 1), at("2025-03-02"))


def test_view_reflects_reload_but_materialized_table_does_not(spark, database, table):
    warehouse.create_view(spark, f"SELECT * FROM {table}", f"{database}.live")
    warehouse.materialize_table(spark.table(table), f"{database}.kept")
    warehouse.truncate_load(raw(spark, DAYS[:1]), table)
    assert spark.table(f"{database}.live").count() == 1
    assert spark.table(f"{database}.kept").count() == len(DAYS)
    assert (
        warehouse.materialize_table(spark.table(table), f"{database}.kept").count() == 1
    )
