"""Tests for compaction and erasure, which rewrite selected date partitions in place."""

import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tallywell.plans import compaction, erasure, queries
from tallywell.schema import as_raw
from tallywell.sources import rewrite, warehouse
from tallywell.sources.message_log import append_new_messages
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    make_fact_df,
    make_feed_df,
    make_message,
    records,
    response,
    stop_at,
    read_table_rows,
    to_tuples,
)

APPENDS = [[response("2025-03-01"), response(), *[response("2025-03-02")] * 3]]
APPENDS += [
    [response(), *[response("2025-03-02", gender=gender)] * 2] for gender in "abcd"
]

FEED = [
    make_message(1, 1, "2025-03-01", country="withdrawn later"),
    make_message(2, 2, "2025-03-01", country="stays"),
    make_message(3, None, "2025-03-02", country="stays"),
    make_message(4, 1, "2025-03-03", country="withdrawn later"),
    make_message(5, 1, "2025-03-03", withdrawn=True),
    make_message(6, 1, "2025-03-03", country="stays"),
]


def get_file_mtimes(directory, pattern="**/*.parquet"):
    return {file: file.stat().st_mtime_ns for file in directory.glob(pattern)}


@pytest.fixture
def table(spark, database):
    warehouse.create_partitioned_table(spark, f"{database}.raw")
    for rows in APPENDS:
        warehouse.append_days(as_raw(make_fact_df(spark, rows)), f"{database}.raw")
    return f"{database}.raw"


def test_compaction_preserves_rows_and_writes_one_file_per_partition(spark, data_dir):
    rows = records(queries.partition_compaction(spark, data_dir))
    assert_same_rows(
        [row[:17] for row in to_tuples(rows)],
        read_table_rows(data_dir, "survey_responses"),
    )
    six_hour_buckets = defaultdict(set)
    for row in rows:
        six_hour_buckets[row["event_date"]].add(
            row["created_at"] and row["created_at"].hour // 6
        )
    for row in rows:
        assert row["event_date"] == (row["created_at"] and row["created_at"].date())
        assert (
            row["files_before"]
            >= len(six_hour_buckets[row["event_date"]])
            >= row["files_after"]
            == 1
        )


def test_compaction_rewrites_only_fragmented_partitions_and_is_idempotent(
    spark, table, work
):
    table_dir = work / "database" / "raw"
    single_file_mtimes = get_file_mtimes(table_dir, "event_date=2025-03-01/*")
    report_df = compaction.compact_table(spark, table, rows_per_file=4).orderBy(
        "event_date"
    )
    assert to_tuples(report_df.drop("event_date")) == [(5, 5, 2), (1, 1, 1), (11, 5, 3)]
    assert (
        single_file_mtimes
        and get_file_mtimes(table_dir, "event_date=2025-03-01/*") == single_file_mtimes
    )
    compacted_mtimes = get_file_mtimes(table_dir)
    assert max(pq.read_metadata(file).num_rows for file in compacted_mtimes) == 4
    compaction.compact_table(spark, table, rows_per_file=4)
    assert get_file_mtimes(table_dir) == compacted_mtimes


@pytest.mark.parametrize(
    "module, step",
    [(rewrite, "touch"), (warehouse, "insert_overwrite"), (rewrite, "rename")],
)
def test_compaction_recovers_after_crash_without_data_loss_or_duplicates(
    spark, table, work, module, step
):
    with stop_at(module, step), pytest.raises(SimulatedCrash):
        compaction.compact_table(spark, table)
    if step == "insert_overwrite":
        shutil.rmtree(work / "database" / "raw" / "event_date=2025-03-02")
    post_crash_rows = [response("2025-03-02", gender="appended since")]
    warehouse.append_days(as_raw(make_fact_df(spark, post_crash_rows)), table)
    assert {
        row.files_after for row in compaction.compact_table(spark, table).collect()
    } == {1}
    assert_same_rows(
        spark.table(table).drop("event_date"), sum(APPENDS, post_crash_rows)
    )


def assert_erased(spark, log_dir):
    log_df = erasure.read_log(spark, str(log_dir)).select(
        "message_id", "erased", "country"
    )
    expected = [(n, True, None) for n in (1, 4, 5)] + [
        (n, False, "stays") for n in (2, 3, 6)
    ]
    assert_same_rows(log_df, expected)
    countries_per_file = [
        pq.ParquetFile(file).read()["country"].to_pylist()
        for file in get_file_mtimes(log_dir)
    ]
    assert set().union(*countries_per_file) == {"stays", None}


def test_withdrawn_answers_are_erased_from_all_files_and_not_restored_by_redelivery(
    spark, work
):
    append_new_messages(make_feed_df(spark, FEED), str(work))
    unchanged_mtimes = get_file_mtimes(work, "received_date=2025-03-02/*")
    assert erasure.erase_withdrawn(spark, str(work)) == 3
    assert (
        unchanged_mtimes
        and get_file_mtimes(work, "received_date=2025-03-02/*") == unchanged_mtimes
    )
    mtimes_after_erasure = get_file_mtimes(work)
    append_new_messages(make_feed_df(spark, FEED), str(work))
    assert erasure.erase_withdrawn(spark, str(work)) == 0
    assert get_file_mtimes(work) == mtimes_after_erasure
    assert_erased(spark, work)


@pytest.mark.parametrize(
    "module, step",
    [(rewrite, "touch"), (erasure, "replace_partitions"), (rewrite, "rename")],
)
def test_erasure_recovers_after_crash_without_data_loss(spark, work, module, step):
    append_new_messages(make_feed_df(spark, FEED), str(work))
    with stop_at(module, step), pytest.raises(SimulatedCrash):
        erasure.erase_withdrawn(spark, str(work))
    if step == "replace_partitions":
        shutil.rmtree(work / "received_date=2025-03-01")
    erasure.erase_withdrawn(spark, str(work))
    assert_erased(spark, work)
