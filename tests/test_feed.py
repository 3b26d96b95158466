"""Tests for feed upserts, the message log and response history."""

import shutil

import pytest

from tallywell.plans import feed_merge
from tallywell.plans.duckdb_sql import FEED_UPSERT_SQL
from tallywell.plans.history import response_history
from tallywell.sources.message_log import append_new_messages, read_messages
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    make_feed_df,
    make_message,
    run_sql,
    stop_at,
    read_table_rows,
    to_tuples,
)

FAR = 100


@pytest.fixture
def merge(spark, work):
    """Provide a function that merges messages and returns the current responses."""

    def run(*messages):
        batch_df = make_feed_df(spark, messages)
        feed_merge.merge_feed(
            batch_df, f"{work}/table", f"{work}/quarantine", rows_per_range=20
        )
        return feed_merge.read_current_responses(spark, f"{work}/table")

    return run


def get_current_message_ids(current_df) -> dict[int, int]:
    return dict(to_tuples(current_df.select("response_id", "message_id")))


def test_stale_message_does_not_overwrite_or_undelete_response(merge):
    older = (
        make_message(5, 1, "2025-03-05"),
        make_message(6, 2, "2025-03-05"),
        make_message(7, FAR, "2025-03-05"),
    )
    assert get_current_message_ids(merge(*older)) == {1: 5, 2: 6, FAR: 7}
    newer = make_message(3, 1, "2025-03-06"), make_message(
        4, FAR, "2025-03-06", withdrawn=True
    )
    assert get_current_message_ids(merge(*newer)) == {1: 3, 2: 6}
    assert get_current_message_ids(merge(*older)) == {1: 3, 2: 6}


def test_merge_is_idempotent_and_independent_of_batch_order(merge, datasets):
    messages = read_table_rows(datasets["odd"], "response_feed")
    for start in (2, 0, 2, 1):
        current_df = merge(*messages[start::3])
    expected = run_sql(datasets["odd"], FEED_UPSERT_SQL)
    assert_same_rows(current_df.select(expected.column_names), expected)


def test_messages_with_null_response_id_are_quarantined_once(spark, merge, work):
    for _ in range(2):
        assert merge(
            make_message(1, None, "2025-03-05"), make_message(1, None, "2025-03-05")
        ).isEmpty()
    assert to_tuples(
        read_messages(spark, f"{work}/quarantine", "message_id bigint")
    ) == [(1,)]


def test_merge_does_not_rewrite_unaffected_partitions(merge, work):
    merge(make_message(1, 1, "2025-03-05"))
    first_partition = work / "table" / "id_range=0"
    files_before = sorted(first_partition.iterdir())
    assert get_current_message_ids(merge(make_message(2, FAR, "2025-03-06"))) == {
        1: 1,
        FAR: 2,
    }
    assert sorted(first_partition.iterdir()) == files_before


def test_sparse_ids_do_not_create_one_partition_per_id(merge, work):
    ids = [-(2**63), *range(-(2**62), 2**62, 2**56), 2**63 - 1]
    assert merge(
        *(make_message(n, id_, "2025-03-05") for n, id_ in enumerate(ids))
    ).count() == len(ids)
    assert len(list((work / "table").glob("id_range=*"))) < len(ids) / 10


def test_merge_recovers_partition_lost_during_overwrite(merge, work):
    merge(make_message(1, 1, "2025-03-05"))
    with stop_at(feed_merge, "replace_partitions"), pytest.raises(SimulatedCrash):
        merge(make_message(2, 2, "2025-03-05"))
    shutil.rmtree(work / "table" / "id_range=0")
    assert get_current_message_ids(merge(make_message(3, FAR, "2025-03-05"))) == {
        1: 1,
        2: 2,
        FAR: 3,
    }


def test_new_partitions_are_written_without_staging(merge, work):
    merge(make_message(1, 1, "2025-03-05"))
    assert get_current_message_ids(merge(make_message(2, FAR, "2025-03-06"))) == {
        1: 1,
        FAR: 2,
    }
    assert not (work / "table" / "_merge" / "pending").exists()


@pytest.mark.parametrize("max_broadcast_ids", [0, 100])
def test_message_log_deduplicates_regardless_of_message_age(
    spark, work, max_broadcast_ids
):
    old = make_message(1, 1, "2024-01-01 23:59:59")
    new = make_message(2, 1, "2025-03-05")
    for batch in ([old, old], [], [new], [make_message(3, 1, "2024-01-01"), new, old]):
        append_new_messages(make_feed_df(spark, batch), str(work), max_broadcast_ids)
    assert_same_rows(
        read_messages(spark, str(work), "message_id bigint"), [(1,), (2,), (3,)]
    )


def test_history_versions_end_at_next_message_within_and_across_minutes(spark):
    timestamps = [
        "2025-03-01 10:00:01",
        "2025-03-01 10:00:59",
        "2025-03-01 10:01",
        "2025-04-01",
    ]
    messages = [
        make_message(9 - n, 1, ts, withdrawn=n == 2) for n, ts in enumerate(timestamps)
    ]
    history_df = response_history(
        make_feed_df(spark, messages * 2 + [make_message(1, 1, timestamps[0])])
    )
    assert_same_rows(
        history_df.select("message_id", "valid_to"),
        [(9, at(timestamps[1])), (8, at(timestamps[2])), (6, None)],
    )
