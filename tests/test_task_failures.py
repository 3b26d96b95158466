"""Tests that task retries leave no partial or duplicate output."""

from pyspark import TaskContext

from tallywell.plans.validated_load import load_validated_files
from tallywell.sources.archives import unpack_to_folder
from tallywell.sources.dataset import read_fact, read_table
from tallywell.sources.message_log import append_new_messages, read_messages
from tests.support import assert_same_rows


def fail_first_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits all its batches."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This attempt fails on purpose")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_archive_members_are_fully_extracted_exactly_once(spark, datasets, work):
    archives_df = read_table(spark, datasets["odd"], "landing_archives")
    assert_same_rows(
        unpack_to_folder(fail_first_attempt(archives_df), f"{work}/retried"),
        unpack_to_folder(archives_df, f"{work}/plain"),
    )
    retried_files, expected_files = (
        {file.name: file.read_bytes() for file in (work / subdir).glob("*.csv")}
        for subdir in ("retried", "plain")
    )
    assert expected_files and retried_files == expected_files


def test_validated_rows_are_loaded_exactly_once(spark, datasets, database, work):
    files_df = fail_first_attempt(read_table(spark, datasets["odd"], "landing_files"))
    load_results = load_validated_files(
        files_df, f"{database}.raw", f"{work}/state"
    ).collect()
    loaded_row_count = sum(
        result.data_rows for result in load_results if result.status == "loaded"
    )
    assert spark.table(f"{database}.raw").count() == loaded_row_count > 0


def test_messages_are_logged_exactly_once(spark, datasets, work):
    feed_df = read_fact(spark, datasets["odd"], "response_feed")
    append_new_messages(fail_first_attempt(feed_df), str(work))
    log_df = read_messages(spark, str(work), "message_id bigint")
    assert_same_rows(log_df, feed_df.select("message_id").distinct())
