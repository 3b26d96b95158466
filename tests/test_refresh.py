"""Tests for the daily refresh, model builds and crash recovery."""

from collections import Counter

import pytest

from tallywell.plans import marts, models, queries, refresh
from tallywell.schema import FACT_COLUMNS, RAW_COLUMNS
from tallywell.sources import warehouse
from tallywell.sources.dataset import read_fact
from tests.plain_unzip import read_archived_responses
from tests.support import (
    HEADER,
    SimulatedCrash,
    assert_same_rows,
    make_fact_df,
    line,
    response,
    stop_at,
    read_table_rows,
    to_tuples,
    write_files,
    make_zip,
)

OLD_RESPONSES = [
    response("2025-03-01"),
    response("2025-03-02"),
    response("2025-03-03"),
    response(),
]
NEW_RESPONSES = [
    response("2025-03-02"),
    response("2025-03-03", gender="F"),
    *[response("2025-03-04")] * 3,
]


def get_file_mtimes(directory, pattern="**/*.parquet"):
    return {file: file.stat().st_mtime_ns for file in directory.glob(pattern)}


@pytest.fixture
def lake(spark, work, database):
    """Load the `OLD_RESPONSES` snapshot into all layers and return the lake path."""
    refresh.write_lake(make_fact_df(spark, OLD_RESPONSES), f"{work}/lake")
    refresh.continue_refresh(spark, f"{work}/lake", database)
    return f"{work}/lake"


def test_raw_table_matches_reference_unzip(spark, filled_dir):
    responses = read_archived_responses(filled_dir)
    expected = [(ts, *answers, ts and ts.date()) for _, ts, *answers in responses]
    raw_df = queries.archive_to_warehouse(spark, filled_dir)
    assert raw_df.columns == [*RAW_COLUMNS, "event_date"]
    assert_same_rows(raw_df, expected)


def test_archive_load_reports_rejects_and_requires_one_valid_archive(
    spark, work, database, lake
):
    def load_archives(archives):
        input_dir = write_files(work / "in", archives)
        table = models.raw_table_name(database)
        return refresh.load_archives_to_warehouse(
            spark, input_dir, lake, table, f"{work}/rejected"
        )

    with pytest.raises(FileNotFoundError):
        load_archives({"bad.zip": b"no ZIP"})
    layers = refresh.describe_layers(spark, lake, database).collect()
    assert {layer.row_count for layer in layers} == {len(OLD_RESPONSES)}
    assert (
        load_archives(
            {"good.zip": make_zip([("a.csv", f"{HEADER}\n{line()}")])}
        ).count()
        == 1
    )
    assert to_tuples(spark.read.parquet(f"{work}/rejected")) == [("bad", "unreadable")]


@pytest.mark.parametrize(
    "module, step",
    [(refresh, "touch"), (warehouse, "truncate_load"), (models, "build_mart")],
)
def test_full_refresh_recovers_after_crash(spark, work, database, lake, module, step):
    input_dir = write_files(
        work / "in", {"a.csv": "\n".join([HEADER, line(), line(), line("never")])}
    )
    with stop_at(module, step), pytest.raises(SimulatedCrash):
        refresh.full_refresh(spark, input_dir, lake, database)
    fact_df = refresh.full_refresh(spark, input_dir, lake, database)
    assert (fact_df.columns, fact_df.count()) == (list(FACT_COLUMNS), 3)
    assert models.read_model(spark, database, "staging").columns == list(RAW_COLUMNS)
    assert (
        refresh.reconcile_layers(spark, lake, database)
        .filter("NOT reconciled")
        .isEmpty()
    )


def test_restart_resumes_from_persisted_state_and_skips_completed_steps(
    spark, work, database, lake
):
    refresh.write_lake(make_fact_df(spark, NEW_RESPONSES), lake)
    refresh.continue_refresh(spark, lake, database, stop_after="raw")
    raw_mtimes = get_file_mtimes(work / "database" / models.RAW_TABLE)
    spark.sql(f"DROP TABLE {models.raw_table_name(database)}")
    spark.sql(f"DROP VIEW {models.relation(database, 'staging')}")
    spark.sql(f"DROP TABLE {models.relation(database, 'mart')}")

    refresh.continue_refresh(spark, lake, database)
    assert_same_rows(models.read_model(spark, database, "mart"), NEW_RESPONSES)
    assert (
        raw_mtimes
        and get_file_mtimes(work / "database" / models.RAW_TABLE) == raw_mtimes
    )


def test_incomplete_lake_snapshot_is_not_loaded(spark, database, lake):
    with stop_at(refresh, "touch"), pytest.raises(SimulatedCrash):
        refresh.write_lake(make_fact_df(spark, NEW_RESPONSES), lake)
    with pytest.raises(FileNotFoundError, match="no complete snapshot"):
        refresh.continue_refresh(spark, lake, database)


def test_reconciliation_flags_dates_with_stale_layer(spark, database, lake):
    refresh.write_lake(make_fact_df(spark, NEW_RESPONSES), lake)
    refresh.continue_refresh(spark, lake, database, stop_after="raw")
    report_df = refresh.reconcile_layers(spark, lake, database).orderBy("event_date")
    assert to_tuples(report_df.select("raw_rows", "mart_rows", "reconciled")) == [
        (0, 1, False),
        (0, 1, False),
        (1, 1, True),
        (1, 1, False),
        (3, 0, False),
    ]


def test_incremental_refresh_writes_only_changed_partitions_and_is_idempotent(
    spark, work, database, lake
):
    table = models.raw_table_name(database)
    table_dir = work / "database" / models.RAW_TABLE
    unchanged_mtimes = get_file_mtimes(table_dir, "event_date=2025-03-02/*")
    log_rows = (
        refresh.refresh_changed_days(make_fact_df(spark, NEW_RESPONSES), table)
        .orderBy("event_date")
        .collect()
    )
    assert [row.refresh_action for row in log_rows] == ["dropped"] * 2 + [
        "kept",
        "rewritten",
        "added",
    ]
    assert_same_rows(spark.table(table).drop("event_date"), NEW_RESPONSES)
    assert (
        unchanged_mtimes
        and get_file_mtimes(table_dir, "event_date=2025-03-02/*") == unchanged_mtimes
    )

    mtimes_before_rerun = get_file_mtimes(table_dir)
    rerun_log_df = refresh.refresh_changed_days(
        make_fact_df(spark, NEW_RESPONSES), table
    )
    assert [row.refresh_action for row in rerun_log_df.collect()] == ["kept"] * 3
    assert get_file_mtimes(table_dir) == mtimes_before_rerun


def test_incremental_refresh_recovers_after_crash(spark, database, lake):
    table = models.raw_table_name(database)
    with stop_at(warehouse, "drop_days"), pytest.raises(SimulatedCrash):
        refresh.refresh_changed_days(make_fact_df(spark, NEW_RESPONSES), table)
    log_df = refresh.refresh_changed_days(make_fact_df(spark, NEW_RESPONSES), table)
    assert Counter(row.refresh_action for row in log_df.collect()) == {
        "kept": 3,
        "dropped": 2,
    }
    assert_same_rows(spark.table(table).drop("event_date"), NEW_RESPONSES)


def test_models_can_be_built_individually(spark, database, lake):
    refresh.refresh_changed_days(
        make_fact_df(spark, NEW_RESPONSES), models.raw_table_name(database)
    )
    models.build_models(spark, database, ["staging"])
    assert_same_rows(models.read_model(spark, database, "staging"), NEW_RESPONSES)
    assert_same_rows(models.read_model(spark, database, "mart"), OLD_RESPONSES)
    models.build_models(spark, database, ["mart"])
    assert_same_rows(models.read_model(spark, database, "mart"), NEW_RESPONSES)
    with pytest.raises(ValueError, match="Unknown models"):
        models.build_models(spark, database, ["marts"])


def test_data_tests_continue_after_failure_or_error(spark, database, lake):
    data_tests = [
        ("not_null", "mart", "created_at"),
        ("unique", "staging", "no_such_column"),
        ("unique", "mart", "created_at"),
    ]
    report_df = models.run_and_test(spark, database, data_tests)
    assert to_tuples(report_df.filter("kind = 'test'").drop("kind")) == [
        ("not_null_mart", 1, "fail"),
        ("unique_staging", None, "error"),
        ("unique_mart", 0, "pass"),
    ]
    assert not models.all_tests_passed(report_df)
    assert models.all_tests_passed(models.run_and_test(spark, database, data_tests[2:]))


def test_star_schema_preserves_responses_with_one_key_per_dimension_row(
    spark, data_dir
):
    rows = to_tuples(queries.star_schema_build(spark, data_dir))
    assert_same_rows(
        [row[2:] for row in rows], read_table_rows(data_dir, "survey_responses")
    )
    for key_index, attr_slice in ((0, slice(3, 7)), (1, slice(7, 19))):
        pairs = {(row[key_index], row[attr_slice]) for row in rows}
        assert (
            len(pairs)
            == len(dict(pairs).keys() - {None})
            == len({attrs for _, attrs in pairs})
        )


def test_star_schema_keys_are_stable_across_rebuilds(spark, datasets, database):
    fact_df = read_fact(spark, datasets["odd"])
    expected = to_tuples(marts.publish_star(fact_df, database).facts)
    assert_same_rows(
        marts.publish_star(fact_df.repartition(3), database).facts, expected
    )
