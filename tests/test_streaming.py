"""Tests for streaming jobs: late data, redelivery and batch replay after a restart."""

import os
import time
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallywell.learning.treatment import fit_treatment_model
from tallywell.operators.relational import create_literal_df
from tallywell.session import session_setting
from tallywell.sources.lake import replace_parquet
from tallywell.streaming import ingest, live_gap, monitors, queries
from tallywell.streaming.watch import read_feed_stream, read_response_stream
from tests.baselines import (
    assert_determined_by_other_answers,
    baseline_probabilities,
    filter_labelled,
    mean_log_loss,
)
from tests.plain_unzip import read_archived_responses
from tests.support import (
    HEADER,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
    assert_same_rows,
    make_fact_df,
    line,
    make_message,
    records,
    response,
    stop_at,
    read_table_rows,
    to_tuples,
    with_failing_row,
    write_files,
    make_zip,
)


def write_inbox_file(work, schema, *rows) -> str:
    """Write the rows to a new Parquet file in the inbox and return the inbox path."""
    inbox = work / "inbox"
    inbox.mkdir(exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), inbox / f"{len([*inbox.iterdir()])}.parquet"
    )
    return str(inbox)


def delete_last_commit(checkpoint_dir) -> None:
    """Delete the latest commit file to simulate a crash between writing and committing a batch."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_streaming_archive_ingest_matches_reference_unzip(spark, data_dir):
    assert_same_rows(
        queries.stream_archive_ingest(spark, data_dir),
        read_archived_responses(data_dir),
    )


def test_replayed_batch_does_not_duplicate_archives(spark, work):
    def run_ingest(files):
        inbox = write_files(work / "inbox", files)
        job_dirs = f"{work}/out", f"{work}/rejected", f"{work}/state"
        ingest.start_archive_ingest(
            spark, inbox, *job_dirs, batch_bytes=1
        ).awaitTermination()

    valid_zip = make_zip([("a.csv", f"{HEADER}\n{line()}")])
    run_ingest({"a b.zip": valid_zip, "b.zip": valid_zip})
    delete_last_commit(work / "state")
    run_ingest({"bad.zip": b"no ZIP", "c.zip": valid_zip, "d.zip.partial": valid_zip})
    output_df = spark.read.parquet(f"{work}/out")
    assert_same_rows(output_df.select("archive_id"), [("a b",), ("b",), ("c",)])
    assert output_df.select("batch_no").distinct().count() == 3
    rejected_df = spark.read.parquet(f"{work}/rejected").drop("batch_no")
    assert to_tuples(rejected_df) == [("bad", "unreadable")]


def backdate(path) -> None:
    """Set a file's timestamps to one year ago to simulate an old file arriving late."""
    os.utime(path, (time.time() - 365 * 86_400,) * 2)


def test_old_empty_hidden_and_oversized_archives_are_processed_exactly_once(
    spark, work
):
    def run_ingest(files, backdated=()):
        inbox = write_files(work / "inbox", files)
        for name in backdated:
            backdate(work / "inbox" / name)
        job_dirs = f"{work}/out", f"{work}/rejected", f"{work}/state"
        with session_setting(
            spark, "spark.sql.sources.binaryFile.maxLength", str(len(valid_zip))
        ):
            ingest.start_archive_ingest(spark, inbox, *job_dirs).awaitTermination()

    valid_zip = make_zip([("a.csv", f"{HEADER}\n{line()}")])
    run_ingest({"new.zip": valid_zip, "_hidden.zip": valid_zip})
    run_ingest({"empty.zip": b""})
    delete_last_commit(work / "state")
    run_ingest(
        {"old.zip": valid_zip, "large.zip": b"padding" + valid_zip},
        backdated=["old.zip"],
    )
    output_df = spark.read.parquet(f"{work}/out").select("archive_id")
    assert_same_rows(output_df, [("new",), ("_hidden",), ("old",), ("large",)])
    rejected_df = spark.read.parquet(f"{work}/rejected").drop("batch_no")
    assert to_tuples(rejected_df) == [("empty", "unreadable")]


@pytest.mark.parametrize(
    "job, measure",
    [
        ("log", "count(*)"),
        ("scores", "count(*)"),
        ("gap", "sum(responses)"),
        ("monitor", "sum(responses)"),
        ("alerts", "max(answered)"),
    ],
)
def test_backdated_file_is_processed_exactly_once_after_restart(
    spark, work, job, measure
):
    inbox = f"{work}/inbox"
    model_path = f"{work}/model"
    job_dirs = (f"{work}/out", f"{work}/state")
    unstressed_df = make_fact_df(
        spark, [response(country="A", growing_stress="No", treatment="No")]
    )
    if job == "scores":
        fit_treatment_model(unstressed_df).save(spark, model_path)
    start_query = {
        "log": lambda: ingest.start_feed_ingest(
            read_feed_stream(spark, inbox), *job_dirs
        ),
        "scores": lambda: ingest.start_treatment_scoring(
            read_feed_stream(spark, inbox), model_path, *job_dirs
        ),
        "gap": lambda: live_gap.start_treatment_gap(
            read_feed_stream(spark, inbox), *job_dirs
        ),
        "monitor": lambda: monitors.start_stress_monitor(
            read_response_stream(spark, inbox), *job_dirs
        ),
        "alerts": lambda: monitors.start_stress_alerts(
            read_response_stream(spark, inbox),
            monitors.compute_stress_baselines(unstressed_df),
            *job_dirs,
        ),
    }[job]
    answers = {"time": "2025-03-01", "country": "A", "growing_stress": "Yes"}
    messages = [make_message(n, n, "2025-03-01", **answers) for n in range(11)]
    write_inbox_file(work, MESSAGE_SCHEMA, *messages[:10])
    start_query().awaitTermination()
    write_inbox_file(work, MESSAGE_SCHEMA, messages[10])
    backdate(work / "inbox" / "1.parquet")
    for _ in range(2):
        start_query().awaitTermination()
    assert to_tuples(spark.read.parquet(f"{work}/out").selectExpr(measure)) == [(11,)]


def test_failed_batch_preserves_previous_monitor_output(spark, work, monkeypatch):
    def run_monitor():
        responses_df = read_response_stream(
            spark, write_inbox_file(work, RESPONSE_SCHEMA, response())
        )
        monitors.start_stress_monitor(
            responses_df, f"{work}/out", f"{work}/state"
        ).awaitTermination()

    def write_with_failure(df, path):
        return replace_parquet(with_failing_row(df), path)

    run_monitor()
    monkeypatch.setattr(monitors, "replace_parquet", write_with_failure)
    with pytest.raises(StreamingQueryException):
        run_monitor()
    assert to_tuples(spark.read.parquet(f"{work}/out").select("responses")) == [(1,)]


def test_feed_messages_and_scores_are_written_exactly_once_across_restarts(spark, work):
    fit_treatment_model(make_fact_df(spark, [response(treatment="No")])).save(
        spark, f"{work}/model"
    )
    first_message = make_message(1, 1, "2020-01-01", growing_stress="Yes")
    later_messages = [
        make_message(2, None, "2025-03-01"),
        make_message(3, 1, "2025-03-01", withdrawn=True),
    ]
    for batch in ([first_message], [*later_messages, first_message]):
        feed_df = read_feed_stream(
            spark, write_inbox_file(work, MESSAGE_SCHEMA, *batch)
        )
        ingest.start_feed_ingest(feed_df, f"{work}/log", f"{work}/a").awaitTermination()
        scoring_query = ingest.start_treatment_scoring(
            feed_df, f"{work}/model", f"{work}/out", f"{work}/b"
        )
        scoring_query.awaitTermination()
        delete_last_commit(work / "a")
        delete_last_commit(work / "b")
    log_df = spark.read.parquet(f"{work}/log").select("message_id", "growing_stress")
    assert_same_rows(log_df, [(1, "Yes"), (2, None), (3, None)])
    scores_df = spark.read.parquet(f"{work}/out").select("message_id", "outreach")
    assert_same_rows(scores_df, [(1, True), (2, False)])


def test_streaming_scores_cover_feed_and_outperform_baseline(spark, data_dir):
    messages = read_table_rows(data_dir, "response_feed")
    messages_by_id = {
        row["message_id"]: row for row in messages if not row["withdrawn"]
    }
    scores = records(queries.stream_treatment_scoring(spark, data_dir))
    expected_ids = [
        (row["message_id"], row["response_id"]) for row in messages_by_id.values()
    ]
    assert_same_rows([row[:2] for row in to_tuples(scores)], expected_ids)
    scored_rows = [messages_by_id[score["message_id"]] | score for score in scores]
    assert_determined_by_other_answers(scored_rows, "treatment", "probability")
    for row in scored_rows:
        assert 0 < row["probability"] < 1
        assert row["outreach"] == (
            row["growing_stress"] == "Yes" and row["probability"] < 0.5
        )
    if test_rows := filter_labelled(scored_rows):
        train_rows = filter_labelled(read_table_rows(data_dir, "survey_responses"))
        baseline_loss = mean_log_loss(
            test_rows, baseline_probabilities(train_rows, test_rows, "family_history")
        )
        assert (
            mean_log_loss(test_rows, [row["probability"] for row in test_rows])
            < baseline_loss
        )


def test_late_row_updates_its_event_date_exactly_once(spark, work):
    def run_monitor(*rows):
        responses_df = read_response_stream(
            spark, write_inbox_file(work, RESPONSE_SCHEMA, *rows)
        )
        monitors.start_stress_monitor(
            responses_df, f"{work}/out", f"{work}/state"
        ).awaitTermination()
        return dict(
            to_tuples(
                spark.read.parquet(f"{work}/out").select("event_date", "responses")
            )
        )

    old_date = date(2020, 1, 1)
    new_date = date(2025, 3, 1)
    assert run_monitor(response(str(old_date)), response(str(new_date))) == {
        old_date: 1,
        new_date: 1,
    }
    delete_last_commit(work / "state")
    assert run_monitor(response(str(old_date)), response()) == {
        old_date: 2,
        new_date: 1,
        None: 1,
    }


def test_running_monitor_updates_output_after_each_batch(spark, work):
    responses_df = read_response_stream(spark, write_inbox_file(work, RESPONSE_SCHEMA))
    query = monitors.start_stress_monitor(
        responses_df, f"{work}/out", f"{work}/state", "0 seconds"
    )
    try:
        for expected_count in (1, 2):
            spark.createDataFrame(
                pa.Table.from_pylist([response()], RESPONSE_SCHEMA)
            ).write.parquet(f"{work}/inbox", mode="append")
            query.processAllAvailable()
            assert to_tuples(spark.read.parquet(f"{work}/out").select("responses")) == [
                (expected_count,)
            ]
    finally:
        query.stop()


def test_alert_clears_when_stress_rate_drops_below_threshold(spark, work):
    unstressed, stressed = (
        response("2025-03-14", country="A", growing_stress=a) for a in ("No", "Yes")
    )
    baselines_df = monitors.compute_stress_baselines(
        make_fact_df(spark, [unstressed, stressed])
    )

    def run_alerts(*rows):
        responses_df = read_response_stream(
            spark, write_inbox_file(work, RESPONSE_SCHEMA, *rows)
        )
        query = monitors.start_stress_alerts(
            responses_df, baselines_df, f"{work}/out", f"{work}/state"
        )
        query.awaitTermination()
        return sorted(
            row.window_start.day for row in spark.read.parquet(f"{work}/out").collect()
        )

    assert run_alerts(*[stressed] * 9) == []
    delete_last_commit(work / "state")
    assert run_alerts(unstressed) == list(range(1, 15))
    assert run_alerts(*[unstressed] * 4) == []


@pytest.mark.parametrize("scale", [1, 10**12])
def test_rate_exactly_at_threshold_triggers_alert(spark, scale):
    """Guard against rounding error at the threshold: 0.8 + 0.15 > 0.95 in floating point."""
    daily_df = create_literal_df(
        spark,
        [
            (c, date(2025, 3, 1), 20 * scale, 19 * scale - delta)
            for c, delta in (("A", 0), ("B", 1))
        ],
        "country string, event_date date, answered bigint, stressed bigint",
    )
    baselines_df = create_literal_df(
        spark,
        [(country, 5 * scale, 4 * scale) for country in "AB"],
        "country string, answered bigint, stressed bigint",
    )
    alerts_df = monitors.compute_active_alerts(daily_df, baselines_df, window_days=1)
    assert to_tuples(alerts_df.select("country")) == [("A",)]


@pytest.fixture
def gap_after(spark, work):
    """Provide a function that streams messages through the live treatment gap job.

    The function returns the response and untreated counts per country.
    """

    def run_treatment_gap(*messages):
        feed_df = read_feed_stream(
            spark, write_inbox_file(work, MESSAGE_SCHEMA, *messages)
        )
        live_gap.start_treatment_gap(
            feed_df, f"{work}/out", f"{work}/state"
        ).awaitTermination()
        rows = spark.read.parquet(f"{work}/out").collect()
        return {row.country: (row.responses, row.untreated) for row in rows}

    return run_treatment_gap


def untreated(message_id, response_id, country):
    answers = {"country": country, "growing_stress": "Yes", "treatment": "No"}
    return make_message(message_id, response_id, f"2025-03-{message_id:02}", **answers)


def test_live_gap_applies_country_updates_and_withdrawals(gap_after):
    large_id = 9 << 20
    assert gap_after(make_message(9, None, "2025-03-01")) == {}
    assert gap_after(untreated(1, 1, "A"), untreated(2, large_id, "A")) == {"A": (2, 2)}
    assert gap_after(untreated(3, 1, "B")) == {"A": (1, 1), "B": (1, 1)}
    assert gap_after(
        make_message(4, large_id, "2025-03-04", True), untreated(1, 1, "A")
    ) == {"B": (1, 1)}
    assert gap_after(untreated(2, large_id, "A")) == {"B": (1, 1)}


@pytest.mark.parametrize("step", ["stored_briefly", "_challenged", "replace_parquet"])
def test_live_gap_recovers_from_crash_before_each_write(gap_after, step):
    gap_after(untreated(1, 1, "A"))
    with stop_at(live_gap, step), pytest.raises(StreamingQueryException):
        gap_after(untreated(2, 1, "B"))
    assert gap_after(untreated(3, 2, None)) == {"B": (1, 1), None: (1, 1)}


def test_live_gap_does_not_double_count_replayed_batch(gap_after, work):
    for count in (1, 2, 3):
        assert gap_after(untreated(count, count, "A")) == {"A": (count, count)}
        delete_last_commit(work / "state" / "checkpoint")
