"""Tests for approximate profiles against exact values, and for threshold boundary cases."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from fractions import Fraction

from pyspark.sql import functions as F

from tallywell.quality import queries, responses
from tests.support import (
    assert_same_rows,
    make_fact_df,
    recorded_stages,
    response,
    read_table_rows,
    to_tuples,
)


def test_approx_profile_counts_are_close_to_exact_counts(spark, data_dir):
    profiles_by_scope = defaultdict(list, {("all", None): []})
    for submitted_at, *answers in to_tuples(
        read_table_rows(data_dir, "survey_responses")
    ):
        for scope in (
            ("all", None),
            ("month", submitted_at and submitted_at.date().replace(day=1)),
        ):
            profiles_by_scope[scope].append(tuple(answers))
    actual = to_tuples(queries.approx_answer_profiles(spark, data_dir))
    assert len(actual) == len(profiles_by_scope)
    for scope, month, row_count, approx_distinct in actual:
        exact_distinct = len(set(profiles_by_scope[scope, month]))
        assert row_count == len(profiles_by_scope[scope, month])
        assert abs(approx_distinct - exact_distinct) <= max(0.05 * exact_distinct, 2)


def test_delay_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    messages = read_table_rows(data_dir, "response_feed")
    messages.sort(key=lambda m: (m["received_at"], m["message_id"]), reverse=True)
    delays = defaultdict(list)
    for response_id, first_message in {m["response_id"]: m for m in messages}.items():
        if response_id is not None and first_message["submitted_at"] is not None:
            delay = first_message["received_at"] - first_message["submitted_at"]
            delays[first_message["country"]].append(delay.total_seconds())

    actual = to_tuples(queries.approx_delivery_delay(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {c: len(d) for c, d in delays.items()}
    for country, count, *estimates in actual:
        sorted_delays = sorted(delays[country])
        tolerance = 0.005 * count + 1
        assert estimates == sorted(estimates)
        for level, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(sorted_delays, estimate) + 1
            max_rank = bisect_right(sorted_delays, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= level * count <= max_rank + tolerance
            )


def test_profile_exactly_at_threshold_is_frequent(spark):
    answers = ["three"] * 3 + ["two"] * 2 + [str(number) for number in range(55)]
    fact_df = make_fact_df(spark, [response(treatment=answer) for answer in answers])
    frequent_df = responses.find_frequent_profiles(fact_df, Fraction(5, 100))
    assert to_tuples(frequent_df.select("treatment", "responses")) == [("three", 3)]


def test_high_cardinality_rows_are_aggregated_only_in_bounded_tasks(spark):
    df = spark.range(0, 20_000, 1, 1).select(
        (F.col("id") % 19_998).cast("string").alias("text")
    )
    duplicates_df = responses.find_duplicate_rows(df, rows_per_task=200)
    with recorded_stages(spark) as stages:
        assert_same_rows(duplicates_df, [("0", 2), ("1", 2)])
    assert [
        stage.peakExecutionMemory() for stage in stages if stage.inputRecords()
    ] == [0]
    (aggregation_stage,) = [stage for stage in stages if stage.shuffleReadRecords()]
    assert aggregation_stage.numTasks() >= 100


def test_skewed_duplicates_are_aggregated_before_shuffle(spark):
    text_col = F.when(F.col("id") < 1000, F.col("id") % 999).cast("string")
    duplicates_df = responses.find_duplicate_rows(
        spark.range(0, 20_000, 1, 4).select(text_col.alias("text")), 500
    )
    with recorded_stages(spark) as stages:
        assert_same_rows(duplicates_df, [("0", 2), (None, 19_000)])
    assert sum(stage.shuffleWriteRecords() for stage in stages) <= 1000 + 4


def test_daily_volume_is_flagged_only_above_double_or_below_half_baseline(spark):
    volumes = [4] * 7 + [8, 2, 9, 1, 0, 4]
    rows = [
        response(f"2025-03-{day:02}")
        for day, n in enumerate(volumes, 1)
        for _ in range(n)
    ]
    days = (
        responses.check_daily_volume(make_fact_df(spark, rows))
        .orderBy("event_date")
        .collect()
    )
    assert [day.baseline for day in days] == [None] * 7 + [4] * 6
    assert [day.status for day in days[7:]] == [
        "ok",
        "ok",
        "high",
        "low",
        "missing",
        "ok",
    ]
