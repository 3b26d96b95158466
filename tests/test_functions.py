"""Tests for column expressions against known values and the Python standard library."""

import csv
import io
import math
import unicodedata
from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallywell.functions import answers, csv_text, hashing, statistics, times
from tallywell.functions.literals import literal_map
from tallywell.operators.relational import create_literal_df
from tests.baselines import exact_binomial_quantile
from tests.support import at, to_tuples


def apply_column_function(spark, function, values, value_type="string"):
    """Apply a column function to each value and return the results in input order."""
    df = create_literal_df(spark, zip(values), f"value {value_type}")
    return [result for (result,) in to_tuples(df.select(function(F.col("value"))))]


def check(spark, function, expected, value_type="string"):
    assert (
        dict(
            zip(expected, apply_column_function(spark, function, expected, value_type))
        )
        == expected
    )


def test_iso_timestamp_defaults_to_utc_and_honours_offsets(spark):
    expected = {
        "2025-03-07": at("2025-03-07"),
        "2025-03-07 09:05": at("2025-03-07 09:05"),
        "2025-03-07T09:05:01.25": at("2025-03-07 09:05:01.25"),
        "2025-03-07T09:05+05:30": at("2025-03-07 03:35"),
        "2025-03-07 23:05:00-0800": at("2025-03-08 07:05"),
        "2025-03-09 02:30:00": at("2025-03-09 02:30"),
    }
    check(spark, times.iso_timestamp, expected)


def test_iso_timestamp_returns_null_for_invalid_input(spark):
    texts = [
        "2025",
        "2025-3-7",
        "09:05",
        "2025-03-07\n",
        "2025-02-29",
        "2025-03-07 24:00",
        "now",
    ]
    check(
        spark, times.iso_timestamp, dict.fromkeys([*texts, "3/7/2025 9:05", "", None])
    )


def test_parse_timestamp_uses_only_requested_formats_without_rollover(spark):
    expected = {
        "3/7/2025 9:05": at("2025-03-07 09:05"),
        "07.03.2025 09:05:59": at("2025-03-07 09:05:59"),
        "2025-03-07": None,
        "2/30/2025 9:05": None,
        "3/7/2025 24:00": None,
    }
    check(
        spark, lambda text: times.parse_timestamp(text, ["slash", "dotted"]), expected
    )


def test_utc_day_changes_at_midnight_before_and_after_epoch(spark):
    expected = {
        at("2025-03-07 23:59:59.999999"): date(2025, 3, 7),
        at("2025-03-08"): date(2025, 3, 8),
        at("1969-12-31 23:59:59.5"): date(1969, 12, 31),
        None: None,
    }
    check(spark, times.utc_day, expected, "timestamp")


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        times.period_start(F.col("day"), "fortnight")


@pytest.mark.parametrize(
    "days", [[], [None], [3], [None, -2, 5, 6], list(range(0, 99, 3)) + [110]]
)
def test_on_days_matches_exactly_the_given_days(spark, days):
    day_by_timestamp = {
        at("1970-01-01") + timedelta(d, s): d
        for d in range(-4, 115)
        for s in (0, 86399)
    }
    expected = {ts: day in days for ts, day in {**day_by_timestamp, None: None}.items()}
    check(
        spark,
        lambda value: times.on_days(value, days).eqNullSafe(True),
        expected,
        "timestamp",
    )


FIELDS = st.text(',"\n\r a\\é\U0001f642', max_size=5)
TABLES = st.lists(st.lists(FIELDS, min_size=2, max_size=4), max_size=5)


@settings(max_examples=25, deadline=None, database=None)
@given(
    tables=st.lists(TABLES, min_size=1, max_size=20),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_csv_parsing_round_trips_csv_writer_output(spark, tables, quoting):
    def to_csv(table):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(table)
        return buffer.getvalue()

    def parse(record):
        return F.struct(
            csv_text.split_fields(record).alias("fields"),
            csv_text.field_count(record).alias("count"),
            csv_text.first_field(record).alias("first"),
        )

    texts = map(to_csv, tables)
    actual = apply_column_function(
        spark, lambda text: F.transform(csv_text.split_records(text), parse), texts
    )
    assert actual == [
        [{"fields": r, "count": len(r), "first": r[0]} for r in t] for t in tables
    ]


def test_split_records_skips_blank_lines_outside_quotes(spark):
    expected = {
        '\ufeff \r\na\n\n  \n"b\n\n"\r\n\t\n ': ["a", '"b\n\n"', "\t"],
        'never "closed\nnext': ['never "closed', "next"],
        "lone\rreturn": ["lone\rreturn"],
        "": [],
    }
    check(spark, csv_text.split_records, expected)


def test_large_record_does_not_cause_stack_overflow(spark):
    record = ",".join(['"a""\n"'] * 100_000)

    def count_fields(text):
        return F.size(csv_text.split_fields(F.get(csv_text.split_records(text), 0)))

    assert apply_column_function(spark, count_fields, [record]) == [100_000]


def test_tidy_text_normalizes_to_nfc_and_trims_spaces(spark):
    texts = [
        "Co\u0302te",
        " \u00a0Yes\u00a0 ",
        "\u212b",
        "\u1112\u1161\u11ab",
        "q\u0307\u0323",
    ]
    texts += ["\ufb01", "\tkept\t", " a b ", "\u00a0", ""]
    expected = {
        text: unicodedata.normalize("NFC", text).strip(" \u00a0") for text in texts
    }
    check(spark, answers.tidy_text, {**expected, None: None})


def test_literal_map_accepts_arbitrary_string_keys(spark):
    mapping = {"": 1, 'a"\\b': 2, "\U0001f642\n": 3, "null": 4}
    check(
        spark,
        lambda key: literal_map(mapping, "int")[key],
        {**mapping, "x": None, None: None},
    )


def test_row_hash_distinguishes_null_positions_and_column_boundaries(spark):
    pairs = [
        ("Yes", None),
        (None, "Yes"),
        (None, None),
        ("", None),
        ("ab", "c"),
        ("a", "bc"),
    ]
    df = create_literal_df(spark, pairs, "a string, b string")
    assert df.select(hashing.row_hash(["a", "b"])).distinct().count() == len(pairs)


@pytest.mark.parametrize("level", [0.025, 0.975])
def test_binomial_quantile_is_within_one_of_exact_value(spark, level):
    cases = [(n, k) for n in (30, 47, 200) for k in range(n + 1)]
    cases += [(5000, k) for k in (1, 2, 3, 40, 2500, 4999)]
    estimate_col = statistics.binomial_quantile(
        F.col("n"), F.col("k") / F.col("n"), level
    )
    for n, k, actual in to_tuples(
        create_literal_df(spark, cases, "n long, k long").select("*", estimate_col)
    ):
        assert abs(actual - exact_binomial_quantile(n, k, level)) <= (0 < k < n)


def test_logistic_stays_strictly_between_0_and_1_for_extreme_log_odds(spark):
    actual = apply_column_function(
        spark, statistics.logistic, [-1e9, 0.0, math.inf], "double"
    )
    assert 0 < actual[0] < actual[1] == 0.5 < actual[2] < 1
