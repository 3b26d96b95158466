"""Test analyses with no SQL equivalent against row-level references and known synthetic effects."""

import math
from collections import defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywell.analysis import interventions, patterns, queries
from tallywell.analysis.weighting import MARGINS
from tallywell.functions.answers import SYMPTOM_SIGNS
from tallywell.operators.relational import create_literal_df
from tests.baselines import exact_binomial_quantile
from tests.support import (
    assert_same_rows,
    make_fact_df,
    records,
    response,
    read_table_rows,
    to_tuples,
)


def read_at_risk_rows(data_dir):
    rows = read_table_rows(data_dir, "survey_responses")
    return [
        r for r in rows if r["growing_stress"] == "Yes" and r["treatment"] is not None
    ]


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


def untreated(rows):
    return sum(row["treatment"] == "No" for row in rows)


def test_frequent_patterns_match_depth_first_search(spark, data_dir):
    at_risk_rows = read_at_risk_rows(data_dir)

    def find_patterns(prefix, rows, questions):
        for index, question in enumerate(questions):
            for (answer,), group in group_rows(rows, question).items():
                if answer is not None and 20 * len(group) >= len(at_risk_rows):
                    itemset = [*prefix, f"{question}={answer}"]
                    count = untreated(group)
                    yield "; ".join(itemset), len(itemset), len(
                        group
                    ), count, count / len(group)
                    yield from find_patterns(itemset, group, questions[index + 1 :])

    expected = find_patterns([], at_risk_rows, sorted(patterns.PATTERN_QUESTIONS))
    assert_same_rows(queries.untreated_answer_patterns(spark, data_dir), expected)


def test_min_support_threshold_is_inclusive(spark):
    genders = ["seven"] * 7 + ["six"] * 6 + [None] * 87
    at_risk_row = response(growing_stress="Yes", treatment="No")
    fact_df = make_fact_df(
        spark, [at_risk_row | {"gender": gender} for gender in genders]
    )
    patterns_df = patterns.untreated_patterns(fact_df, Fraction(7, 100))
    assert to_tuples(patterns_df) == [("gender=seven", 1, 7, 7, 1.0)]


def test_intervals_match_binomial_quantiles(spark, data_dir):
    by_country = group_rows(read_at_risk_rows(data_dir), "country")
    actual = to_tuples(queries.treatment_gap_intervals(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in actual],
        [
            (*key, len(rows), untreated(rows))
            for key, rows in by_country.items()
            if len(rows) >= 30
        ],
    )
    for _, trials, successes, rate, low, high in actual:
        assert 0 <= low <= rate == successes / trials <= high <= 1
        for bound, level in ((low, 0.025), (high, 0.975)):
            assert (
                abs(bound * trials - exact_binomial_quantile(trials, successes, level))
                < 1.001
            )


def rake_responses(data_dir):
    """Return eligible responses, each with a `weight` computed by row-level raking."""
    shares = {
        row[:3]: row[3] or 0
        for row in to_tuples(read_table_rows(data_dir, "population_targets"))
    }
    eligible_rows = [
        {**row, "weight": 1.0}
        for row in read_table_rows(data_dir, "survey_responses")
        if all(shares.get((row["country"], q, row[q]), 0) > 0 for q in MARGINS)
    ]
    for (country,), country_rows in group_rows(eligible_rows, "country").items():
        for question in MARGINS * 20:
            by_answer = group_rows(country_rows, question)
            total_share = sum(
                shares[country, question, answer] for (answer,) in by_answer
            )
            for (answer,), group in by_answer.items():
                target_weight = (
                    len(country_rows) * shares[country, question, answer] / total_share
                )
                factor = target_weight / sum(row["weight"] for row in group)
                for row in group:
                    row["weight"] *= factor
    return eligible_rows


def test_cell_level_raking_matches_row_level_raking(spark, data_dir):
    expected = [
        (
            *cell,
            len(rows),
            rows[0]["weight"],
            sum(r["weight"] * is_stressed(r) for r in rows),
        )
        for cell, rows in group_rows(
            rake_responses(data_dir), "country", *MARGINS
        ).items()
    ]
    assert_same_rows(queries.raking_weights(spark, data_dir), expected)


def is_stressed(row):
    return row["growing_stress"] == "Yes"


def test_weighted_rates_match_row_level_reference(spark, data_dir):
    answered_rows = [
        row for row in rake_responses(data_dir) if row["growing_stress"] is not None
    ]
    expected = []
    for (country,), rows in group_rows(answered_rows, "country").items():
        stressed, weights = np.array(
            [(is_stressed(row), row["weight"]) for row in rows]
        ).T
        rate = np.average(stressed, weights=weights)
        effective_n = weights.sum() ** 2 / (weights @ weights)
        std_error = math.sqrt(rate * (1 - rate) / effective_n)
        expected.append(
            (country, len(rows), stressed.mean(), rate, effective_n, std_error)
        )
    assert_same_rows(queries.weighted_stress_rates(spark, data_dir), expected)


def test_reliability_matches_standard_formulas(spark, filled_dir):
    scores = np.array(
        [
            [row[question] == answer for question, answer in SYMPTOM_SIGNS.items()]
            for row in read_table_rows(filled_dir, "survey_responses")
            if all(row[question] is not None for question in SYMPTOM_SIGNS)
        ]
    )

    def cronbach_alpha(items):
        covariances = np.cov(items.T)
        n_items = len(covariances)
        return n_items / (n_items - 1) * (1 - covariances.trace() / covariances.sum())

    expected = []
    for index, question in enumerate(SYMPTOM_SIGNS):
        item = scores[:, index]
        rest = np.delete(scores, index, axis=1)
        correlation = np.corrcoef(item, rest.sum(axis=1))[0, 1]
        expected.append(
            (
                question,
                len(scores),
                item.mean(),
                correlation,
                cronbach_alpha(rest),
                cronbach_alpha(scores),
            )
        )
    assert_same_rows(queries.symptom_scale_reliability(spark, filled_dir), expected)


def test_reliability_is_null_for_empty_input(spark, datasets):
    reliability_df = queries.symptom_scale_reliability(spark, datasets["empty"])
    assert to_tuples(reliability_df) == [
        (question, 0, None, None, None, None) for question in SYMPTOM_SIGNS
    ]


def make_stressed_responses(count, treated_share, country="A", **answers):
    treated_count = int(count * treated_share)
    labels = ["Yes"] * treated_count + ["No"] * (count - treated_count)
    return [
        response(country=country, growing_stress="Yes", treatment=t, **answers)
        for t in labels
    ]


def compute_outreach_plan(spark, rows):
    countries_df = create_literal_df(
        spark,
        [("A", None, 1000)],
        "country string, world_region string, adult_population bigint",
    )
    plan_df = interventions.intervention_plan(make_fact_df(spark, rows), countries_df)
    return records(plan_df.orderBy("priority"))


def test_plan_recovers_known_barrier_for_each_occupation(spark):
    rows = []
    for care_options, openness in product(["Yes", "No"], repeat=2):
        answers = {"care_options": care_options, "mental_health_interview": openness}
        office_rate = 0.25 + 0.5 * (care_options == "Yes")
        trades_rate = 0.25 + 0.25 * (openness == "Yes")
        rows += make_stressed_responses(
            2000, office_rate, occupation="Office", **answers
        )
        rows += make_stressed_responses(
            2000, trades_rate, occupation="Trades", **answers
        )
    office, trades = compute_outreach_plan(spark, rows)
    assert (office["occupation"], office["intervention"]) == (
        "Office",
        "publicise_care_options",
    )
    assert (trades["occupation"], trades["intervention"]) == ("Trades", "reduce_stigma")
    assert [office["effect"], trades["effect"]] == pytest.approx([0.5, 0.25], abs=0.02)
    assert office["newly_treated"] == pytest.approx(4000 * office["effect"])
    assert office["adults_helped"] == pytest.approx(
        1000 * office["newly_treated"] / len(rows)
    )


def test_plan_preserves_unlisted_countries_and_locally_common_occupations(spark):
    segments = {("A", "Office"): 4000, ("Unlisted", "Diver"): 20, (None, None): 8}
    rows = []
    for (country, occupation), count in segments.items():
        for care_options, treated_share in (("Yes", 0.75), ("No", 0.25)):
            answers = {"occupation": occupation, "care_options": care_options}
            rows += make_stressed_responses(count, treated_share, country, **answers)
    plan = compute_outreach_plan(spark, rows)
    assert {
        (row["country"], row["occupation"]): row["untreated"] for row in plan
    } == segments
    assert {(row["world_region"], row["priority"]) for row in plan} == {("Unknown", 1)}


def test_plan_controls_for_confounder(spark):
    rows = make_stressed_responses(400, 0.75, family_history="Yes", care_options="Yes")
    rows += make_stressed_responses(100, 0.75, family_history="Yes", care_options="No")
    rows += make_stressed_responses(100, 0.25, family_history="No", care_options="Yes")
    rows += make_stressed_responses(400, 0.25, family_history="No", care_options="No")
    assert compute_outreach_plan(spark, rows) == []


def test_plan_ranks_segments_per_country_and_gains_do_not_exceed_gap(spark, data_dir):
    sort_order = [F.asc_nulls_last("priority"), F.desc("newly_treated")]
    plan = records(queries.intervention_plan(spark, data_dir).orderBy(sort_order))
    assert bool(plan) == bool(read_at_risk_rows(data_dir))
    assert len(group_rows(plan, "country", "occupation")) == len(plan)
    for segments in group_rows(plan, "country").values():
        gains = [segment["newly_treated"] for segment in segments]
        assert gains == sorted(gains, reverse=True)
    assert all(0 <= segment["gap_after"] < segment["gap_rate"] for segment in plan)
