"""Tests for the ML models against reference solvers and simple baselines on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from tallywell.learning import (
    effects,
    forecast,
    imputation,
    queries,
    segments,
    treatment,
)
from tallywell.learning.answer_model import AnswerModel, fit_answer_model
from tallywell.operators.relational import create_literal_df
from tallywell.sources.dataset import read_fact
from tests.baselines import (
    assert_determined_by_other_answers,
    baseline_probabilities,
    filter_labelled,
    mean_log_loss,
)
from tests.support import (
    assert_same_rows,
    at,
    make_fact_df,
    records,
    response,
    read_table_rows,
    to_tuples,
)


def test_treatment_model_scores_every_response(spark, data_dir):
    scored_rows = records(queries.treatment_model(spark, data_dir))
    unscored_rows = [row[:17] for row in to_tuples(scored_rows)]
    assert_same_rows(unscored_rows, read_table_rows(data_dir, "survey_responses"))
    assert_determined_by_other_answers(scored_rows, "treatment", "probability")
    for row in scored_rows:
        in_test_period = (
            row["created_at"] is not None and row["created_at"] >= queries.TEST_FROM
        )
        expected_split = (
            ("test" if in_test_period else "train")
            if filter_labelled([row])
            else "unlabelled"
        )
        assert row["data_split"] == expected_split and 0 < row["probability"] < 1


def test_saved_treatment_model_beats_baseline_on_test_split(spark, filled_dir, work):
    fact_df = read_fact(spark, filled_dir)
    result = treatment.train_and_score(fact_df, queries.TEST_FROM, str(work))
    train_rows, test_rows = (
        records(result.scored.filter(f"data_split = '{s}'")) for s in ("train", "test")
    )
    loss = mean_log_loss(test_rows, [row["probability"] for row in test_rows])
    assert result.test_log_loss == pytest.approx(loss)
    baseline = baseline_probabilities(
        train_rows, test_rows, "family_history", "care_options"
    )
    assert loss < mean_log_loss(test_rows, baseline)
    rescored_df = AnswerModel.load(spark, str(work)).with_probability(
        fact_df, "Yes", "probability"
    )
    assert_same_rows(rescored_df, result.scored.drop("data_split"))


def test_treatment_model_is_calibrated_within_sampling_error(spark, data_dir):
    rows = filter_labelled(read_table_rows(data_dir, "survey_responses"))
    test_rows = [
        row
        for row in rows
        if row["submitted_at"] and row["submitted_at"] >= queries.TEST_FROM
    ]
    bins = to_tuples(queries.treatment_model_calibration(spark, data_dir))
    assert sum(bin_row[2] for bin_row in bins) == len(test_rows)
    for low, high, count, predicted, actual in bins:
        assert low <= predicted < high
        assert abs(actual - predicted) < 0.02 + 4 * math.sqrt(
            predicted * (1 - predicted) / count
        )


def test_treatment_model_does_not_train_on_test_split(spark, work):
    def make_responses(timestamp, treated_gender, count):
        labels = {
            gender: "Yes" if gender == treated_gender else "No" for gender in "FM"
        }
        return [
            response(timestamp, gender=g, treatment=label)
            for g, label in labels.items()
        ] * count

    fact_df = make_fact_df(
        spark,
        make_responses("2025-04-30", "F", 100) + make_responses("2025-05-01", "M", 900),
    )
    assert (
        treatment.train_and_score(fact_df, at("2025-05-01"), str(work)).test_log_loss
        > 1
    )


def test_single_class_model_predicts_smoothed_prior(spark):
    fact_df = make_fact_df(spark, [response(treatment="Yes")] * 8)
    scored_df = treatment.fit_treatment_model(fact_df).with_probability(
        fact_df, "Yes", "chance"
    )
    assert scored_df.first().chance == pytest.approx(0.9)


def test_rare_categories_with_opposite_effects_are_not_pooled(spark):
    rows = [
        response(occupation="Office", treatment=label) for label in ("Yes", "No") * 500
    ]
    rows += [response(occupation="Diver", treatment="Yes")] * 15
    rows += [response(occupation="Miner", treatment="No")] * 15
    fact_df = make_fact_df(spark, rows)
    scored_df = treatment.fit_treatment_model(fact_df).with_probability(
        fact_df, "Yes", "chance"
    )
    probabilities = dict(to_tuples(scored_df.select("occupation", "chance")))
    assert (
        probabilities["Miner"] + 0.1
        < probabilities["Office"]
        < probabilities["Diver"] - 0.1
    )


def test_row_limited_fit_trains_on_sample_and_predicts_correctly(spark):
    rows = [
        response(
            gender=label, occupation=str(n), country=f"one of {n % 20}", treatment=label
        )
        for n, label in enumerate(("Yes", "No") * 500)
    ]
    model = fit_answer_model(
        make_fact_df(spark, rows), "treatment", ("No", "Yes"), fit_rows=150
    )
    assert model.vocabulary["country"] == []
    predictions_df = model.with_prediction(make_fact_df(spark, rows), "predicted")
    assert predictions_df.filter("predicted != treatment").isEmpty()


def test_unseen_label_is_never_predicted(spark):
    fact_df = make_fact_df(
        spark, [response(gender=g, mood_swings=g) for g in ("b", "c")] * 30
    )
    model = fit_answer_model(fact_df, "mood_swings", ["a", "b", "c"])
    assert (
        model.with_prediction(fact_df, "guess").filter("guess <> mood_swings").isEmpty()
    )


def build_design_matrix(rows, features):
    design = np.array(
        [[1] + [row[q] == answer for q, answer in features.items()] for row in rows]
    )
    return design, np.array([row["treatment"] == "Yes" for row in rows])


def test_treatment_effects_minimize_penalized_loss(spark, filled_dir):
    rows = filter_labelled(read_table_rows(filled_dir, "survey_responses"))
    design, treated = build_design_matrix(rows, effects.EXPLAINING_INPUTS)
    terms, counts, odds_ratios = zip(
        *to_tuples(queries.treatment_effects(spark, filled_dir))
    )
    assert terms == ("intercept", *effects.EXPLAINING_INPUTS)
    assert list(counts) == design.sum(axis=0).tolist()
    weights = np.log(odds_ratios)
    gradient = (
        design.T @ (1 / (1 + np.exp(-design @ weights)) - treated)
        + np.r_[0, weights[1:]]
    )
    assert np.abs(gradient).max() < 1e-6


@pytest.mark.parametrize("count", [0, 3])
def test_effects_are_null_without_both_labels(spark, count):
    actual = records(
        effects.treatment_effects(
            make_fact_df(spark, [response(treatment="No")] * count)
        )
    )
    assert [row["odds_ratio"] for row in actual] == [None] * 13
    assert [row["responses"] for row in actual] == [count] + [0] * 12


def test_solver_matches_mllib(spark):
    design = np.array([[1, 0, 0], [1, 1, 0], [1, 1, 1]])
    trials = [40, 25, 9]
    successes = [8, 20, 9]
    examples = [
        (features[1:], label, count)
        for features, n, k in zip(design.astype(float).tolist(), trials, successes)
        for label, count in ((1, k), (0, n - k))
    ]
    train_df = create_literal_df(
        spark, examples, "inputs array<double>, label int, count int"
    ).coalesce(1)
    mllib_model = LogisticRegression(
        weightCol="count", regParam=1 / sum(trials), standardization=False, tol=1e-10
    ).fit(train_df.withColumn("features", array_to_vector("inputs")))
    weights = effects.fit_ridge_logistic(design, np.array(trials), np.array(successes))
    assert weights == pytest.approx(
        [mllib_model.intercept, *mllib_model.coefficients], abs=1e-5
    )


def test_solver_converges_on_separable_data_with_large_counts():
    design = np.array([[1, 0], [1, 1]])
    trials = np.array([10**9, 10**9])
    intercept, slope = effects.fit_ridge_logistic(design, trials, np.array([0, 10**9]))
    assert slope == pytest.approx(-2 * intercept, rel=1e-4)
    assert slope == pytest.approx(10**9 / (1 + math.exp(-intercept)), rel=1e-4)


def test_solver_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(effects, "_MAX_NEWTON_STEPS", 1)
    with pytest.raises(ArithmeticError, match="converge"):
        effects.fit_ridge_logistic(np.ones((1, 1)), np.array([10.0]), np.array([1.0]))


def test_region_scores_match_leave_one_region_out_cross_validation(spark, data_dir):
    region_by_country = {
        row["country"]: row["world_region"]
        for row in read_table_rows(data_dir, "countries")
    }
    rows = filter_labelled(read_table_rows(data_dir, "survey_responses"))
    row_regions = np.array(
        [region_by_country.get(row["country"]) or "Unknown" for row in rows]
    )
    design, treated = build_design_matrix(rows, effects.PORTABLE_INPUTS)
    expected = []
    for region in set(row_regions.tolist()):
        held_out = row_regions == region
        weights = effects.fit_ridge_logistic(
            design[~held_out], np.ones((~held_out).sum()), treated[~held_out]
        )
        probabilities = 1 / (1 + np.exp(-design[held_out] @ weights))
        loss = -np.log(
            np.where(treated[held_out], probabilities, 1 - probabilities)
        ).mean()
        expected.append(
            (
                region,
                int(held_out.sum()),
                int(treated[held_out].sum()),
                probabilities.mean(),
                loss,
            )
        )
    assert_same_rows(queries.treatment_model_by_region(spark, data_dir), expected)


def test_region_is_not_scored_when_training_fold_has_single_class(spark):
    country_labels = [("A", "Yes"), ("A", "No"), ("B", "Yes")]
    fact_df = make_fact_df(
        spark, [response(country=c, treatment=t) for c, t in country_labels]
    )
    countries_df = create_literal_df(
        spark, [("A", "North")], "country string, world_region string"
    )
    assert_same_rows(
        effects.cross_validate_by_region(fact_df, countries_df),
        [("North", 2, 1, None, None), ("Unknown", 1, 1, 0.5, math.log(2))],
    )


def test_imputation_fills_only_nulls_and_is_no_worse_than_mode_baseline(
    spark, data_dir
):
    rows = records(queries.impute_missing_answers(spark, data_dir))
    labels = ("Yes", "No", "Maybe")
    assert_same_rows(
        [row[:17] for row in to_tuples(rows)],
        read_table_rows(data_dir, "survey_responses"),
    )
    assert_determined_by_other_answers(rows, "work_interest", "predicted")
    counts_by_stress = defaultdict(Counter)
    for row in rows:
        observed = row["work_interest"]
        assert row["predicted"] in labels and row["imputed"] == (observed is None)
        assert row["filled_answer"] == (
            row["predicted"] if observed is None else observed
        )
        counts_by_stress[row["growing_stress"]][observed] += observed in labels
    baseline_correct = sum(max(counts.values()) for counts in counts_by_stress.values())
    assert (
        sum(row["predicted"] == row["work_interest"] for row in rows)
        >= baseline_correct
    )


def test_imputation_falls_back_to_mode_where_model_is_not_better(spark):
    rows = [response(gender=label, work_interest=label) for label in ("a", "b")] * 50
    rows += [
        response(gender="a", growing_stress="rare", work_interest=w)
        for w in ("b", None)
    ]
    rows += [response(gender="a"), response(gender="b")]
    imputed_df = imputation.impute_answers(
        make_fact_df(spark, rows), "work_interest", ["a", "b"]
    )
    assert_same_rows(
        imputed_df.filter("imputed").select(
            "gender", "growing_stress", "filled_answer"
        ),
        [("a", "rare", "b"), ("a", None, "a"), ("b", None, "b")],
    )


def assert_stable_segments(assignments, responses):
    def hamming_distance(answers, center):
        return sum(value != mode for value, mode in zip(answers, center, strict=True))

    counts = Counter(
        tuple(row[q] for q in segments.BEHAVIOUR_QUESTIONS) for row in responses
    )
    assert_same_rows(
        [row[:8] for row in assignments], [(*key, n) for key, n in counts.items()]
    )
    centers = {(row[8], tuple(row[9])) for row in assignments}
    assert sorted(dict(centers)) == list(range(1, min(4, len(counts)) + 1))
    assert len({center for _, center in centers}) == len(centers) == len(dict(centers))
    answer_counts = defaultdict(Counter)
    for *answers, row_count, segment, center, mismatches in assignments:
        min_distance = min(hamming_distance(answers, other) for _, other in centers)
        assert mismatches == hamming_distance(answers, center) == min_distance
        for index, answer in enumerate(answers):
            answer_counts[segment, index][answer] += row_count
    for (segment, index), frequencies in answer_counts.items():
        assert frequencies[dict(centers)[segment][index]] == max(frequencies.values())


def test_segments_converge_and_are_deterministic(spark, data_dir):
    assignments = to_tuples(queries.respondent_segments(spark, data_dir))
    assert_stable_segments(assignments, read_table_rows(data_dir, "survey_responses"))
    assert_same_rows(
        segments.respondent_segments(read_fact(spark, data_dir).repartition(3)),
        assignments,
    )


@pytest.mark.parametrize("moods", [[None], [None, "a", "a"], [None, *"abcd"]])
def test_segments_converge_with_few_distinct_combinations(spark, moods):
    rows = [response(mood_swings=mood) for mood in moods]
    assert_stable_segments(
        to_tuples(segments.respondent_segments(make_fact_df(spark, rows))), rows
    )


def test_forecast_covers_eight_weeks_with_error_bounded_by_mean_baseline(
    spark, data_dir
):
    weekly_flags = defaultdict(list)
    for row in read_table_rows(data_dir, "survey_responses"):
        if None not in (
            submitted_at := row["submitted_at"],
            row["occupation"],
            row["growing_stress"],
        ):
            week_start = submitted_at.date() - timedelta(submitted_at.weekday())
            weekly_flags[row["occupation"], week_start].append(
                row["growing_stress"] == "Yes"
            )
    latest_week = max((week_start for _, week_start in weekly_flags), default=None)
    history = defaultdict(list)
    for (occupation, week_start), stress_flags in weekly_flags.items():
        history[occupation] += (
            stress_flags if week_start <= latest_week - timedelta(weeks=4) else []
        )

    forecast_rows = to_tuples(queries.stress_forecast(spark, data_dir))
    assert_same_rows(
        [row[:3] for row in forecast_rows],
        [
            (
                occupation,
                latest_week + timedelta(weeks=offset),
                "future" if offset > 0 else "backtest",
            )
            for occupation, stress_flags in history.items()
            for offset in range(-3, 5)
            if len(stress_flags) >= 100
        ],
    )
    forecast_error = baseline_error = 0
    for occupation, week_start, _, answer_count, actual, predicted in forecast_rows:
        stress_flags = weekly_flags[occupation, week_start]
        assert (answer_count, actual) == (
            len(stress_flags),
            np.mean(stress_flags) if stress_flags else None,
        )
        assert 0 <= predicted <= 1
        forecast_error += answer_count * ((actual or 0) - predicted) ** 2
        baseline_error += (
            answer_count * ((actual or 0) - np.mean(history[occupation])) ** 2
        )
    assert forecast_error <= baseline_error * (
        1.5 if sum(row[3] for row in forecast_rows) < 2000 else 1
    )


def test_backtest_extrapolates_trend_without_data_leakage(spark):
    weekly_stressed_counts = [10 + 5 * week for week in range(12)] + [0] * 4
    rows = [
        response(
            str(at("2025-01-06").date() + timedelta(weeks=week)), occupation="Office"
        )
        | {"growing_stress": "Yes" if respondent < stressed_count else "No"}
        for week, stressed_count in enumerate(weekly_stressed_counts)
        for respondent in range(100)
    ]
    forecast_df = forecast.stress_forecast(
        make_fact_df(spark, rows), "occupation"
    ).orderBy("week_start")
    rates = [row.forecast_rate for row in forecast_df.collect()]
    assert rates[:4] == pytest.approx([0.70, 0.75, 0.80, 0.85], abs=0.01)
    assert max(rates[4:]) < 0.4
