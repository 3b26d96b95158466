"""Queries that fit each model on a dataset directory with its default parameters."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallywell.learning import effects, forecast, imputation, segments, treatment
from tallywell.scratch import scratch_folder
from tallywell.sources.dataset import read_fact, read_table

TEST_FROM = datetime(2025, 5, 1, tzinfo=UTC)


def treatment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the treatment model, and score every response with it."""
    fact = read_fact(spark, data_dir)
    return treatment.train_and_score(fact, TEST_FROM, scratch_folder(spark)).scored


def treatment_model_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the treatment model's calibration on held-out responses."""
    return treatment.calibration(treatment_model(spark, data_dir))


def treatment_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each answer's effect on the odds of treatment, controlling for the others."""
    return effects.treatment_effects(read_fact(spark, data_dir))


def treatment_model_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a treatment model with leave-one-region-out cross-validation."""
    countries = read_table(spark, data_dir, "countries")
    return effects.cross_validate_by_region(read_fact(spark, data_dir), countries)


def impute_missing_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every response, with missing work interest imputed from its other answers."""
    fact = read_fact(spark, data_dir)
    return imputation.impute_answers(fact, "work_interest", ("Yes", "No", "Maybe"))


def respondent_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster responses into four behavioural segments, each with its most frequent answers."""
    return segments.respondent_segments(read_fact(spark, data_dir))


def stress_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each occupation's weekly stress rate four weeks ahead, with a backtest."""
    return forecast.stress_forecast(read_fact(spark, data_dir), "occupation")
