"""Entry points that run each analysis on a dataset directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tallywell.analysis import (
    adjusted,
    associations,
    gaps,
    interventions,
    patterns,
    reliability,
    weighting,
)
from tallywell.sources.dataset import read_fact, read_table


def priority_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each country's top three occupations by the treatment gap's lower confidence bound."""
    return gaps.priority_segments(read_fact(spark, data_dir))


def treatment_gap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's treatment gap with a 95% confidence interval."""
    return gaps.gap_intervals(read_fact(spark, data_dir), ["country"])


def standardized_stress_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's stress rate, standardized by gender and occupation."""
    return adjusted.standardized_stress_rates(read_fact(spark, data_dir))


def treatment_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute crude and adjusted treatment odds ratios for history, stress and access factors."""
    return adjusted.treatment_odds_ratios(read_fact(spark, data_dir))


def care_access_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's treatment uplift if everyone knew of care options."""
    return adjusted.care_access_uplift(read_fact(spark, data_dir))


def question_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the association matrix of all questions."""
    codebook = read_table(spark, data_dir, "answer_codebook")
    return associations.question_associations(read_fact(spark, data_dir), codebook)


def untreated_answer_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent answer combinations among stressed respondents, with their treatment gaps."""
    return patterns.untreated_patterns(read_fact(spark, data_dir))


def raking_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute raking weights that calibrate each country's sample to its population."""
    targets = read_table(spark, data_dir, "population_targets")
    return weighting.raking_weights(read_fact(spark, data_dir), targets)


def weighted_stress_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's raked stress rate, effective sample size and standard error."""
    targets = read_table(spark, data_dir, "population_targets")
    return weighting.weighted_stress(read_fact(spark, data_dir), targets)


def symptom_scale_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the internal consistency of the items in the symptom score."""
    return reliability.scale_reliability(read_fact(spark, data_dir))


def intervention_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervention that would most reduce the treatment gap per country and occupation."""
    countries = read_table(spark, data_dir, "countries")
    return interventions.intervention_plan(read_fact(spark, data_dir), countries)
