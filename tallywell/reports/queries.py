"""Entry points that run the reports on a dataset directory with default parameters."""

from pyspark.sql import DataFrame, SparkSession

from tallywell.plans.marts import publish_cube
from tallywell.reports import breakdowns, extracts, rollups, trends
from tallywell.scratch import scratch_folder
from tallywell.sources.dataset import read_fact, read_table
from tallywell.sources.warehouse import scratch_database


def response_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down answers to the treatment question by country and gender."""
    fact = read_fact(spark, data_dir)
    return breakdowns.response_breakdown(fact, ["country", "gender"], "treatment")


def treatment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of stressed respondents without treatment, by country and occupation."""
    return breakdowns.treatment_gap(
        read_fact(spark, data_dir), ["country", "occupation"]
    )


def mood_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate mood swings by occupation and self-employment status."""
    return breakdowns.mood_crosstab(
        read_fact(spark, data_dir), ["occupation", "self_employed"]
    )


def care_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stressed respondents at each stage of the care funnel, by occupation."""
    return breakdowns.care_funnel(read_fact(spark, data_dir), ["occupation"])


def indoor_days_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stress and social weakness rates by time spent indoors."""
    return breakdowns.indoor_days_outcomes(read_fact(spark, data_dir))


def symptom_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the symptom score distribution per country."""
    return breakdowns.symptom_burden(read_fact(spark, data_dir), ["country"])


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the key measures for every combination of dashboard filters."""
    return publish_cube(read_fact(spark, data_dir), scratch_database(spark))


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up responses, coverage and stress to country, region and world level for the map."""
    countries = read_table(spark, data_dir, "countries")
    return rollups.region_rollup(read_fact(spark, data_dir), countries)


def stress_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily, weekly and monthly stress rate."""
    return trends.stress_trend(read_fact(spark, data_dir))


def stress_rolling_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's stress rate over a trailing 28-day window."""
    return trends.rolling_stress_rate(read_fact(spark, data_dir), "country")


def stress_month_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag statistically significant month-over-month changes in each country's stress rate."""
    return trends.detect_monthly_shifts(read_fact(spark, data_dir), "country")


def stress_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the slope of the stress rate trend per occupation."""
    return trends.trend_slopes(read_fact(spark, data_dir), "occupation")


def public_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stress and treatment counts as CSV, with a minimum group size of ten."""
    return extracts.publish_extract(read_fact(spark, data_dir), scratch_folder(spark))
