"""Run data quality tests on the published survey models without rebuilding or modifying them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.operators.checks import check_accepted_values, check_relationships
from tallywell.operators.relational import union_with_source
from tallywell.plans.models import read_model
from tallywell.schema import as_fact, questions_except

SURVEY_MODELS = ("staging", "mart")


def check_models(
    spark: SparkSession,
    database: str,
    codebook_df: DataFrame,
    countries_df: DataFrame,
    models: Sequence[str] = SURVEY_MODELS,
) -> DataFrame:
    """Return all test results for `models`. Raises `FileNotFoundError` if a model is missing.

    Every column gets a `not_null` test. Each question in the codebook gets an `accepted_values`
    test, except `country`, which gets a `relationships` test against `countries_df`.
    """
    model_dfs = {model: read_model(spark, database, model) for model in models}
    results = {
        model: _run_model_tests(df, codebook_df, countries_df)
        for model, df in model_dfs.items()
    }
    return union_with_source(results, "model")


def _run_model_tests(
    df: DataFrame, codebook_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    tests = {
        "not_null": _count_nulls(df),
        "accepted_values": _count_unaccepted_values(as_fact(df), codebook_df),
        "relationships": _count_orphans(as_fact(df), countries_df),
    }
    failing_rows = F.coalesce("failing_rows", F.lit(0))
    return union_with_source(tests, "test_name").select(
        "test_name",
        "column_name",
        F.lit(df.count()).cast("bigint").alias("tested_rows"),
        failing_rows.alias("failing_rows"),
        "failing_values",
        F.when(failing_rows == 0, "pass").otherwise("fail").alias("status"),
    )


def _count_nulls(df: DataFrame) -> DataFrame:
    null_counts_df = df.agg(
        *(F.count_if(F.isnull(name)).alias(name) for name in df.columns)
    )
    unpivoted_df = null_counts_df.unpivot([], None, "column_name", "failing_rows")
    return unpivoted_df.withColumn("failing_values", F.lit(0).cast("bigint"))


def _count_unaccepted_values(fact_df: DataFrame, codebook_df: DataFrame) -> DataFrame:
    accepted_df = codebook_df.filter(
        F.col("question").isin(*questions_except("country"))
    )
    violations_df = check_accepted_values(fact_df, accepted_df)
    return (
        accepted_df.select("question")
        .unionByName(violations_df, allowMissingColumns=True)
        .groupBy(F.col("question").alias("column_name"))
        .agg(
            F.sum("n_records").alias("failing_rows"),
            F.count("n_records").alias("failing_values"),
        )
    )


def _count_orphans(fact_df: DataFrame, countries_df: DataFrame) -> DataFrame:
    return check_relationships(fact_df, countries_df, "country").agg(
        F.lit("country").alias("column_name"),
        F.sum("n_records").alias("failing_rows"),
        F.count("*").alias("failing_values"),
    )
