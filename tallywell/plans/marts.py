"""Optional models built on the fact table. Publishing a model overwrites its previous version."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.answers import tidy_text
from tallywell.functions.times import utc_day
from tallywell.operators.checks import require_primary_key
from tallywell.operators.grouping import count_answers
from tallywell.operators.joins import look_up_answers
from tallywell.operators.keys import attach_key, build_dimension
from tallywell.plans.models import relation
from tallywell.reports.breakdowns import treatment_gap
from tallywell.reports.rollups import dashboard_cube
from tallywell.reports.trends import stress_trend
from tallywell.schema import DEMOGRAPHICS, FACT_COLUMNS, QUESTIONS, questions_except
from tallywell.sources.warehouse import materialize_table, create_view, quoted

# Lowercase values treated as a missing answer, unless the codebook maps them.
MISSING_ANSWER_VALUES = ("", "na", "n/a")


def standardize_answers(fact_df: DataFrame, codebook_df: DataFrame) -> DataFrame:
    """Normalize answer text and map each known spelling to its canonical value.

    Unmapped answers keep their normalized text, except `MISSING_ANSWER_VALUES`, which become null.
    No rows are dropped. Nearly all answers are already canonical and skip normalization.
    """
    spellings_df = codebook_df.selectExpr(
        "question", "spelling AS text", "answer AS entry"
    )
    is_canonical = F.col("text") == F.lower(tidy_text(F.col("entry")))
    canonical_df = spellings_df.filter(is_canonical).withColumn("text", F.col("entry"))

    normalized_df = look_up_answers(fact_df, canonical_df).withColumns(
        {q: F.when(F.isnull(f"{q}_entry"), tidy_text(F.col(q))) for q in QUESTIONS}
    )
    keyed_df = normalized_df.select(
        "created_at",
        *(column for q in QUESTIONS for column in _lookup_key_and_fallback(q)),
    )
    return look_up_answers(keyed_df, spellings_df).select(
        "created_at",
        *(F.coalesce(f"{q}_entry", f"{q}_fallback").alias(q) for q in QUESTIONS),
    )


def _lookup_key_and_fallback(question: str) -> tuple[Column, Column]:
    """Return the lookup key (null for a canonical answer) and the fallback for an unmatched key."""
    canonical = F.col(f"{question}_entry")
    normalized = F.col(question)
    is_answer = ~F.array_contains(
        F.lit(list(MISSING_ANSWER_VALUES)), F.lower(normalized)
    )
    fallback = F.when(is_answer, normalized).otherwise(canonical)
    return F.lower(normalized).alias(question), fallback.alias(f"{question}_fallback")


def publish_standardized(
    fact_df: DataFrame, codebook_df: DataFrame, database: str
) -> DataFrame:
    """Materialize standardized answers as `stg_standardized`, leaving the raw table unchanged."""
    return materialize_table(
        standardize_answers(fact_df, codebook_df), f"{database}.stg_standardized"
    )


def publish_daily_summary(fact_df: DataFrame, database: str) -> DataFrame:
    """Materialize response counts per `event_date`, `question` and `answer` as `daily_answers`."""
    summary_df = count_answers(
        fact_df.withColumn("event_date", utc_day("created_at")), ["event_date"]
    )
    return materialize_table(summary_df, f"{database}.daily_answers")


def publish_cube(fact_df: DataFrame, database: str) -> DataFrame:
    """Materialize the key metrics for every combination of filters as `dashboard_cube`."""
    return materialize_table(dashboard_cube(fact_df), f"{database}.dashboard_cube")


def publish_dashboard(fact_df: DataFrame, database: str) -> dict[str, DataFrame]:
    """Materialize all the tables that the dashboard imports, and return them keyed by name."""
    reports = {
        "stress_trend": stress_trend(fact_df),
        "treatment_gap": treatment_gap(fact_df, ["country", "occupation"]),
    }
    return {
        "daily_answers": publish_daily_summary(fact_df, database),
        "dashboard_cube": publish_cube(fact_df, database),
        **{
            name: materialize_table(df, f"{database}.{name}")
            for name, df in reports.items()
        },
    }


def publish_monthly_gap(spark: SparkSession, database: str) -> DataFrame:
    """Publish the treatment gap per UTC month as `monthly_gap`, a view over the fact table."""
    query = f"""
        WITH at_risk AS (
            SELECT date_from_unix_date(int(floor(unix_seconds(created_at) / 86400))) AS utc_day,
                   treatment
            FROM {quoted(relation(database, "mart"))}
            WHERE growing_stress = 'Yes' AND treatment IS NOT NULL
        ), months AS (
            SELECT trunc(utc_day, 'month') AS month_start,
                   count(*) AS at_risk,
                   count_if(treatment = 'No') AS untreated
            FROM at_risk
            GROUP BY ALL
        )
        SELECT *, untreated / at_risk AS gap_rate FROM months
    """
    return create_view(spark, query, f"{database}.monthly_gap")


class StarSchema(NamedTuple):
    """The materialized fact and dimension tables of the star schema."""

    facts: DataFrame
    demographics: DataFrame
    answers: DataFrame

    def flattened(self) -> DataFrame:
        """Denormalize the fact table by joining it to both dimensions."""
        joined_df = self.facts.join(self.demographics, "demographic_key")
        return joined_df.join(self.answers, "answer_key").select(
            "demographic_key", "answer_key", *FACT_COLUMNS
        )


def publish_star(fact_df: DataFrame, database: str) -> StarSchema:
    """Publish demographic and answer dimensions and a narrow fact table of foreign keys.

    Both dimensions' primary keys are validated before the fact table is overwritten.
    """

    def publish_dimension(table: str, columns: tuple[str, ...], key: str) -> DataFrame:
        dimension_df = materialize_table(
            build_dimension(fact_df, columns, key), f"{database}.{table}"
        )
        require_primary_key(dimension_df, key)
        return dimension_df

    demographics_df = publish_dimension(
        "dim_demographics", DEMOGRAPHICS, "demographic_key"
    )
    answers_df = publish_dimension(
        "dim_answers", questions_except(*DEMOGRAPHICS), "answer_key"
    )
    keyed_df = attach_key(
        attach_key(fact_df, demographics_df, "demographic_key"),
        answers_df,
        "answer_key",
    )
    fact_keys_df = keyed_df.select("created_at", "demographic_key", "answer_key")
    return StarSchema(
        materialize_table(fact_keys_df, f"{database}.fct_response_keys"),
        demographics_df,
        answers_df,
    )
