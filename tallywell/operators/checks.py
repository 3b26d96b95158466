"""Data quality checks. Each returns its violations, so an empty result means the check passed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.measures import response_count
from tallywell.operators.grouping import count_answers
from tallywell.operators.relational import filter_not_null


class DataTestError(Exception):
    """Raised when a data quality check required by a job finds violations."""


def check_unique(rows: DataFrame, column: str) -> DataFrame:
    """Return the duplicate non-null values of `column` as `unique_field` and `n_records`."""
    return (
        filter_not_null(rows, column)
        .groupBy(F.col(column).alias("unique_field"))
        .agg(response_count("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_not_null(rows: DataFrame, column: str) -> DataFrame:
    """Return the rows where `column` is null. Empty strings and `NA` do not count as null."""
    return rows.filter(F.col(column).isNull())


def check_accepted_values(responses: DataFrame, codebook: DataFrame) -> DataFrame:
    """Return answers with no exact codebook match as `question`, `found_value` and `n_records`.

    Null answers and questions missing from the codebook are ignored.
    """
    accepted = codebook.select(
        "question", "answer", F.lit(True).alias("accepted")
    ).distinct()
    # Avoid semi and anti joins: the optimizer would push them below the aggregation, where they
    # would probe once per response and question.
    return (
        filter_not_null(count_answers(responses), "answer")
        .join(codebook.select("question").distinct(), "question")
        .join(accepted, ["question", "answer"], "left")
        .filter(F.col("accepted").isNull())
        .selectExpr("question", "answer AS found_value", "responses AS n_records")
    )


def check_relationships(rows: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """Return the non-null foreign keys missing from `parents` as `orphan_value` and `n_records`."""
    parent_keys = parents.select(F.col(column).alias("parent_value")).distinct()
    return (
        filter_not_null(rows, column)
        .groupBy(F.col(column).alias("orphan_value"))
        .agg(response_count("n_records"))
        .join(parent_keys, F.col("orphan_value") == F.col("parent_value"), "left")
        .filter(F.col("parent_value").isNull())
        .drop("parent_value")
    )


def require_primary_key(rows: DataFrame, column: str) -> None:
    """Raise `DataTestError` if `column` contains duplicates or nulls."""
    duplicates = check_unique(rows, column).select("unique_field")
    violation = duplicates.union(check_not_null(rows, column).select(column)).first()
    if violation is not None:
        raise DataTestError(
            f"{column} is no key: it is repeated or null, as with {violation[0]}"
        )
