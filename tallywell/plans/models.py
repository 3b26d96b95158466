"""Warehouse models and their data tests.

`staging` is a passthrough view of the raw table, and `mart` materializes it with fact-table column
names. The two starter models are a two-row template for new models. They also verify on each
nightly run that the tests can fail: the first one intentionally contains a null id.
"""

import logging
from collections.abc import Collection, Iterable
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallywell.operators.checks import check_not_null, check_unique
from tallywell.operators.relational import create_literal_df
from tallywell.schema import FACT_COLUMNS, FACT_SCHEMA, as_fact, response_column_mapping
from tallywell.sources.warehouse import (
    register_parquet_table,
    create_database,
    create_partitioned_table,
    is_unregistered_table,
    materialize_table,
    create_view,
    quoted,
    read_catalog_table,
    table_location,
)

log = logging.getLogger(__name__)

RAW_TABLE = "raw_responses"


class Model(NamedTuple):
    """A model's materialization type (`view` or `table`) and relation name."""

    kind: str
    relation: str


# Listed in dependency order.
MODELS = {
    "staging": Model("view", "stg_responses"),
    "mart": Model("table", "fct_responses"),
    "starter_first": Model("table", "starter_first"),
    "starter_second": Model("view", "starter_second"),
}

CHECKS = {"unique": check_unique, "not_null": check_not_null}

# Each data test is a (check, model, column) tuple.
DATA_TESTS = (
    ("unique", "starter_first", "id"),
    ("not_null", "starter_first", "id"),
    ("unique", "starter_second", "id"),
    ("not_null", "starter_second", "id"),
)


def raw_table_name(database: str) -> str:
    """Return the qualified name of a database's raw table."""
    return f"{database}.{RAW_TABLE}"


def relation(database: str, model: str) -> str:
    """Return the qualified name of a model's table or view."""
    return f"{database}.{MODELS[model].relation}"


def read_model(spark: SparkSession, database: str, model: str) -> DataFrame:
    """Read a published model from the catalog."""
    return read_catalog_table(spark, relation(database, model))


def open_database(spark: SparkSession, database: str) -> None:
    """Create the database if needed and register any layers written by an earlier session.

    With a persistent metastore, those layers are already registered.
    """
    create_database(spark, database)
    if is_unregistered_table(spark, raw_table_name(database)):
        create_partitioned_table(spark, raw_table_name(database))
        build_staging(spark, database)
    mart_table = relation(database, "mart")
    if is_unregistered_table(spark, mart_table):
        register_parquet_table(
            spark, mart_table, table_location(spark, mart_table), FACT_SCHEMA
        )


def fact_projection(staging: DataFrame) -> DataFrame:
    """Select the fact table's 17 columns without filtering or cleaning any rows."""
    return as_fact(staging).select(*FACT_COLUMNS)


def build_staging(spark: SparkSession, database: str) -> DataFrame:
    """Create a view of the raw table's response columns, excluding its partition columns."""
    raw_table = raw_table_name(database)
    columns = response_column_mapping(
        read_catalog_table(spark, raw_table).columns, FACT_COLUMNS
    )
    query = f"SELECT {', '.join(map(quoted, columns))} FROM {quoted(raw_table)}"
    return create_view(spark, query, relation(database, "staging"))


def build_mart(spark: SparkSession, database: str) -> DataFrame:
    """Materialize the fact table from the staging view, overwriting the previous version."""
    fact_df = fact_projection(read_model(spark, database, "staging"))
    return materialize_table(fact_df, relation(database, "mart"))


def build_models(
    spark: SparkSession, database: str, select: Collection[str] = ("staging", "mart")
) -> None:
    """Build the selected `MODELS`."""
    if unknown := set(select) - set(MODELS):
        raise ValueError(
            f"Unknown models {sorted(unknown)}: choose from {list(MODELS)}"
        )
    starter_table = relation(database, "starter_first")
    if "staging" in select:
        build_staging(spark, database)
    if "mart" in select:
        build_mart(spark, database)
    if "starter_first" in select:
        materialize_table(
            create_literal_df(spark, [(1,), (None,)], "id bigint"), starter_table
        )
    if "starter_second" in select:
        query = f"SELECT id FROM {quoted(starter_table)} WHERE id = 1"
        create_view(spark, query, relation(database, "starter_second"))


def run_and_test(
    spark: SparkSession,
    database: str,
    tests: Iterable[tuple[str, str, str]] = DATA_TESTS,
) -> DataFrame:
    """Build all models, run every test, and return one report row per model and per test.

    `row_count` counts a model's rows or a test's violations. A test's `status` is `pass`, `fail`,
    or `error` if it could not run. Failures and errors do not stop other tests or roll back models.
    """
    build_models(spark, database, MODELS)
    results = [
        (name, model.kind, read_model(spark, database, name).count(), "built")
        for name, model in MODELS.items()
    ]
    for check, model, column in tests:
        try:
            violation_count = CHECKS[check](
                read_model(spark, database, model), column
            ).count()
            status = "fail" if violation_count else "pass"
        except PySparkException:
            log.exception("The test %s of %s.%s could not run", check, model, column)
            violation_count, status = None, "error"
        results.append((f"{check}_{model}", "test", violation_count, status))
    schema = "node string, kind string, row_count bigint, status string"
    return create_literal_df(spark, results, schema)


def all_tests_passed(report: DataFrame) -> bool:
    """Return whether a `run_and_test` report has no test failures or errors."""
    return report.filter("status IN ('fail', 'error')").isEmpty()
