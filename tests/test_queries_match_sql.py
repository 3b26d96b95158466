"""Tests that every query with a DuckDB reference statement returns exactly the same result."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tallywell.catalogue import PACKAGES, all_queries
from tests.support import assert_same_table, run_sql

MODULES = [f"tallywell.{package}.duckdb_sql" for package in PACKAGES]
STATEMENTS = {
    name.removesuffix("_SQL").lower(): sql
    for module in filter(find_spec, MODULES)
    for name, sql in vars(import_module(module)).items()
    if name.endswith("_SQL")
}
QUERIES_REQUIRING_CSV = {"csv_file_profile", "csv_scan_inferred"}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, datasets, data_dir, name):
    query = all_queries()[name]
    if name in QUERIES_REQUIRING_CSV and data_dir == datasets["empty"]:
        with pytest.raises(FileNotFoundError):
            query(spark, data_dir)
    else:
        assert_same_table(query(spark, data_dir), run_sql(data_dir, STATEMENTS[name]))
