"""Check that each corpus query with a DuckDB equivalent returns the same result."""

import duckdb
import pytest

from tallywell.llm import duckdb_sql, queries
from tests.support import assert_same_table

STATEMENTS = {
    name.removesuffix("_SQL").lower(): sql
    for name, sql in vars(duckdb_sql).items()
    if name.endswith("_SQL")
}


def run_corpus_sql(corpus_dir, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_duckdb_sql(spark, typical_corpus, name):
    expected = run_corpus_sql(typical_corpus, STATEMENTS[name])
    assert_same_table(getattr(queries, name)(spark, typical_corpus), expected)
