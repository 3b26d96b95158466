"""DuckDB reference SQL for this package's queries, used to compute expected results in tests."""

from tallywell.duckdb_sql import FACT_ROW, LONG_ANSWERS, count_if
from tallywell.operators.queries import WAREHOUSE_TABLES
from tallywell.schema import QUESTIONS

FILTER_EQUALS_SQL = f"SELECT {FACT_ROW} FROM survey_responses WHERE treatment = 'Yes'"

FILTER_NOT_NULL_SQL = (
    f"SELECT {FACT_ROW} FROM survey_responses WHERE submitted_at IS NOT NULL"
)

UNION_ALL_SQL = f"""
SELECT 'previous' AS snapshot_name, {FACT_ROW} FROM previous_responses
UNION ALL
SELECT 'current', {FACT_ROW} FROM survey_responses
"""

_ANSWERS_ORDER_BY = ", ".join(f"{question} NULLS LAST" for question in QUESTIONS)
PREVIEW_LIMIT_SQL = f"""
SELECT CAST(row_number() OVER newest AS INT) AS row_no, {FACT_ROW}
FROM survey_responses
WINDOW newest AS (ORDER BY submitted_at DESC NULLS LAST, {_ANSWERS_ORDER_BY})
QUALIFY row_no <= 100
"""

ORDER_BY_DESC_SQL = (
    f"SELECT {FACT_ROW} FROM survey_responses ORDER BY submitted_at DESC NULLS LAST"
)

ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM survey_responses"

_TABLE_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in WAREHOUSE_TABLES
)
TABLE_ROW_COUNTS_SQL = f"""
SELECT *, CAST(row_number() OVER (ORDER BY row_count DESC, table_name) AS INT) AS size_rank
FROM ({_TABLE_COUNTS_SQL})
"""

CHECK_UNIQUE_SQL = """
SELECT response_id AS unique_field, count(*) AS n_records
FROM response_feed WHERE response_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = f"SELECT {FACT_ROW} FROM survey_responses WHERE treatment IS NULL"

CHECK_ACCEPTED_VALUES_SQL = f"""
SELECT question, answer AS found_value, count(*) AS n_records
FROM ({LONG_ANSWERS}) ANTI JOIN answer_codebook USING (question, answer)
WHERE answer IS NOT NULL AND question IN (SELECT question FROM answer_codebook)
GROUP BY ALL
"""

CHECK_RELATIONSHIPS_SQL = """
SELECT country AS orphan_value, count(*) AS n_records
FROM survey_responses ANTI JOIN countries USING (country) WHERE country IS NOT NULL GROUP BY ALL
"""

SNAPSHOT_DIFF_SQL = f"""
SELECT * FROM (
    SELECT * EXCLUDE (snapshot_name),
           {count_if("snapshot_name = 'previous'")} AS old_copies,
           {count_if("snapshot_name = 'current'")} AS new_copies
    FROM ({UNION_ALL_SQL}) GROUP BY ALL
) WHERE old_copies <> new_copies
"""
