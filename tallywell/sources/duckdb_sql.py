"""DuckDB reference SQL that tests use to verify this package's queries."""

from tallywell.duckdb_sql import DATA_LINES, DAY, FACT_ROW, RAW_ROW, typed_row
from tallywell.schema import RAW_COLUMNS

CSV_SCAN_TYPED_SQL = f"SELECT {typed_row(RAW_COLUMNS)} FROM ({DATA_LINES})"

PARQUET_OVERWRITE_SQL = f"SELECT {RAW_ROW} FROM survey_responses"

PARQUET_GLOB_SCAN_SQL = (
    "SELECT * FROM previous_responses UNION ALL SELECT * FROM survey_responses"
)

CREATE_PARTITIONED_TABLE_SQL = f"""
SELECT {DAY} AS event_date, count(*) AS responses FROM survey_responses GROUP BY ALL
"""

TRUNCATE_LOAD_SQL = f"SELECT {RAW_ROW}, {DAY} AS event_date FROM survey_responses"

PARTITION_DATE_SQL = (
    f"SELECT submitted_at AS created_at, {DAY} AS event_date FROM survey_responses"
)

PARTITION_RANGE_SCAN_SQL = f"""
SELECT {FACT_ROW}, {DAY} AS event_date
FROM survey_responses
WHERE submitted_at >= TIMESTAMPTZ '2025-02-28 18:30:00+00'
  AND submitted_at < TIMESTAMPTZ '2025-03-31 18:30:00+00'
"""

SOURCE_TABLE_SCAN_SQL = "SELECT * FROM survey_responses"

MATERIALIZE_VIEW_SQL = "SELECT * FROM survey_responses WHERE growing_stress = 'Yes'"

MATERIALIZE_TABLE_SQL = MATERIALIZE_VIEW_SQL
