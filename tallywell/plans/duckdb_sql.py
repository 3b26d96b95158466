"""DuckDB reference SQL that defines the expected results of this package's queries in tests."""

from tallywell.duckdb_sql import (
    CSV_RECORDS,
    DATA_LINES,
    DAY,
    FACT_ROW,
    GAP,
    LONG_ANSWERS,
    MONTH,
    RAW_ROW,
    CURRENT_MESSAGES,
    SURVEY_FILES,
    csv_fields,
    iso_time,
    typed_row,
)
from tallywell.schema import (
    FACT_COLUMNS,
    HEADER_NAMES,
    QUESTIONS,
    RAW_COLUMNS,
    SNAPSHOT_COLUMNS,
)

CSV_TO_LAKE_SQL = f"SELECT {typed_row(RAW_COLUMNS)} FROM ({DATA_LINES})"

CSV_QUARANTINE_SQL = f"""
SELECT * FROM (
    SELECT export_id, line_no,
           CASE WHEN len(regexp_extract_all(line_text, '"')) % 2 = 1 THEN 'open_quote'
                WHEN line_text = header THEN 'repeated_header'
                WHEN len(fields) < 17 THEN 'too_few_fields'
                WHEN len(fields) > 17 THEN 'too_many_fields'
                WHEN fields[1] <> '' AND {iso_time("fields[1]")} IS NULL THEN 'bad_timestamp'
           END AS reason,
           line_text
    FROM ({DATA_LINES})
    LEFT JOIN (SELECT export_id, line_text AS header FROM survey_csv_lines WHERE line_no = 1)
    USING (export_id)
) WHERE reason IS NOT NULL
"""

_HEADER_POSITIONS = [f"list_position(names, '{name}')" for name in HEADER_NAMES]
CSV_LOAD_BY_NAME_SQL = f"""
WITH records AS (SELECT * FROM ({CSV_RECORDS}) WHERE file_path LIKE 'survey %'),
headers AS (
    SELECT file_id, list_transform(fields, lambda name: lower(trim(name, ' '))) AS names
    FROM records WHERE record_no = 0
)
SELECT file_id, {typed_row(FACT_COLUMNS, _HEADER_POSITIONS)}
FROM records JOIN headers USING (file_id) WHERE record_no > 0
"""

VALIDATED_FILE_LOAD_SQL = rf"""
WITH split AS (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM ({SURVEY_FILES})),
data AS (SELECT *, list_filter(lines[2:], lambda l: trim(l, ' ') <> '') AS data_lines FROM split),
measured AS (
    SELECT *, len(data_lines) AS data_rows,
           len(list_filter(data_lines, lambda l: len({csv_fields("l")}) <> 17)) AS ragged_rows
    FROM data
)
SELECT file_id,
       CASE WHEN data_rows = 0 THEN 'no_rows'
            WHEN file_id > min(file_id) OVER (PARTITION BY file_text) THEN 'duplicate'
            WHEN lower(replace(lines[1], ' ', '')) <> '{",".join(HEADER_NAMES)}' THEN 'bad_header'
            WHEN 20 * ragged_rows > data_rows THEN 'ragged'
            ELSE 'loaded' END AS status,
       data_rows, ragged_rows
FROM measured
"""

LAKE_TRUNCATE_LOAD_SQL = f"SELECT {RAW_ROW}, {DAY} AS event_date FROM survey_responses"

CHANGED_DAYS_REFRESH_SQL = f"""
WITH copies AS (
    SELECT * EXCLUDE (is_new), count(*) FILTER (NOT is_new) AS old, count(*) FILTER (is_new) AS new
    FROM (SELECT *, false AS is_new FROM previous_responses
          UNION ALL SELECT *, true FROM survey_responses)
    GROUP BY ALL
)
SELECT {DAY} AS event_date,
       CAST(sum(old) AS BIGINT) AS old_rows, CAST(sum(new) AS BIGINT) AS new_rows,
       CASE WHEN sum(old) = 0 THEN 'added' WHEN sum(new) = 0 THEN 'dropped'
            WHEN bool_and(old = new) THEN 'kept' ELSE 'rewritten' END AS refresh_action
FROM copies GROUP BY 1
"""

FULL_REFRESH_SQL = f"SELECT {typed_row(FACT_COLUMNS)} FROM ({DATA_LINES})"

_LAYER_METRICS = f"""
count(*) AS row_count, count(DISTINCT {DAY}) AS day_count, max(submitted_at) AS latest_at
"""
REFRESH_RESTART_SQL = f"""
WITH snapshots AS (
    SELECT 'old' AS shows, {_LAYER_METRICS} FROM previous_responses
    UNION ALL SELECT 'new', {_LAYER_METRICS} FROM survey_responses
)
SELECT phase, unnest(layers) AS layer, row_count, day_count, latest_at
FROM (VALUES ('before', 'old', ['lake', 'raw', 'staging', 'mart']),
             ('stopped', 'new', ['lake', 'raw', 'staging']),
             ('stopped', 'old', ['mart']),
             ('finished', 'new', ['lake', 'raw', 'staging', 'mart'])) t(phase, shows, layers)
JOIN snapshots USING (shows)
"""

LAYER_RECONCILIATION_SQL = f"""
SELECT {DAY} AS event_date, count(*) AS lake_rows, count(*) AS raw_rows,
       count(*) AS staging_rows, count(*) AS mart_rows, true AS reconciled
FROM survey_responses GROUP BY 1
"""

STAGING_PASSTHROUGH_SQL = "SELECT * FROM survey_responses"

FACT_PROJECTION_SQL = f"SELECT {FACT_ROW} FROM survey_responses"

CTE_CHAIN_SQL = f"""
SELECT {MONTH} AS month_start, {GAP} FROM survey_responses GROUP BY 1 HAVING at_risk > 0
"""

BUILD_MART_SQL = FACT_PROJECTION_SQL

MODELS_RUN_AND_TEST_SQL = """
SELECT 'staging' AS node, 'view' AS kind, count(*) AS row_count, 'built' AS status
FROM survey_responses
UNION ALL SELECT 'mart', 'table', count(*), 'built' FROM survey_responses
UNION ALL VALUES ('starter_first', 'table', 2, 'built'),
                 ('starter_second', 'view', 1, 'built'),
                 ('unique_starter_first', 'test', 0, 'pass'),
                 ('not_null_starter_first', 'test', 1, 'fail'),
                 ('unique_starter_second', 'test', 0, 'pass'),
                 ('not_null_starter_second', 'test', 0, 'pass')
"""

_NORMALIZED_ANSWERS = ", ".join(
    f"trim(nfc_normalize({q}), ' ' || chr(160)) AS {q}" for q in QUESTIONS
)
_STANDARDIZED_ANSWERS = ", ".join(
    f"""coalesce(
        (SELECT answer FROM answer_codebook WHERE question = '{q}' AND spelling = lower(tidy.{q})),
        CASE WHEN lower({q}) NOT IN ('', 'na', 'n/a') THEN {q} END) AS {q}"""
    for q in QUESTIONS
)
STAGING_STANDARDIZED_SQL = f"""
SELECT submitted_at AS created_at, {_STANDARDIZED_ANSWERS}
FROM (SELECT submitted_at, {_NORMALIZED_ANSWERS} FROM survey_responses) tidy
"""

DAILY_ANSWER_SUMMARY_SQL = f"""
SELECT {DAY} AS event_date, question, answer, count(*) AS responses
FROM ({LONG_ANSWERS}) GROUP BY ALL
"""

FEED_UPSERT_SQL = f"""
SELECT response_id, message_id, received_at, {FACT_ROW} FROM ({CURRENT_MESSAGES})
"""

RESPONSE_HISTORY_SQL = f"""
SELECT response_id, message_id, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY response_id ORDER BY received_at, message_id)
       AS valid_to,
       {FACT_ROW}
FROM (SELECT DISTINCT * FROM response_feed WHERE response_id IS NOT NULL)
QUALIFY withdrawn IS NOT TRUE AND valid_to IS DISTINCT FROM valid_from
"""

_MASKED_COLUMNS = ", ".join(
    f"CASE WHEN NOT erased THEN {old} END AS {new}"
    for old, new in zip(SNAPSHOT_COLUMNS, FACT_COLUMNS, strict=True)
)
WITHDRAWAL_ERASURE_SQL = f"""
SELECT message_id, response_id, received_at, withdrawn, erased, {_MASKED_COLUMNS} FROM (
    SELECT DISTINCT *, EXISTS (
        FROM response_feed later
        WHERE later.withdrawn AND later.response_id = own.response_id
          AND (later.received_at, later.message_id) >= (own.received_at, own.message_id)
    ) AS erased
    FROM response_feed own
)
"""

_COLUMNS_AS_VARCHAR = ", ".join(f"CAST({name} AS VARCHAR)" for name in SNAPSHOT_COLUMNS)
PUBLISHED_MODEL_TESTS_SQL = f"""
WITH layouts(model, names) AS (
    VALUES ('staging', {list(SNAPSHOT_COLUMNS)}), ('mart', {list(FACT_COLUMNS)})
), cells AS (
    SELECT model, unnest(names) AS column_name, unnest(texts) AS value, true AS present
    FROM (SELECT 'staging' AS model, [{_COLUMNS_AS_VARCHAR}] AS texts FROM survey_responses
          UNION ALL SELECT 'mart', [{_COLUMNS_AS_VARCHAR}] FROM previous_responses)
    JOIN layouts USING (model)
), tests AS (
    SELECT * FROM (SELECT model, unnest(names) AS column_name FROM layouts),
                  unnest(['not_null', 'accepted_values', 'relationships']) t(test_name)
    WHERE CASE test_name
        WHEN 'not_null' THEN true
        WHEN 'relationships' THEN column_name = 'country'
        ELSE column_name <> 'country' AND column_name IN {QUESTIONS}
             AND column_name IN (SELECT question FROM answer_codebook) END
), judged AS (
    SELECT *, present AND CASE test_name
        WHEN 'not_null' THEN value IS NULL
        WHEN 'relationships' THEN value NOT NULL AND value NOT IN (SELECT country FROM countries)
        ELSE value NOT NULL
             AND NOT EXISTS (FROM answer_codebook WHERE question = column_name AND answer = value)
        END AS fails
    FROM tests LEFT JOIN cells USING (model, column_name)
)
SELECT model, test_name, column_name, count(present) AS tested_rows,
       count(*) FILTER (fails) AS failing_rows,
       count(DISTINCT value) FILTER (fails) AS failing_values,
       CASE WHEN failing_rows = 0 THEN 'pass' ELSE 'fail' END AS status
FROM judged GROUP BY model, test_name, column_name
"""
