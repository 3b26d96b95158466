"""DuckDB reference SQL that defines the expected results of this package's queries in tests."""

from tallywell.duckdb_sql import (
    ANSWERS,
    CSV_FILES,
    CSV_RECORDS,
    DATA_LINES,
    DAY,
    LONG_ANSWERS,
    MONTH,
    SURVEY_FILES,
    count_if,
    csv_fields,
    iso_time,
    utc_day,
)
from tallywell.schema import HEADER_NAMES, QUESTIONS

CSV_FILE_PROFILE_SQL = f"""
SELECT file_id, file_path AS file_name, {count_if("record_no > 0")} AS row_count,
       CAST(coalesce(max(len(fields)) FILTER (record_no = 0), 0) AS INT) AS column_count
FROM ({CSV_FILES}) LEFT JOIN ({CSV_RECORDS}) USING (file_id, file_path)
GROUP BY ALL
"""

CSV_FILE_PREVIEW_SQL = f"""
SELECT file_id, CAST(record_no AS INT) AS record_no, fields AS field_values
FROM ({CSV_RECORDS}) WHERE record_no BETWEEN 1 AND 5
"""

CSV_SCAN_INFERRED_SQL = rf"""
WITH records AS ({CSV_RECORDS}),
columns AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
    FROM records WHERE record_no = 0
),
cells AS (
    SELECT columns.*, record_no,
           CASE WHEN fields[column_no] NOT IN ('', 'NA', 'N/A') THEN fields[column_no] END AS v
    FROM columns LEFT JOIN (SELECT * FROM records WHERE record_no > 0) USING (file_id)
),
typed AS (
    SELECT file_id, column_no, column_name, count(record_no) - count(v) AS missing_values,
           min(TRY_CAST(v AS DOUBLE)) AS low, max(TRY_CAST(v AS DOUBLE)) AS high,
           CASE WHEN count(v) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(v, '[+-]?\d+'))
                     AND count(TRY_CAST(v AS BIGINT)) = count(v) THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                     THEN 'double'
                WHEN bool_and(lower(v) IN ('true', 'false')) THEN 'boolean'
                ELSE 'string' END AS inferred_type
    FROM cells GROUP BY 1, 2, 3
)
SELECT file_id, CAST(column_no AS INT) AS column_no, column_name, inferred_type, missing_values,
       CASE WHEN inferred_type IN ('bigint', 'double') THEN low END AS min_number,
       CASE WHEN inferred_type IN ('bigint', 'double') THEN high END AS max_number
FROM typed
"""

CSV_HEADER_CHECK_SQL = rf"""
WITH lines AS (
    SELECT file_id, regexp_split_to_array(body, '\r?\n')[1] AS line FROM ({SURVEY_FILES})
),
headers AS (
    SELECT file_id, {list(HEADER_NAMES)} AS expected,
           CASE WHEN line = '' THEN []
                ELSE list_transform({csv_fields("line")}, lambda n: lower(trim(n, ' "')))
           END AS names
    FROM lines
)
SELECT file_id,
       CASE WHEN names = [] THEN 'empty' WHEN names = expected THEN 'match'
            WHEN list_sort(names) = list_sort(expected) THEN 'reordered'
            ELSE 'different' END AS status,
       list_filter(expected, lambda n: NOT list_contains(names, n)) AS missing_names,
       list_filter(names, lambda n: NOT list_contains(expected, n)) AS extra_names
FROM headers
"""

CSV_LOAD_AUDIT_SQL = f"""
SELECT export_id, count(*) AS total_lines,
       {count_if("line_no <> 1 AND fields IS NULL")} AS blank_lines,
       count(fields) AS loaded_rows,
       {count_if("len(fields) < 17")} AS short_rows,
       {count_if("len(fields) > 17")} AS long_rows,
       {count_if("fields[1] = ''")} AS empty_times,
       {count_if("fields[1] <> '' AND instant IS NULL")} AS lost_times,
       min(instant) AS first_at, max(instant) AS last_at
FROM survey_csv_lines
LEFT JOIN (SELECT *, {iso_time("fields[1]")} AS instant FROM ({DATA_LINES}))
USING (export_id, line_no)
GROUP BY ALL
"""

PARSE_TIMESTAMP_SQL = rf"""
WITH attempts AS (
    SELECT export_id, line_no, t, {iso_time("t")} AS iso,
           CASE WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{{4}} \d\d?:\d\d')
                THEN timezone('UTC', try_strptime(t, '%m/%d/%Y %H:%M')) END AS slash,
           CASE WHEN regexp_full_match(t, '\d\d?\.\d\d?\.\d{{4}} \d\d?:\d\d:\d\d')
                THEN timezone('UTC', try_strptime(t, '%d.%m.%Y %H:%M:%S')) END AS dotted
    FROM (SELECT *, fields[1] AS t FROM ({DATA_LINES}))
)
SELECT export_id, line_no,
       CASE WHEN t = '' THEN 'empty' WHEN iso IS NOT NULL THEN 'iso'
            WHEN slash IS NOT NULL THEN 'slash' WHEN dotted IS NOT NULL THEN 'dotted'
            ELSE 'invalid' END AS time_format,
       coalesce(iso, slash, dotted) AS created_at,
       {utc_day("coalesce(iso, slash, dotted)")} AS event_date
FROM attempts
"""

COLUMN_PROFILE_SQL = f"""
SELECT question,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count,
       CAST(coalesce(sum(n) FILTER (answer IS NULL), 0) AS BIGINT) AS null_count,
       count(answer) AS distinct_values,
       CAST(max(length(answer)) AS INT) AS max_length,
       first(answer ORDER BY n DESC, answer) FILTER (answer IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (answer IS NOT NULL), 0) AS top_count
FROM (SELECT unnest({list(QUESTIONS)}) AS question)
LEFT JOIN (SELECT question, answer, count(*) AS n FROM ({LONG_ANSWERS}) GROUP BY ALL)
USING (question)
GROUP BY question
"""

REPEATED_RESPONSES_SQL = """
SELECT * RENAME (submitted_at AS created_at), count(*) AS copies
FROM survey_responses GROUP BY ALL HAVING count(*) > 1
"""

DAILY_VOLUME_CHECK_SQL = f"""
WITH days AS (SELECT {DAY} AS event_date, count(*) AS n FROM survey_responses GROUP BY 1),
calendar AS (
    SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE)
           AS event_date
    FROM days
),
compared AS (
    SELECT event_date, coalesce(n, 0) AS responses,
           CASE WHEN count(*) OVER week = 7 THEN quantile_disc(coalesce(n, 0), 0.5) OVER week END
           AS baseline
    FROM calendar LEFT JOIN days USING (event_date)
    WINDOW week AS (ORDER BY event_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *, CASE WHEN responses = 0 THEN 'missing' WHEN responses > 2 * baseline THEN 'high'
               WHEN responses < baseline / 2 THEN 'low' ELSE 'ok' END AS status
FROM compared
"""

ANSWER_DRIFT_SQL = f"""
WITH months AS (SELECT {MONTH} AS month, count(*) AS responses FROM survey_responses GROUP BY 1),
shares AS (
    SELECT question, month, answer, n / responses AS share
    FROM (SELECT question, {MONTH} AS month, answer, count(*) AS n
          FROM ({LONG_ANSWERS}) GROUP BY ALL)
    JOIN months USING (month)
),
changes AS (
    SELECT question, month, answer, sum(share) AS change, greatest(max(share), 0) AS share
    FROM (SELECT * FROM shares UNION ALL
          SELECT question, CAST(month + INTERVAL 1 MONTH AS DATE), answer, -share FROM shares)
    GROUP BY ALL
)
SELECT question, month AS month_start, responses, sum(abs(change)) / 2 AS drift,
       coalesce(sum(share) FILTER (answer IS NULL), 0) AS null_share
FROM changes JOIN months USING (month)
WHERE month - INTERVAL 1 MONTH IN (SELECT month FROM months)
GROUP BY ALL
"""

BREAKOFF_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT {n} AS question_no, '{question}' AS question, count(*) AS reached,
           {count_if(f"answers[{n}] IS NULL AND list_count(answers[{n}:]) > 0")} AS skipped,
           {count_if(f"list_count(answers[{n}:]) = 0")} AS broke_off,
           broke_off / nullif(reached, 0) AS breakoff_rate
    FROM (SELECT [{ANSWERS}] AS answers FROM survey_responses)
    WHERE {n} = 1 OR list_count(answers[{n - 1}:]) > 0
    """ for n, question in enumerate(QUESTIONS, 1))

COMMON_ANSWER_PROFILES_SQL = """
SELECT * EXCLUDE (submitted_at, gender, country, occupation), count(*) AS responses
FROM survey_responses
GROUP BY ALL HAVING 1000 * count(*) >= (SELECT count(*) FROM survey_responses)
"""
