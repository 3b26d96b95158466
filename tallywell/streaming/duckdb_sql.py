"""DuckDB reference SQL that defines the expected results of this package's queries for tests."""

from tallywell.duckdb_sql import DAY, GAP, CURRENT_MESSAGES, STRESS, TREATED

STREAM_FEED_INGEST_SQL = f"""
SELECT DISTINCT message_id, response_id, received_at, withdrawn, submitted_at AS created_at,
       {DAY} AS event_date,
       CASE WHEN submitted_at IS NULL THEN 'undated' WHEN submitted_at > received_at THEN 'future'
            WHEN submitted_at < received_at - INTERVAL 24 HOUR THEN 'late'
            ELSE 'on_time' END AS arrival
FROM response_feed
"""

STREAM_STRESS_MONITOR_SQL = f"""
SELECT {DAY} AS event_date, country, count(*) AS responses, {TREATED} AS treated, {STRESS}
FROM survey_responses GROUP BY ALL
"""

STREAM_STRESS_ALERTS_SQL = f"""
WITH windows AS (
    SELECT country, window_start, {STRESS}
    FROM (SELECT *, {DAY} - CAST(unnest(range(14)) AS INT) AS window_start FROM survey_responses)
    WHERE submitted_at IS NOT NULL GROUP BY ALL
),
base AS (SELECT country, {STRESS} FROM previous_responses GROUP BY ALL)
SELECT country, window_start, w.answered, w.stressed, b.stress_rate AS baseline_rate
FROM windows w JOIN base b USING (country)
WHERE w.answered >= 10 AND b.answered > 0
  AND 20 * w.stressed * b.answered >= w.answered * (20 * b.stressed + 3 * b.answered)
"""

STREAM_TREATMENT_GAP_SQL = f"""
SELECT country, count(*) AS responses, {GAP} FROM ({CURRENT_MESSAGES}) GROUP BY ALL
"""
