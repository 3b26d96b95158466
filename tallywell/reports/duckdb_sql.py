"""DuckDB reference SQL for this package's queries, used to compute expected results in tests."""

from tallywell.duckdb_sql import (
    DAY,
    GAP,
    MONTH,
    STRESS,
    STRESSED,
    TREATED,
    count_if,
    ratio,
    yes_rate,
)

RESPONSE_BREAKDOWN_SQL = """
SELECT country, gender, treatment, count(*) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY country, gender) AS answer_share
FROM survey_responses GROUP BY 1, 2, 3
"""

TREATMENT_GAP_SQL = (
    f"SELECT country, occupation, {GAP} FROM survey_responses GROUP BY ALL"
)

MOOD_CROSSTAB_SQL = f"""
SELECT occupation, self_employed,
       {count_if("mood_swings = 'Low'")} AS mood_low,
       {count_if("mood_swings = 'Medium'")} AS mood_medium,
       {count_if("mood_swings = 'High'")} AS mood_high,
       {count_if("mood_swings NOT IN ('Low', 'Medium', 'High')")} AS mood_other,
       {count_if("mood_swings IS NULL")} AS mood_missing,
       count(*) AS responses
FROM survey_responses GROUP BY ALL
"""

CARE_FUNNEL_SQL = f"""
SELECT occupation, count(*) AS responses, {count_if("s")} AS stressed,
       {count_if("s AND c")} AS with_options, {count_if("s AND c AND t")} AS treated,
       {count_if("s AND c AND t AND i")} AS would_disclose
FROM (SELECT occupation, growing_stress = 'Yes' AS s, care_options = 'Yes' AS c,
             treatment = 'Yes' AS t, mental_health_interview = 'Yes' AS i
      FROM survey_responses)
GROUP BY ALL
"""

INDOOR_DAYS_OUTCOMES_SQL = rf"""
WITH parsed AS (
    SELECT *, lower(trim(days_indoors, ' ')) AS label,
           TRY_CAST(regexp_extract(label, '^(\d{{1,3}})-\d{{1,3}} days$', 1) AS INT) AS a,
           TRY_CAST(regexp_extract(label, '^\d{{1,3}}-(\d{{1,3}}) days$', 1) AS INT) AS b,
           TRY_CAST(regexp_extract(label, '^(\d{{1,3}})\+ days$', 1) AS INT) AS a_or_more
    FROM survey_responses
)
SELECT CASE WHEN label = 'none, goes out daily' THEN 0 WHEN a <= b THEN a ELSE a_or_more END
       AS min_days,
       CASE WHEN label = 'none, goes out daily' THEN 0 WHEN a <= b THEN b END AS max_days,
       count(*) AS responses, {yes_rate("growing_stress")} AS stress_rate,
       {yes_rate("social_weakness")} AS social_weakness_rate
FROM parsed GROUP BY ALL
"""

SYMPTOM_BURDEN_SQL = """
WITH scores AS (
    SELECT country, (growing_stress = 'Yes')::INT + (changes_habits = 'Yes')::INT
                    + (coping_struggles = 'Yes')::INT + (social_weakness = 'Yes')::INT
                    + (mood_swings = 'High')::INT + (work_interest = 'No')::INT AS score
    FROM survey_responses
),
ranked AS (
    SELECT *, count(score) OVER (PARTITION BY country ORDER BY score) AS at_or_below,
           count(score) OVER (PARTITION BY country) AS n
    FROM scores
)
SELECT country, count(*) AS responses, count(score) AS scored, avg(score) AS mean_score,
       min(score) FILTER (2 * at_or_below >= n) AS median_score,
       min(score) FILTER (10 * at_or_below >= 9 * n) AS p90_score,
       avg((score >= 4)::INT) AS high_share
FROM ranked GROUP BY ALL
"""

DASHBOARD_CUBE_SQL = f"""
SELECT country, gender, occupation, grouping(country) = 1 AS all_countries,
       grouping(gender) = 1 AS all_genders, grouping(occupation) = 1 AS all_occupations,
       count(*) AS responses, {yes_rate("growing_stress")} AS stress_rate,
       {yes_rate("treatment")} AS treatment_rate
FROM survey_responses GROUP BY CUBE (country, gender, occupation)
"""

REGION_ROLLUP_SQL = f"""
WITH given AS (
    SELECT CASE WHEN country IN (SELECT country FROM countries) THEN country END AS listed,
           count(*) AS n, {STRESS}
    FROM survey_responses GROUP BY 1
),
cells AS (
    SELECT coalesce(world_region, 'Unknown') AS world_region, country, adult_population,
           coalesce(n, 0) AS n, answered, stressed
    FROM countries FULL JOIN given ON country = listed
)
SELECT CASE grouping(world_region, country) WHEN 0 THEN 'country' WHEN 1 THEN 'region'
            ELSE 'world' END AS geo_level,
       world_region, country, CAST(coalesce(sum(n), 0) AS BIGINT) AS responses,
       {ratio("sum(stressed)", "sum(answered)")} AS stress_rate,
       100000 * sum(n) FILTER (adult_population > 0)
              / sum(adult_population) FILTER (adult_population > 0) AS per_100k_adults
FROM cells GROUP BY ROLLUP (world_region, country)
"""

STRESS_TREND_SQL = " UNION ALL ".join(
    f"""SELECT '{grain}' AS grain, CAST(date_trunc('{grain}', {DAY}) AS DATE) AS period, {STRESS}
        FROM survey_responses GROUP BY 2"""
    for grain in ("day", "week", "month")
)

STRESS_ROLLING_RATE_SQL = f"""
WITH dated AS (SELECT *, {DAY} AS day FROM survey_responses WHERE submitted_at IS NOT NULL)
SELECT days.country, days.day AS event_date, {STRESS}
FROM (SELECT DISTINCT country, day FROM dated) days
JOIN dated ON dated.country IS NOT DISTINCT FROM days.country
          AND dated.day BETWEEN days.day - 27 AND days.day
GROUP BY ALL
"""

STRESS_MONTH_SHIFTS_SQL = f"""
WITH months AS (
    SELECT country, {MONTH} AS month_start, {STRESS}
    FROM survey_responses WHERE growing_stress IS NOT NULL GROUP BY ALL
),
paired AS (
    SELECT m.country, m.month_start, m.answered, b.answered AS prior_answered, m.stress_rate,
           b.stress_rate AS prior_rate, (m.stressed + b.stressed) / (m.answered + b.answered) AS p
    FROM months m JOIN months b ON m.country IS NOT DISTINCT FROM b.country
                               AND m.month_start = b.month_start + INTERVAL 1 MONTH
)
SELECT * EXCLUDE (p),
       (stress_rate - prior_rate)
       / nullif(sqrt(p * (1 - p) * (1 / answered + 1 / prior_answered)), 0) AS z_score,
       CASE WHEN z_score >= 2.58 THEN 'up' WHEN z_score <= -2.58 THEN 'down' ELSE 'none' END
       AS shift
FROM paired
"""

STRESS_TREND_SLOPES_SQL = f"""
SELECT occupation, count(*) AS answered, avg(y) AS stress_rate, min(day) AS first_day,
       max(day) AS last_day, 30 * regr_slope(y, day - DATE '1970-01-01') AS slope_per_30_days
FROM (SELECT occupation, {DAY} AS day, (growing_stress = 'Yes')::INT AS y FROM survey_responses)
WHERE occupation IS NOT NULL AND day IS NOT NULL AND y IS NOT NULL
GROUP BY ALL HAVING count(*) >= 30 AND count(DISTINCT day) >= 2
"""

PUBLIC_EXTRACT_SQL = f"""
SELECT country, CASE WHEN NOT pooled THEN occupation END AS occupation,
       CASE WHEN NOT pooled THEN gender END AS gender, pooled,
       count(*) AS responses, {STRESSED} AS stressed, {TREATED} AS treated
FROM (SELECT *, count(*) OVER (PARTITION BY country, occupation, gender) < 10 AS pooled
      FROM survey_responses)
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 10
"""
