"""DuckDB SQL reference implementations of this package's queries, used in tests."""

from tallywell.analysis.adjusted import TREATMENT_FACTORS
from tallywell.duckdb_sql import GAP, STRESSED, TREATED, count_if, ratio
from tallywell.schema import QUESTIONS

PRIORITY_SEGMENTS_SQL = f"""
WITH bounds AS (
    SELECT *, (2 * untreated + z * z - z * sqrt(z * z + 4 * untreated * (1 - gap_rate)))
              / (2 * (at_risk + z * z)) AS gap_lower
    FROM (SELECT country, occupation, {GAP}, 1.96::DOUBLE AS z FROM survey_responses GROUP BY 1, 2)
    WHERE country IS NOT NULL AND occupation IS NOT NULL AND untreated > 0
)
SELECT country, CAST(row_number() OVER surest AS INT) AS priority,
       occupation, at_risk, untreated, gap_rate, gap_lower
FROM bounds
WINDOW surest AS (PARTITION BY country ORDER BY gap_lower DESC, at_risk DESC, occupation)
QUALIFY priority <= 3
"""

STANDARDIZED_STRESS_RATES_SQL = f"""
SELECT country, count(*) AS answered, {STRESSED} AS stressed,
       sum(stratum_rate) AS expected_stressed,
       {ratio("stressed", "expected_stressed")} AS stress_ratio,
       stress_ratio * any_value(overall_rate) AS adjusted_rate
FROM (SELECT *, avg(y) OVER (PARTITION BY gender, occupation) AS stratum_rate,
             avg(y) OVER () AS overall_rate
      FROM (SELECT *, (growing_stress = 'Yes')::INT AS y FROM survey_responses)
      WHERE y IS NOT NULL)
GROUP BY country
"""

TREATMENT_ODDS_RATIOS_SQL = " UNION ALL ".join(f"""
    SELECT '{factor}' AS factor, CAST(coalesce(sum(n), 0) AS BIGINT) AS responses,
           {ratio("sum(a) * sum(d)", "sum(b) * sum(c)")} AS crude_odds_ratio,
           {ratio("sum(a * d / n)", "sum(b * c / n)")} AS adjusted_odds_ratio
    FROM (SELECT count(*) AS n, {count_if("f AND t")} AS a, {count_if("f AND NOT t")} AS b,
                 {count_if("NOT f AND t")} AS c, {count_if("NOT f AND NOT t")} AS d
          FROM (SELECT *, {factor} = 'Yes' AS f, treatment = 'Yes' AS t FROM survey_responses)
          WHERE {factor} IN ('Yes', 'No') AND treatment IN ('Yes', 'No')
          GROUP BY country, gender, occupation)
    """ for factor in TREATMENT_FACTORS)

CARE_ACCESS_UPLIFT_SQL = f"""
SELECT country, count(*) AS without_access, {TREATED} AS treated, sum(rate) AS expected_treated,
       {ratio("expected_treated", "treated")} AS uplift_ratio
FROM (SELECT *, avg((treatment = 'Yes')::INT) FILTER (care_options = 'Yes')
                OVER (PARTITION BY gender, occupation, family_history) AS rate
      FROM survey_responses WHERE growing_stress = 'Yes' AND treatment IN ('Yes', 'No'))
WHERE care_options IN ('No', 'Not sure') AND rate IS NOT NULL
GROUP BY country
"""

QUESTION_ASSOCIATIONS_SQL = f"""
WITH standard AS MATERIALIZED (
    SELECT * FROM (
        SELECT id, unnest({list(QUESTIONS)}) AS question, unnest([{", ".join(QUESTIONS)}]) AS answer
        FROM (SELECT row_number() OVER () AS id, * FROM survey_responses))
    SEMI JOIN answer_codebook USING (question, answer)
),
cells AS (
    SELECT x.question AS qa, y.question AS qb, x.answer AS a, y.answer AS b, count(*) AS observed
    FROM standard x JOIN standard y ON x.id = y.id AND x.question < y.question GROUP BY ALL
),
tests AS (
    SELECT qa, qb, n, least(count(DISTINCT a), count(DISTINCT b)) AS k,
           sum(pow(coalesce(observed, 0) - na * nb / n, 2) / (na * nb / n)) AS statistic
    FROM (SELECT qa, qb, sum(observed) AS n FROM cells GROUP BY ALL)
    JOIN (SELECT qa, qb, a, sum(observed) AS na FROM cells GROUP BY ALL) USING (qa, qb)
    JOIN (SELECT qa, qb, b, sum(observed) AS nb FROM cells GROUP BY ALL) USING (qa, qb)
    LEFT JOIN cells USING (qa, qb, a, b)
    GROUP BY ALL
)
SELECT qa AS question_a, qb AS question_b, CAST(coalesce(n, 0) AS BIGINT) AS responses,
       CASE WHEN k > 1 THEN statistic END AS chi_square,
       CASE WHEN k > 1 THEN sqrt(statistic / (n * (k - 1))) END AS cramers_v
FROM (SELECT unnest({list(QUESTIONS)}) AS qa)
JOIN (SELECT unnest({list(QUESTIONS)}) AS qb) ON qa < qb
LEFT JOIN tests USING (qa, qb)
"""
