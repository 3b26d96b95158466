"""SQL fragments shared by the `duckdb_sql` modules.

Each package's `queries` module has a sibling `duckdb_sql` module. Its `NAME_SQL` constant is the
reference implementation of query `name` over the dataset's tables, written for clarity rather
than performance. The tests run both and compare the results.
"""

from collections.abc import Sequence

from tallywell.schema import QUESTIONS, RAW_COLUMNS, SNAPSHOT_COLUMNS

ANSWERS = ", ".join(QUESTIONS)
FACT_ROW = f"submitted_at AS created_at, {ANSWERS}"
RAW_ROW = ", ".join(
    f'{old} AS "{new}"' for old, new in zip(SNAPSHOT_COLUMNS, RAW_COLUMNS)
)


def utc_day(instant: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"CAST(timezone('UTC', {instant}) AS DATE)"


def count_if(condition: str) -> str:
    """Return a SQL aggregate that counts the rows matching a condition."""
    return f"count(*) FILTER ({condition})"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null when the denominator is 0."""
    return f"({numerator}) / nullif({denominator}, 0)"


def yes_rate(question: str) -> str:
    """Return a SQL aggregate for the proportion of a question's non-null answers that are Yes."""
    return ratio(count_if(f"{question} = 'Yes'"), f"count({question})")


DAY = utc_day("submitted_at")
MONTH = f"CAST(date_trunc('month', {DAY}) AS DATE)"
STRESSED = count_if("growing_stress = 'Yes'")
TREATED = count_if("treatment = 'Yes'")
AT_RISK = count_if("growing_stress = 'Yes' AND treatment IS NOT NULL")
UNTREATED = count_if("growing_stress = 'Yes' AND treatment = 'No'")
GAP = f"{AT_RISK} AS at_risk, {UNTREATED} AS untreated, {ratio(UNTREATED, AT_RISK)} AS gap_rate"
STRESS = (
    f"count(growing_stress) AS answered, {STRESSED} AS stressed, "
    f"{yes_rate('growing_stress')} AS stress_rate"
)

# Unpivot to one row per response and question.
LONG_ANSWERS = " UNION ALL ".join(
    f"SELECT submitted_at, '{question}' AS question, {question} AS answer FROM survey_responses"
    for question in QUESTIONS
)

CURRENT_MESSAGES = """
SELECT * FROM (
    SELECT * FROM response_feed WHERE response_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY response_id ORDER BY received_at DESC, message_id DESC) = 1
) WHERE withdrawn IS NOT TRUE
"""


def csv_fields(record: str) -> str:
    """Return SQL that splits a CSV record into a list of unquoted fields."""
    return f"""list_transform(
        regexp_extract_all({record} || ',', '((?:[^",]|"[^"]*"|")*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def iso_time(text: str) -> str:
    """Return SQL that parses an ISO date or date-time to a timestamp, or null if invalid."""
    local_pattern = (
        r"\d{4}-\d\d-\d\d(?:[ T](?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d+)?)?"
    )
    offset_pattern = r"([+-])(\d\d)(?::?([0-5]\d))?"

    def extract_offset(group: int) -> str:
        return f"regexp_extract({text}[17:], '{offset_pattern}', {group})"

    minutes = f"CAST('0' || {extract_offset(2)} AS INT) * 60 + CAST('0' || {extract_offset(3)} AS INT)"
    return f"""CASE WHEN regexp_full_match({text}, '{local_pattern}(?:Z|{offset_pattern})?)?') THEN timezone('UTC',
        TRY_CAST(regexp_extract({text}, '{local_pattern})?') AS TIMESTAMP)
        - to_minutes(CAST({extract_offset(1)} || '1' AS INT) * ({minutes}))) END"""


def typed_row(names: Sequence[str], positions: Sequence[object] = range(1, 18)) -> str:
    """Return SQL that selects the 17 typed response columns by position from the `fields` list."""
    timestamp, *answers = (f"fields[{position}]" for position in positions)
    values = [iso_time(timestamp), *(f"nullif({answer}, '')" for answer in answers)]
    return ", ".join(
        f'{value} AS "{name}"' for value, name in zip(values, names, strict=True)
    )


DATA_LINES = f"""
SELECT *, {csv_fields("line_text")} AS fields
FROM survey_csv_lines WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
"""

CSV_FILES = r"""
SELECT file_id, file_path, file_text, regexp_replace(file_text, '^\x{FEFF}', '') AS body
FROM landing_files WHERE file_path LIKE '%.csv' AND file_path NOT LIKE '%/%'
"""
SURVEY_FILES = CSV_FILES + " AND file_path LIKE 'survey %'"

# One row per CSV record. The header has `record_no` 0.
CSV_RECORDS = rf"""
SELECT file_id, file_path, record_no, {csv_fields("record")} AS fields FROM (
    SELECT *, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no FROM (
        SELECT file_id, file_path, list_filter(
            regexp_extract_all(body || chr(10), '((?:[^"\n]|"[^"]*")*?)\r?\n', 1),
            lambda r: trim(r, ' ') <> '') AS records
        FROM ({CSV_FILES})))
"""
