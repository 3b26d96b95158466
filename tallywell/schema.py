"""The canonical survey response schema and its column names in each layer.

A response has a timestamp and 16 answers. Every column is nullable and there is no primary key, so
duplicate rows are valid and every job preserves them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The header of a CSV export, in file order. The lake and the raw table keep these names.
RAW_COLUMNS = (
    "Timestamp",
    "Gender",
    "Country",
    "Occupation",
    "self_employed",
    "family_history",
    "treatment",
    "Days_Indoors",
    "Growing_Stress",
    "Changes_Habits",
    "Mental_Health_History",
    "Mood_Swings",
    "Coping_Struggles",
    "Work_Interest",
    "Social_Weakness",
    "mental_health_interview",
    "care_options",
)
HEADER_NAMES = tuple(name.lower() for name in RAW_COLUMNS)
QUESTIONS = HEADER_NAMES[1:]
FACT_COLUMNS = ("created_at", *QUESTIONS)
SNAPSHOT_COLUMNS = ("submitted_at", *QUESTIONS)
DEMOGRAPHICS = ("gender", "country", "occupation", "self_employed")

# Sort key for feed messages. The latest message for each response takes precedence.
MESSAGE_ORDER = ("received_at", "message_id")

_TIME_COLUMN_NAMES = ("timestamp", "submitted_at", "created_at")


def _response_schema(columns: Sequence[str]) -> StructType:
    time_col, *answer_cols = columns
    return StructType(
        [
            StructField(time_col, TimestampType()),
            *(StructField(name, StringType()) for name in answer_cols),
        ]
    )


RAW_SCHEMA = _response_schema(RAW_COLUMNS)
FACT_SCHEMA = _response_schema(FACT_COLUMNS)
SNAPSHOT_SCHEMA = _response_schema(SNAPSHOT_COLUMNS)
FEED_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("response_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("withdrawn", BooleanType()),
        *SNAPSHOT_SCHEMA.fields,
    ]
)


def questions_except(*excluded: str) -> tuple[str, ...]:
    """Return the questions not in `excluded`, in form order."""
    return tuple(question for question in QUESTIONS if question not in excluded)


def response_column_mapping(
    columns: Sequence[str], targets: Sequence[str]
) -> dict[str, str]:
    """Map the response columns in `columns`, from any layer, to their names in `targets`."""
    names = dict.fromkeys(_TIME_COLUMN_NAMES, targets[0]) | dict(
        zip(QUESTIONS, targets[1:], strict=True)
    )
    return {
        column: names[column.lower()] for column in columns if column.lower() in names
    }


def as_fact(responses: DataFrame) -> DataFrame:
    """Rename response columns to their fact table names. Values and other columns are unchanged."""
    return responses.withColumnsRenamed(
        response_column_mapping(responses.columns, FACT_COLUMNS)
    )


def as_raw(responses: DataFrame) -> DataFrame:
    """Rename response columns to their CSV header names. Values and other columns are unchanged."""
    return responses.withColumnsRenamed(
        response_column_mapping(responses.columns, RAW_COLUMNS)
    )
