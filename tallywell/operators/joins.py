"""Joins against lookup tables, where the join keys are usually too skewed for a shuffle join."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.literals import literal_map
from tallywell.schema import QUESTIONS

MAX_BROADCAST_BYTES = 64 << 20
MAX_INLINE_ENTRIES = 1000


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Measure `df` and add a broadcast hint if it is no larger than `max_bytes`.

    Size is measured as JSON, since compressed file sizes can underestimate a repetitive table by
    1000x. Larger tables get a sort-merge join hint so that adaptive query execution can split
    skewed partitions.
    """
    row_bytes = F.octet_length(
        F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    )
    total_bytes = df.agg(F.sum(row_bytes)).first()[0] or 0
    return df.hint("broadcast" if total_bytes <= max_bytes else "merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    renames = {key: f"_right_{key}" for key in keys}
    conditions = (
        F.col(key).eqNullSafe(F.col(renamed)) for key, renamed in renames.items()
    )
    joined = left.join(
        right.withColumnsRenamed(renames), reduce(operator.and_, conditions), how
    )
    return joined.drop(*renames.values())


def look_up_answers(
    responses: DataFrame,
    entries: DataFrame,
    questions: Sequence[str] = QUESTIONS,
    max_inline: int = MAX_INLINE_ENTRIES,
) -> DataFrame:
    """Look up each answer in `entries` and add the matching `entry` as `<question>_entry`.

    `entries` has the columns `question`, `text` and `entry`, and is unique on (`question`, `text`).
    Small tables are inlined as map literals to avoid a join per question. Larger ones are joined.
    """
    lookup_rows = (
        entries.select("question", "text", "entry").limit(max_inline + 1).collect()
    )
    if len(lookup_rows) > max_inline:
        return _join_entries(responses, entries, questions)
    entry_type = entries.schema["entry"].dataType.simpleString()
    entry_columns = {}
    for question in questions:
        mapping = {
            row.text: row.entry for row in lookup_rows if row.question == question
        }
        entry_columns[f"{question}_entry"] = literal_map(mapping, entry_type)[
            F.col(question)
        ]
    return responses.withColumns(entry_columns)


def _join_entries(
    responses: DataFrame, entries: DataFrame, questions: Sequence[str]
) -> DataFrame:
    """Join `entries` per question, pivoted to one row per text so all joins reuse one broadcast."""
    per_question = [
        F.min(F.when(F.col("question") == q, F.col("entry"))) for q in questions
    ]
    by_text = broadcast_if_small(
        entries.groupBy("text").agg(F.array(per_question).alias("all"))
    )
    joined = responses
    for question in questions:
        lookup = by_text.toDF(f"{question}_text", f"{question}_all")
        joined = joined.join(
            lookup, F.col(question) == F.col(f"{question}_text"), "left"
        )
    entry_columns = [
        F.get(f"{q}_all", i).alias(f"{q}_entry") for i, q in enumerate(questions)
    ]
    return joined.select(*responses.columns, *entry_columns)
