"""Integer encoding of frequent answers, so that free text is never passed to a model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.literals import literal_map
from tallywell.operators.grouping import count_answers, top_n_per_group


def collect_frequent_answers(
    responses_df: DataFrame,
    questions: Sequence[str],
    min_count: int,
    max_answers: int | None = None,
) -> dict[str, list[str]]:
    """Collect each question's non-null answers with `min_count` or more rows, most frequent first.

    Bound the result size by setting `max_answers` or choosing `min_count` as a share of the table.
    """
    counts_df = count_answers(responses_df, questions=questions)
    frequent_df = counts_df.filter(
        F.col("answer").isNotNull() & (F.col("responses") >= min_count)
    )
    if max_answers is not None:
        frequent_df = top_n_per_group(
            frequent_df,
            ["question"],
            [F.desc("responses"), "answer"],
            max_answers,
            "rank",
        )
    sorted_rows = sorted(
        frequent_df.collect(), key=lambda row: (-row.responses, row.answer)
    )
    return {
        q: [row.answer for row in sorted_rows if row.question == q] for q in questions
    }


def encode_answer(question: str, answers: Sequence[str], start: int = 0) -> Column:
    """Encode an answer as its index in `answers`, counting from `start`, or null if unlisted."""
    codes = {answer: code for code, answer in enumerate(answers, start)}
    return literal_map(codes, "int")[F.col(question)]
