"""Behavioural segmentation using k-modes, the categorical variant of k-means.

Responses are first aggregated to distinct answer combinations. Each iteration is a Spark job that
collects only the new cluster centers to the driver. The algorithm is deterministic.
"""

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.measures import response_count
from tallywell.scratch import cut_lineage

BEHAVIOUR_QUESTIONS = (
    "days_indoors",
    "growing_stress",
    "changes_habits",
    "mood_swings",
    "coping_struggles",
    "work_interest",
    "social_weakness",
)

Center = list[str | None]


def respondent_segments(
    fact: DataFrame, n_segments: int = 4, questions: Sequence[str] = BEHAVIOUR_QUESTIONS
) -> DataFrame:
    """Return each answer combination with its `segment`, segment `center` and `mismatches`.

    At convergence, every combination is assigned to a nearest center, and every center is the
    mode of its segment. Each update reduces the total number of mismatches, so the loop
    terminates without an iteration limit.
    """
    combinations = cut_lineage(fact.groupBy(*questions).agg(response_count()))
    centers: list[Center] = []
    while True:
        while len(centers) < n_segments and (
            seed := _select_next_center(combinations, questions, centers)
        ):
            centers.append(seed)
        modes = _modes(_assign_segments(combinations, questions, centers), questions)
        if modes == centers:
            return _assign_segments(combinations, questions, centers)
        centers = modes


def _assign_segments(
    combinations: DataFrame, questions: Sequence[str], centers: Sequence[Center]
) -> DataFrame:
    """Assign each combination to its nearest center. Ties go to the first center."""
    distances = F.array([_mismatches(questions, center) for center in centers]).cast(
        "array<int>"
    )
    segment = F.array_position("distances", F.array_min("distances")).cast("int")
    return combinations.withColumn("distances", distances).select(
        *combinations.columns,
        segment.alias("segment"),
        F.element_at(F.lit(list(centers)).cast("array<array<string>>"), segment).alias(
            "center"
        ),
        F.array_min("distances").alias("mismatches"),
    )


def _mismatches(questions: Sequence[str], center: Center) -> Column:
    matches = (
        F.equal_null(q, F.lit(answer)).cast("int")
        for q, answer in zip(questions, center)
    )
    return len(questions) - sum(matches)


def _select_next_center(
    combinations: DataFrame, questions: Sequence[str], centers: Sequence[Center]
) -> Center | None:
    """Return the combination with the largest response-weighted distance, or None if all are 0."""
    cost = F.col("responses") * F.coalesce("mismatches", F.lit(1))
    candidates = _assign_segments(combinations, questions, centers).filter(cost > 0)
    next_center = candidates.orderBy(cost.desc(), *questions).select(*questions).first()
    return None if next_center is None else list(next_center)


def _modes(assigned: DataFrame, questions: Sequence[str]) -> list[Center]:
    """Return the most frequent answers of each non-empty segment. Ties keep the current answer."""
    is_current = F.col("answer").eqNullSafe(F.get("center", F.col("index")))
    mode_rows = (
        assigned.select("*", F.posexplode(F.array(*questions)).alias("index", "answer"))
        .groupBy("segment", "index", "answer", is_current.alias("is_current"))
        .agg(F.sum("responses").alias("votes"))
        .groupBy("segment", "index")
        .agg(F.max(F.struct("votes", "is_current", "answer"))["answer"].alias("answer"))
        .collect()
    )
    by_segment = groupby(
        sorted(mode_rows, key=lambda row: row[:2]), key=lambda row: row.segment
    )
    return [[row.answer for row in rows] for _, rows in by_segment]
