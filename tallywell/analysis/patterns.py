"""Frequent itemset mining on stressed respondents' answers, with each itemset's treatment gap.

Uses level-wise Apriori search: a pattern is counted only if all its subsets are frequent. Rows are
encoded once as bitmaps, with one bit per frequent answer. Each level scans the bitmaps once and
shuffles only counts. FP-growth would shuffle by item, making the most common answers hot keys, and
would still need a similar scan for the untreated counts.

Only frequent patterns are collected to the driver. Patterns over the same questions are mutually
exclusive, so there are at most 1 / `min_support` per set of questions, regardless of table size.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction
from functools import partial
from itertools import combinations, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.answers import is_at_risk, is_untreated
from tallywell.functions.measures import gap_rate, totals
from tallywell.operators.relational import create_literal_df
from tallywell.operators.vocabulary import encode_answer, collect_frequent_answers
from tallywell.schema import questions_except
from tallywell.scratch import cut_lineage

PATTERN_QUESTIONS = questions_except("growing_stress", "treatment")

# A pattern is an ascending tuple of indexes into the list of frequent items.
Pattern = tuple[int, ...]


class Item(NamedTuple):
    """A question-answer pair, with the answer's index among that question's frequent answers."""

    question: str
    answer: str
    code: int


def untreated_patterns(
    fact: DataFrame,
    min_support: Fraction = Fraction(5, 100),
    questions: Sequence[str] = PATTERN_QUESTIONS,
) -> DataFrame:
    """Return one row per answer itemset, of any size, meeting `min_support` among at-risk rows."""
    at_risk_df = fact.filter(is_at_risk())
    min_count = math.ceil(at_risk_df.count() * min_support)
    answers = collect_frequent_answers(at_risk_df, sorted(questions), min_count)
    items = [
        Item(q, answer, code) for q in answers for code, answer in enumerate(answers[q])
    ]
    encoded_df = at_risk_df.select(
        *(
            F.coalesce(encode_answer(q, answers[q]), F.lit(-1)).alias(q)
            for q in answers
        ),
        is_untreated().alias("untreated"),
    )
    bitmaps_df = cut_lineage(
        encoded_df.mapInArrow(partial(_pack_bitmaps, items), "bitmaps binary")
    )

    pattern_counts: dict[Pattern, tuple[int, int]] = {}
    candidates = [(index,) for index in range(len(items))]
    while candidates:
        frequent_patterns = _find_frequent_patterns(
            bitmaps_df, len(items), candidates, min_count
        )
        pattern_counts |= frequent_patterns
        candidates = _generate_candidates(frequent_patterns)

    def format_pattern(pattern: Pattern) -> str:
        return "; ".join(
            f"{items[index].question}={items[index].answer}" for index in pattern
        )

    return create_literal_df(
        fact.sparkSession,
        [
            (format_pattern(pattern), len(pattern), *counts)
            for pattern, counts in pattern_counts.items()
        ],
        "pattern string, item_count int, at_risk bigint, untreated bigint",
    ).select("*", gap_rate())


def _find_frequent_patterns(
    bitmaps_df: DataFrame,
    item_count: int,
    candidates: Sequence[Pattern],
    min_count: int,
) -> dict[Pattern, tuple[int, int]]:
    count_partition = partial(_count, item_count, np.array(candidates))
    counts_df = (
        bitmaps_df.mapInArrow(
            count_partition, "no bigint, at_risk bigint, untreated bigint"
        )
        .groupBy("no")
        .agg(*totals("at_risk", "untreated"))
        .filter(F.col("at_risk") >= min_count)
    )
    return {
        candidates[row.no]: (row.at_risk, row.untreated) for row in counts_df.collect()
    }


def _generate_candidates(frequent_patterns: Iterable[Pattern]) -> list[Pattern]:
    """Generate the (k+1)-item candidates whose k-item subsets are all frequent."""
    frequent_set = set(frequent_patterns)
    candidates = (
        first + second[-1:]
        for _, prefix_group in groupby(
            sorted(frequent_set), key=lambda pattern: pattern[:-1]
        )
        for first, second in combinations(prefix_group, 2)
    )
    return [
        p for p in candidates if frequent_set.issuperset(combinations(p, len(p) - 1))
    ]


def _pack_bitmaps(
    items: Sequence[Item], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one binary value: a bitmap per item, followed by one for `untreated`."""
    for batch in batches:
        masks = [batch[item.question].to_numpy() == item.code for item in items]
        masks.append(batch["untreated"].to_numpy(zero_copy_only=False))
        padded_masks = np.pad(np.stack(masks), [(0, 0), (0, -len(batch) % 64)])
        yield pa.record_batch({"bitmaps": [np.packbits(padded_masks).tobytes()]})


def _count(
    item_count: int, candidates: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's at-risk and untreated rows per candidate by ANDing its item bitmaps."""
    at_risk, untreated = np.zeros((2, len(candidates)), np.int64)
    for packed in (value.as_py() for batch in batches for value in batch["bitmaps"]):
        bitmaps = np.frombuffer(packed, np.uint64).reshape(item_count + 1, -1)
        matches = bitmaps[candidates[:, 0]]
        for item_indices in candidates.T[1:]:
            matches &= bitmaps[item_indices]
        at_risk += np.bitwise_count(matches).sum(axis=1, dtype=np.int64)
        untreated += np.bitwise_count(matches & bitmaps[-1]).sum(axis=1, dtype=np.int64)
    candidate_ids = np.arange(len(candidates))
    yield pa.record_batch(
        {"no": candidate_ids, "at_risk": at_risk, "untreated": untreated}
    )
