"""Pairwise association statistics for survey questions."""

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.operators.joins import look_up_answers
from tallywell.operators.relational import create_literal_df
from tallywell.schema import QUESTIONS

# Each contingency cell's key packs the pair index and two answer codes into one long, as digits in
# this base. An odd base avoids collisions in the low bits used by Spark's hash table.
_BASE = 100_000_007
_NON_STANDARD_CODE = 0


def question_associations(
    fact: DataFrame, codebook: DataFrame, questions: Sequence[str] = QUESTIONS
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for every question pair in a single scan.

    Each pair uses only responses where both answers are standard codebook values. Its statistics
    are null unless both questions have at least two distinct answers in those responses.
    """
    sorted_questions = sorted(questions)
    pairs = list(combinations(range(len(sorted_questions)), 2))
    pairs_df = create_literal_df(
        fact.sparkSession,
        [
            (pair_id, sorted_questions[i], sorted_questions[j])
            for pair_id, (i, j) in enumerate(pairs)
        ],
        "pair bigint, question_a string, question_b string",
    )
    stats_df = _chi_squares(
        _contingency_counts(_encode_answers(fact, codebook, sorted_questions), pairs)
    )
    return pairs_df.join(stats_df, "pair", "left").fillna({"responses": 0}).drop("pair")


def _encode_answers(
    fact: DataFrame, codebook: DataFrame, questions: Sequence[str]
) -> DataFrame:
    answer_code = F.dense_rank().over(Window.partitionBy("question").orderBy("answer"))
    lookup_df = codebook.select(
        "question", F.col("answer").alias("text"), answer_code.alias("entry")
    )
    codes = [
        F.coalesce(f"{question}_entry", F.lit(_NON_STANDARD_CODE))
        for question in questions
    ]
    return look_up_answers(fact, lookup_df, questions=questions).select(
        F.array(codes).alias("codes")
    )


def _contingency_counts(
    encoded_df: DataFrame, pairs: Sequence[tuple[int, int]]
) -> DataFrame:
    """Return the `observed` count for each `pair` and combination of answer codes `a` and `b`.

    Responses are aggregated map-side, so only cell counts are shuffled. The number of cells is
    bounded by the codebook.
    """
    left_indices, right_indices = (
        F.lit(np.array(indices, np.int32)) for indices in zip(*pairs, strict=True)
    )
    a = F.get("codes", "first")
    b = F.get("codes", F.get(right_indices, "pair"))
    both_standard = (F.col("a") != _NON_STANDARD_CODE) & (
        F.col("b") != _NON_STANDARD_CODE
    )
    return (
        encoded_df.select("codes", F.posexplode(left_indices).alias("pair", "first"))
        .groupBy(((F.col("pair").cast("bigint") * _BASE + a) * _BASE + b).alias("cell"))
        .count()
        .selectExpr(
            f"cell DIV {_BASE**2} AS pair",
            f"cell DIV {_BASE} % {_BASE} AS a",
            f"cell % {_BASE} AS b",
            "count",
        )
        .select(
            "pair", "a", "b", F.when(both_standard, F.col("count")).alias("observed")
        )
        .dropna()
    )


def _chi_squares(contingency_df: DataFrame) -> DataFrame:
    def sum_observed(*keys: str) -> Column:
        return F.sum("observed").over(Window.partitionBy("pair", *keys)).cast("double")

    def rank_by(key: str) -> Column:
        return F.dense_rank().over(Window.partitionBy("pair").orderBy(key))

    marginals_df = contingency_df.repartition("pair").withColumns(
        {
            "n": sum_observed(),
            "product": sum_observed("a") * sum_observed("b"),
            "rows": rank_by("a"),
            "columns": rank_by("b"),
        }
    )
    expected = F.col("product") / F.col("n")
    nonempty_cells_term = F.sum((F.col("observed") - expected) ** 2 / expected)
    # An empty cell contributes exactly its expected count, and all expected counts sum to n.
    empty_cells_term = (F.max("n") * F.max("n") - F.sum("product")) / F.max("n")
    min_dimension = F.least(F.max("rows"), F.max("columns"))
    chi_square = F.when(
        min_dimension > 1,
        nonempty_cells_term + F.greatest(empty_cells_term, F.lit(0.0)),
    )
    return marginals_df.groupBy("pair").agg(
        F.sum("observed").alias("responses"),
        chi_square.alias("chi_square"),
        F.sqrt(F.try_divide(chi_square, F.max("n") * (min_dimension - 1))).alias(
            "cramers_v"
        ),
    )
