"""Impute a missing answer from the respondent's other answers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.learning.answer_model import fit_answer_model
from tallywell.operators.joins import broadcast_if_small, join_null_safe
from tallywell.scratch import cut_lineage


def impute_answers(
    fact: DataFrame,
    question: str,
    labels: Sequence[str],
    group_col: str = "growing_stress",
) -> DataFrame:
    """Add the `predicted` label, and `filled_answer`, which uses it where `imputed` is true.

    Only nulls are imputed; non-null answers are preserved.

    The model is compared with a baseline that predicts the most frequent label for each value of
    `group_col`. The baseline overrides the model in groups where it is more accurate.
    """
    model = fit_answer_model(fact, question, labels)
    scored = model.with_prediction(fact, "modelled")
    answer = F.col(question)
    baseline = F.greatest(
        *(
            F.struct(F.count_if(answer == x).alias("hits"), F.lit(x).alias("label"))
            for x in labels
        )
    )
    overrides = cut_lineage(
        scored.groupBy(group_col)
        .agg(
            baseline.alias("rule"),
            F.count_if(answer == F.col("modelled")).alias("model_hits"),
        )
        .filter(F.col("rule.hits") > F.col("model_hits"))
        .select(group_col, F.col("rule.label").alias("override"))
    )
    predicted = F.coalesce("override", "modelled")
    return join_null_safe(
        scored, broadcast_if_small(overrides), [group_col], "left"
    ).select(
        *fact.columns,
        answer.isNull().alias("imputed"),
        predicted.alias("predicted"),
        F.coalesce(answer, predicted).alias("filled_answer"),
    )
