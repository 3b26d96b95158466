"""Predict one answer from the others using ridge logistic regression on one-hot encoded answers.

MLlib fits the model. Only the coefficients and vocabulary are retained, so a saved model is small
and scoring is a plain column expression that works in both batch and streaming queries.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.hashing import hash_fraction
from tallywell.functions.literals import literal_array
from tallywell.functions.statistics import logistic
from tallywell.operators.relational import create_literal_df
from tallywell.operators.vocabulary import encode_answer, collect_frequent_answers
from tallywell.schema import FACT_COLUMNS, questions_except
from tallywell.scratch import cut_lineage, stored_briefly
from tallywell.sources.lake import replace_parquet

# A question's most frequent answers each get a feature if they occur in at least this many rows.
# The rest use feature hashing, which bounds model size without merging them into one category.
MIN_ANSWER_ROWS = 20
LISTED_ANSWERS = 256
HASHED_SLOTS = 256

# Training sample size, far more than is needed to estimate a few thousand weights.
FIT_ROWS = 5_000_000

# L2 penalty on the summed log loss, equivalent to a prior that weights are within about 0.3 of 0.
_PENALTY = 10.0
_TOLERANCE = 1e-3
_STORED_SCHEMA = (
    "labels array<string>, questions array<string>, answers array<array<string>>, "
    "intercepts array<double>, weights array<array<double>>"
)

Vocabulary = dict[str, list[str]]


@dataclass(frozen=True)
class AnswerModel:
    """A multinomial logistic regression model with an intercept and a weight vector per label.

    There is one weight per feature. Features are ordered by vocabulary question. Each question has
    one per vocabulary answer, one for null, and `HASHED_SLOTS` hash buckets for all other answers.
    """

    labels: list[str]
    vocabulary: Vocabulary
    intercepts: list[float]
    weights: list[list[float]]

    def with_probability(self, df: DataFrame, label: str, output_col: str) -> DataFrame:
        """Add a column with the probability of `label`, never null and strictly between 0 and 1."""
        scores = self._scores()
        log_odds = scores.pop(label) - F.log(sum(map(F.exp, scores.values())))
        return self._with(df, output_col, logistic(log_odds))

    def with_prediction(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with the most probable label."""
        scored_labels = [
            F.struct(score.alias("score"), F.lit(label).alias("label"))
            for label, score in self._scores().items()
        ]
        return self._with(df, output_col, F.greatest(*scored_labels)["label"])

    def _scores(self) -> dict[str, Column]:
        """Return the logit (unnormalized log probability) for each label."""

        def compute_logit(intercept: float, weights: Column) -> Column:
            return F.aggregate(
                "_slots", F.lit(intercept), lambda acc, index: acc + weights[index]
            )

        label_params = zip(self.labels, self.intercepts, self.weights, strict=True)
        return {
            label: compute_logit(intercept, literal_array(weights, "double"))
            for label, intercept, weights in label_params
        }

    def _with(self, df: DataFrame, output_col: str, expr: Column) -> DataFrame:
        encoded_df = df.withColumn("_slots", _slots(self.vocabulary))
        return encoded_df.withColumn(output_col, expr).drop("_slots")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single-row Parquet table, overwriting any existing model."""
        questions = list(self.vocabulary)
        answers = list(self.vocabulary.values())
        row = (self.labels, questions, answers, self.intercepts, self.weights)
        replace_parquet(create_literal_df(spark, [row], _STORED_SCHEMA), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AnswerModel":
        """Load a model written by `save`."""
        row = spark.read.schema(_STORED_SCHEMA).parquet(path).first()
        return cls(
            row.labels,
            dict(zip(row.questions, row.answers)),
            row.intercepts,
            row.weights,
        )


def fit_answer_model(
    df: DataFrame, target: str, labels: Sequence[str], fit_rows: int = FIT_ROWS
) -> AnswerModel:
    """Fit a model to predict `target` from the other answers, using rows where it is in `labels`.

    If more than `fit_rows` rows qualify, about that many are sampled deterministically by row hash.
    If the data contains fewer than two distinct labels, fitting is skipped and the model predicts
    the smoothed class priors.
    """
    labelled = df.filter(F.col(target).isin(*labels))
    label_counts = dict(labelled.groupBy(target).count().collect())
    if (total_rows := sum(label_counts.values())) > fit_rows:
        labelled = cut_lineage(
            labelled.filter(hash_fraction(FACT_COLUMNS) < fit_rows / total_rows)
        )
        label_counts = dict(labelled.groupBy(target).count().collect())
    num_rows = sum(label_counts.values())
    questions = questions_except(target)
    vocabulary = collect_frequent_answers(
        labelled, questions, MIN_ANSWER_ROWS, LISTED_ANSWERS
    )

    intercepts = np.log(
        [
            (label_counts.get(label, 0) + 1) / (num_rows + len(labels))
            for label in labels
        ]
    )
    weights = np.zeros((len(labels), _feature_count(vocabulary)))
    seen_indices = [i for i, label in enumerate(labels) if label in label_counts]
    if len(seen_indices) > 1:
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="count",
            regParam=_PENALTY / num_rows,
            standardization=False,
            tol=_TOLERANCE,
        )
        with _training_examples(
            labelled, target, [labels[i] for i in seen_indices], vocabulary
        ) as train_df:
            model = estimator.fit(train_df)
        intercepts[seen_indices] = model.interceptVector.toArray()
        weights[seen_indices] = model.coefficientMatrix.toArray()
    return AnswerModel(list(labels), vocabulary, intercepts.tolist(), weights.tolist())


@contextmanager
def _training_examples(
    labelled: DataFrame, target: str, labels: Sequence[str], vocabulary: Vocabulary
) -> Iterator[DataFrame]:
    """Yield deduplicated training examples weighted by count, so duplicates add no fitting cost.

    Spark SQL cannot construct sparse vectors, so the features are written to Parquet in MLlib's
    storage layout and read back as `VectorUDT`.
    """
    label = encode_answer(target, labels).alias("label")
    counts_df = labelled.groupBy(label, _slots(vocabulary).alias("slots")).count()
    one_hot = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(_feature_count(vocabulary)).alias("size"),
        F.col("slots").alias("indices"),
        F.array_repeat(F.lit(1.0), len(vocabulary)).alias("values"),
    )
    encoded_df = counts_df.select("label", "count", one_hot.alias("features"))
    with stored_briefly(
        encoded_df, encoded_df.schema[:2].add("features", VectorUDT())
    ) as train_df:
        yield train_df


def _slots(vocabulary: Vocabulary) -> Column:
    """Return an array of a response's active feature indices, one per question."""
    indices, offset = [], 0
    for question, answers in vocabulary.items():
        null_index = offset + len(answers)
        hashed_index = F.hash(question).bitwiseAND(HASHED_SLOTS - 1) + (null_index + 1)
        fallback_index = F.when(F.isnull(question), null_index).otherwise(hashed_index)
        indices.append(
            F.coalesce(encode_answer(question, answers, offset), fallback_index)
        )
        offset = null_index + 1 + HASHED_SLOTS
    return F.array(indices)


def _feature_count(vocabulary: Vocabulary) -> int:
    return sum(len(answers) + 1 + HASHED_SLOTS for answers in vocabulary.values())
