"""Predict who gets treatment, so that outreach can target those who are unlikely to."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.answers import is_yes, is_yes_or_no
from tallywell.functions.statistics import log_loss
from tallywell.learning.answer_model import AnswerModel, fit_answer_model

log = logging.getLogger(__name__)


class TrainingResult(NamedTuple):
    """All responses with their `data_split` and `probability`, and the test set log loss."""

    scored: DataFrame
    test_log_loss: float | None


def fit_treatment_model(responses: DataFrame) -> AnswerModel:
    """Fit the treatment classifier on the rows where `treatment` is Yes or No."""
    return fit_answer_model(responses, "treatment", ("No", "Yes"))


def data_split(test_from: datetime) -> Column:
    """Assign `train`, `test` or `unlabelled`. Split by time, as the model scores future data."""
    train_or_test = F.when(F.col("created_at") >= F.lit(test_from), "test").otherwise(
        "train"
    )
    return F.when(is_yes_or_no("treatment"), train_or_test).otherwise("unlabelled")


def train_and_score(
    fact: DataFrame, test_from: datetime, model_path: str
) -> TrainingResult:
    """Fit on the responses before `test_from`, save the model and score all responses with it."""
    split_df = fact.withColumn("data_split", data_split(test_from))
    model = fit_treatment_model(split_df.filter(F.col("data_split") == "train"))
    model.save(fact.sparkSession, model_path)
    scored = model.with_probability(split_df, "Yes", "probability")
    loss = F.avg(log_loss(is_yes("treatment"), F.col("probability")))
    test_log_loss = scored.filter(F.col("data_split") == "test").agg(loss).first()[0]
    log.info(
        "Stored the treatment model at %s; test log loss %s", model_path, test_log_loss
    )
    return TrainingResult(scored, test_log_loss)


def calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and actual treatment rates per probability bin on the test set.

    Outreach uses a probability threshold, so the model must be calibrated, not just rank well.
    """
    bin_idx = F.floor(F.col("probability") * n_bins)
    return (
        scored.filter(F.col("data_split") == "test")
        .groupBy(
            (bin_idx / n_bins).alias("band_from"),
            ((bin_idx + 1) / n_bins).alias("band_to"),
        )
        .agg(
            F.count("*").alias("responses"),
            F.avg("probability").alias("predicted_rate"),
            F.avg(is_yes("treatment").cast("int")).alias("actual_rate"),
        )
    )
