"""Test the quality classifier: gradients, attention, held-out accuracy and edge cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywell.llm import queries
from tallywell.llm.attention import forward, gradients, initial_weights
from tallywell.llm.dataset import held_out
from tallywell.llm.quality import fit_quality, score_quality
from tests.llm.made_up import make_documents_df, junk, prose
from tests.llm.plain import assert_same_rows, is_held_out, read_rows, words_of


def test_predicts_quality_of_held_out_documents(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text")
    result_df = queries.document_quality(spark, corpus).cache()
    is_consistent = result_df.score.between(0, 1) & (
        result_df.predicted == (result_df.score >= 0.7).cast("int")
    )
    expected = [
        (n, is_held_out(n), -(-len(words_of(text)) // 64) or 1, True)
        for n, text in docs
    ]
    assert_same_rows(
        result_df.select("doc_id", "held_out", "n_passages", is_consistent), expected
    )
    predicted = {row.doc_id: row.predicted for row in result_df.collect()}
    eval_ids = {n for n, text in docs if text and is_held_out(n)}
    labels = read_rows(corpus, "labels", "doc_id", "quality")
    for target in (0, 1):
        correct = [
            predicted[n] == label
            for n, label in labels
            if n in eval_ids and label == target
        ]
        assert sum(correct) >= 0.9 * len(correct) - 1


def test_attention_identifies_single_low_quality_passage_in_long_document(spark):
    def make_document(seed, n_passages, junk_index):
        passages = [
            (junk if i == junk_index else prose)(100 * seed + i, 64)
            for i in range(n_passages)
        ]
        return " ".join(passages)

    docs = make_documents_df(spark, [make_document(n, 6, n % 12) for n in range(120)])
    model = fit_quality(
        docs, docs.select("doc_id", (docs.doc_id % 12 >= 6).alias("quality"))
    )
    test_df = make_documents_df(
        spark, [make_document(500, 40, 33), make_document(501, 40, None)]
    )
    low_quality, high_quality = (
        score_quality(test_df, model).orderBy("doc_id").collect()
    )
    assert low_quality.key_passage == 33
    assert low_quality.score < 0.3 < 0.7 < high_quality.score


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    docs = make_documents_df(spark, [prose(n, 30) for n in range(40)] + [None, ""])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = docs.filter(held_out()).select("doc_id", F.lit(1).alias("quality"))
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        queries.document_quality(spark, str(tmp_path)).select("score"), [(0.5,)] * 42
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape) for name, w in initial_weights(4, 3, rng).items()
    }
    instances = rng.normal(size=(9, 4))
    sizes = np.array([1, 5, 3])
    labels = np.array([1, 0, 0.5])

    def compute_loss(weights):
        probability = forward(weights, instances, sizes).probability
        return -np.mean(
            labels * np.log(probability) + (1 - labels) * np.log(1 - probability)
        )

    for name, grad in gradients(weights, instances, sizes, labels).items():
        step = rng.normal(size=grad.shape) * 1e-6
        loss_plus, loss_minus = (
            compute_loss({**weights, name: weights[name] + s}) for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (grad * step).sum(), rel=1e-4
        )
