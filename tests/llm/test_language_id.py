"""Test language identification: exact code lengths, held-out accuracy and edge cases."""

import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywell.llm import queries
from tallywell.llm.dataset import held_out
from tallywell.llm.language_id import fit_languages, identify_languages
from tests.llm.made_up import make_documents_df, prose
from tests.llm.plain import assert_same_rows, is_held_out, read_rows


def reference_code_length(train_texts, text, order):
    """Return the text's code length in bits under a byte-level PPM model with frozen counts."""

    def iter_byte_contexts(text):
        data = b"\xff" * order + text.encode()
        for i in range(order, len(data)):
            yield data[i], [data[i - length : i] for length in range(order, -1, -1)]

    counts_by_context = defaultdict(Counter)
    for byte, contexts in (
        pair for sample in train_texts for pair in iter_byte_contexts(sample)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_byte_contexts(text):
        excluded = set()
        for counts in filter(None, map(counts_by_context.get, contexts)):
            total = sum(
                n for symbol, n in counts.items() if symbol not in excluded
            ) + len(counts)
            bits += math.log2(total / (counts[byte] or len(counts)))
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_predicts_language_of_held_out_documents(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text", "lang")
    result_df = queries.document_languages(spark, corpus).cache()
    expected = [
        (n, is_held_out(n), any(map(str.isalpha, text or "")), True)
        for n, text, _ in docs
    ]
    in_range = F.col("score").between(0, 1)
    is_identified = result_df.lang_pred != "und"
    assert_same_rows(
        result_df.select("doc_id", "held_out", is_identified, in_range), expected
    )
    predicted = {row.doc_id: row.lang_pred for row in result_df.collect()}
    correct = [
        predicted[n] == lang
        for n, text, lang in docs
        if is_held_out(n) and lang and text
    ]
    assert sum(correct) >= 0.95 * len(correct)


@pytest.mark.parametrize("order", [0, 3, 7])
def test_code_lengths_match_ppm_reference(spark, order):
    train_texts = [prose(1, 300), prose(2, 200, "zü"), "k"]
    model = fit_languages(
        make_documents_df(spark, train_texts).withColumn("lang", F.lit("ka")), order
    )
    texts = [prose(3, 60), "", "k", "QQ 日本 kalo", prose(1, 20), prose(4, 9, "zü")]
    expected = [reference_code_length(train_texts, text, order) for text in texts]
    assert model.code_lengths(pa.array(texts))[0].tolist() == pytest.approx(expected)


def test_breaks_ties_alphabetically_and_overwrites_conflicting_columns(spark):
    docs = make_documents_df(spark, ["kalo mi", "kalo mi"]).withColumn(
        "SCORE", F.lit("clash")
    )
    docs = docs.withColumn("lang", F.when(docs.doc_id == 0, "b").otherwise("a"))
    result_df = identify_languages(docs, fit_languages(docs))
    assert result_df.columns == [
        "doc_id",
        "text",
        "lang",
        "lang_pred",
        "score",
        "bits_per_byte",
    ]
    assert_same_rows(result_df.select("lang_pred", "score"), [("a", 0.5)] * 2)


def test_fit_enforces_sample_and_ngram_limits(spark):
    docs = make_documents_df(spark, [prose(n, 50)[:100] for n in range(90)])
    docs = docs.withColumn("lang", F.lit("ka"))
    assert fit_languages(docs, sample_bytes=950).trees["ka"][0].totals.tolist() == [
        1000
    ]
    with pytest.raises(ValueError, match="grams"):
        fit_languages(docs, max_grams=10)


@pytest.mark.parametrize("doc_id", [None, 7])
def test_sample_size_is_stable_with_null_or_duplicate_ids(spark, doc_id):
    docs = make_documents_df(spark, [prose(n, 50)[:100] for n in range(1000)])
    docs = docs.withColumns({"doc_id": F.lit(doc_id).cast("long"), "lang": F.lit("ka")})
    (sampled_bytes,) = fit_languages(docs, sample_documents=50).trees["ka"][0].totals
    assert 25 <= sampled_bytes / 100 <= 80


def test_fit_deduplicates_training_texts(spark):
    texts = [prose(n, 50)[:100] for n in range(5)]
    docs = make_documents_df(spark, texts + texts[:1] * 3000).withColumn(
        "lang", F.lit("ka")
    )
    assert fit_languages(docs, sample_documents=10).trees["ka"][0].totals.tolist() == [
        500
    ]


def test_held_out_languages_do_not_leak_into_training(spark, odd_corpus, tmp_path):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    relabeled_df = docs.withColumn(
        "lang", F.when(held_out(), "secret").otherwise(docs.lang)
    )
    relabeled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        queries.document_languages(spark, str(tmp_path))
        .filter("lang_pred = 'secret'")
        .isEmpty()
    )
