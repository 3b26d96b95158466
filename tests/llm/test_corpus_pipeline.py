"""Test each corpus pipeline stage on edge-case rows, and the pipeline end to end."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.made_up import make_documents_df, prose
from tests.llm.plain import assert_same_rows, read_rows, words_of
from tests.llm.test_decontamination import reference_overlaps
from tests.llm.test_line_dedup import reference_dedup
from tests.llm.test_minhash import reference_groups


@pytest.fixture
def docs(spark, odd_corpus):
    return spark.read.parquet(f"{odd_corpus}/documents.parquet")


def test_drops_documents_in_unknown_languages(spark, docs, odd_corpus):
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, odd_corpus)
    assert filtered_df.schema == docs.schema
    dropped = Counter(docs.collect())
    dropped.subtract(filtered_df.collect())
    assert min(dropped.values()) == 0
    assert {None, "", "12 + 34 = 46 €", "日本語 😀 a\0b\xa0c"} <= {
        row.text for row in +dropped
    }
    assert not any(row.lang and row.text for row in +dropped)


def test_language_filter_on_unlabeled_corpus_drops_only_texts_without_letters(spark):
    docs = make_documents_df(spark, [prose(1, 9), "42", None])
    docs = docs.withColumn("lang", F.lit(None).cast("string"))
    assert_same_rows(
        corpus_pipeline.keep_known_languages(spark, docs, "").select("doc_id"), [(0,)]
    )


def test_drops_duplicate_lines_and_documents_left_empty(spark, docs, odd_corpus):
    expected = [
        (
            (row.doc_id, text, row.lang, row.source, len(text), *row[5:])
            if removed
            else row
        )
        for row, (*_, removed, text) in zip(
            docs.collect(), reference_dedup(docs), strict=True
        )
        if words_of(text) or not removed
    ]
    deduped_df = corpus_pipeline.drop_repeated_lines(spark, docs, odd_corpus)
    assert deduped_df.schema == docs.schema
    assert_same_rows(deduped_df, expected)


def test_keeps_one_row_per_near_duplicate_group(spark, docs, odd_corpus):
    rows = docs.collect()
    deduped_rows = corpus_pipeline.keep_one_of_each_group(
        spark, docs, odd_corpus
    ).collect()
    assert set(deduped_rows) <= set(rows)
    groups_by_index = reference_groups([(i, row.text) for i, row in enumerate(rows)], 5)
    groups_by_id = reference_groups([row[:2] for row in rows], 5)
    expected = [
        by_id[2]
        for by_id, by_index in zip(groups_by_id, groups_by_index, strict=True)
        if by_index[3]
    ]
    assert Counter(row.doc_id for row in deduped_rows) == Counter(expected)


def test_drops_only_contaminated_documents(spark, docs, odd_corpus):
    rows = docs.collect()
    items = read_rows(odd_corpus, "benchmark", "item_id", "text")
    overlaps = reference_overlaps([row[:2] for row in rows], items)
    clean_rows = [
        row for row, overlap in zip(rows, overlaps, strict=True) if not overlap[1]
    ]
    assert len(clean_rows) == len(rows) - 4
    assert_same_rows(
        corpus_pipeline.drop_contaminated(spark, docs, odd_corpus), clean_rows
    )


def test_mixing_preserves_total_word_count(spark, docs, odd_corpus):
    rows = corpus_pipeline.mix_into_shards(spark, docs, odd_corpus).collect()
    assert all(
        (len(words_of(row.text)), len(row.text)) == (row.taken, row.n_chars)
        for row in rows
    )
    total_words = sum(len(words_of(row.text)) for row in docs.collect())
    assert sum(row.taken for row in rows) == pytest.approx(total_words, abs=4)


def test_pipeline_output_is_deduplicated_and_decontaminated(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).collect()
    input_rows = read_rows(corpus, "documents", "doc_id")
    assert len({row.doc_id for row in rows}) >= len(input_rows) / 2
    assert len({(row.shard, row.position) for row in rows}) == len(rows)
    untruncated_rows = [row for row in rows if row.taken == row.size]
    first_epoch = list(
        enumerate(row.text for row in untruncated_rows if row.epoch == 0)
    )
    assert all(is_kept for *_, is_kept in reference_groups(first_epoch, 5))
    overlaps = reference_overlaps(
        first_epoch, read_rows(corpus, "benchmark", "item_id", "text")
    )
    assert not any(contaminated for _, contaminated, *_ in overlaps)
