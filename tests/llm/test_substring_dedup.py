"""Test substring deduplication against a brute-force n-gram count."""

import hashlib
from collections import Counter

import pytest

from tallywell.llm import queries
from tallywell.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.made_up import make_documents_df, prose
from tests.llm.plain import assert_same_rows, ngrams, read_rows, words_of


def reference_dedup(texts, window):
    documents = [words_of(text) for text in texts]
    counts = Counter(ngram for words in documents for ngram in ngrams(words, window))
    for words in documents:
        starts = [
            i for i, ngram in enumerate(ngrams(words, window)) if counts[ngram] > 1
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(window)
        }
        yield [word for i, word in enumerate(words) if i not in duplicate_positions]


def test_dedup_matches_reference_implementation(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), kept_words in zip(
        docs, reference_dedup([text for _, text in docs], 35), strict=True
    ):
        word_count = len(words_of(text))
        digest = hashlib.sha256(" ".join(kept_words).encode()).hexdigest()
        expected.append((doc_id, word_count, word_count - len(kept_words), digest))
    assert_same_rows(queries.repeated_passages(spark, corpus), expected)


def test_detects_minimum_length_duplicate_at_every_offset_pair(spark):
    texts = []
    for pair_id in range(21 * 21):
        for side, offset in enumerate(divmod(pair_id, 21)):
            texts.append(
                f"{pair_id}-{side} " * offset
                + prose(pair_id, 35)
                + f" end{side}" * (pair_id % 2)
            )
    texts += [f"{side} {prose(-1000, 34)} {side}" for side in "ab"]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts), block_bytes=20_000
    )
    expected = [(n, 35 if n < len(texts) - 2 else 0) for n in range(len(texts))]
    assert_same_rows(deduped_df.select("doc_id", "n_removed"), expected)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    texts = ["one\ttwo a b c\nthree  a b c four\n", "a b c", " no  repeat ", None]
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, texts), window=3, period=3
    )
    rows = deduped_df.orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        "one\ttwo three  four\n",
        "",
        " no  repeat ",
        None,
    ]
    assert [list(map(tuple, row.removed)) for row in rows] == [
        [(2, 5), (6, 9)],
        [(0, 3)],
        [],
        [],
    ]


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (21, 5), (31, 6)]
)
def test_difference_covers_are_complete_and_minimal(period, size):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) == size
