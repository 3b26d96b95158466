"""Test Stupid Backoff scores against a recursive reference implementation."""

import math
from collections import Counter

import pytest

from tallywell.llm import queries
from tallywell.llm.backoff import score_by_backoff
from tests.llm.made_up import make_documents_df, prose
from tests.llm.plain import ngrams, read_rows, words_of


def count_ngrams(texts, order):
    """Count all n-grams up to `order`. The empty tuple maps to the total word count."""
    counts = Counter()
    for text in texts:
        words = words_of((text or "").lower())
        counts[()] += len(words)
        counts.update(gram for n in range(1, order + 1) for gram in ngrams(words, n))
    return counts


def reference_score(text, counts, excluded, order):
    def score(gram):
        if counts[gram] > excluded[gram]:
            return (counts[gram] - excluded[gram]) / (
                counts[gram[:-1]] - excluded[gram[:-1]]
            )
        return (
            0.4 * score(gram[1:]) if gram[1:] else 1 / (counts[()] - excluded[()] + 1)
        )

    words = tuple(words_of((text or "").lower()))
    grams = [words[max(i + 1 - order, 0) : i + 1] for i in range(len(words))]
    n_oov = sum(counts[gram[-1:]] == excluded[gram[-1:]] for gram in grams)
    n_backoffs = sum(len(gram) > 1 and counts[gram] == excluded[gram] for gram in grams)
    total = sum(math.log10(score(gram)) for gram in grams)
    return (
        len(words),
        n_oov,
        n_backoffs,
        total,
        10 ** (-total / len(words)) if words else None,
    )


def assert_scores(actual, expected):
    actual = sorted(actual.collect(), key=lambda row: repr(row[:4]))
    expected = sorted(expected, key=lambda row: repr(row[:4]))
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in expected]


def test_leave_one_out_scores_match_reference(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text")
    counts = count_ngrams([text for _, text in docs], 3)
    expected = [
        (n, *reference_score(text, counts, count_ngrams([text], 3), 3))
        for n, text in docs
    ]
    assert_scores(queries.backoff_scores(spark, corpus), expected)


@pytest.mark.parametrize(
    "trusted", [[prose(n, 400) for n in range(12)] + ["lo " * 900], [None]]
)
def test_uses_trusted_corpus_counts_across_blocks_and_buckets(spark, trusted):
    texts = [prose(n, 90) + " lo lo lo lo " + prose(99 + n, 60) for n in range(20)] + [
        None,
        "new",
    ]
    scored_df = score_by_backoff(
        make_documents_df(spark, texts),
        make_documents_df(spark, [*trusted, ""]),
        order=4,
        block_bytes=2000,
    )
    counts = count_ngrams(trusted, 4)
    expected = [
        (n, *reference_score(text, counts, Counter(), 4))
        for n, text in enumerate(texts)
    ]
    assert_scores(scored_df.drop("text"), expected)
