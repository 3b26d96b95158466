"""Test license scanning against a brute-force comparison of every block and template."""

import pytest

from tallywell.llm import queries
from tallywell.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from tallywell.llm.licenses import scan_licenses
from tests.llm.made_up import make_documents_df, prose, replace_words
from tests.llm.plain import (
    ascii_lower,
    assert_same_rows,
    split_normalized_words,
    ngrams,
    read_rows,
)

TEMPLATES = [
    (set(ngrams(split_normalized_words(text.lower()), 2)), label)
    for text, label in LICENSE_TEMPLATES.items()
]


def reference_matches(words, threshold=0.8):
    blocks = [
        (pos, set(ngrams(words[pos : pos + 64], 2))) for pos in range(0, len(words), 32)
    ]
    candidates = {
        (pos, label, len(bigrams & t) / len(t))
        for pos, bigrams in blocks
        for t, label in TEMPLATES
    }
    return sorted(match for match in candidates if match[2] >= threshold)


def reference_scan(text):
    words = split_normalized_words(ascii_lower(text))
    phrase_hits = [
        (pos, label)
        for phrase, label in LICENSE_PHRASES.items()
        for pos, gram in enumerate(ngrams(words, len(phrase.split())))
        if " ".join(gram) == phrase
    ]
    starts = [pos for pos, _ in phrase_hits]
    template_hits = reference_matches(words)
    labels = [
        ",".join(sorted({hit[1] for hit in hits}))
        for hits in (phrase_hits, phrase_hits + template_hits)
    ]
    score = max(
        [
            float(bool(phrase_hits)),
            *(containment for _, _, containment in template_hits),
        ]
    )
    extent = min(starts, default=None), max(starts, default=None)
    return len(words), len(phrase_hits), *extent, *labels, score, len(template_hits)


def test_detects_phrases_and_templates_at_any_position(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text")
    expected = [(doc_id, *reference_scan(text)) for doc_id, text in docs]
    assert_same_rows(queries.document_licenses(spark, corpus), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_filters_keep_all_matching_blocks_of_modified_notices(spark, threshold):
    texts = [
        f"{prose(n, 7 * n % 70)} {replace_words(notice, *positions)} {prose(n, n % 3 * 30)}"
        for n, notice in enumerate(LICENSE_TEMPLATES)
        for positions in ([], [0], [5], [2, 9], [1, 6, 11])
    ]
    rows = sorted(
        scan_licenses(make_documents_df(spark, texts), threshold=threshold).collect()
    )
    expected = [
        reference_matches(split_normalized_words(text.lower()), threshold)
        for text in texts
    ]
    assert [list(map(tuple, row.matches)) for row in rows] == expected
    unmodified = zip(rows[::5], LICENSE_TEMPLATES.values(), strict=True)
    assert all(label in row.labels for row, label in unmodified)


def test_rejects_template_too_long_for_block_stride(spark):
    with pytest.raises(ValueError, match="stride"):
        scan_licenses(make_documents_df(spark, [""]), templates={prose(0, 33): "long"})
