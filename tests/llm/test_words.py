"""Test vectorized word tokenization and hashing."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywell.llm.words import ALPHANUMERIC, split_words, text_chunks
from tests.llm.plain import split_normalized_words, ngrams, words_of

TEXTS = st.lists(st.none() | st.text("aaaaaaab \n\0é😀,\x1c", max_size=60), max_size=8)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 3))
def test_ngram_hashes_are_equal_iff_words_are_equal(texts, width):
    words = split_words(pa.array(["cut off", *texts])[1:])
    all_ngrams = [ngram for text in texts for ngram in ngrams(words_of(text), width)]
    hashes = words.run_hashes(np.flatnonzero(words.fits(width)), width).tolist()
    assert words.sizes.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(all_ngrams, hashes, strict=True)))
        == len(set(all_ngrams))
        == len(set(hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_alphanumeric_mode_splits_on_punctuation(texts):
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
    tokens = [
        bytes(words.data[a:b]).decode()
        for a, b in zip(words.starts, words.ends, strict=True)
    ]
    assert tokens == [
        word for text in texts for word in split_normalized_words(text or "")
    ]


def test_chunks_include_each_text_once_without_splitting():
    texts = pa.array(["a" * 5, None, "b" * 50, "", "c", "d" * 9])
    chunks = [texts[chunk_slice].to_pylist() for chunk_slice in text_chunks(texts, 10)]
    assert chunks == [["a" * 5, None, "b" * 50], ["", "c", "d" * 9]]
