"""Score documents with a Stupid Backoff language model (Brants et al., 2007).

A word's score is its relative frequency given the longest context it was observed with, times a
fixed factor for each context word dropped. There is no model to load or broadcast: the counts for
each n-gram order form a hash-partitioned table, which is joined to the documents' n-grams.
Orders are processed sequentially, so only one of them occupies shuffle space at a time.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.llm.arrays import dictionary, group_sums, scoped_hashes
from tallywell.llm.frames import join_results, document_key
from tallywell.llm.gram_counts import (
    BLOCK_BYTES,
    Block,
    Grams,
    all_grams,
    bucket_count,
    count_table,
    key_field,
    map_blocks,
    total_words,
    word_blocks,
)
from tallywell.llm.words import Words
from tallywell.llm.workspace import store, workspace


def score_by_backoff(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_unknown`, `n_backed_off`, `log10_score` and `perplexity`.

    N-grams of up to `order` words are counted over the whole `reference` corpus. Without one, each
    document is scored against all other rows of `docs` (leave-one-out), so it cannot inflate its
    own score; duplicates count as other rows. Text is lowercased and split on ASCII whitespace.
    Contexts never cross document boundaries. An unknown word scores 1 / (counted words + 1).

    `log10_score` is the sum over all words, and `perplexity` is 10 to the negative mean. Null or
    empty text has no words, a score of 0 and a null perplexity. Null ids do not affect results.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1")
    leave_one_out = reference is None
    with workspace(docs.sparkSession) as materialize:
        blocks = materialize(word_blocks(docs, block_bytes, pc.utf8_lower))
        ref_blocks = (
            blocks
            if leave_one_out
            else materialize(word_blocks(reference, block_bytes, pc.utf8_lower))
        )
        n_ref_words = total_words(ref_blocks)
        n_words = n_ref_words if leave_one_out else n_ref_words + total_words(blocks)
        n_buckets = bucket_count(n_words, block_bytes)
        levels = [all_grams(width, n_buckets) for width in range(1, order + 1)]
        joined = blocks
        for grams in reversed(levels):
            if leave_one_out:
                ngram_counts = grams.repeats(blocks)
            else:
                ngram_counts = grams.look_up(
                    grams.explode(blocks), count_table(grams.explode(ref_blocks))
                )
            joined = joined.join(materialize(ngram_counts), "block", "left")

        def score_block(block: Block, words: Words) -> Iterator[pa.RecordBatch]:
            counts = [
                _counts_by_last_word(grams, block, words, leave_one_out)
                for grams in levels
            ]
            totals = n_ref_words - leave_one_out * words.sizes[words.row]
            sums = _document_sums(words, counts, totals, backoff)
            yield pa.record_batch({"key": block["keys"].flatten(), **sums})

        score_schema = (
            "n_words long, n_unknown long, n_backed_off long, log10_score double"
        )
        scores = map_blocks(joined, score_block, f"{key_field(blocks)}, {score_schema}")
        doc_scores = store(scores.dropDuplicates(["key"]))
    results = {
        name: F.col(f"found.{name}") for name in doc_scores.columns if name != "key"
    }
    results["perplexity"] = F.pow(
        F.lit(10.0), -F.try_divide("found.log10_score", "found.n_words")
    )
    return join_results(docs, document_key(), doc_scores, results)


def _counts_by_last_word(
    grams: Grams, block: Block, words: Words, leave_one_out: bool
) -> np.ndarray:
    """Return the count of the n-gram ending at each word, or 0 if the context is too short."""
    starts, counts = grams.counts_in(block, words)
    if leave_one_out:
        starts = starts[counts > 0]
        counts = counts[counts > 0]
        doc_gram_ids = dictionary(
            scoped_hashes(words.run_hashes(starts, grams.width), words.row[starts])
        )[1]
        counts = counts - np.bincount(doc_gram_ids)[doc_gram_ids]
    counts_by_word = np.zeros(len(words.hashes), np.int64)
    counts_by_word[starts + grams.width - 1] = counts
    return counts_by_word


def _document_sums(
    words: Words, counts: list[np.ndarray], totals: np.ndarray, backoff: float
) -> dict[str, np.ndarray]:
    """Sum word scores per document, given per-order counts of the n-grams ending at each word."""
    is_unknown = counts[0] == 0
    numer = counts[0] + is_unknown
    denom = totals + is_unknown
    context_len = np.zeros(len(numer), np.int64)
    for n in range(1, len(counts)):
        idx = np.flatnonzero(counts[n])
        numer[idx], denom[idx], context_len[idx] = (
            counts[n][idx],
            counts[n - 1][idx - 1],
            n,
        )
    backoff_steps = np.minimum(words.place, len(counts) - 1) - context_len
    scores = np.log10(numer / denom) + backoff_steps * math.log10(backoff)
    return {
        "n_words": words.sizes,
        "n_unknown": group_sums(is_unknown, words.bounds),
        "n_backed_off": group_sums(backoff_steps > 0, words.bounds),
        "log10_score": group_sums(scores, words.bounds),
    }
