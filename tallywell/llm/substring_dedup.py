"""Exact substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period whose pairwise differences include every
residue. Whatever the offset between two copies of a passage, they align on cover positions within
their first period. Only short anchor n-grams at those positions need to be counted across the
corpus, and only duplicate anchors are extended to the full windows that contain them. Windows are
also counted rather than compared pairwise, so a passage's cost does not depend on how many
documents share it.
"""

from collections.abc import Iterator
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.llm.arrays import lists_by_row, to_struct_array
from tallywell.llm.frames import join_results, document_key, let
from tallywell.llm.gram_counts import (
    BLOCK_BYTES,
    Block,
    Grams,
    bucket_count,
    key_field,
    map_blocks,
    total_words,
    word_blocks,
)
from tallywell.llm.words import WHITE_SPACE, Words
from tallywell.llm.workspace import store, workspace

# The minimal cover is found by brute-force search, which is fast up to this period.
MAX_PERIOD = 31


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover every residue modulo `period`."""
    if period == 1:
        return (0,)
    subsets = (
        (0, 1, *rest)
        for size in count()
        for rest in combinations(range(2, period), size)
    )
    return next(
        s for s in subsets if len({(a - b) % period for a in s for b in s}) == period
    )


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, period: int = 21, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every word covered by a `window`-word sequence that occurs more than once.

    All copies are removed, including those in the same document or in duplicate rows. Duplicates
    are detected on the original input. Words are split on ASCII whitespace and compared exactly.
    `period` only affects performance: a longer period gives fewer but shorter anchors.

    Replaces `text`, dropping each removed word along with its trailing whitespace. Adds `n_words`,
    `n_removed` and `removed`, the zero-based word spans [`start`, `end`). Null text has no words
    and stays null, and text shorter than the window is unchanged. Null IDs do not affect the
    results.
    """
    if not 1 <= period <= min(window, MAX_PERIOD):
        raise ValueError(
            f"period must be from 1 to the window, and at most {MAX_PERIOD}"
        )
    cover_mask = np.isin(np.arange(period), difference_cover(period))
    anchor_width = window - period + 1

    def find_anchor_starts(_: Block, words: Words) -> np.ndarray:
        return np.flatnonzero(
            cover_mask[words.place % period] & words.fits(anchor_width)
        )

    with workspace(docs.sparkSession) as materialize:
        blocks = materialize(word_blocks(docs, block_bytes))
        n_words = total_words(blocks)
        n_buckets = bucket_count(n_words * cover_mask.mean(), block_bytes)
        anchors = Grams("anchors", anchor_width, n_buckets, find_anchor_starts)

        def find_window_starts(block: Block, words: Words) -> np.ndarray:
            starts, counts = anchors.counts_in(block, words)
            repeated = starts[counts > 1]
            earliest = repeated - np.minimum(words.place[repeated], period - 1)
            return np.flatnonzero(
                _coverage_mask(earliest, repeated + 1, words) & words.fits(window)
            )

        windows = Grams(
            "windows", window, bucket_count(n_words, block_bytes), find_window_starts
        )

        def find_duplicate_spans(
            block: Block, words: Words
        ) -> Iterator[pa.RecordBatch]:
            starts, counts = windows.counts_in(block, words)
            repeated = starts[counts > 1]
            removed = _spans(_coverage_mask(repeated, repeated + window, words), words)
            keys = block["keys"].flatten()
            yield pa.record_batch(
                {"key": keys, "n_words": words.sizes, "removed": removed}
            )

        with_anchors = blocks.join(
            materialize(anchors.repeats(blocks)), "block", "left"
        )
        with_windows = with_anchors.join(
            materialize(windows.repeats(with_anchors)), "block", "left"
        )
        schema = f"{key_field(blocks)}, n_words long, removed array<struct<start: long, end: long>>"
        doc_spans = store(
            map_blocks(with_windows, find_duplicate_spans, schema).dropDuplicates(
                ["key"]
            )
        )

    removed = F.col("found.removed")
    output_columns = {
        "text": _remove_spans(F.col("input.text"), removed),
        "n_words": F.col("found.n_words"),
        "n_removed": F.aggregate(
            removed, F.lit(0).cast("long"), lambda acc, s: acc + s.end - s.start
        ),
        "removed": removed,
    }
    return join_results(docs, document_key(), doc_spans, output_columns)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, words: Words) -> np.ndarray:
    """Return a mask of the words covered by at least one [start, end) range."""
    size = len(words.hashes) + 1
    deltas = np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    return np.cumsum(deltas[:-1]) > 0


def _spans(mask: np.ndarray, words: Words) -> pa.ListArray:
    """Return the maximal spans of consecutive masked words in each text."""
    indices = np.flatnonzero(mask)
    is_start = (np.diff(indices, prepend=-2) > 1) | (words.place[indices] == 0)
    first = indices[is_start]
    last = indices[np.roll(is_start, -1)]
    spans = to_struct_array(start=words.place[first], end=words.place[last] + 1)
    return lists_by_row(words.row[first], spans, len(words.sizes))


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the given word spans from `text`. Spans must be in ascending order."""

    def slice_outside_spans(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"].cast("array<int>"))
        ends = F.concat(spans["start"].cast("array<int>"), F.array(F.size(words)))
        return F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )

    words = F.regexp_extract_all(text, F.lit(f"[^{WHITE_SPACE}]+[{WHITE_SPACE}]*"), 0)
    return F.when(
        F.size(spans) > 0, F.array_join(F.flatten(let(words, slice_outside_spans)), "")
    ).otherwise(text)
