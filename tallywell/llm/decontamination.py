"""Detect benchmark contamination in training text using spaced-seed hashing.

Window positions are assigned round-robin to k + 2 classes, and each mask hashes two classes and
ignores the others. Up to k substituted words affect at most k classes, so at least one mask gives
the training window and the test window the same seed. Windows are joined on the seed, and each
candidate match is verified word by word.

Only training seeds that pass a Bloom filter of the test seeds are shuffled. The filter size is
capped; a benchmark that saturates it slows the job but does not affect the results.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.llm.arrays import odd_constants
from tallywell.llm.frames import join_results, document_key, map_text_chunks, type_of
from tallywell.llm.words import ALPHANUMERIC, Words, split_words
from tallywell.llm.workspace import store, workspace

# The Bloom filter has at most 2**22 cells of 64 bits (32 MiB). A seed's high bits select the cell,
# and the six bits at each probe offset select a bit within that cell.
_MAX_CELL_BITS = 22
_PROBES = (18, 24, 30)


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap rule: `window` consecutive words with at most `substitutions` mismatches.

    A shorter test item is matched in full, with proportionally fewer substitutions. Items with
    fewer than `min_words` words are ignored, since they could appear in any text by chance.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 6

    def __post_init__(self) -> None:
        if not (
            0 <= self.substitutions <= self.window - 2
            and 1 <= self.min_words <= self.window
        ):
            raise ValueError(
                "A window needs min_words, and two more words than substitutions"
            )

    def tolerance(self, width: int) -> int:
        """Return the number of substitutions allowed in a window of this width."""
        return self.substitutions * width // self.window

    def seeds(self, words: Words, width: int) -> Iterator[np.ndarray]:
        """For each mask, yield the seeds of the `width`-word windows starting at every position."""
        padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
        classes = np.zeros((self.tolerance(width) + 2, len(words.hashes)), np.uint64)
        for offset, weight in enumerate(odd_constants(width, seed=width)):
            classes[offset % len(classes)] += (
                padded[offset : offset + len(words.hashes)] * weight
            )
        return (left + right for left, right in combinations(classes, 2))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Flag documents that overlap an item in `benchmark`, which has `item_id` and `text` columns.

    Matching ignores case, whitespace and ASCII punctuation. Adds `contaminated`, `n_overlaps` (the
    number of matching document windows), `first_word` and `last_word` (their zero-based span),
    `substitutions` (the minimum over all matches) and `item_ids`. If items share an identical
    window, only the smallest id is listed; an item with a null id matches but is not listed.

    Null and empty texts never match on either side, and an empty benchmark flags nothing. A clean
    document gets 0, nulls and an empty list. Null ids and duplicate rows do not affect results.
    """
    with workspace(docs.sparkSession) as materialize:
        test_seeds = materialize(_test_seeds(benchmark, rule))
        width_counts = test_seeds.groupBy(F.size("test_words")).count().collect()
        bloom = _bloom_filter(test_seeds, sum(count for _, count in width_counts))
        candidates = _training_seeds(
            docs, rule, [width for width, _ in width_counts], bloom
        )
        mismatches = F.zip_with(
            "words", "test_words", lambda left, right: left != right
        )
        overlaps = (
            candidates.join(test_seeds, "seed")
            .withColumn("substitutions", F.size(F.array_remove(mismatches, False)))
            .filter(F.col("substitutions") <= F.col("tolerance"))
            .withColumn("end", F.col("start") + F.size("words") - 1)
        )
        overlap_stats = store(
            overlaps.groupBy("key").agg(
                F.count_distinct("start", "end").alias("n_overlaps"),
                F.min("start").alias("first_word"),
                F.max("end").alias("last_word"),
                F.min("substitutions").alias("substitutions"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
        )
    results = {
        "contaminated": F.col("found.n_overlaps").isNotNull(),
        "n_overlaps": F.coalesce("found.n_overlaps", F.lit(0)),
        **{
            name: F.col(f"found.{name}")
            for name in ("first_word", "last_word", "substitutions")
        },
        "item_ids": F.coalesce("found.item_ids", F.array()),
    }
    return join_results(docs, document_key(), overlap_stats, results)


def _test_seeds(benchmark: DataFrame, rule: SpacedSeeds) -> DataFrame:
    """Return one row per mask and distinct benchmark window."""

    def generate_seed_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _normalized_words(batch)
        widths = np.minimum(words.sizes, rule.window)
        for width in np.unique(widths[widths >= rule.min_words]).tolist():
            starts = np.flatnonzero(words.fits(width) & (widths[words.row] == width))
            tolerance = pa.array(np.full(len(starts), rule.tolerance(width)))
            for seeds in rule.seeds(words, width):
                rows = _window_rows(batch, words, starts, width, seeds)
                yield rows.append_column("tolerance", tolerance)

    items = benchmark.select(F.col("item_id").alias("key"), "text")
    windows = map_text_chunks(
        items, generate_seed_rows, f"{_window_schema(items)}, tolerance long"
    )
    grouped = windows.groupBy("seed", F.col("words").alias("test_words"), "tolerance")
    return grouped.agg(F.min("key").alias("item_id"))


def _training_seeds(
    docs: DataFrame, rule: SpacedSeeds, widths: Sequence[int], bloom: np.ndarray
) -> DataFrame:
    """Return one row per mask and document window whose seed passes the Bloom filter."""
    shift = 65 - len(bloom).bit_length()

    def generate_seed_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _normalized_words(batch)
        for width in widths:
            is_valid_start = words.fits(width)
            for seeds in rule.seeds(words, width):
                cells = bloom[(seeds >> shift).view(np.int64)]
                starts = np.flatnonzero(is_valid_start & (cells != 0))
                for probe in _PROBES:
                    starts = starts[
                        cells[starts] >> (seeds[starts] >> probe & 63) & 1 == 1
                    ]
                yield _window_rows(batch, words, starts, width, seeds)

    keyed_df = docs.select(document_key().alias("key"), "text")
    return map_text_chunks(keyed_df, generate_seed_rows, _window_schema(keyed_df))


def _bloom_filter(test_seeds: DataFrame, seed_count: int) -> np.ndarray:
    cell_bits = min(seed_count.bit_length() + 2, _MAX_CELL_BITS)
    bits = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {probe}) & 63))" for probe in _PROBES
    )
    cell = F.shiftrightunsigned("seed", 64 - cell_bits).alias("cell")
    nonzero_cells = (
        test_seeds.groupBy(cell).agg(F.bit_or(F.expr(bits)).alias("bits")).toArrow()
    )
    bloom = np.zeros(1 << cell_bits, np.int64)
    bloom[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom.view(np.uint64)


def _normalized_words(batch: pa.RecordBatch) -> Words:
    return split_words(pc.utf8_lower(batch["text"]), ALPHANUMERIC)


def _window_schema(keyed_df: DataFrame) -> str:
    return f"key {type_of(keyed_df, 'key')}, start long, seed long, words array<long>"


def _window_rows(
    batch: pa.RecordBatch,
    words: Words,
    starts: np.ndarray,
    width: int,
    seeds: np.ndarray,
) -> pa.RecordBatch:
    word_hashes = (
        words.hashes[starts[:, None] + np.arange(width)].view(np.int64).ravel()
    )
    offsets = np.arange(len(starts) + 1, dtype=np.int32) * width
    return pa.record_batch(
        {
            "key": batch["key"].take(words.row[starts]),
            "start": words.place[starts],
            "seed": seeds[starts].view(np.int64),
            "words": pa.ListArray.from_arrays(offsets, word_hashes),
        }
    )
