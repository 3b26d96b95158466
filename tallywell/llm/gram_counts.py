"""Count word n-grams across a corpus and join the counts back to each document.

This is a hash aggregation and hash join over packed rows. Documents are stored as blocks of hashed
words. A block's distinct n-grams are shuffled as one row per hash bucket, at about nine bytes per
n-gram, so even the most frequent n-gram has only one entry per block. Each bucket is aggregated
into its row of the count table and joined back. Only the counts are shuffled back, in the order
in which the block emitted its n-grams.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.llm.arrays import (
    offsets_from_sizes,
    dictionary,
    is_first,
    pack_binary,
    to_struct_array,
    unpack_binary,
)
from tallywell.llm.frames import document_key, map_text_chunks, type_of
from tallywell.llm.words import Words, split_words
from tallywell.llm.workspace import add_row_id

BLOCK_BYTES = 4 << 20

# Nearly every count fits in a byte. Counts of 255 or more go in `large`, marked by 255 in `small`.
_COUNTS = "struct<small: binary, large: binary>"

# One row of the blocks table, as a single-row batch.
Block = pa.RecordBatch


def word_blocks(
    docs: DataFrame,
    block_bytes: int,
    preprocess: Callable[[pa.Array], pa.Array] = lambda texts: texts,
) -> DataFrame:
    """Pack whole documents into numbered blocks with their `keys` and `n_words`.

    Materialize the result before using it.
    """

    def encode_block(batch: pa.RecordBatch) -> Iterator[Block]:
        words = split_words(preprocess(batch["text"]))
        vocabulary, indices = dictionary(words.hashes)
        yield pa.record_batch(
            {
                "keys": pa.ListArray.from_arrays([0, len(batch)], batch["key"]),
                "n_words": [len(indices)],
                "bounds": pack_binary(words.bounds),
                "vocabulary": pack_binary(vocabulary),
                "words": pack_binary(indices),
            }
        )

    keyed = docs.select(document_key().alias("key"), "text")
    schema = "n_words long, bounds binary, vocabulary binary, words binary"
    schema = f"keys array<{type_of(keyed, 'key')}>, {schema}"
    return add_row_id(
        map_text_chunks(keyed, encode_block, schema, block_bytes), "block"
    )


def total_words(blocks: DataFrame) -> int:
    """Return the total word count across all blocks."""
    return blocks.agg(F.sum("n_words")).first()[0] or 0


def bucket_count(gram_count: float, block_bytes: int) -> int:
    """Choose a bucket count so that each bucket has about as many n-grams as a block has words."""
    return max(math.ceil(4 * gram_count / block_bytes), 1)


def key_field(blocks: DataFrame) -> str:
    """Return the DDL definition of a `key` column that holds document keys."""
    return f"key {blocks.schema['keys'].dataType.elementType.simpleString()}"


def map_blocks(
    blocks: DataFrame,
    func: Callable[[Block, Words], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Flat-map `func` over each block and its decoded words."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            hashes = unpack_binary(block["vocabulary"], np.uint64)[
                unpack_binary(block["words"], np.int32)
            ]
            yield from func(
                block, Words(hashes, unpack_binary(block["bounds"], np.int64))
            )

    return blocks.mapInArrow(process_batches, schema)


@dataclass(frozen=True)
class Grams:
    """The n-grams of `width` words that begin at the positions `starts` selects in each block.

    An n-gram is identified by a 64-bit key within its bucket, which is chosen by a second hash.
    Bucket size does not grow with the corpus, so neither does an n-gram's collision probability.
    """

    name: str
    width: int
    buckets: int
    starts: Callable[[Block, Words], np.ndarray]

    def explode(self, blocks: DataFrame) -> DataFrame:
        """Emit each block's distinct n-grams and their local counts, one row per bucket."""

        def partition_by_bucket(block: Block, words: Words) -> Iterator[pa.RecordBatch]:
            keys, indices, bucket_ids, order = self._distinct(
                words, self.starts(block, words)
            )
            nonempty_buckets, sizes = np.unique(bucket_ids, return_counts=True)
            offsets = offsets_from_sizes(sizes)
            yield pa.record_batch(
                {
                    "bucket": nonempty_buckets.astype(np.int64),
                    "block": pa.repeat(block["block"][0], len(nonempty_buckets)),
                    "grams": pack_binary(keys[order], offsets),
                    "counts": _pack_counts(np.bincount(indices)[order], offsets),
                }
            )

        schema = f"bucket long, block long, grams binary, counts {_COUNTS}"
        return map_blocks(blocks, partition_by_bucket, schema)

    def look_up(self, exploded: DataFrame, counts: DataFrame) -> DataFrame:
        """Join exploded n-grams to a `count_table`, giving one row per `block` for `counts_in`."""

        def join_bucket(probe_side: pa.Table, build_side: pa.Table) -> pa.Table:
            probe_keys, build_keys = (
                pa.array(unpack_binary(t["grams"], np.uint64))
                for t in (probe_side, build_side)
            )
            indices = (
                pc.index_in(probe_keys, build_keys)
                .fill_null(len(build_keys))
                .to_numpy()
            )
            matched_counts = np.append(_unpack_counts(build_side["counts"]), 0)[indices]
            offsets = offsets_from_sizes(
                pc.binary_length(probe_side["grams"]).to_numpy() // 8
            )
            packed_counts = _pack_counts(matched_counts, offsets)
            return probe_side.select(["bucket", "block"]).append_column(
                "counts", packed_counts
            )

        cogrouped = exploded.groupBy("bucket").cogroup(counts.groupBy("bucket"))
        joined = cogrouped.applyInArrow(
            join_bucket, f"bucket long, block long, counts {_COUNTS}"
        )
        sorted_buckets = F.sort_array(F.collect_list(F.struct("bucket", "counts")))
        return joined.groupBy("block").agg(sorted_buckets["counts"].alias(self.name))

    def repeats(self, blocks: DataFrame) -> DataFrame:
        """Run `look_up` against counts from the same blocks. N-grams that occur once get 0."""
        exploded = self.explode(blocks)
        return self.look_up(exploded, count_table(exploded, at_least=2))

    def counts_in(self, block: Block, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram start positions and counts for a block joined to its `look_up` result."""
        starts = self.starts(block, words)
        keys, indices, _, order = self._distinct(words, starts)
        counts = np.zeros(len(keys), np.int64)
        counts[order] = _unpack_counts(block[self.name].flatten())
        return starts, counts[indices]

    def _distinct(self, words: Words, starts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return distinct keys, each n-gram's key index, each key's bucket and the bucket order."""
        keys, indices = dictionary(words.run_hashes(starts, self.width))
        bucket_ids = (
            words.run_hashes(starts[is_first(indices)], self.width, seed=1)
            % self.buckets
        )
        bucket_ids = bucket_ids.astype(np.min_scalar_type(self.buckets))
        return keys, indices, bucket_ids, np.argsort(bucket_ids, kind="stable")


def all_grams(width: int, n_buckets: int) -> Grams:
    """Return a `Grams` that selects every n-gram of `width` words."""
    return Grams(
        f"grams_{width}", width, n_buckets, lambda _, w: np.flatnonzero(w.fits(width))
    )


def count_table(exploded: DataFrame, at_least: int = 1) -> DataFrame:
    """Sum n-gram counts into one row per bucket, dropping n-grams with a count below `at_least`."""

    def sum_counts(partials: pa.Table) -> pa.Table:
        keys, indices = dictionary(unpack_binary(partials["grams"], np.uint64))
        counts = np.bincount(indices, _unpack_counts(partials["counts"])).astype(
            np.int64
        )
        keys = keys[counts >= at_least]
        counts = counts[counts >= at_least]
        counts = _pack_counts(counts, np.array([0, len(counts)]))
        return pa.table(
            {
                "bucket": partials["bucket"][:1],
                "grams": pack_binary(keys),
                "counts": counts,
            }
        )

    schema = f"bucket long, grams binary, counts {_COUNTS}"
    return exploded.groupBy("bucket").applyInArrow(sum_counts, schema)


def _pack_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    overflow_idx = np.flatnonzero(counts >= 255)
    return to_struct_array(
        small=pack_binary(np.minimum(counts, 255).astype(np.uint8), offsets),
        large=pack_binary(counts[overflow_idx], np.searchsorted(overflow_idx, offsets)),
    )


def _unpack_counts(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    counts = unpack_binary(pc.struct_field(column, "small"), np.uint8).astype(np.int64)
    counts[counts == 255] = unpack_binary(pc.struct_field(column, "large"), np.int64)
    return counts
