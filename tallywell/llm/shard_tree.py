"""Assign blocks from multiple sources to shards, with exact counts and no task coordination.

The shards are the leaves of a binary tree. Each node splits its blocks between its children with
a multivariate hypergeometric draw, matching the distribution of a global shuffle. Draws are seeded
per node, so each shard can traverse the tree independently and get consistent results.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallywell.llm.arrays import GOLDEN_RATIO_64, odd_constants, mix64, spread

# Exclusive upper bound on the population size for NumPy's hypergeometric sampler.
MAX_BLOCKS = 10**9


def assign_blocks_to_shards(
    spark: SparkSession, quotas: Sequence[int], n_shards: int, seed: int
) -> DataFrame:
    """Return one row per `block` in each `source_no`'s quota, with its `shard` and `slot`."""
    quotas = np.array(quotas, np.int64)

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            offsets, counts = shard_share(quotas, shard, n_shards, seed)
            source, index = spread(counts)
            rng = np.random.default_rng([seed, shard, shard + 1])
            yield pa.record_batch(
                {
                    "source_no": source,
                    "block": permute_indices(
                        offsets[source] + index, quotas[source], source, seed
                    ),
                    "shard": np.full(len(source), shard),
                    "slot": rng.permutation(len(source)),
                }
            )

    return spark.range(n_shards).mapInArrow(
        assign_blocks, "source_no long, block long, shard long, slot long"
    )


def shard_share(
    quotas: np.ndarray, shard: int, n_shards: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source block counts assigned to all earlier shards and to this shard."""
    total = int(quotas.sum())
    offsets, counts = np.zeros_like(quotas), quotas
    low, high = 0, n_shards
    while high - low > 1 and counts.any():
        middle = (low + high) // 2
        n_left = total * middle // n_shards - total * low // n_shards
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(
            counts, n_left
        )
        if shard < middle:
            high, counts = middle, left
        else:
            low = middle
            counts = counts - left
            offsets = offsets + left
    return offsets, counts


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray, seed: int
) -> np.ndarray:
    """Map each index through the pseudorandom permutation of `range(size)` selected by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    indices, sizes, keys = (
        values.astype(np.uint64) for values in (indices, sizes, keys)
    )
    half_bits = np.ceil(np.log2(sizes + 1) / 2).astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = indices[pending] >> bits
        right = indices[pending] & mask
        for salt in odd_constants(4, seed):
            left, right = right, left ^ (
                mix64(right + salt + keys[pending] * GOLDEN_RATIO_64) & mask
            )
        indices[pending] = left << bits | right
        pending = pending[indices[pending] >= sizes[pending]]
    return indices.astype(np.int64)
