"""Small numpy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, in which every bit affects every other."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_1
    mixed ^= mixed >> 27
    mixed *= _MIX_2
    mixed ^= mixed >> 31
    return mixed


def odd_constants(count: int, seed: int) -> np.ndarray:
    """`count` odd 64-bit multipliers, the same on every machine for a given seed."""
    steps = np.arange(1, count + 1, dtype=np.uint64) + np.uint64((seed << 32) % 2**64)
    return mix64(steps * GOLDEN_RATIO_64) | np.uint64(1)


def offsets_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive groups starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every item of consecutive groups of these sizes: its group, and its place in it."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - offsets_from_sizes(sizes)[group]


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each consecutive group of values; 0 for an empty group."""
    sums = np.zeros(len(bounds) - 1, np.result_type(values, np.int64))
    filled = np.diff(bounds) > 0
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled], dtype=sums.dtype)
    return sums


def lookup_sorted(
    known: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each value's place in the sorted array `known`, and whether it is really there."""
    if not len(known):
        return np.zeros(len(values), np.intp), np.zeros(len(values), bool)
    place = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return place, known[place] == values


def dictionary(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order of appearance, and each value's place among them."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def is_first(places: np.ndarray) -> np.ndarray:
    """For the places that `dictionary` gives: whether each value is the first of its kind."""
    return np.diff(np.maximum.accumulate(places), prepend=-1) > 0


def scoped_hashes(hashes: np.ndarray, scope: np.ndarray) -> np.ndarray:
    """Hashes that are equal only where the scope, such as a row number, is equal too."""
    return hashes + scope.view(np.uint64) * GOLDEN_RATIO_64


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """The stretches of equal neighbours."""
    if len(values):
        changes = np.flatnonzero(values[1:] != values[:-1]) + 1
        yield from (
            slice(*ends) for ends in pairwise([0, *changes.tolist(), len(values)])
        )


def lists_by_row(row: np.ndarray, values, rows: int) -> pa.ListArray:
    """One list per row, from values and their ascending row numbers."""
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def to_struct_array(**fields) -> pa.StructArray:
    """An Arrow struct array from equally long columns."""
    return pa.record_batch(fields).to_struct_array()


def pack_binary(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.BinaryArray:
    """Each consecutive group of numbers, or all of them, as one binary value."""
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def unpack_binary(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """The numbers in all values of a `packed` column, end to end."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
