"""Vectorized tokenization and word hashing for Arrow string columns."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tallywell.llm.arrays import (
    GOLDEN_RATIO_64,
    offsets_from_sizes,
    odd_constants,
    run_slices,
    mix64,
    spread,
)

# Approximate chunk size. Bounds memory, as intermediate arrays are many times larger than the text.
CHUNK_BYTES = 1 << 20

WHITE_SPACE = r"\x20\x09-\x0D"

# Lookup tables of the bytes that count as part of a word. Both include all non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 127 for byte in range(256))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass
class Words:
    """Flattened word hashes for a batch of texts: text `i` is `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def row(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def place(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self.hashes)) - self.bounds[self.row]

    def fits(self, width: int) -> np.ndarray:
        """Return a mask of the start positions where a `width`-word n-gram fits within its text."""
        return self.place + width <= self.sizes[self.row]

    def run_hashes(
        self, starts: np.ndarray, width: int | np.ndarray, seed: int = 0
    ) -> np.ndarray:
        """Return a 64-bit polynomial hash of each n-gram. Each seed gives an independent hash."""
        base = int(odd_constants(1, seed)[0])
        prefix_sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * self._powers(base), out=prefix_sums[1:])
        window_sums = prefix_sums[starts + width] - prefix_sums[starts]
        return mix64(window_sums * self._powers(pow(base, -1, 2**64))[starts])

    def _powers(self, base: int) -> np.ndarray:
        return np.cumprod(np.full(len(self.hashes), base, np.uint64))


@dataclass
class TextWords(Words):
    """Word hashes with their source UTF-8 bytes: word `i` is `data[starts[i]:ends[i]]`."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of `texts`, treating nulls as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def text_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split `texts` into row slices of at most `chunk_bytes`, excluding each slice's last text."""
    return run_slices(text_bytes(texts)[1][:-1] // chunk_bytes)


def split_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> TextWords:
    """Tokenize each text into maximal runs of word bytes. Null text produces no words."""
    data, offsets = text_bytes(texts)
    raw = data.tobytes()
    in_word = np.frombuffer(b"\0" + raw.translate(word_bytes) + b"\0", bool)
    previous, current = in_word[:-1], in_word[1:]
    is_boundary = previous != current
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & current)
    ends = np.flatnonzero(is_boundary & previous)
    hashes = _hash_words(raw, starts, ends - starts)
    return TextWords(
        hashes, np.searchsorted(starts, offsets), data, offsets, starts, ends
    )


def _hash_words(raw: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the hashes of each word's 8-byte chunks, salted by their distance from the word's end."""
    uint64_view = np.ndarray(len(raw) + 1, "<u8", raw + bytes(8), strides=(1,))

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[positions] & _LOW_BYTES[np.minimum(remaining, 8)]
        return mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) // 8
    word, chunk = spread(n_tail_chunks)
    offset = 8 * (chunk + 1)
    tail_hashes = hash_chunks(
        starts[long_words][word] + offset, lengths[long_words][word] - offset
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, offsets_from_sizes(n_tail_chunks)[:-1]
    )
    return hashes
