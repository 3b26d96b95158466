"""Column expressions for matching strings by bounded edit distance, in Unicode code points."""

import operator
from functools import reduce
from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywell.llm.frames import let

# The band of 2 * max_edits + 1 diagonals, plus a carry bit, must fit in a signed long.
MAX_EDITS = 30

# Target piece length and maximum piece count. Pieces get longer once the maximum is reached.
_PIECE_LENGTH = 3
_PIECES = 64


def fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 (four bytes per character) so it can be sliced without scanning."""
    return F.encode(text, "UTF-32")


def segment_probes(encoded: Column, max_edits: int) -> list[Column]:
    """Return the candidate join keys for a string encoded with `fixed_width`.

    If two strings are within `max_edits`, a key of one matches a segment key of the other.

    The first `max_edits + 1` keys are the string's own segments, at least one of which must be
    unedited. The rest are its substrings that could match an unedited segment of a string of equal
    or shorter length. A segment's shift is bounded by the number of edits before and after it
    (Li, Deng, Wang and Feng, 2011).
    """
    return [
        _key(
            encoded,
            _length(encoded) - length_diff,
            F.lit(segment),
            F.lit(max_edits + 1),
            shift,
        )
        for length_diff, shift in _length_shift_pairs(max_edits)
        for segment in range(max_edits + 1)
        if abs(shift) <= segment and abs(shift - length_diff) <= max_edits - segment
    ]


def piece_count(encoded: Column, max_edits: int, length_diff: int = 0) -> Column:
    """Return the number of pieces for a string `length_diff` characters shorter than `encoded`."""
    uncapped_count = F.floor((_length(encoded) - length_diff) / _PIECE_LENGTH)
    return F.greatest(F.least(uncapped_count, F.lit(_PIECES)), F.lit(max_edits + 1))


def piece_probes(encoded: Column, piece: Column, max_edits: int) -> list[Column]:
    """Return a piece's join key, then the keys of substrings that could be another string's piece.

    Any `max_edits + 1` pieces can serve as a string's segments.
    """
    return [
        _key(
            encoded,
            _length(encoded) - length_diff,
            piece,
            piece_count(encoded, max_edits, length_diff),
            shift,
        )
        for length_diff, shift in _length_shift_pairs(max_edits)
    ]


def _length_shift_pairs(max_edits: int) -> list[tuple[int, int]]:
    """Return the feasible (length difference, segment shift) pairs, starting with (0, 0)."""
    pairs = product(
        range(max_edits + 1), sorted(range(-max_edits, max_edits + 1), key=abs)
    )
    return [
        (diff, shift)
        for diff, shift in pairs
        if abs(shift) + abs(shift - diff) <= max_edits
    ]


def _length(encoded: Column) -> Column:
    return F.shiftright(F.length(encoded), 2)


def _key(
    encoded: Column, length: Column, segment: Column, n_segments: Column, shift: int
) -> Column:
    """Hash the substring of `encoded` at a segment's position, offset by `shift`.

    Segment boundaries come from splitting a string of `length` evenly into `n_segments`.
    """
    start, end = (
        (length.cast("long") * n / n_segments).cast("int")
        for n in (segment, segment + 1)
    )
    substring = F.substring(encoded, 4 * (start + shift) + 1, 4 * (end - start))
    return F.xxhash64(length, n_segments, segment, substring)


def pair_sketch(text: Column) -> Column:
    """Build a 64-bit XOR sketch of the character bigrams. One edit flips at most 4 bits."""

    def hash_bigrams(characters: Column) -> Column:
        return F.transform(
            characters,
            lambda char, i: _bit(F.hash(char, F.get(characters, i + 1)).bitwiseAND(63)),
        )

    return F.aggregate(
        let(_characters(text), hash_bigrams), _long(0), lambda acc, x: acc.bitwiseXOR(x)
    )


def passes_sketch_filter(left: Column, right: Column, max_edits: int) -> Column:
    """Check whether strings with these `pair_sketch` values could be within `max_edits`."""
    return F.bit_count(left.bitwiseXOR(right)) <= 4 * max_edits


def edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance, capped at `max_edits + 1`."""
    pair = F.when(F.length(left) >= F.length(right), _pair(left, right)).otherwise(
        _pair(right, left)
    )
    trimmed = let(let(pair, _strip_prefix_and_reverse), _strip_prefix_and_reverse)
    characters = let(
        trimmed, lambda texts: _pair(_characters(texts.long), _characters(texts.short))
    )
    distance = let(
        characters, lambda chars: _banded_distance(chars.long, chars.short, max_edits)
    )
    in_band = F.abs(F.length(left) - F.length(right)) <= max_edits
    return F.least(F.when(in_band, distance), F.lit(max_edits + 1))


def _banded_distance(longer: Column, shorter: Column, max_edits: int) -> Column:
    """Compute edit distance with Myers's bit-parallel algorithm on a diagonal band (Hyyrö, 2003).

    Each step consumes one character of `shorter`. Bit b corresponds to the character of `longer`
    at offset b - max_edits from the current position. The `up` and `down` bit vectors mark the
    positive and negative vertical deltas.
    """
    band_mask = _long((1 << 2 * max_edits + 1) - 1)
    padding_mask = (1 << max_edits) - 1
    length_diff = F.size(longer) - F.size(shorter)

    def build_match_mask(char: Column, i: Column) -> Column:
        matches = (
            F.get(longer, i + bit - max_edits) == char
            for bit in range(2 * max_edits + 1)
        )
        bits = (
            F.when(is_match, _long(1 << bit)).otherwise(0)
            for bit, is_match in enumerate(matches)
        )
        return reduce(operator.add, bits)

    def bitwise_nor(left: Column, right: Column) -> Column:
        return left.bitwiseOR(right).bitwiseXOR(band_mask)

    def make_state(up: Column, down: Column, distance: Column) -> Column:
        return F.struct(up.alias("up"), down.alias("down"), distance.alias("distance"))

    def step(state: Column, match_mask: Column) -> Column:
        def advance(diagonal_zero: Column) -> Column:
            horizontal_pos = state.down.bitwiseOR(bitwise_nor(diagonal_zero, state.up))
            horizontal_neg = diagonal_zero.bitwiseAND(state.up)
            shifted = F.shiftright(diagonal_zero, 1)
            cost = 1 - F.getbit(diagonal_zero, length_diff + max_edits)
            up = horizontal_neg.bitwiseOR(bitwise_nor(shifted, horizontal_pos))
            return make_state(
                up, shifted.bitwiseAND(horizontal_pos), state.distance + cost
            )

        carry_bits = (match_mask.bitwiseAND(state.up) + state.up).bitwiseXOR(state.up)
        return let(
            carry_bits.bitwiseOR(match_mask)
            .bitwiseOR(state.down)
            .bitwiseAND(band_mask),
            advance,
        )

    initial_state = make_state(
        band_mask - padding_mask, _long(padding_mask), length_diff
    )
    return F.aggregate(
        F.transform(shorter, build_match_mask), initial_state, step
    ).distance


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix, found by binary search, and reverse both strings."""

    def extend_prefix(prefix_len: Column, exponent: Column) -> Column:
        next_len = prefix_len + _bit(exponent).cast("int")
        is_prefix = F.startswith(pair.long, F.left(pair.short, next_len)) & (
            next_len <= F.length(pair.short)
        )
        return F.when(is_prefix, next_len).otherwise(prefix_len)

    def reverse_suffixes(prefix_len: Column) -> Column:
        return _pair(
            *(
                F.reverse(F.substr(text, prefix_len + 1))
                for text in (pair.long, pair.short)
            )
        )

    exponents = F.sequence(
        F.log2(F.length(pair.short) + 1).cast("int"), F.lit(0), F.lit(-1)
    )
    return let(F.aggregate(exponents, F.lit(0), extend_prefix), reverse_suffixes)


def _characters(text: Column) -> Column:
    return F.slice(F.split(text, ""), 1, F.length(text))


def _pair(longer: Column, shorter: Column) -> Column:
    return F.struct(longer.alias("long"), shorter.alias("short"))


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _bit(position: Column) -> Column:
    return F.call_function("shiftleft", _long(1), position)
