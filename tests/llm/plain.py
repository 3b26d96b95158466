"""Pure-Python helpers for the brute-force reference implementations used to verify operators."""

import re
import zlib
from collections import Counter
from collections.abc import Iterable

import pyarrow.parquet as pq


def read_rows(corpus: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table as a list of tuples."""
    table = pq.read_table(f"{corpus}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_normalized_words(text: str) -> list[str]:
    """Split already lowercased text into words, dropping ASCII punctuation."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def levenshtein(left: str, right: str) -> int:
    prev = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        curr = [i]
        for j, right_char in enumerate(right):
            curr.append(
                min(curr[j] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
        prev = curr
    return prev[-1]


def find_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null ID in each row's connected component. Edges use row indices."""
    groups = [{row} for row in range(len(ids))]
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            small, large = sorted((groups[src], groups[dst]), key=len)
            large |= small
            for row in small:
                groups[row] = large
    return [min({ids[row] for row in group} - {None}, default=None) for group in groups]


def assert_same_rows(actual, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring order."""
    actual = Counter(repr(tuple(row)) for row in actual.collect())
    expected = Counter(repr(tuple(row)) for row in expected)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])
