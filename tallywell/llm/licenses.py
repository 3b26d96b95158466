"""Detect license notices with an exact set-similarity join between text blocks and templates.

Tokens are word bigrams, so scattered common words do not produce false matches. They are ranked
by ascending corpus frequency. A block can reach the containment threshold only if it has a token
from the template's prefix (prefix filter), enough tokens in total (length filter) and enough
tokens from the first shared one onward (positional filter). The few remaining candidate pairs are
verified on their full token sets. The text is read once and is never shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.llm.arrays import lookup_sorted, lists_by_row, to_struct_array
from tallywell.llm.frames import with_text_results
from tallywell.llm.license_texts import LICENSE_PHRASES, LICENSE_TEMPLATES
from tallywell.llm.words import ALPHANUMERIC, Words, split_words
from tallywell.llm.workspace import add_row_id, store

_SCAN_SCHEMA = """n_words long, places array<struct<start: long, label: string>>,
    blocks array<struct<start: long, tokens: array<int>>>"""


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = LICENSE_PHRASES,
    templates: Mapping[str, str] = LICENSE_TEMPLATES,
    threshold: float = 0.8,
    stride: int = 32,
) -> DataFrame:
    """Scan each document for license phrases and templates.

    Returns one row per input row with `doc_id`, `n_words`, `places`, `matches` and `labels` (the
    distinct labels in `places` and `matches`). All other input columns are dropped.

    Words are alphanumeric runs with A-Z lowercased, indexed from 0. `places` lists the `start` and
    `label` of every exact phrase match. `matches` lists the `start`, `label` and `containment` of
    every block that contains at least `threshold` of a template's tokens. Blocks are sliding
    windows of `2 * stride` words, `stride` words apart, so every notice fits within one block.

    Null text is treated as empty and yields empty lists. Rows are processed independently, so null
    ids and duplicate rows do not affect the results.
    """
    template_words = [_normalized_words(template) for template in templates]
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    if not templates or not all(
        2 <= len(words.hashes) <= stride for words in template_words
    ):
        raise ValueError(f"Templates are needed, each of 2 to stride ({stride}) words")
    token_sets = [np.unique(_tokens(words)[1]) for words in template_words]
    vocabulary = np.unique(np.concatenate(token_sets))
    hashed_phrases = [
        (_normalized_words(phrase).hashes, label) for phrase, label in phrases.items()
    ]

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        words = split_words(pc.ascii_lower(texts), ALPHANUMERIC)
        blocks = _token_blocks(words, vocabulary, stride)
        return to_struct_array(
            n_words=words.sizes,
            places=_find_phrases(words, hashed_phrases),
            blocks=blocks,
        )

    scanned = with_text_results(docs.select("doc_id", "text"), scan_batch, _SCAN_SCHEMA)
    scanned = store(add_row_id(scanned.drop("text"), "row"))
    labelled_sets = [
        (label, np.searchsorted(vocabulary, tokens))
        for label, tokens in zip(templates.values(), token_sets, strict=True)
    ]
    matched = _containment_join(
        scanned.select("row", F.inline("blocks")), labelled_sets, threshold
    )
    matches = F.collect_set(F.struct("start", "label", "containment")).alias("matches")
    result = scanned.join(matched.groupBy("row").agg(matches), "row", "left")
    result = result.withColumn(
        "matches", F.sort_array(F.coalesce("matches", F.array()))
    )
    labels = F.sort_array(F.array_union("places.label", "matches.label"))
    return result.select(
        "doc_id", "n_words", "places", "matches", labels.alias("labels")
    )


def _containment_join(
    blocks: DataFrame, templates: Sequence[tuple[str, np.ndarray]], threshold: float
) -> DataFrame:
    """Join each block to the templates for which its containment is at least `threshold`.

    Token ids must be contiguous from 0. The collected and broadcast data is bounded by one row per
    template token.
    """
    frequency = np.zeros(1 + max(tokens.max() for _, tokens in templates), np.int64)
    block_tokens = blocks.select(F.explode("tokens").alias("token"))
    for token, count in block_tokens.groupBy("token").count().collect():
        frequency[token] = count
    token_ranks = np.argsort(np.argsort(frequency, kind="stable"))

    prefix_rows = []
    for label, tokens in templates:
        ranks = sorted(token_ranks[tokens].tolist())
        min_overlap = math.ceil(Fraction(str(threshold)) * len(ranks))
        prefix = ranks[: len(ranks) - min_overlap + 1]
        template = {"label": label, "needed": min_overlap, "template": ranks}
        prefix_rows += [{"rank": rank, **template} for rank in prefix]
    prefixes = blocks.sparkSession.createDataFrame(pa.Table.from_pylist(prefix_rows))

    rank_array = F.expr(f"array({', '.join(f'{rank}L' for rank in token_ranks)})")
    sorted_ranks = F.sort_array(
        F.transform("tokens", lambda token: rank_array[token])
    ).alias("ranks")
    probes = blocks.select("row", "start", sorted_ranks)
    probes = probes.select("*", F.posexplode("ranks").alias("position", "rank"))
    length_filter = F.size("ranks") >= F.col("needed")
    positional_filter = F.size("ranks") - F.col("position") >= F.col("needed")
    candidates = probes.join(F.broadcast(prefixes), "rank").filter(
        length_filter & positional_filter
    )
    overlap = F.size(F.array_intersect("ranks", "template"))
    containment = (overlap / F.size("template")).alias("containment")
    return candidates.filter(overlap >= F.col("needed")).select(
        "row", "start", "label", containment
    )


def _normalized_words(text: str) -> Words:
    return split_words(pc.ascii_lower(pa.array([text])), ALPHANUMERIC)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    starts = np.flatnonzero(words.fits(2))
    return starts, words.run_hashes(starts, 2)


def _find_phrases(
    words: Words, phrases: Sequence[tuple[np.ndarray, str]]
) -> pa.ListArray:
    """Return the start position and label of every exact phrase match in each text."""
    matches = []
    for hashes, label in phrases:
        starts = np.flatnonzero(np.isin(words.hashes, hashes[:1]))
        starts = starts[starts + len(hashes) <= words.bounds[words.row[starts] + 1]]
        for offset, expected in enumerate(hashes):
            starts = starts[words.hashes[starts + offset] == expected]
        matches += [(start, label) for start in starts.tolist()]
    matches.sort()
    starts = np.array([start for start, _ in matches], np.int64)
    labels = pa.array([label for _, label in matches], pa.string())
    occurrences = to_struct_array(start=words.place[starts], label=labels)
    return lists_by_row(words.row[starts], occurrences, len(words.sizes))


def _token_blocks(words: Words, vocabulary: np.ndarray, stride: int) -> pa.ListArray:
    """Return each text's blocks as sets of template token ids.

    Out-of-vocabulary tokens are dropped because they cannot contribute to an overlap.
    """
    starts, hashes = _tokens(words)
    token_ids, in_vocabulary = lookup_sorted(vocabulary, hashes)
    starts = starts[in_vocabulary]
    token_ids = token_ids[in_vocabulary]
    stride_offset = words.place[starts] % stride
    in_previous_block = (words.place[starts] >= stride) & (stride_offset < stride - 1)
    block_starts = np.concatenate(
        [starts - stride_offset, (starts - stride_offset - stride)[in_previous_block]]
    )
    token_ids = np.concatenate([token_ids, token_ids[in_previous_block]])
    block_starts, token_ids = np.divmod(
        np.unique(block_starts * len(vocabulary) + token_ids), len(vocabulary)
    )
    unique_starts, block_index = np.unique(block_starts, return_inverse=True)
    tokens = lists_by_row(block_index, token_ids.astype(np.int32), len(unique_starts))
    blocks = to_struct_array(start=words.place[unique_starts], tokens=tokens)
    return lists_by_row(words.row[unique_starts], blocks, len(words.sizes))
