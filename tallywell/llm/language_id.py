"""Identify languages using prediction by partial matching (PPM).

Each language has a tree of byte contexts. A byte is encoded in the longest context in which it was
observed, after an escape from each longer one (method C, with exclusion). The statistics are frozen
after training, so a byte's code length depends only on the few preceding bytes, and each distinct
byte n-gram is scored once per chunk of text. The language with the shortest code is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.llm.arrays import dictionary, lookup_sorted, group_sums, to_struct_array
from tallywell.llm.frames import map_text_chunks, with_text_results
from tallywell.llm.training import uniform_draw, sample_to_byte_limit
from tallywell.llm.words import text_bytes
from tallywell.llm.workspace import workspace
from tallywell.operators.joins import broadcast_if_small

UNDETERMINED_LANGUAGE = "und"

# Padding byte for positions before the start of a text. It never occurs in UTF-8.
_START = 0xFF


class ContextLevel(NamedTuple):
    """Statistics for all contexts of one length. A gram packs a context and a byte into an int."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    distinct: np.ndarray
    # Total count of each context's bytes in the next shorter context, excluded after an escape.
    ruled_out: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, stored as levels from the empty context to `order` bytes."""

    order: int
    trees: dict[str, list[ContextLevel]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length of each text in bits, with one row per language."""
        data, offsets = text_bytes(texts)
        grams, indices = dictionary(_grams(data, offsets, self.order))
        indices = indices.astype(np.intp)
        return np.array(
            [
                group_sums(_code_lengths(t, grams)[indices], offsets)
                for t in self.trees.values()
            ]
        )


def fit_languages(
    labelled_docs: DataFrame,
    order: int = 3,
    sample_documents: int = 2000,
    sample_bytes: int = 4 << 20,
    max_grams: int = 8_000_000,
) -> LanguageModel:
    """Fit a context tree for each non-null `lang`, using contexts of up to `order` bytes.

    Each language is trained on a hash-based sample of about `sample_documents` whole, distinct
    texts, cut off once it reaches `sample_bytes`. Null and empty texts are skipped, duplicates
    count once, and ids are ignored. The model is sent to every task, so a `ValueError` is raised
    if it has more than `max_grams` n-grams.
    """
    if not 0 <= order <= 7:
        raise ValueError("order must be from 0 to 7")
    valid_df = labelled_docs.filter(F.col("lang").isNotNull() & (F.col("text") != ""))
    sample_rate = sample_documents / F.approx_count_distinct("text")
    rates = valid_df.groupBy("lang").agg(sample_rate.alias("rate"))
    sample_key = uniform_draw("text")

    def count_grams(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            grams, counts = np.unique(
                _grams(*text_bytes(texts), order), return_counts=True
            )
            langs = pa.repeat(lang, len(grams))
            yield pa.record_batch(
                {"lang": langs, "gram": grams.view(np.int64), "n": counts}
            )

    with workspace(labelled_docs.sparkSession) as materialize:
        with_rates = valid_df.select("lang", "text").join(
            broadcast_if_small(materialize(rates)), "lang"
        )
        sample = sample_to_byte_limit(
            with_rates.filter(sample_key < F.col("rate")),
            "lang",
            sample_key,
            sample_bytes,
        )
        partial_counts = map_text_chunks(
            sample, count_grams, "lang string, gram long, n long"
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        if counts.count() > max_grams:
            raise ValueError(f"Over {max_grams} grams: lower order or sample_bytes")
        table = counts.toArrow()
    trees = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_counts = table.filter(pc.field("lang") == lang)
        trees[lang] = _build_context_tree(
            lang_counts["gram"].to_numpy().view(np.uint64),
            lang_counts["n"].to_numpy(),
            order,
        )
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, computed solely from each row's full text.

    `score` is the predicted language's posterior under uniform priors. `bits_per_byte` is its mean
    code length, which is high for languages unknown to the model. Ties are broken by language name.
    Null texts and texts without letters get `und`, 0 and null, as do all texts if the model is
    empty. Rows are classified independently, so null ids and duplicates have no effect.
    """
    labels = np.array([*model.trees, UNDETERMINED_LANGUAGE])

    def predict(texts: pa.Array) -> pa.StructArray:
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(model.trees)
        bits = model.code_lengths(texts) if model.trees else np.zeros((1, len(texts)))
        min_bits = bits.min(axis=0)
        byte_lengths = np.maximum(np.diff(text_bytes(texts)[1]), 1)
        return to_struct_array(
            lang_pred=labels[np.where(is_classifiable, bits.argmin(axis=0), -1)],
            score=is_classifiable / np.exp2(min_bits - bits).sum(axis=0),
            bits_per_byte=pa.array(min_bits / byte_lengths, mask=~is_classifiable),
        )

    return with_text_results(
        docs, predict, "lang_pred string, score double, bits_per_byte double"
    )


def _grams(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte and the `order` bytes before it in its text into a uint64.

    The current byte is the least significant.
    """
    packed = np.zeros((len(data), 8), np.uint8)
    for lag in range(order + 1):
        packed[lag:, lag] = data[: max(len(data) - lag, 0)]
    for position in range(order):
        rows_to_pad = offsets[:-1][np.diff(offsets) > position] + position
        packed[rows_to_pad, position + 1 : order + 1] = _START
    return packed.view("<u8").ravel()


def _last_bytes(grams: np.ndarray, n_bytes: int) -> np.ndarray:
    return grams & np.uint64((1 << 8 * n_bytes) - 1)


def _build_context_tree(
    leaf_grams: np.ndarray, leaf_counts: np.ndarray, order: int
) -> list[ContextLevel]:
    """Build every level of the tree from the highest-order n-gram counts."""
    levels = []
    for length in range(order + 1):
        grams, gram_idx = np.unique(
            _last_bytes(leaf_grams, length + 1), return_inverse=True
        )
        counts = np.bincount(gram_idx, leaf_counts)
        contexts, context_idx = np.unique(grams >> 8, return_inverse=True)
        lower_order_counts = np.ones(len(grams))
        if levels:
            lower_order_counts = levels[-1].counts[
                lookup_sorted(levels[-1].grams, _last_bytes(grams, length))[0]
            ]
        sums = (
            np.bincount(context_idx, weights)
            for weights in (counts, None, lower_order_counts)
        )
        levels.append(ContextLevel(grams, counts, contexts, *sums))
    return levels


def _code_lengths(tree: list[ContextLevel], grams: np.ndarray) -> np.ndarray:
    """Return the code length of each n-gram's last byte.

    Bytes not seen in any context fall back to a uniform distribution over the unseen byte values.
    """
    bits = np.zeros(len(grams))
    excluded_counts = np.zeros(len(grams))
    pending = np.arange(len(grams))
    for length, level in reversed(list(enumerate(tree))):
        suffixes = _last_bytes(grams[pending], length + 1)
        context_idx, has_context = lookup_sorted(level.contexts, suffixes >> 8)
        matched = pending[has_context]
        context_idx = context_idx[has_context]
        gram_idx, has_gram = lookup_sorted(level.grams, suffixes[has_context])
        escape_counts = level.distinct[context_idx]
        denominator = (
            level.totals[context_idx] - excluded_counts[matched] + escape_counts
        )
        bits[matched] += np.log2(
            denominator / np.where(has_gram, level.counts[gram_idx], escape_counts)
        )
        excluded_counts[matched] = level.ruled_out[context_idx]
        pending = np.concatenate([pending[~has_context], matched[~has_gram]])
    bits[pending] += np.log2(256 - excluded_counts[pending])
    return bits
