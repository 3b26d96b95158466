"""Score document quality with attention-based multiple-instance learning.

Labels are per document, but a single passage can make a document low quality. Each document is
therefore modelled as a bag of passages: each passage is encoded, gated attention learns which ones
determine the label, and their weighted mean is scored. Scoring is a single pass with no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.llm.arrays import (
    offsets_from_sizes,
    dictionary,
    is_first,
    scoped_hashes,
    spread,
    to_struct_array,
)
from tallywell.llm.attention import Weights, forward, train
from tallywell.llm.frames import with_text_results
from tallywell.llm.training import uniform_draw, sample_to_byte_limit
from tallywell.llm.words import split_words

# Passage features: the relative frequency of each byte class (each ASCII byte, UTF-8 continuation
# bytes, and lead bytes of two-byte and longer characters), of each word length and of three kinds
# of repetition, plus the passage length as a fraction of the maximum.
_BYTE_KIND = np.concatenate([np.arange(128), np.repeat([128, 129, 130], [64, 32, 32])])
_BYTE_KINDS = 131
_WORD_LENGTHS = 16
FEATURES = _BYTE_KINDS + _WORD_LENGTHS + 4

# Standard deviation floor, so a feature that was nearly constant in training does not dominate
# when it varies at inference time.
_MIN_SPREAD = 0.05


@dataclass(frozen=True)
class QualityModel:
    """Network weights, with the mean (`centre`) and `scale` used to standardize the features."""

    passage_words: int
    centre: np.ndarray
    scale: np.ndarray
    weights: Weights


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_documents: int = 6000,
    sample_bytes: int = 24 << 20,
    passage_words: int = 64,
    hidden: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> QualityModel:
    """Train a model on the binary column `label` of `labels`, joined to the texts on `doc_id`.

    Samples at most `sample_documents` labelled ids by hash, then takes whole texts from each class
    until that class reaches `sample_bytes`. Null ids and null labels are dropped, conflicting
    labels for an id are averaged, and duplicate documents count once. With no labels, the model
    scores every document 0.5.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("double").alias("target")
    ).dropna()
    targets = valid_labels.groupBy("doc_id").agg(F.avg("target").alias("target"))
    sample_key = uniform_draw("doc_id")
    sampled_targets = targets.orderBy(sample_key, "doc_id").limit(sample_documents)
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_targets), "doc_id"
    )
    labelled_docs = labelled_docs.withColumn("good", F.col("target") >= 0.5)
    sample = sample_to_byte_limit(labelled_docs, "good", sample_key, sample_bytes)

    def encode_batch(texts: pa.Array) -> pa.StructArray:
        features, bag_sizes = describe_passages(texts, passage_words)
        offsets = (offsets_from_sizes(bag_sizes) * FEATURES).astype(np.int32)
        return to_struct_array(
            bag=pa.ListArray.from_arrays(offsets, features.ravel()), size=bag_sizes
        )

    encoded = with_text_results(sample, encode_batch, "bag array<float>, size long")
    bags = encoded.select(
        "doc_id", F.xxhash64("text").alias("tie"), "target", "bag", "size"
    )
    table = bags.toArrow().sort_by([("doc_id", "ascending"), ("tie", "ascending")])
    features = table["bag"].combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    mean = np.zeros(FEATURES)
    scale = np.ones(FEATURES)
    if len(features):
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), _MIN_SPREAD)
    bag_sizes = table["size"].to_numpy()
    targets = table["target"].to_numpy()
    weights = train((features - mean) / scale, bag_sizes, targets, hidden, steps, seed)
    return QualityModel(passage_words, mean, scale, weights)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score` (the probability of label 1), `n_passages` and `key_passage`.

    Long texts are not truncated. `key_passage` is the zero-based index of the first passage with
    the highest attention weight. Null or empty text is scored as one empty passage. Rows are scored
    independently on their text alone, so null ids and duplicate rows do not affect the results.
    """

    def score_batch(texts: pa.Array) -> pa.StructArray:
        features, bag_sizes = describe_passages(texts, model.passage_words)
        result = forward(
            model.weights, (features - model.centre) / model.scale, bag_sizes
        )
        bag_ids, positions = spread(bag_sizes)
        top_passages = np.lexsort((-result.attention, bag_ids))[
            offsets_from_sizes(bag_sizes)[:-1]
        ]
        return to_struct_array(
            score=result.probability,
            n_passages=bag_sizes,
            key_passage=positions[top_passages],
        )

    return with_text_results(
        docs, score_batch, "score double, n_passages long, key_passage long"
    )


def describe_passages(
    texts: pa.Array, passage_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages and return their features and the count per text."""
    words = split_words(texts)
    bag_sizes = np.maximum(-(-words.sizes // passage_words), 1)
    bag_starts = offsets_from_sizes(bag_sizes)[:-1]
    n_passages = int(bag_sizes.sum())
    passage_ids = (
        bag_starts[words.row]
        + words.place * bag_sizes[words.row] // words.sizes[words.row]
    )
    word_counts = np.bincount(passage_ids, minlength=n_passages)

    byte_offsets = np.append(words.starts, len(words.data))[
        offsets_from_sizes(word_counts)
    ]
    byte_offsets[bag_starts] = words.offsets[:-1]
    bins = (
        np.repeat(np.arange(n_passages) * _BYTE_KINDS, np.diff(byte_offsets))
        + _BYTE_KIND[words.data]
    )
    byte_histogram = np.bincount(bins, minlength=n_passages * _BYTE_KINDS).reshape(
        n_passages, -1
    )
    bins = (
        passage_ids * _WORD_LENGTHS
        + np.minimum(words.ends - words.starts, _WORD_LENGTHS)
        - 1
    )
    length_histogram = np.bincount(bins, minlength=n_passages * _WORD_LENGTHS).reshape(
        n_passages, -1
    )

    trigram_starts = np.flatnonzero(words.fits(3))
    repetitions = [
        passage_ids[(words.place > 0) & (words.hashes == np.roll(words.hashes, 1))],
        passage_ids[_is_duplicate(words.hashes, passage_ids)],
        passage_ids[
            trigram_starts[
                _is_duplicate(
                    words.run_hashes(trigram_starts, 3), words.row[trigram_starts]
                )
            ]
        ],
    ]
    word_features = np.column_stack(
        [
            length_histogram,
            *(np.bincount(ids, minlength=n_passages) for ids in repetitions),
        ]
    )
    ratios = [
        byte_histogram / np.maximum(np.diff(byte_offsets), 1)[:, None],
        word_features / np.maximum(word_counts, 1)[:, None],
        word_counts / passage_words,
    ]
    return np.sqrt(np.column_stack(ratios), dtype=np.float32), bag_sizes


def _is_duplicate(hashes: np.ndarray, scope: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred in the same scope."""
    return ~is_first(dictionary(scoped_hashes(hashes, scope))[1])
