"""Mix sources according to target weights and shuffle the result into shards.

Each source is treated as a stream of words: its documents in random order, repeated until the
source's target is reached. The stream is split into blocks, and each document is assigned to the
block in which it starts. `shard_tree` distributes these exact block quotas across the shards.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.llm.shard_tree import MAX_BLOCKS, assign_blocks_to_shards
from tallywell.llm.words import WHITE_SPACE
from tallywell.llm.workspace import add_row_id, store

Source = str | None
Weights = Mapping[Source, float]

# Limited because each shard's task holds one number per source in memory.
MAX_SOURCES = 1_000_000

# Sources are split into buckets of about this many documents, so no task gets a whole source.
_DOCUMENTS_PER_RANGE = 4096


@dataclass(frozen=True)
class Mix:
    """The mixed dataset and its per-document usage. Both DataFrames start with the input columns.

    `rows` has one row per document occurrence, with `taken` (words used), `epoch`, `shard` and
    `position` within the shard. Each shard is sorted within one partition, ready to be written.
    `usage` has one row per input row, with `size`, `source_size`, `target` and the total `taken`.
    """

    rows: DataFrame
    usage: DataFrame


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{WHITE_SPACE}]+")), F.lit(0)).cast(
        "long"
    )


def first_words(text: str, count: Column) -> Column:
    """Truncate the text after its first `count` words."""
    words = F.split(text, f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
    return F.array_join(F.slice(words, 1, count.cast("int")), "")


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: float
) -> list[Fraction]:
    """Allocate `total` by weight, capping sources at `max_epochs` and redistributing the excess."""
    exact_weights = [Fraction(weight) for weight in weights]
    caps = [size * Fraction(max_epochs) for size in sizes]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(exact_weights)
    weighted_sources = (source for source, weight in enumerate(exact_weights) if weight)
    for source in sorted(
        weighted_sources, key=lambda source: caps[source] / exact_weights[source]
    ):
        targets[source] = min(
            caps[source], total * exact_weights[source] / remaining_weight
        )
        total -= targets[source]
        remaining_weight -= exact_weights[source]
    return targets


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    share: float = 1.0,
    max_epochs: float = 3,
    block_words: int = 2048,
    shard_words: int = 4_000_000,
    seed: int = 0,
) -> Mix:
    """Sample sources by weight, targeting `share` times the total input size.

    `docs` must have `doc_id`, `source` and `size` (see `word_count`). `weights` maps sources to
    weights, or is a callable that builds that mapping from the sources sorted by code point, nulls
    last. Sources without a weight are excluded.

    Each source contributes exactly its target, rounded to a whole word, so the last occurrence of
    one document may be partial. Within a source, document occurrence counts differ by at most one
    and never exceed `ceil(max_epochs)`. The result is deterministic for a given seed.

    Null is a valid source. Rows with a null or zero size are never sampled. Each row is a separate
    document, even if it is a duplicate or has a null id. Empty input produces an empty mix.
    """
    size = F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size")
    nested_docs = docs.select(F.struct("*").alias("input"), "doc_id", "source", size)
    indexed_docs = store(add_row_id(nested_docs, "row"))
    source_plan = _plan_sources(indexed_docs, weights, share, max_epochs)
    quotas = source_plan["quota"].to_pylist()
    block_words = max(
        block_words, math.ceil(sum(quotas) / (MAX_BLOCKS - 2 * MAX_SOURCES))
    )
    block_counts = [math.ceil(Fraction(quota, block_words)) for quota in quotas]
    n_shards = max(math.ceil(sum(quotas) / shard_words), 1)

    spark = docs.sparkSession
    same_source = F.col("source").eqNullSafe(F.col("name"))
    planned_docs = indexed_docs.join(
        F.broadcast(spark.createDataFrame(source_plan)), same_source
    )
    occurrences = _explode_document_uses(planned_docs, seed).withColumn(
        "block", F.expr(f"start div {block_words}")
    )
    # Force a sort-merge join. Spark would estimate one row per shard instead of one per block,
    # and broadcast this side.
    slots = assign_blocks_to_shards(spark, block_counts, n_shards, seed).hint("merge")
    shard_assignments = occurrences.join(slots, ["source_no", "block"])

    shard_window = Window.partitionBy("shard").orderBy("slot", "start")
    rows = indexed_docs.select("row", "input").join(shard_assignments, "row")
    rows = rows.withColumn("position", F.row_number().over(shard_window) - 1)
    words_used = shard_assignments.groupBy("row").agg(F.sum("taken").alias("taken"))
    usage = planned_docs.join(words_used, "row", "left").fillna(0, "taken")
    return Mix(
        _unnest_input_columns(rows, ["taken", "epoch", "shard", "position"]),
        _unnest_input_columns(usage, ["size", "source_size", "target", "taken"]),
    )


def _plan_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[Source]], Weights],
    share: float,
    max_epochs: float,
) -> pa.Table:
    """Return one row per source with its `target` and `quota` (the target in whole words)."""
    totals = docs.groupBy("source").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    source_stats = totals.limit(MAX_SOURCES + 1).collect()
    if len(source_stats) > MAX_SOURCES:
        raise ValueError(f"Cannot mix more than {MAX_SOURCES} sources")
    source_stats.sort(key=lambda row: (row.source is None, row.source))
    names = [row.source for row in source_stats]
    sizes = [row.words for row in source_stats]
    weights = weights(names) if callable(weights) else weights
    if min([share, max_epochs, *weights.values()]) < 0:
        raise ValueError("Weights, share and max_epochs cannot be negative")
    source_weights = [weights.get(name, 0) for name in names]
    targets = capped_targets(
        sizes, source_weights, sum(sizes) * Fraction(share), max_epochs
    )
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_no": pa.array(range(len(names)), pa.int64()),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "quota": pa.array(map(round, targets), pa.int64()),
            "stretches": pa.array(
                [1 + r.rows // _DOCUMENTS_PER_RANGE for r in source_stats], pa.int64()
            ),
        }
    )


def _add_word_offsets(planned_docs: DataFrame, seed: int) -> DataFrame:
    """Add `first`, the word offset of each row in its source's random order.

    The offset is a three-level prefix sum: over the buckets (`stretch`) of a source, the runs of a
    bucket and the rows of a run. Rows with the same id and size tie in the sort order, so they are
    split into runs of bounded length.
    """
    sort_hash = F.xxhash64(F.lit(seed), "doc_id", "size")
    chunk_id = F.expr(f"row div {_DOCUMENTS_PER_RANGE}")
    run = F.struct(sort_hash.alias("draw"), "doc_id", chunk_id.alias("piece"))
    bucketed = planned_docs.withColumns(
        {"stretch": F.pmod(sort_hash, "stretches"), "run": run}
    )

    def sum_preceding_words(*keys: str) -> Column:
        *partition_keys, order_key = keys
        return F.sum("size").over(
            Window.partitionBy(partition_keys).orderBy(order_key)
        ) - F.col("size")

    def compute_offsets(keys: list[str], output_column: str) -> DataFrame:
        totals = bucketed.groupBy(keys).agg(F.sum("size").alias("size"))
        return totals.select(*keys, sum_preceding_words(*keys).alias(output_column))

    bucket_keys = ["source_no", "stretch"]
    run_keys = ["source_no", "stretch", "run"]
    run_offsets = compute_offsets(run_keys, "in_stretch").join(
        compute_offsets(bucket_keys, "in_source"), bucket_keys
    )
    word_offset = (
        F.col("in_source") + F.col("in_stretch") + sum_preceding_words(*run_keys, "row")
    )
    return bucketed.join(run_offsets, run_keys).withColumn("first", word_offset)


def _explode_document_uses(planned_docs: DataFrame, seed: int) -> DataFrame:
    """Return one row per document occurrence, with its stream offset `start` and words `taken`."""
    return (
        _add_word_offsets(planned_docs.filter(F.col("size") > 0), seed)
        .filter(F.col("first") < F.col("quota"))
        .withColumn(
            "epoch",
            F.explode(F.expr("sequence(0, (quota - first - 1) div source_size)")),
        )
        .withColumn("start", F.col("first") + F.col("epoch") * F.col("source_size"))
        .withColumn("taken", F.least("size", F.col("quota") - F.col("start")))
        .select("row", "source_no", "epoch", "start", "taken")
    )


def _unnest_input_columns(df: DataFrame, result_columns: Sequence[str]) -> DataFrame:
    input_columns = [
        name
        for name in df.schema["input"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(
        *(F.col("input")[name].alias(name) for name in input_columns), *result_columns
    )
