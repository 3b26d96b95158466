"""Test source mixing: word targets, exact quotas and shuffling into shards."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallywell.llm import queries
from tallywell.llm.mixing import first_words, mix_sources
from tallywell.llm.shard_tree import permute_indices, shard_share
from tests.llm.made_up import make_documents_df
from tests.llm.plain import assert_same_rows, read_rows, words_of


def reference_targets(sizes):
    """Compute word targets, capping each source at 3x its size and redistributing the excess."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + n % 3 for n, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        over_cap = [
            source for source, target in targets.items() if target > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | capped
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def test_each_source_meets_target_word_count(spark, corpus):
    docs = read_rows(corpus, "documents", "doc_id", "text", "source")
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in docs:
        sizes[source] += len(words_of(text))
    targets = reference_targets(sizes)
    rows = queries.source_mix(spark, corpus).collect()
    expected = Counter(
        (n, len(words_of(text)), sizes[source]) for n, text, source in docs
    )
    assert Counter(row[:3] for row in rows) == expected
    for row in rows:
        epochs = row.target / (row.source_size or 1)
        assert row.target == pytest.approx(targets[row.source])
        assert int(epochs) * row.size <= row.taken <= min(int(epochs) + 1, 3) * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5001)


def test_shards_are_balanced_mixed_and_independent_of_input_partitioning(spark):
    source = F.get(
        F.lit(["hot"] * 7 + ["mid", "mid", "left out"]), F.expr("int(id % 10)")
    )
    docs = spark.range(14_000).select(
        F.col("id").alias("doc_id"),
        source.alias("source"),
        (F.col("id") % 7 + 1).alias("size"),
    )

    def build_mix(docs, seed=0):
        weights = {"hot": 1, "mid": 1}
        return mix_sources(docs, weights, block_words=16, shard_words=8000, seed=seed)

    mix = build_mix(docs)
    rows = mix.rows.collect()
    shards = defaultdict(list)
    sampled_words = Counter()
    for row in rows:
        shards[row.shard].append(row)
        sampled_words[row.doc_id] += row.taken
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert sorted(shards) == list(range(7))
    for shard in shards.values():
        assert [row.position for row in shard] == list(range(len(shard)))
        assert sum(row.taken for row in shard) == pytest.approx(8000, rel=0.03)
        assert 0.4 < np.mean([row.source == "hot" for row in shard[:1000]]) < 0.6
    assert_same_rows(
        mix.usage.select("doc_id", "taken"),
        [(n, sampled_words[n]) for n in range(14_000)],
    )
    assert_same_rows(build_mix(docs.repartition(5)).rows, rows)
    assert set(build_mix(docs, seed=1).rows.collect()) != set(rows)


@pytest.mark.parametrize("shared_id", [7, None])
def test_treats_duplicate_rows_as_separate_documents(spark, shared_id):
    is_duplicate = F.col("id") % 3 > 0
    docs = spark.range(15_000, numPartitions=1).select(
        F.when(is_duplicate, F.lit(shared_id)).otherwise(F.col("id")).alias("doc_id"),
        F.lit("web").alias("source"),
        F.lit(4).alias("size"),
    )

    def build_mix(docs):
        return mix_sources(docs, {"web": 1}, share=1.5, shard_words=20_000)

    mix = build_mix(docs)
    assert_same_rows(mix.usage.groupBy("taken").count(), [(4, 7500), (8, 7500)])
    assert_same_rows(build_mix(docs.repartition(5)).rows, mix.rows.collect())


def test_block_assignments_are_not_broadcast(spark, capsys):
    docs = spark.createDataFrame(
        [(1, "web", 5)], "doc_id long, source string, size long"
    )
    mix_sources(docs, {"web": 1}).rows.explain()
    plan = capsys.readouterr().out.splitlines()
    [join] = [node for node in plan if "Join" in node and "block#" in node]
    assert "SortMergeJoin" in join


def test_shard_tree_assigns_each_block_once_and_matches_global_shuffle_variance():
    quotas = np.array([5000, 0, 3, 14_997])
    n_shards = 200
    offsets, counts = np.stack(
        [shard_share(quotas, n, n_shards, 0) for n in range(n_shards)], axis=1
    )
    assert (counts.sum(axis=0) == quotas).all() and (counts.sum(axis=1) == 100).all()
    assert (offsets == counts.cumsum(axis=0) - counts).all()
    assert counts[:, 0].var() == pytest.approx(100 * 0.25 * 0.75, rel=0.3)


@pytest.mark.parametrize("size", [1, 2, 4, 17, 1000])
def test_permute_indices_returns_valid_permutation(size):
    permuted = permute_indices(
        np.arange(size), np.full(size, size), np.full(size, 3), 0
    ).tolist()
    assert sorted(permuted) == list(range(size))
    assert size < 17 or permuted != sorted(permuted)


def test_first_words_truncates_at_word_boundary(spark):
    docs = make_documents_df(spark, [" one\ttwo\n three", "one", None])
    truncated_df = docs.select(first_words("text", F.lit(2)))
    assert_same_rows(truncated_df, [(" one\ttwo",), ("one",), (None,)])
