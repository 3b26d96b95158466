"""Test MinHash near-duplicate grouping against all-pairs Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from tallywell.llm import minhash, queries
from tallywell.llm.minhash import MinHash, drop_near_duplicates, group_near_duplicates
from tallywell.llm.tiles import pair_tiles
from tallywell.session import clone_session
from tests.llm.made_up import make_documents_df, prose, replace_words
from tests.llm.plain import (
    ascii_lower,
    assert_same_rows,
    ngrams,
    read_rows,
    find_component_ids,
    words_of,
)
from tests.support import get_executed_plan


def reference_groups(docs, shingle_words):
    tokenized = [words_of(ascii_lower(text)) for _, text in docs]
    shingle_sets = [
        set(ngrams(words, min(shingle_words, len(words)))) if words else set()
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if 0 < 4 * max(len(a), len(b)) <= 5 * min(len(a), len(b))
        and 100 * len(a & b) >= 80 * len(a | b)
    ]
    ids = [doc_id for doc_id, _ in docs]
    components = find_component_ids(ids, edges)
    return [
        (n, len(s), c, n == c)
        for n, s, c in zip(ids, shingle_sets, components, strict=True)
    ]


def make_numbered_words(prefix, count):
    return " ".join(f"{prefix}-{i}" for i in range(count))


def test_near_duplicate_groups_match_reference(spark, corpus):
    expected = reference_groups(read_rows(corpus, "documents", "doc_id", "text"), 2)
    assert_same_rows(queries.near_duplicate_groups(spark, corpus), expected)


def test_groups_stay_connected_across_tiles(spark):
    rng, base = random.Random(0), prose(1, 160)
    positions = range(5, 160, 14)
    texts = [
        replace_words(base, *rng.sample(positions, rng.randint(1, 7)))
        for _ in range(150)
    ]
    outliers = [replace_words(base, *rng.sample(range(160), 6)) for _ in range(9)]
    texts += [text + suffix for text in outliers for suffix in "ab"]
    chain_words = prose(2, 700).split()
    texts += [" ".join(chain_words[i : i + 200]) for i in range(0, 500, 15)]
    rng.shuffle(texts)
    grouped_df = group_near_duplicates(
        make_documents_df(spark, texts), tile_shingles=3000
    )
    assert_same_rows(
        grouped_df.drop("text"), reference_groups(list(enumerate(texts)), 5)
    )


def test_documents_sharing_only_a_passage_are_not_paired_across_tiles(
    spark, monkeypatch
):
    paired_ids = set()

    def pair_tiles_spy(members_df, **kwargs):
        paired_ids.update(row.id for row in members_df.select("vertex.id").collect())
        return pair_tiles(members_df, **kwargs)

    monkeypatch.setattr(minhash, "pair_tiles", pair_tiles_spy)
    texts = [f"{prose(0, 100)} {prose(n, 40)}" for n in range(1, 201)]
    docs = make_documents_df(spark, [*texts, texts[9] + "!"])
    grouped_df = group_near_duplicates(docs, tile_shingles=3000)
    assert_same_rows(
        grouped_df.filter("NOT kept").select("doc_id", "component_id"), [(200, 9)]
    )
    assert paired_ids == {9, 200}


def test_drop_near_duplicates_shuffles_rows_once_by_id_and_text(spark):
    session = clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = make_documents_df(
        session, [prose(1, 40)] * 50 + [None, "", " \n", "", prose(2, 40)]
    )
    deduped_df = drop_near_duplicates(docs.union(docs))
    assert_same_rows(deduped_df.select("doc_id"), [(n,) for n in (0, *range(50, 55))])
    shuffles = [
        node
        for node in get_executed_plan(deduped_df).splitlines()
        if "Exchange" in node
    ]
    assert len(shuffles) == 2 and all(
        "hashpartitioning(document#" in node for node in shuffles
    )


def test_groups_pairs_at_threshold_but_not_below(spark):
    pair_sizes = [(100, 80 - pair % 2) for pair in range(200)]
    texts = [
        make_numbered_words(pair, size)
        for pair, sizes in enumerate(pair_sizes)
        for size in sizes
    ]
    grouped_df = group_near_duplicates(
        make_documents_df(spark, texts), MinHash(shingle_words=1)
    )
    assert_same_rows(
        grouped_df.select("doc_id", "kept"), [(n, n % 4 != 1) for n in range(400)]
    )


def test_band_collisions_match_binomial_mean_and_variance():
    texts = [
        make_numbered_words(pair, size) for pair in range(3000) for size in (50, 40)
    ]
    bands = np.array(
        MinHash(shingle_words=1).sign(pa.array(texts)).field("bands").to_pylist()
    )
    collisions = (bands[::2] == bands[1::2]).sum(axis=1)
    probability = 0.8**4
    assert abs(collisions.mean() - 24 * probability) < 0.2
    assert abs(collisions.var() - 24 * probability * (1 - probability)) < 0.6
