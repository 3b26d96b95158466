"""Tests for the shared operators, focusing on code paths that only large inputs normally reach."""

import math
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallywell.operators import checks, compare, joins, keys, queries, relational
from tallywell.operators.relational import create_literal_df
from tallywell.operators.running import running_count
from tallywell.operators.sampling import stratified_sample
from tallywell.session import session_setting
from tallywell.sources.dataset import read_fact, read_table
from tests.support import (
    assert_same_rows,
    make_fact_df,
    get_executed_plan,
    records,
    response,
    read_table_rows,
    to_tuples,
)


def test_unique_check_ignores_nulls_and_not_null_check_returns_all_nulls(spark):
    df = create_literal_df(spark, zip([1, 1, 2, None, None]), "id bigint")
    assert to_tuples(checks.check_unique(df, "id")) == [(1, 2)]
    assert checks.check_not_null(df, "id").count() == 2


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_duplicate_or_null_primary_key_is_rejected(spark, ids):
    with pytest.raises(checks.DataTestError):
        checks.require_primary_key(
            create_literal_df(spark, zip(ids), "id bigint"), "id"
        )


def test_unordered_preview_only_applies_limit(spark):
    preview_df = relational.preview(spark.range(100), 5)
    assert (preview_df.columns, preview_df.count()) == (["id"], 5)


def test_descending_sort_spreads_skewed_key_across_partitions(spark):
    df = spark.range(0, 9000, 1, 8).selectExpr(
        "if(id % 9 = 0, nullif(id, 9), 4000) AS value"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = to_tuples(
            relational.order_by_desc(df, "value").select("*", F.spark_partition_id())
        )
    values = [value for value, _ in actual]
    assert values == [*sorted(values[:-1], reverse=True), None]
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 9000 / 3


@pytest.mark.parametrize(
    "max_bytes, join", [(10_000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcast_join_is_used_only_within_size_threshold(spark, max_bytes, join):
    joined_df = spark.range(1000).join(
        joins.broadcast_if_small(spark.range(10), max_bytes), "id"
    )
    assert join in get_executed_plan(joined_df)


def test_join_lookup_matches_inline_lookup(spark, datasets):
    fact_df = read_fact(spark, datasets["odd"])
    codebook_df = read_table(spark, datasets["odd"], "answer_codebook")
    codebook_df = codebook_df.toDF("question", "text", "entry")
    assert_same_rows(
        joins.look_up_answers(fact_df, codebook_df, max_inline=5),
        joins.look_up_answers(fact_df, codebook_df),
    )


def test_running_count_accumulates_across_chunks_and_gaps(spark):
    positions = [n for n in range(-9, 120) if not 30 < n < 70]
    df = create_literal_df(
        spark, [(g, n) for g in "ab" for n in positions], "g string, n bigint"
    )
    counts = list(accumulate(n % 3 == 0 for n in positions))
    assert_same_rows(
        running_count(df, "g", "n", F.col("n") % 3 == 0, "count", chunk_rows=7),
        [(g, n, int(count)) for g in "ab" for n, count in zip(positions, counts)],
    )


def test_compare_days_detects_changes_despite_equal_counts_and_distinct_rows(spark):
    def make_responses(day, *answers):
        return [response(f"2025-03-0{day}", gender=a, country=b) for a, b in answers]

    a, b = ("x", None), (None, "x")
    old = (
        make_responses(1, a, b)
        + make_responses(2, a, a, b)
        + make_responses(3, a, a)
        + make_responses(4, ("x", "y"), ("z", "w"))
    )
    new = (
        make_responses(1, b, a)
        + make_responses(2, a, b, b)
        + make_responses(3, b, b)
        + make_responses(4, ("x", "w"), ("z", "y"))
    )
    comparison_df = compare.compare_days(
        make_fact_df(spark, old), make_fact_df(spark, new), "created_at"
    )
    assert [row.unchanged for row in comparison_df.orderBy("event_date").collect()] == [
        True
    ] + [False] * 3


def test_surrogate_keys_stay_unique_on_hash_collision(spark):
    values = [None, "", *"abcdefgh"]
    df = create_literal_df(
        spark, [(a, b) for a in values for b in values] * 2, "a string, b string"
    )
    dimension_df = keys.build_dimension(df, ["a", "b"], "key", hash_bits=3)
    checks.require_primary_key(dimension_df, "key")
    keyed_df = keys.attach_key(df, dimension_df, "key", hash_bits=3).select(
        "key", "a", "b"
    )
    assert_same_rows(keyed_df, to_tuples(dimension_df) * 2)
    assert_same_rows(
        keys.build_dimension(df.repartition(3), ["a", "b"], "key", 3), dimension_df
    )


def test_stratified_extract_samples_quota_from_each_country(spark, data_dir):
    population = read_table_rows(data_dir, "survey_responses")
    stratum_sizes = Counter(row["country"] for row in population)
    sample = records(queries.stratified_extract(spark, data_dir))

    assert Counter(row["country"] for row in sample) == {
        c: min(n, 100) for c, n in stratum_sizes.items()
    }
    assert Counter(row[:17] for row in to_tuples(sample)) <= Counter(
        to_tuples(population)
    )
    for row in sample:
        size = stratum_sizes[row["country"]]
        assert (row["stratum_rows"], row["sample_weight"]) == (
            size,
            size / min(size, 100),
        )
    estimate = sum(row["sample_weight"] for row in sample if row["treatment"] == "Yes")
    error = abs(estimate - sum(row["treatment"] == "Yes" for row in population))
    assert error <= 2.5 * math.hypot(*(row["sample_weight"] for row in sample))


def test_stratified_sample_depends_on_seed_but_not_partitioning(spark, datasets):
    fact_df = read_fact(spark, datasets["odd"])
    sample = to_tuples(stratified_sample(fact_df, "country", 20))
    assert_same_rows(stratified_sample(fact_df.repartition(5), "country", 20), sample)
    assert Counter(
        to_tuples(stratified_sample(fact_df, "country", 20, seed=1))
    ) != Counter(sample)


@pytest.mark.parametrize("buckets", [3, 4096])
def test_duplicate_rows_are_sampled_without_bias(spark, buckets):
    """With 10 identical rows in a stratum of 20, their count in 4 draws must be hypergeometric."""
    num_strata = 3000
    ids_df = spark.range(20 * num_strata)
    df = ids_df.selectExpr("id DIV 20 AS stratum", "least(id % 20, 10) AS value")
    sample_df = stratified_sample(df, "stratum", 4, buckets=buckets)
    duplicate_counts_df = sample_df.groupBy("stratum").agg(
        F.count_if(F.col("value") == 10)
    )
    observed = Counter(duplicates for _, duplicates in to_tuples(duplicate_counts_df))
    for duplicates in range(5):
        expected = (
            num_strata
            * math.comb(10, duplicates)
            * math.comb(10, 4 - duplicates)
            / math.comb(20, 4)
        )
        assert abs(observed[duplicates] - expected) < 4 * math.sqrt(expected)
