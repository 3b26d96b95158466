"""Test line deduplication against a brute-force comparison with all earlier lines."""

import random
import re
from collections import defaultdict
from contextlib import nullcontext
from unittest.mock import Mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallywell.llm import line_dedup, queries, workspace
from tallywell.llm.edit_distance import (
    edit_distance,
    fixed_width,
    pair_sketch,
    segment_probes,
    passes_sketch_filter,
)
from tallywell.llm.line_dedup import remove_repeated_lines
from tests.llm.made_up import make_documents_df, prose
from tests.llm.plain import assert_same_rows, levenshtein


def is_within_edit_distance(left, right, max_edits):
    if abs(len(left) - len(right)) > max_edits:
        return False
    mismatch = next(
        (i for i, (a, b) in enumerate(zip(left, right, strict=False)) if a != b), None
    )
    steps = [(1, 1), (1, 0), (0, 1)]
    if mismatch is None:
        return True
    return any(
        is_within_edit_distance(
            left[mismatch + a :], right[mismatch + b :], max_edits - 1
        )
        for a, b in steps
    )


def reference_dedup(docs, max_edits=2, min_length=20):
    rows = docs.select("doc_id", F.xxhash64("text"), "text").collect()
    seen_by_length, results = defaultdict(set), {}
    for row in sorted(set(rows), key=lambda row: (row.doc_id is None, row[:2])):
        kept_lines, removed, n_exact = [], [], 0
        lines = [] if row.text is None else row.text.split("\n")
        for line_number, raw_line in enumerate(lines):
            line = raw_line.strip(" \t\v\f\r")
            lengths = range(
                max(len(line) - max_edits, min_length), len(line) + max_edits + 1
            )
            candidates = (
                other
                for n in lengths
                for other in seen_by_length[n]
                if len(line) >= min_length
            )
            is_exact_match = bool(line) and line in seen_by_length[len(line)]
            if is_exact_match or any(
                is_within_edit_distance(line, other, max_edits) for other in candidates
            ):
                removed.append(line_number)
            else:
                kept_lines.append(raw_line)
            n_exact += is_exact_match
            seen_by_length[len(line)].add(line)
        text = row.text and "\n".join(kept_lines)
        results[row] = (
            row.doc_id,
            len(lines),
            n_exact,
            len(removed) - n_exact,
            removed,
            text,
        )
    return [results[row] for row in rows]


def apply_random_edits(text, n_edits, rng, alphabet):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        char = rng.choice(alphabet)
        text = text[:pos] + rng.choice(
            [char + text[pos:], char + text[pos + 1 :], text[pos + 1 :]]
        )
    return text


def test_removes_exact_and_near_duplicate_lines(spark, corpus):
    expected = reference_dedup(spark.read.parquet(f"{corpus}/documents.parquet"))
    assert_same_rows(queries.deduplicated_lines(spark, corpus), expected)


@pytest.mark.parametrize("edits", [1, 3])
def test_tiling_skewed_buckets_preserves_all_matches(spark, edits):
    rng = random.Random(edits)
    lines = [
        apply_random_edits(prose(n % 3, 6), rng.randint(0, 5), rng, "kalö")
        for n in range(600)
    ]
    docs = make_documents_df(
        spark, ["\n".join(lines[i : i + 3]) for i in range(0, 600, 3)]
    )
    deduped_df = remove_repeated_lines(docs, edits, tile_lines=8)
    result_df = deduped_df.select(
        "doc_id", "n_lines", "n_exact", "n_near", "removed_lines", "text"
    )
    assert_same_rows(result_df, reference_dedup(docs, edits))


def test_avoids_all_pairs_comparison_for_templated_lines(spark, monkeypatch):
    rng = random.Random(0)
    lines = [
        f"Your order {rng.getrandbits(48):012x} is on its way." for _ in range(3000)
    ]
    docs = make_documents_df(spark, [*lines, "+" + lines[7].replace("its", "it")])
    spy = Mock(wraps=line_dedup._near_earlier_lines)
    monkeypatch.setattr(line_dedup, "_near_earlier_lines", spy)
    monkeypatch.setattr(line_dedup, "workspace", lambda _: nullcontext(workspace.store))
    deduped_df = remove_repeated_lines(docs, tile_lines=100)
    assert_same_rows(deduped_df.where("n_near > 0").select("doc_id"), [(3000,)])
    assert spy.call_args.args[0].groupBy("bucket").count().where("count > 30").isEmpty()


@pytest.mark.parametrize("edits", [0, 1, 2, 4])
def test_edit_distance_is_exact_and_filters_have_no_false_negatives(spark, edits):
    rng = random.Random(edits)
    originals = [
        "".join(rng.choices("ab😀", k=rng.randint(0, 24))) for _ in range(1500)
    ]
    variants = [
        apply_random_edits(text, rng.randint(0, edits + 2), rng, "ab😀")
        for text in originals
    ]
    left, right = F.col("one"), F.col("other")
    probes = [
        F.array(segment_probes(fixed_width(text), edits)) for text in (left, right)
    ]
    overlaps = [
        F.arrays_overlap(a, F.slice(b, 1, edits + 1)) for a, b in (probes, probes[::-1])
    ]
    is_candidate = (overlaps[0] | overlaps[1]) & passes_sketch_filter(
        pair_sketch(left), pair_sketch(right), edits
    )
    pairs_df = spark.createDataFrame(pa.table({"one": originals, "other": variants}))
    result_df = pairs_df.select("*", edit_distance(left, right, edits), is_candidate)
    for a, b, distance, passed in result_df.collect():
        assert distance == min(levenshtein(a, b), edits + 1)
        assert passed or distance > edits or min(len(a), len(b)) <= 2 * edits


def test_plans_contain_no_python_udfs_or_cross_joins(spark, monkeypatch):
    step_dfs, original_store = [], workspace.store

    def store_spy(df, path=None):
        step_dfs.append(df)
        return original_store(df, path)

    monkeypatch.setattr(workspace, "store", store_spy)
    monkeypatch.setattr(line_dedup, "store", store_spy)
    step_dfs.append(
        remove_repeated_lines(
            make_documents_df(spark, [prose(1, 9), prose(1, 9) + "!"])
        )
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
    )
    assert len(step_dfs) > 5
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plans)
