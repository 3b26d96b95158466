"""Test the distributed and task-local connected components implementations."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywell.filesystem import exists, input_files
from tallywell.llm.components import component_roots, local_roots
from tallywell.llm.workspace import workspace
from tests.llm.plain import assert_same_rows, find_component_ids


def test_long_paths_converge_quickly_and_workspace_is_cleaned_up(spark):
    shuffled = random.Random(0).sample(range(200, 400), 200)
    star_edges = [(499, n) for n in range(400, 500)]
    edges = [*pairwise(range(200)), *pairwise(shuffled), *star_edges, (1, 0)]
    tables = []
    with workspace(spark) as materialize:

        def materialize_spy(df):
            tables.append(materialize(df))
            return tables[-1]

        edges_df = spark.createDataFrame(
            pa.table(list(zip(*edges, strict=True)), ["a", "b"])
        )
        roots = enumerate(find_component_ids(list(range(500)), edges))
        assert_same_rows(
            component_roots(edges_df, materialize_spy),
            [(n, r) for n, r in roots if n != r],
        )
        files = [file for table in tables for file in input_files(table)]
    assert len(tables) < 40
    assert not any(exists(spark, file) for file in files)


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29))))
def test_local_roots_returns_smallest_vertex_in_component(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    assert local_roots(30, src, dst).tolist() == find_component_ids(
        list(range(30)), edges
    )
