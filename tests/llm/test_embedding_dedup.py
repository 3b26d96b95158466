"""Test embedding deduplication against all-pairs cosine similarity."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallywell.llm import queries
from tallywell.llm.embedding_dedup import group_similar_vectors
from tallywell.llm.subspaces import Subspaces
from tests.llm.made_up import make_vector_at_cosine
from tests.llm.plain import assert_same_rows, read_rows, find_component_ids


def reference_groups(rows, threshold=0.98):
    indices_by_label_and_dim, edges = defaultdict(list), []
    for i, (_, vector, label) in enumerate(rows):
        is_finite = all(
            value is not None and math.isfinite(value) for value in vector or []
        )
        if label is not None and is_finite and any(vector or []):
            indices_by_label_and_dim[label, len(vector)].append(i)
    for indices in indices_by_label_and_dim.values():
        matrix = np.array([rows[i][1] for i in indices])
        norms = np.linalg.norm(matrix, axis=1)
        is_similar = np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
        edges += np.array(indices)[np.argwhere(is_similar)].tolist()
    degree = Counter(vertex for edge in edges for vertex in edge)
    ids = [row[0] for row in rows]
    components = enumerate(find_component_ids(ids, edges))
    return [
        (ids[n], degree[n], component, ids[n] == component)
        for n, component in components
    ]


def test_embedding_groups_match_reference(spark, corpus):
    expected = reference_groups(
        read_rows(corpus, "embeddings", "vec_id", "embedding", "label")
    )
    assert_same_rows(queries.embedding_groups(spark, corpus), expected)


def test_counts_each_edge_once_across_blocks_cells_and_tiles(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(60, 22))
    vectors = [
        make_vector_at_cosine(centre, rng.uniform(0.975, 0.985), rng)
        for centre in centres
    ]
    vectors += [
        *centres,
        *centres[:5],
        *(make_vector_at_cosine(centres[0], 0.988, rng) for _ in range(150)),
    ]
    rows = [
        (n, vector.tolist(), 0) for n, vector in enumerate(rng.permutation(vectors))
    ]
    table = pa.table(list(zip(*rows, strict=True)), ["vec_id", "embedding", "label"])
    grouped_df = group_similar_vectors(
        spark.createDataFrame(table), block_dims=4, tile_vectors=12
    )
    assert_same_rows(grouped_df.drop("embedding", "label"), reference_groups(rows))


@pytest.mark.parametrize("cells", [1, 5, 16, 1000])
def test_points_in_range_are_paired_in_exactly_one_cell(cells):
    subspaces = Subspaces(dims=16, block_dims=4, threshold=0.9)
    points = np.random.default_rng(cells).normal(0, 8000, (400, 4)).astype(np.int16)
    row_ids, cell_ids, is_primary_cell = subspaces.cells(points, cells)
    is_paired = (cell_ids[:, None] == cell_ids) & (
        is_primary_cell[:, None] | is_primary_cell
    )
    pair_counts = np.zeros((400, 400), int)
    np.add.at(
        pair_counts, tuple(row_ids[indices] for indices in np.nonzero(is_paired)), 1
    )
    in_range = subspaces.in_range(points, points)
    assert in_range.sum() > 1000
    assert (pair_counts[in_range] == 1).all()
