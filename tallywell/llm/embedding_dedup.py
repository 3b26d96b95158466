"""Group near-duplicate embeddings using an exact subspace pigeonhole join.

Identical vectors are deduplicated first. Each block of dimensions (see `subspaces`) is then
range-joined on a grid, using only that block's coordinates. Full vectors are fetched and verified
only for the resulting candidates. Each pair is assigned to the first block in which it is a
candidate, so results can be combined without materializing the pairs: each task returns link
counts and a spanning forest. Skewed cells are split into tiles.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.llm.arrays import pack_binary, unpack_binary
from tallywell.llm.components import (
    sort_by_vertex,
    component_roots,
    local_roots,
    vertex,
)
from tallywell.llm.frames import join_results, fingerprint, type_of
from tallywell.llm.subspaces import Subspaces, unit_vectors
from tallywell.llm.tiles import (
    TILE_PAIR,
    apply_per_tile,
    pair_tiles,
    split_tile_pair,
    assign_tile,
)
from tallywell.llm.workspace import Materializer, add_row_id, store, workspace

Geometry = Callable[[int], Subspaces]

_CELL = ("scope", "dims", "block", "cell")


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    within: Sequence[str] = (),
    block_dims: int = 8,
    tile_vectors: int = 1024,
) -> DataFrame:
    """Link rows whose `embedding` cosine similarity is at least `threshold`, in double precision.

    Vectors are compared only if they have the same length and match on the `within` columns.
    Adds `n_links` (the number of other rows linked directly), `component_id` (the smallest `vec_id`
    in the connected component) and `kept` (whether the row has that id). No link is missed.

    A row gets no links if its vector is null, empty or zero, if the vector contains a null or
    non-finite value, or if any `within` column is null. Duplicate rows count as separate, linked
    rows. Null ids sort last, and all rows that share the smallest id are kept.
    """
    if not -1 < threshold < 1:
        raise ValueError("threshold must lie between -1 and 1")

    def get_subspaces(dims: int) -> Subspaces:
        return Subspaces(dims, block_dims, threshold)

    key = F.when(_is_comparable(within), fingerprint(*within, "embedding"))
    scope = fingerprint(F.lit(0), *within).alias("scope")
    valid_df = vectors.select(key.alias("key"), scope, "vec_id", "embedding").dropna(
        subset="key"
    )
    with workspace(vectors.sparkSession) as materialize:
        nodes = materialize(_distinct_vectors(valid_df, get_subspaces))
        cell_assignments = materialize(
            _assign_grid_cells(nodes, get_subspaces, tile_vectors, materialize)
        )
        candidates = materialize(
            _range_join(cell_assignments, get_subspaces, tile_vectors, materialize)
        )
        verified = materialize(
            _verify_candidates(
                candidates.join(nodes.drop("scope", "dims"), "node"), get_subspaces
            )
        )
        roots = component_roots(verified.select("vertex", "root"), materialize)
        link_counts = verified.groupBy("vertex").agg(F.sum("links").alias("links"))
        components = store(
            nodes.select("vertex", "copies")
            .join(link_counts, "vertex", "left")
            .join(roots, "vertex", "left")
            .select(
                "vertex.key",
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("root", "vertex")["id"].alias("component_id"),
            )
        )
    component_id = F.coalesce("found.component_id", "input.vec_id")
    result_columns = {
        "n_links": F.coalesce("found.n_links", F.lit(0)),
        "component_id": component_id,
        "kept": F.col("input.vec_id").eqNullSafe(component_id),
    }
    return join_results(vectors, key, components, result_columns)


def _is_comparable(within: Sequence[str]) -> Column:
    """Check whether a row is valid for comparison. Relies on Spark sorting NaN above infinity."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    is_valid = (
        (max_abs > 0) & (max_abs < float("inf")) & ~F.exists("embedding", F.isnull)
    )
    for name in within:
        is_valid &= F.col(name).isNotNull()
    return is_valid


def _group_batches_by(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[tuple]:
    """Group each batch by `columns`, yielding each group's rows followed by its key values."""
    for batch in batches:
        for values in np.unique(
            np.column_stack([batch[name] for name in columns]), axis=0
        ).tolist():
            group = batch
            for name, value in zip(columns, values, strict=True):
                group = group.filter(pc.equal(group[name], value))
            yield group, *values


def _pack_rows(matrix: np.ndarray) -> pa.BinaryArray:
    return pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _distinct_vectors(df: DataFrame, get_subspaces: Geometry) -> DataFrame:
    """Deduplicate to one `node` per vector, with its row count (`copies`) and rotated `point`."""
    deduped = df.groupBy("key", "scope").agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )
    dims = F.size("embedding").alias("dims")
    deduped = deduped.select(
        vertex("vec_id", F.col("key")), "scope", dims, "copies", "embedding"
    )

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, dims in _group_batches_by(batches, "dims"):
            points = get_subspaces(dims).rotated(unit_vectors(group["embedding"]))
            yield group.append_column("point", _pack_rows(points))

    return add_row_id(
        deduped.mapInArrow(rotate, deduped.schema[:].add("point", "binary")), "node"
    )


def _assign_grid_cells(
    nodes: DataFrame,
    get_subspaces: Geometry,
    tile_vectors: int,
    materialize: Materializer,
) -> DataFrame:
    """Assign each node to its home cells and any it must probe. Larger scopes use finer grids."""
    grid_sizes = nodes.groupBy("scope", "dims").agg(
        F.ceil(F.count("*") / tile_vectors).alias("cells")
    )
    with_grid_size = nodes.select("scope", "dims", "node", "point").join(
        materialize(grid_sizes), ["scope", "dims"]
    )

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, dims, n_cells in _group_batches_by(batches, "dims", "cells"):
            subspaces = get_subspaces(dims)
            points = unpack_binary(group["point"], np.int16).reshape(-1, dims)
            for block_idx, block in enumerate(subspaces.blocks):
                row_idx, cell, is_home = subspaces.cells(points[:, block], n_cells)
                node_columns = {
                    name: group[name].take(row_idx)
                    for name in ("scope", "dims", "node")
                }
                cell_columns = {
                    "block": np.full(len(row_idx), block_idx),
                    "cell": cell,
                    "at_home": is_home,
                }
                yield pa.record_batch(
                    {
                        **node_columns,
                        **cell_columns,
                        "part": _pack_rows(points[row_idx, block]),
                    }
                )

    schema = "dims int, node long, block long, cell long, at_home boolean, part binary"
    return with_grid_size.mapInArrow(
        assign_cells, f"scope {type_of(nodes, 'scope')}, {schema}"
    )


def _candidate_pairs(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Apply `split_tile_pair`, excluding pairs in which neither node is in its home cell.

    Those pairs are compared in another cell.
    """
    left, right, pair_mask = split_tile_pair(table)
    is_home = table["at_home"].to_numpy()
    return left, right, pair_mask & (is_home[left, None] | is_home[right])


def _range_join(
    cell_assignments: DataFrame,
    get_subspaces: Geometry,
    tile_vectors: int,
    materialize: Materializer,
) -> DataFrame:
    """Return the nodes within range of another node, for each cell and tile pair."""
    n_tiles = F.ceil(F.count("*") / (2 * tile_vectors)).alias("tiles")
    skewed_cells = materialize(
        cell_assignments.groupBy(*_CELL).agg(n_tiles).filter("tiles > 1")
    )
    with_tile_count = cell_assignments.join(skewed_cells, list(_CELL), "left").fillna(
        1, "tiles"
    )
    tile_pairs = pair_tiles(
        with_tile_count, assign_tile("node", F.col("tiles")), F.col("tiles")
    ).drop("tiles")

    def filter_candidates(table: pa.Table) -> pa.Table:
        left, right, pair_mask = _candidate_pairs(table)
        points = unpack_binary(table["part"], np.int16).reshape(len(table), -1)
        pair_mask &= get_subspaces(table["dims"][0].as_py()).in_range(
            points[left], points[right]
        )
        return table.drop("part").take(
            np.union1d(left[pair_mask.any(axis=1)], right[pair_mask.any(axis=0)])
        )

    return apply_per_tile(
        tile_pairs, _CELL + TILE_PAIR, filter_candidates, tile_pairs.drop("part").schema
    )


def _verify_candidates(candidates: DataFrame, get_subspaces: Geometry) -> DataFrame:
    """Verify candidate pairs by exact cosine similarity.

    Returns one row per task and linked `vertex`, with its task-local `links` count and `root`.
    """

    def verify_pairs(table: pa.Table) -> pa.Table:
        table = sort_by_vertex(table)
        left, right, pair_mask = _candidate_pairs(table)
        subspaces = get_subspaces(table["dims"][0].as_py())
        current_block = table["block"][0].as_py()
        points = unpack_binary(table["point"], np.int16).reshape(len(table), -1)
        for block_idx, block in enumerate(subspaces.blocks[: current_block + 1]):
            if pair_mask.any():
                in_range = subspaces.in_range(points[left, block], points[right, block])
                pair_mask &= in_range if block_idx == current_block else ~in_range
        normalized = unit_vectors(table["embedding"].combine_chunks())
        src, dst = np.nonzero(
            pair_mask & (normalized[left] @ normalized[right].T >= subspaces.threshold)
        )
        src, dst = left[src], right[dst]
        neighbor_copies = table["copies"].to_numpy()[np.concatenate([dst, src])]
        link_counts = np.bincount(
            np.concatenate([src, dst]), neighbor_copies, len(table)
        ).astype(np.int64)
        root = table["vertex"].take(local_roots(len(table), src, dst))
        return pa.table(
            {"vertex": table["vertex"], "root": root, "links": link_counts}
        ).filter(link_counts > 0)

    vertex_type = type_of(candidates, "vertex")
    schema = f"vertex {vertex_type}, root {vertex_type}, links long"
    return apply_per_tile(candidates, _CELL + TILE_PAIR, verify_pairs, schema)
