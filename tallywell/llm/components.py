"""Find connected components of any size in a near-duplicate graph."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.llm.workspace import Materializer


def vertex(min_id_col: str, key: Column) -> Column:
    """Build a vertex for a group of exact duplicates. Vertices sort by minimum id, nulls last."""
    is_null_id = F.col(min_id_col).isNull().alias("no_id")
    return F.struct(is_null_id, F.col(min_id_col).alias("id"), key.alias("key")).alias(
        "vertex"
    )


def component_roots(pairs: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each non-root `vertex` to its `root`, the smallest vertex in its component.

    `pairs` is a two-column edge list. In each iteration, every vertex takes its smallest neighbour
    as its parent. An edge to a parent is redirected to the grandparent, and any other edge to the
    parents of its endpoints, until only stars remain (based on Liu and Tarjan, 2019). Each
    iteration halves path lengths and never increases the edge count.
    """
    edges = materialize(_build_edges(pairs, *map(F.col, pairs.columns), F.lit(True)))
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = edges.join(parents.toDF("low", "above"), "low", "left").join(
            parents, "high"
        )
        is_parent_edge = F.col("low") == F.col("parent")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        changed = ~is_parent_edge | F.col("above").isNotNull()
        edges = materialize(
            _build_edges(joined, src, F.coalesce("above", "low"), changed)
        )
        if edges.filter("moved").isEmpty():
            return parents.toDF("vertex", "root")


def sort_by_vertex(table: pa.Table) -> pa.Table:
    """Sort a task's rows by vertex id, so edges to their `local_roots` rarely need redirecting."""
    return table.take(pc.sort_indices(pc.struct_field(table["vertex"], "id")))


def local_roots(n_vertices: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest vertex in each vertex's component, for a graph that fits in one task."""
    roots = np.arange(n_vertices)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _build_edges(df: DataFrame, src: Column, dst: Column, changed: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return (
        df.filter(src != dst).groupBy(*endpoints).agg(F.bool_or(changed).alias("moved"))
    )
