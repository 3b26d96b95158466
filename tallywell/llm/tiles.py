"""Compare the members of a group in bounded tasks: cut it into tiles, and pair the tiles."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TILE_PAIR = ("low_tile", "high_tile")


def assign_tile(member: str, tiles: Column) -> Column:
    """The tile, from 0, that a member is dealt to."""
    return F.pmod(F.xxhash64(member), tiles)


def pair_tiles(members: DataFrame, tile: Column, partners: Column) -> DataFrame:
    """Repeat each member for the pairs of its `tile` with each of the first `partners` tiles."""
    low, high = TILE_PAIR
    met = members.withColumn("tile", tile)
    met = met.withColumn("partner", F.explode(F.sequence(F.lit(0), partners - 1)))
    pair = {low: F.least("tile", "partner"), high: F.greatest("tile", "partner")}
    return met.withColumns(pair).drop("partner")


def apply_per_tile(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[pa.Table], pa.Table],
    schema: str | StructType,
) -> DataFrame:
    """Apply `compute` to each group of `keys`, dealt to tasks by all of them.

    A plain grouping would be content with rows that a join has dealt by only some of the keys,
    and would leave all tiles of a large group in one task.
    """
    return rows.repartition(*keys).groupBy(*keys).applyInArrow(compute, schema)


def split_tile_pair(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For one pair of tiles: the rows of each, and which of their pairs no other task compares."""
    tile = rows["tile"].to_numpy()
    low, high = (rows[name][0].as_py() for name in TILE_PAIR)
    left = np.flatnonzero(tile == low)
    right = np.flatnonzero(tile == high)
    return left, right, (left[:, None] < right) | (low != high)
