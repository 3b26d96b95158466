"""Test partitioning a large group into tiles for pairwise comparison."""

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tallywell.llm.tiles import (
    TILE_PAIR,
    apply_per_tile,
    pair_tiles,
    split_tile_pair,
    assign_tile,
)
from tallywell.session import clone_session


def test_tiling_distributes_joined_group_and_compares_each_pair_once(spark):
    large_scale_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    session = clone_session(spark, large_scale_conf)
    groups_df = session.range(1).selectExpr("id AS group", "5 AS tiles")
    members_df = (
        session.range(40)
        .withColumn("group", F.expr("id div 40"))
        .join(groups_df, "group")
    )
    tiled_df = pair_tiles(members_df, assign_tile("id", F.col("tiles")), F.col("tiles"))

    def generate_pairs(table):
        left, right, pair_mask = split_tile_pair(table)
        i, j = np.nonzero(pair_mask)
        return pa.table(
            {"a": table["id"].take(left[i]), "b": table["id"].take(right[j])}
        )

    pairs_df = apply_per_tile(
        tiled_df, ["group", *TILE_PAIR], generate_pairs, "a long, b long"
    )
    rows = pairs_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(tuple(sorted(row[:2])) for row in rows) == list(
        combinations(range(40), 2)
    )
    assert len({row.task for row in rows}) > 3
