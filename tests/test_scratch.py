"""Tests that intermediate results are written to the session's shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tallywell import scratch


def session_without_shared_folder(master: str) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = spark.sparkContext.getCheckpointDir.return_value = (
        None
    )
    spark.sparkContext.master = master
    return spark


def test_checkpoints_and_tables_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = scratch.cut_lineage(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - paths_before
    assert all(
        str(checkpoint_dir) in file
        for file in scratch.materialize_parquet(checkpointed_df).inputFiles()
    )


def test_temp_table_cleanup_removes_only_its_own_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch.stored_briefly(spark.range(3)) as df:
        assert df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session_without_shared_folder("yarn"))


def test_local_mode_falls_back_to_temp_dir():
    spark = session_without_shared_folder("local[2]")
    checkpoint_dir = scratch.get_checkpoint_dir(spark)
    assert Path(checkpoint_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)
