"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallywell.filesystem import hadoop_path

# Small row groups allow a file written by one task to be read by many in parallel.
_ROW_GROUP_BYTES = 8 << 20


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a temporary folder that lasts
    as long as this process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallywell-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/tallywell-{uuid.uuid4().hex}"


def cut_lineage(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` with an eager, reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_parquet(
    rows: DataFrame, path: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """Write `rows` to a new Parquet table and read it back, using `schema` if given.

    Prefer this to a checkpoint for large results: readers can prune columns and split large files.
    """
    spark = rows.sparkSession
    path = path or scratch_folder(spark)
    rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(schema or rows.schema).parquet(path)


@contextmanager
def stored_briefly(
    rows: DataFrame, schema: StructType | None = None
) -> Iterator[DataFrame]:
    """Like `materialize_parquet`, but delete the table when the context exits."""
    fs, temp_path = hadoop_path(rows.sparkSession, scratch_folder(rows.sparkSession))
    try:
        yield materialize_parquet(rows, temp_path.toString(), schema)
    finally:
        fs.delete(temp_path, True)
