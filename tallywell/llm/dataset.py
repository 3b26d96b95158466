"""Read the corpus tables in a dataset directory, and define settings shared by corpus jobs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from tallywell.llm.training import in_fold
from tallywell.sources.dataset import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `documents`, `embeddings`, `labels` or `benchmark` with its stored schema."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Flag documents in the 25% holdout set that no model trains on; null for a null id."""
    return in_fold(2, 4)


def rotating_weights(sources: Sequence[str | None]) -> dict[str | None, int]:
    """Assign the weights 1, 2 and 3 to the sources in round-robin order."""
    return {source: 1 + index % 3 for index, source in enumerate(sources)}
