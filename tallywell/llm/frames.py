"""Helpers for adding an operator's results to its input while preserving the other columns."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallywell.llm.words import CHUNK_BYTES, text_chunks


def document_key() -> Column:
    """Build a composite key of id and text hash, since ids may be null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def fingerprint(*columns: str | Column) -> Column:
    """Return a 128-bit hash of the columns. A 64-bit hash would collide in a large corpus."""
    return F.struct(
        F.xxhash64(*columns).alias("high"), F.xxhash64(F.lit(1), *columns).alias("low")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def other_columns(
    df: DataFrame, exclude: Iterable[str], alias: str = ""
) -> list[Column]:
    """Return the columns of `df` that are not in `exclude`, matching names case-insensitively."""
    excluded = {name.lower() for name in exclude}
    escaped = [
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    ]
    return [F.col(f"{alias}.`{name}`" if alias else f"`{name}`") for name in escaped]


def join_results(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    result_columns: Mapping[str, Column],
) -> DataFrame:
    """Left-join `df` to `lookup_df` on the latter's unique `key` column and add `result_columns`.

    Result expressions reference `df` as `input.<name>` and `lookup_df` as `found.<name>`. Pass a
    materialized table as `lookup_df` so adaptive query execution can split hot keys across tasks.
    """
    temp_key = f"key_{uuid.uuid4().hex}"
    keyed = df.withColumn(temp_key, join_key).alias("input")
    joined = keyed.join(
        lookup_df.alias("found"), F.col(temp_key) == F.col("found.key"), "left"
    )
    aliased = (column.alias(name) for name, column in result_columns.items())
    return joined.select(*other_columns(df, result_columns, "input"), *aliased)


def with_text_results(
    docs: DataFrame,
    func: Callable[[pa.Array], pa.StructArray],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the fields that `func` returns for each text as columns. Only `text` is sent to Python."""
    result_type = StructType.fromDDL(schema)

    @F.arrow_udf(result_type)
    def text_results(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in text_chunks(texts, chunk_bytes)]
        )

    return docs.select(
        *other_columns(docs, result_type.names), F.inline(F.array(text_results("text")))
    )


def map_text_chunks(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Flat-map `func` over chunks of whole rows, each with about `chunk_bytes` of text."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch["text"], chunk_bytes):
                yield from func(batch[chunk])

    return docs.mapInArrow(process_batches, schema)


def type_of(df: DataFrame, name: str) -> str:
    """Return a column's data type for use in a DDL schema string."""
    return df.schema[name].dataType.simpleString()
