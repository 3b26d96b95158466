"""Pack string columns to reduce row size in shuffles, sorts and aggregations.

In these operations even a short string takes at least 16 bytes. Most answers are two or three
characters long, so concatenating them into one string cuts a response's size by more than half.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_FIELD_SEPARATOR = "\x1f"
_NULL_SENTINEL = "\x1e"
_PACKED_COLUMN = "_texts_joined"
_FALLBACK_COLUMN = "_texts_apart"


def with_packed_strings(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Pack the string columns of `df` into two columns, apply `transform` and unpack the result.

    Packing is lossless, and packed rows are equal if and only if the original rows are. `transform`
    must preserve all of its input columns; any columns it adds come last in the output.
    """
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    if not string_columns:
        return transform(df)
    unpacked = _unpack_strings(
        transform(_pack_strings(df, string_columns)), string_columns
    )
    return unpacked.select(*df.columns, *unpacked.drop(*df.columns).columns)


def _pack_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Concatenate `columns` into one delimited string.

    Rows containing the separator, the null sentinel or invalid UTF-8 would not round-trip, so they
    fall back to an array column.
    """
    packed = F.concat_ws(
        _FIELD_SEPARATOR, *(F.coalesce(name, F.lit(_NULL_SENTINEL)) for name in columns)
    )
    content = F.concat_ws(" ", *columns)
    can_pack = (
        F.is_valid_utf8(content)
        & ~content.contains(_FIELD_SEPARATOR)
        & ~content.contains(_NULL_SENTINEL)
    )
    with_fallback = df.withColumn(
        _FALLBACK_COLUMN, F.when(~can_pack, F.array(*columns))
    )
    return with_fallback.withColumn(
        _PACKED_COLUMN, F.when(F.isnull(_FALLBACK_COLUMN), packed)
    ).drop(*columns)


def _unpack_strings(packed: DataFrame, columns: Sequence[str]) -> DataFrame:
    parts = F.col(_PACKED_COLUMN)
    fallback = F.col(_FALLBACK_COLUMN)
    unpacked_columns = {
        name: F.when(parts[index] != _NULL_SENTINEL, parts[index]).otherwise(
            fallback[index]
        )
        for index, name in enumerate(columns)
    }
    with_parts = packed.withColumn(
        _PACKED_COLUMN, F.split(_PACKED_COLUMN, _FIELD_SEPARATOR)
    )
    return with_parts.withColumns(unpacked_columns).drop(
        _PACKED_COLUMN, _FALLBACK_COLUMN
    )
