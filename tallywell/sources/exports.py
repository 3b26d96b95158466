"""Survey exports: CSV files of any size with a header row and one response per line.

Columns are mapped by position and parsing is permissive: missing and empty fields become null,
extra fields are dropped, and unparseable timestamps become null without dropping the row.
`tallywell.quality.exports` measures the data quality issues this masks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tallywell.filesystem import is_folder
from tallywell.functions.csv_text import (
    column_names,
    is_blank,
    split_fields,
    strip_carriage_return,
)
from tallywell.functions.times import parse_timestamp
from tallywell.operators.checks import DataTestError
from tallywell.schema import RAW_SCHEMA
from tallywell.sources.folders import (
    list_hidden_files,
    load_existing,
    add_line_numbers,
    read_lines,
)
from tallywell.sources.lake import overwrite_folder

# RFC 4180 escapes quotes by doubling them, whereas Spark defaults to a backslash.
_CSV_OPTIONS = {"escape": '"'}


def read_exports(
    spark: SparkSession,
    path: str,
    schema: StructType = RAW_SCHEMA,
    time_formats: Sequence[str] = ("iso",),
    strict_header: bool = False,
) -> DataFrame:
    """Read typed rows from a CSV file, a glob or a folder's `.csv` files, splitting large files.

    Each line after the header produces exactly one row, unless it is empty or only spaces.
    Raises `FileNotFoundError` if no files match. With `strict_header`, a header that does not
    match `schema` raises `DataTestError` immediately instead of loading misaligned columns.
    """
    lines = _strip_line_ending(
        read_lines(spark, path, _export_file_pattern(spark, path))
    )
    if strict_header:
        names = column_names(split_fields(F.col("line_text")))
        is_mismatch = F.when(
            F.col("is_first"), names != F.lit([n.lower() for n in schema.names])
        )
        if invalid_header := lines.filter(is_mismatch).first():
            raise DataTestError(
                f"The header of {invalid_header.path} is not the declared one"
            )
    data_lines = lines.filter(~F.col("is_first") & ~is_blank(F.col("line_text")))
    return parse_lines(data_lines, schema=schema, time_formats=time_formats)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw input of `read_exports` as `export_id` (the path), `line_no` and `line_text`."""
    reader = spark.read.options(
        lineSep="\n", pathGlobFilter=_export_file_pattern(spark, path)
    )
    lines = add_line_numbers(load_existing(reader.format("text"), path))
    return _strip_line_ending(lines).selectExpr(
        "path AS export_id", "line_no", "line_text"
    )


def _export_file_pattern(spark: SparkSession, path: str) -> str:
    """Return the glob filter for exports at `path`. Fail on hidden exports, which Spark skips."""
    if not is_folder(spark, path):
        return "*"
    if hidden_paths := list_hidden_files(spark, path, "csv"):
        raise DataTestError(
            f"Rename {hidden_paths[0]}: an export's name cannot start with _ or a dot"
        )
    return "*.csv"


def _strip_line_ending(lines: DataFrame) -> DataFrame:
    return lines.withColumn("line_text", strip_carriage_return(F.col("line_text")))


def is_data_line() -> Column:
    """Return whether a numbered line is neither a header nor blank."""
    return (F.col("line_no") != 1) & ~is_blank(F.col("line_text"))


def parse_lines(
    lines: DataFrame,
    keep: Sequence[str] = (),
    schema: StructType = RAW_SCHEMA,
    time_formats: Sequence[str] = ("iso",),
) -> DataFrame:
    """Parse each `line_text` into typed columns, preceded by the passthrough columns in `keep`."""
    fields = F.from_csv(
        "line_text", _timestamps_as_strings(schema).toDDL(), _CSV_OPTIONS
    )
    parsed = lines.select(*keep, fields.alias("fields")).select(*keep, "fields.*")
    return _parse_timestamps(parsed, schema, time_formats)


def _timestamps_as_strings(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(f.name, StringType()) if f.dataType == TimestampType() else f
            for f in schema
        ]
    )


def _parse_timestamps(
    df: DataFrame, schema: StructType, formats: Sequence[str]
) -> DataFrame:
    time_columns = [field.name for field in schema if field.dataType == TimestampType()]
    return df.withColumns(
        {name: parse_timestamp(F.col(name), formats) for name in time_columns}
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a folder with RFC 4180 CSV files, including headers and preserving whitespace.

    Existing files are left intact if the write fails.
    """
    whitespace_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    overwrite_folder(
        df, path, "csv", header="true", **whitespace_options, **_CSV_OPTIONS
    )
