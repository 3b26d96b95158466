"""Profile and validate landed CSV files. See `tallywell.sources.landing` for *files* and *pages*."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.csv_text import (
    column_names,
    field_count,
    first_line,
    is_blank,
    split_fields,
    split_lines,
    strip_carriage_return,
)
from tallywell.operators.compare import fingerprint
from tallywell.schema import HEADER_NAMES

PREVIEW_RECORDS = 5
MAX_RAGGED_PERCENT = 5

# Field values treated as missing during type inference.
MISSING_MARKERS = ("", "NA", "N/A")

_INTEGER_PATTERN = r"^[+-]?\d++\z"
_NUMBER_PATTERN = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_BOOLEAN_PATTERN = r"^(?i:true|false)\z"


def profile_files(pages: DataFrame) -> DataFrame:
    """Return each file's `row_count` and the `column_count` of its header."""
    return pages.groupBy("file_id", F.col("file_path").alias("file_name")).agg(
        F.sum("record_count").alias("row_count"),
        F.max(F.size("header")).alias("column_count"),
    )


def truncate_pages(pages: DataFrame, size: int = PREVIEW_RECORDS) -> DataFrame:
    """Keep only the first `size` records of each file, preserving record counts for profiling."""
    slice_length = F.greatest(size + 1 - F.col("first_record_no"), F.lit(0)).cast("int")
    return pages.withColumn("records", F.slice("records", 1, slice_length))


def preview_files(pages: DataFrame, size: int = PREVIEW_RECORDS) -> DataFrame:
    """Return the `field_values` of each file's first `size` records, numbered by `record_no`."""
    head_records = truncate_pages(pages, size).select(
        "*", F.posexplode_outer("records")
    )
    return head_records.filter(F.col("pos").isNotNull()).select(
        "file_id",
        (F.col("first_record_no") + F.col("pos")).cast("int").alias("record_no"),
        split_fields(F.col("col")).alias("field_values"),
    )


def infer_column_types(pages: DataFrame) -> DataFrame:
    """Return the narrowest type, missing value count and numeric range per file and column.

    Unlike Spark's schema inference, this runs per file, so one file cannot widen another's types.
    """
    value_type = F.col("kind")
    numeric_value = F.when(
        value_type.isin("bigint", "double"), F.col("value").try_cast("double")
    )
    column_stats = (
        _explode_cells(pages)
        .withColumn("kind", _infer_value_type(F.col("value")))
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            F.count_if(F.col("in_record") & value_type.isNull()).alias(
                "missing_values"
            ),
            F.count(value_type).alias("values"),
            *(
                F.count_if(value_type == name).alias(name)
                for name in ("bigint", "double", "boolean")
            ),
            F.min(numeric_value).alias("least"),
            F.max(numeric_value).alias("greatest"),
        )
    )
    value_count = F.col("values")
    is_numeric = F.col("bigint") + F.col("double") == value_count
    inferred_type = (
        F.when(value_count == 0, "empty")
        .when(F.col("bigint") == value_count, "bigint")
        .when(is_numeric, "double")
        .when(F.col("boolean") == value_count, "boolean")
        .otherwise("string")
    )
    return column_stats.select(
        "file_id",
        "column_no",
        "column_name",
        inferred_type.alias("inferred_type"),
        "missing_values",
        F.when(is_numeric, F.col("least")).alias("min_number"),
        F.when(is_numeric, F.col("greatest")).alias("max_number"),
    )


def _explode_cells(pages: DataFrame) -> DataFrame:
    """Explode pages to one row per record and header field. Empty pages get `in_record` false."""
    records = pages.select(
        "file_id", "header", F.explode_outer("records").alias("record")
    )
    fields = F.coalesce(
        F.slice(split_fields(F.col("record")), 1, F.size("header")), F.array()
    )
    cells = records.withColumn("fields", fields).select(
        "file_id",
        F.col("record").isNotNull().alias("in_record"),
        F.posexplode(F.arrays_zip("header", "fields")),
    )
    return cells.select(
        "file_id",
        "in_record",
        (F.col("pos") + 1).alias("column_no"),
        F.col("col.header").alias("column_name"),
        F.col("col.fields").alias("value"),
    )


def _infer_value_type(value: Column) -> Column:
    is_bigint = value.rlike(_INTEGER_PATTERN) & value.try_cast("bigint").isNotNull()
    return F.when(
        ~value.isin(*MISSING_MARKERS),
        F.when(
            value.rlike(_NUMBER_PATTERN),
            F.when(is_bigint, "bigint").otherwise("double"),
        )
        .when(value.rlike(_BOOLEAN_PATTERN), "boolean")
        .otherwise("string"),
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Compare each file's header with the expected header, which positional loads rely on.

    `status` is `empty`, `match`, `reordered` or `different`.
    """
    line = F.col("line")
    names = F.col("names")
    expected = F.lit(list(HEADER_NAMES))
    headers = files.select(
        "file_id", first_line(F.col("file_text")).alias("line")
    ).withColumn(
        "names",
        F.when(line == "", F.array()).otherwise(column_names(split_fields(line))),
    )
    missing = F.array_except(expected, names)
    status = (
        F.when(F.size(names) == 0, "empty")
        .when(names == expected, "match")
        .when(
            (F.size(names) == len(HEADER_NAMES)) & (F.size(missing) == 0), "reordered"
        )
        .otherwise("different")
    )
    return headers.select(
        "file_id",
        status.alias("status"),
        missing.alias("missing_names"),
        F.filter(names, lambda name: ~name.isin(*HEADER_NAMES)).alias("extra_names"),
    )


def data_lines(file_text: Column) -> Column:
    """Return the non-blank lines after a file's header line."""
    return F.filter(
        split_lines(file_text), lambda line, index: (index > 0) & ~is_blank(line)
    )


def text_digest() -> Column:
    """Return the SHA-256 hash of `file_text` as `digest`."""
    return F.sha2("file_text", 256).alias("digest")


def measure_files(files: DataFrame) -> DataFrame:
    """Reduce each file to the metrics `validate_files` needs, to avoid shuffling file contents."""
    text = F.col("file_text")
    ragged_lines = F.filter(
        "lines", lambda line: field_count(line) != len(HEADER_NAMES)
    )
    return files.select(
        "file_id",
        text_digest(),
        _is_valid_header(first_line(text)).alias("good_header"),
        data_lines(text).alias("lines"),
    ).select(
        "file_id",
        "digest",
        "good_header",
        F.size("lines").cast("bigint").alias("data_rows"),
        F.size(ragged_lines).cast("bigint").alias("ragged_rows"),
    )


def measure_lines(lines: DataFrame) -> DataFrame:
    """Like `measure_files`, for the numbered lines of large files. `digest` sums line hashes."""
    text = strip_carriage_return(F.col("line_text"))
    is_data = (F.col("line_no") > 1) & ~is_blank(text)
    return lines.groupBy("file_id").agg(
        F.to_json(fingerprint(["file_bytes", "line_no", "line_text"])).alias("digest"),
        F.bool_or((F.col("line_no") == 1) & _is_valid_header(text)).alias(
            "good_header"
        ),
        F.count_if(is_data).alias("data_rows"),
        F.count_if(is_data & (field_count(text) != len(HEADER_NAMES))).alias(
            "ragged_rows"
        ),
    )


def _is_valid_header(line: Column) -> Column:
    return F.lower(F.replace(line, F.lit(" "))) == ",".join(HEADER_NAMES)


def validate_files(
    file_metrics: DataFrame,
    load_history: DataFrame,
    max_ragged_percent: int = MAX_RAGGED_PERCENT,
) -> DataFrame:
    """Assign each file a `status`: `loaded` if it is valid, otherwise the first rejection reason.

    A file is `changed` if `load_history` lists its `file_id` as loaded. Its old rows are already
    in the table, so reloading it would duplicate them. It is a `duplicate` if its `digest` is in
    `load_history` or matches a file with a lower `file_id`.
    """
    loaded_files = load_history.filter(F.col("status") == "loaded")
    loaded_ids = loaded_files.select("file_id", F.lit(True).alias("was_loaded"))
    originals = (
        file_metrics.groupBy("digest")
        .agg(F.min("file_id").alias("file_id"))
        .join(load_history.select("digest").distinct(), "digest", "left_anti")
        .select("file_id", F.lit(True).alias("original"))
    )
    status = (
        F.when(F.col("was_loaded"), "changed")
        .when(F.col("data_rows") == 0, "no_rows")
        .when(F.col("original").isNull(), "duplicate")
        .when(~F.col("good_header"), "bad_header")
        .when(
            100 * F.col("ragged_rows") > max_ragged_percent * F.col("data_rows"),
            "ragged",
        )
        .otherwise("loaded")
    )
    flagged = file_metrics.join(originals, "file_id", "left").join(
        loaded_ids, "file_id", "left"
    )
    return flagged.select(
        "file_id", status.alias("status"), "data_rows", "ragged_rows", "digest"
    )
