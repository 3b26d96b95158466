"""Data quality checks for CSV export lines with columns `export_id`, `line_no` and `line_text`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.csv_text import (
    field_count,
    first_field,
    has_open_quote,
    is_blank,
)
from tallywell.functions.times import TIME_FORMATS, iso_timestamp, utc_day
from tallywell.operators.joins import broadcast_if_small
from tallywell.schema import RAW_COLUMNS
from tallywell.scratch import cut_lineage
from tallywell.sources.exports import is_data_line

_EXPECTED_FIELD_COUNT = len(RAW_COLUMNS)


def audit_exports(lines: DataFrame) -> DataFrame:
    """Report, per export, the permissive load's silent padding, truncation and null timestamps."""
    is_loaded = F.col("loaded")
    num_fields = F.col("width")
    time_text = F.col("time_text")
    event_time = F.when(is_loaded, F.col("time"))
    return (
        _add_validation_columns(lines)
        .withColumn("loaded", is_data_line())
        .groupBy("export_id")
        .agg(
            F.count("*").alias("total_lines"),
            F.count_if((F.col("line_no") != 1) & is_blank(F.col("line_text"))).alias(
                "blank_lines"
            ),
            F.count_if(is_loaded).alias("loaded_rows"),
            F.count_if(is_loaded & (num_fields < _EXPECTED_FIELD_COUNT)).alias(
                "short_rows"
            ),
            F.count_if(is_loaded & (num_fields > _EXPECTED_FIELD_COUNT)).alias(
                "long_rows"
            ),
            F.count_if(is_loaded & (time_text == "")).alias("empty_times"),
            F.count_if(is_loaded & (time_text != "") & F.col("time").isNull()).alias(
                "lost_times"
            ),
            F.min(event_time).alias("first_at"),
            F.max(event_time).alias("last_at"),
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each data line with its first rejection `reason`, or null if the line is valid."""
    headers = cut_lineage(
        lines.filter(F.col("line_no") == 1).select("export_id", "line_text").distinct()
    ).withColumn("is_header", F.lit(True))
    data_lines = lines.filter(is_data_line())
    joined_df = data_lines.join(
        broadcast_if_small(headers), ["export_id", "line_text"], "left"
    )
    reason = (
        F.when(has_open_quote(F.col("line_text")), "open_quote")
        .when(F.col("is_header"), "repeated_header")
        .when(F.col("width") < _EXPECTED_FIELD_COUNT, "too_few_fields")
        .when(F.col("width") > _EXPECTED_FIELD_COUNT, "too_many_fields")
        .when((F.col("time_text") != "") & F.col("time").isNull(), "bad_timestamp")
    )
    # Use a generator so the reason is evaluated once. With a plain column, predicate pushdown
    # would inline every expression, making the generated code too large for the JVM to compile.
    exploded_reason = F.explode(F.array(reason)).alias("reason")
    return _add_validation_columns(joined_df).select(
        "export_id", "line_no", exploded_reason, "line_text"
    )


def recover_timestamps(
    lines: DataFrame, formats: Sequence[str] = tuple(TIME_FORMATS)
) -> DataFrame:
    """Return each data line's detected `time_format`, parsed timestamp and UTC date.

    The format is one of `formats`, `empty` or `invalid`.
    """
    time_text = F.col("time_text")
    parsed_df = (
        lines.filter(is_data_line())
        .withColumn("time_text", first_field(F.col("line_text")))
        .withColumns({name: TIME_FORMATS[name](time_text) for name in formats})
    )
    time_format = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in formats),
        F.when(time_text == "", "empty").otherwise("invalid"),
    )
    return parsed_df.select(
        "export_id",
        "line_no",
        time_format.alias("time_format"),
        F.coalesce(*formats).alias("created_at"),
    ).withColumn("event_date", utc_day("created_at"))


def _add_validation_columns(lines: DataFrame) -> DataFrame:
    text = F.col("line_text")
    parsed_df = lines.withColumns(
        {"width": field_count(text), "time_text": first_field(text)}
    )
    return parsed_df.withColumn("time", iso_timestamp(F.col("time_text")))
