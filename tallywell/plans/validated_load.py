"""Validate landed survey files and load each valid file in full, exactly once.

Runs are numbered and have two phases. The prepare phase writes the validation results, the parsed
rows, the table's existing file names and a marker to a state directory. The load phase appends the
rows. A run interrupted before the marker is retried with the same number. If the append is
interrupted, the next run appends only the rows missing from files written since the prepare phase.
File versions that already have a validation result are not parsed again.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.filesystem import exists, touch
from tallywell.functions.csv_text import strip_carriage_return
from tallywell.operators.grouping import latest_per_key
from tallywell.operators.joins import broadcast_if_small
from tallywell.operators.relational import create_literal_df
from tallywell.quality.files import (
    data_lines,
    validate_files,
    measure_files,
    measure_lines,
    text_digest,
)
from tallywell.scratch import cut_lineage
from tallywell.sources import warehouse
from tallywell.sources.exports import is_data_line, parse_lines
from tallywell.sources.lake import replace_parquet
from tallywell.sources.landing import split_files_by_size, filter_survey_files

_FILE_VERSION_KEY = ["file_id", "digest"]


def load_validated_files(
    files: DataFrame,
    table: str,
    state_dir: str,
    large_file_lines: DataFrame | None = None,
) -> DataFrame:
    """Validate new survey files, append valid ones to `table`, and return every file's result.

    `large_file_lines` holds the lines of files too large for `files`. A known file with new content
    is revalidated if it was previously rejected, or reported as `changed` if it was already loaded.
    """
    spark = files.sparkSession
    rows_dir = f"{state_dir}/rows"
    manifest_dir = f"{state_dir}/older_files"
    warehouse.create_partitioned_table(spark, table)
    load_no = next(
        n for n in count(1) if not exists(spark, f"{state_dir}/_PREPARED_{n}")
    )
    if load_no > 1 and not exists(spark, f"{state_dir}/_LOADED_{load_no - 1}"):
        staged_rows = spark.read.parquet(rows_dir)
        existing_files = spark.read.parquet(manifest_dir)
        warehouse.append_missing_rows(staged_rows, table, existing_files)
        touch(spark, f"{state_dir}/_LOADED_{load_no - 1}")

    prior_results = _read_validation_results(files, state_dir, load_no - 1)
    results = validate_files(
        cut_lineage(_measure_new_files(files, large_file_lines, prior_results)),
        prior_results,
    )
    results = replace_parquet(results, f"{state_dir}/verdicts/load_no={load_no}")
    valid_file_ids = broadcast_if_small(
        results.filter(F.col("status") == "loaded").select("file_id")
    )
    staged_rows = replace_parquet(
        _parse_selected_files(valid_file_ids, files, large_file_lines), rows_dir
    )
    replace_parquet(
        warehouse.read_matching_partitions(staged_rows, table)
        .select("file")
        .distinct(),
        manifest_dir,
    )
    touch(spark, f"{state_dir}/_PREPARED_{load_no}")

    warehouse.append_days(staged_rows, table)
    touch(spark, f"{state_dir}/_LOADED_{load_no}")
    latest_results = latest_per_key(
        _read_validation_results(files, state_dir, load_no), ["file_id"], ["load_no"]
    )
    return latest_results.drop("digest", "load_no")


def _measure_new_files(
    files: DataFrame, large_file_lines: DataFrame | None, prior_results: DataFrame
) -> DataFrame:
    """Compute metrics for survey file versions (ID and digest) that have not been validated yet."""
    known_versions = broadcast_if_small(prior_results.select(_FILE_VERSION_KEY))
    new_files = (
        filter_survey_files(files)
        .select("*", text_digest())
        .join(known_versions, _FILE_VERSION_KEY, "left_anti")
    )
    if large_file_lines is None:
        return measure_files(new_files)
    large_file_metrics = measure_lines(filter_survey_files(large_file_lines)).join(
        known_versions, _FILE_VERSION_KEY, "left_anti"
    )
    return measure_files(new_files).unionByName(large_file_metrics)


def _parse_selected_files(
    file_ids: DataFrame, files: DataFrame, large_file_lines: DataFrame | None
) -> DataFrame:
    """Parse the selected files into typed rows, rebalancing long files' lines across partitions."""
    exploded_lines = F.posexplode(data_lines(F.col("file_text"))).alias(
        "no", "line_text"
    )
    selected_files = files.join(file_ids, "file_id", "left_semi")
    short_file_lines, long_file_lines = (
        df.select("file_id", exploded_lines)
        for df in split_files_by_size(selected_files)
    )
    rows = parse_lines(
        short_file_lines.union(long_file_lines.hint("rebalance", "file_id", "no"))
    )
    if large_file_lines is None:
        return rows
    lines = large_file_lines.withColumn(
        "line_text", strip_carriage_return(F.col("line_text"))
    )
    return rows.union(
        parse_lines(lines.filter(is_data_line()).join(file_ids, "file_id", "left_semi"))
    )


def _read_validation_results(
    files: DataFrame, state_dir: str, last_load_no: int
) -> DataFrame:
    schema = (
        f"file_id {files.schema['file_id'].dataType.simpleString()}, status string, "
        "data_rows bigint, ragged_rows bigint, digest string, load_no bigint"
    )
    partition_paths = [
        f"{state_dir}/verdicts/load_no={n}" for n in range(1, last_load_no + 1)
    ]
    if not partition_paths:
        return create_literal_df(files.sparkSession, [], schema)
    reader = files.sparkSession.read.schema(schema).option(
        "basePath", f"{state_dir}/verdicts"
    )
    return reader.parquet(*partition_paths)
