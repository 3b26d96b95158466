"""Read the landing folder: CSV files with arbitrary schemas, each with its own header.

Jobs consume the folder in one of two representations:

* *files*: one row per file, with `file_id`, `file_path` and the full `file_text`.
* *pages*: one or more rows per file, with `file_id`, `file_path`, the `header` fields, a chunk of
  consecutive unparsed `records`, their `record_count` and the 1-based `first_record_no`.

A small file is a single page and needs no shuffle. A large file is read in splits and divided into
multiple pages, so no task has to hold it in memory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.functions.csv_text import (
    has_open_quote,
    is_blank,
    split_fields,
    split_records,
    strip_carriage_return,
)
from tallywell.operators.joins import broadcast_if_small
from tallywell.operators.running import running_count
from tallywell.scratch import cut_lineage, materialize_parquet
from tallywell.sources.folders import (
    read_large_files,
    read_whole_files,
    whole_file_limit,
)

# When `file_text` exceeds this size, its records are distributed across tasks.
LARGE_TEXT_BYTES = 4 << 20
PAGE_RECORDS = 200


def filter_csv_files(files_or_pages: DataFrame) -> DataFrame:
    """Filter to top-level `.csv` files."""
    path = F.col("file_path")
    return files_or_pages.filter(path.endswith(".csv") & ~path.contains("/"))


def require_csv_files(files_or_pages: DataFrame) -> DataFrame:
    """Apply `filter_csv_files`, raising `FileNotFoundError` if the result is empty."""
    csv_files = filter_csv_files(files_or_pages)
    if csv_files.isEmpty():
        raise FileNotFoundError("The landing folder holds no CSV file")
    return csv_files


def filter_survey_files(files_or_pages: DataFrame) -> DataFrame:
    """Filter to top-level survey response CSV files, identified by file name prefix."""
    return filter_csv_files(files_or_pages).filter(
        F.col("file_path").startswith("survey ")
    )


def read_files(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Read top-level CSV files as *files*, excluding those covered by `read_large_lines`.

    The file name is used as `file_id`.
    """
    return read_whole_files(
        spark, folder, "csv", max_bytes or whole_file_limit(spark)
    ).select(
        F.col("file_path").alias("file_id"),
        "file_path",
        F.make_valid_utf8(F.col("content").cast("string")).alias("file_text"),
    )


def read_large_lines(
    spark: SparkSession, folder: str, threshold_bytes: int | None = None
) -> DataFrame | None:
    """Return numbered lines from CSV files too large to read whole, or None if there are none."""
    lines = read_large_files(
        spark, folder, "csv", threshold_bytes or whole_file_limit(spark)
    )
    return None if lines is None else lines.withColumn("file_id", F.col("file_path"))


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV files of any size as *files* whose `file_text` contains at least the first line."""
    files = read_files(spark, folder)
    if (lines := read_large_lines(spark, folder)) is None:
        return files
    return files.union(
        lines.filter("line_no = 1").select("file_id", "file_path", "line_text")
    )


def to_pages(files: DataFrame) -> DataFrame:
    """Convert *files* to one page per file. A file with no records gets an empty header."""
    parsed = files.select(
        "file_id", "file_path", split_records(F.col("file_text")).alias("all")
    )
    return parsed.select(
        "file_id",
        "file_path",
        _header_fields(F.get("all", 0)),
        F.lit(1).cast("bigint").alias("first_record_no"),
        F.slice("all", 2, F.size("all")).alias("records"),
    ).withColumn("record_count", F.size("records"))


def split_files_by_size(
    files: DataFrame, large_bytes: int = LARGE_TEXT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Split *files* into those small enough for one task and those larger than `large_bytes`."""
    is_large = F.octet_length("file_text") > large_bytes
    return files.filter(~is_large), files.filter(is_large)


def to_distributed_pages(
    files: DataFrame, large_bytes: int = LARGE_TEXT_BYTES
) -> DataFrame:
    """Like `to_pages`, but split large files into pages and rebalance them across tasks.

    This scans the files twice, which is worthwhile when processing every field of every record.
    """

    def get_page(start: Column) -> Column:
        # `slice` would traverse the array from the beginning for every page.
        indexes = F.sequence(start, start + PAGE_RECORDS - 1)
        return F.array_compact(
            F.transform(indexes, lambda index: F.get("records", index))
        )

    small, large = map(to_pages, split_files_by_size(files, large_bytes))
    last_index = F.greatest(F.col("record_count") - 1, F.lit(0))
    chunks = F.transform(
        F.sequence(F.lit(0), last_index, F.lit(PAGE_RECORDS)), get_page
    )
    pages = (
        large.select(
            "file_id",
            "file_path",
            "header",
            F.posexplode(chunks).alias("no", "records"),
        )
        .hint("rebalance", "file_id", "no")
        .withColumn("first_record_no", F.col("no") * PAGE_RECORDS + 1)
        .withColumn("record_count", F.size("records"))
    )
    return small.unionByName(pages.drop("no"))


def read_pages(
    spark: SparkSession, folder: str, whole_file_bytes: int | None = None
) -> DataFrame:
    """Read a folder's top-level CSV files as *pages*, regardless of size."""
    pages = to_pages(read_files(spark, folder, whole_file_bytes))
    if (lines := read_large_lines(spark, folder, whole_file_bytes)) is not None:
        pages = pages.unionByName(_paginate(lines))
    return require_csv_files(pages)


def _paginate(lines: DataFrame) -> DataFrame:
    """Group numbered lines into pages aligned to record boundaries."""
    page_no = F.floor((F.col("record_no") - 2) / PAGE_RECORDS)
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
        "line_text"
    ]
    pages = materialize_parquet(
        _number_records(lines)
        .groupBy("file_path", page_no.alias("page_no"))
        .agg(F.concat(F.array_join(sorted_lines, "\n"), F.lit("\n")).alias("text"))
        .withColumn("records", split_records(F.col("text"), opens_file=False))
        .drop("text")
    )
    is_header = F.col("page_no") < 0
    headers = pages.filter(is_header).select(
        "file_path", _header_fields(F.get("records", 0))
    )
    return pages.join(broadcast_if_small(headers), "file_path").select(
        F.col("file_path").alias("file_id"),
        "file_path",
        "header",
        (F.greatest("page_no", F.lit(0)) * PAGE_RECORDS + 1).alias("first_record_no"),
        F.when(is_header, F.array()).otherwise(F.col("records")).alias("records"),
        F.when(is_header, 0).otherwise(F.size("records")).alias("record_count"),
    )


def _number_records(lines: DataFrame) -> DataFrame:
    """Assign a `record_no` to each line, counting the header as record 1.

    A line continues a multiline record if an odd number of quotes precede it and the open quote is
    eventually closed. Blank lines between records are dropped, except for line 1, so that blank
    files still appear in the output.
    """
    text = F.col("line_text")
    toggles_quote = has_open_quote(text)
    file_totals = cut_lineage(
        lines.groupBy("file_path").agg(F.count_if(toggles_quote).alias("toggles"))
    )
    with_counts = running_count(
        lines, "file_path", "line_no", toggles_quote, "toggles_so_far"
    )
    prior_toggles = F.col("toggles_so_far") - toggles_quote.cast("int")
    flagged_lines = with_counts.join(
        broadcast_if_small(file_totals), "file_path"
    ).withColumns(
        {
            "continues": (prior_toggles % 2 == 1) & (prior_toggles < F.col("toggles")),
            "filled": ~is_blank(strip_carriage_return(text)),
        }
    )
    is_continuation = F.col("continues")
    has_content = F.col("filled")
    record_lines = flagged_lines.filter(
        is_continuation | has_content | (F.col("line_no") == 1)
    )
    return running_count(
        record_lines,
        "file_path",
        "line_no",
        has_content & ~is_continuation,
        "record_no",
    )


def _header_fields(record: Column) -> Column:
    return F.coalesce(split_fields(record), F.array()).alias("header")
