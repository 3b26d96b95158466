"""Tests for reading exports, landing directories and archives."""

import csv

import pytest

from tallywell.operators.checks import DataTestError
from tallywell.operators.relational import create_literal_df
from tallywell.quality.files import infer_column_types, preview_files, profile_files
from tallywell.schema import RAW_COLUMNS
from tallywell.session import session_setting
from tallywell.sources import archives, exports, landing, queries
from tallywell.sources.lake import read_lake, replace_parquet
from tests.odd_dataset import LANDING_FILES
from tests.plain_unzip import read_archived_responses
from tests.support import (
    HEADER,
    assert_same_rows,
    at,
    expect_injected_failure,
    line,
    to_tuples,
    with_failing_row,
    write_files,
    make_zip,
)

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_exports_are_parsed_permissively_by_column_position(spark, work):
    lines = [
        "Timestamp,Country,Gender",
        "2014-08-27 11:29,F,US",
        "8/27/2014 11:29,M",
        "",
        ',NA,""',
    ]
    input_dir = write_files(
        work, {"first export.csv": "\n".join([*lines, line(width=30)])}
    )
    df = exports.read_exports(spark, f"{input_dir}/first export.csv")
    assert df.columns == list(RAW_COLUMNS)
    assert to_tuples(df.select("Timestamp", "Gender", "Country")) == [
        (at("2014-08-27 11:29"), "F", "US"),
        (None, "M", None),
        (None, "NA", None),
        (at("2025-03-07 09:05"), "No", "No"),
    ]


def test_read_exports_accepts_additional_timestamp_formats(spark, work):
    input_dir = write_files(work, {"a.csv": f"{HEADER}\n{line('8/27/2014 11:29')}"})
    df = exports.read_exports(spark, input_dir, time_formats=["iso", "slash"])
    assert to_tuples(df.select("Timestamp")) == [(at("2014-08-27 11:29"),)]


def test_strict_header_rejects_reordered_columns(spark, work):
    swapped_header = HEADER.replace("Gender,Country", "Country,Gender")
    write_files(
        work,
        {
            "good.csv": f"{HEADER}\n{line()}",
            "swapped.csv": f"{swapped_header}\n{line()}",
        },
    )
    assert (
        len(
            exports.read_exports(
                spark, f"{work}/good.csv", strict_header=True
            ).collect()
        )
        == 1
    )
    with pytest.raises(DataTestError, match="swapped.csv"):
        exports.read_exports(spark, str(work), strict_header=True)


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_only_first_line_of_each_export_is_treated_as_header(spark, work, split_bytes):
    files = {f"{n}.csv": "\r\n".join([HEADER] * (1 + n)) for n in range(40)}
    input_dir = write_files(
        work, files | {"late.csv": f"\n{HEADER}", "readme.txt": "no\nexport"}
    )
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, split_bytes):
        df = exports.read_exports(spark, input_dir)
    assert to_tuples(df.groupBy("care_options").count()) == [
        ("care_options", sum(range(40)) + 1)
    ]
    assert spark.range(1).union(df.selectExpr("1")).count() == sum(range(40)) + 2


def test_read_exports_raises_on_hidden_file_spark_would_skip(spark, work):
    with pytest.raises(DataTestError, match="_b.csv"):
        exports.read_exports(
            spark, write_files(work, {"a.csv": HEADER, "_b.csv": HEADER})
        )


@pytest.mark.parametrize(
    "read",
    [
        exports.read_exports,
        exports.read_export_lines,
        landing.read_pages,
        archives.read_archives,
    ],
)
@pytest.mark.parametrize("path", ["", "/absent", "/*.csv"])
def test_missing_input_raises_file_not_found(spark, work, read, path):
    with pytest.raises(FileNotFoundError):
        read(spark, f"{work}{path}")


def test_landing_dir_requires_top_level_csv(spark, work):
    input_dir = write_files(
        work, {"a.txt": "a", "b.CSV": "b", "old/c.csv": "c", "day=1/d.csv": "d"}
    )
    with pytest.raises(FileNotFoundError):
        landing.read_pages(spark, input_dir)


def test_line_numbers_are_consecutive_across_file_splits(spark, work):
    names = ("a+%20.csv", "b c.csv")
    lines_by_file = {
        name: [f"{name} {n}" * (n % 7) for n in range(1, 900)] for name in names
    }
    input_dir = write_files(
        work, {name: "\r\n".join(lines) for name, lines in lines_by_file.items()}
    )
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, "2000"):
        actual = to_tuples(exports.read_export_lines(spark, input_dir))
    assert_same_rows(
        [(path.rpartition("/")[2], *rest) for path, *rest in actual],
        [
            (name, *numbered)
            for name, lines in lines_by_file.items()
            for numbered in enumerate(lines, 1)
        ],
    )


def test_profile_reports_each_csv_including_empty_files(spark, work):
    files = {
        "a 1%+.csv": "x,y\n1,2\n3,4",
        "b.csv": "x\n",
        "c.csv": "",
        "d.txt": "x",
        "e/f.csv": "",
    }
    profile_df = profile_files(
        landing.read_pages(spark, write_files(work, files))
    ).drop("file_id")
    assert_same_rows(
        profile_df, [("a 1%+.csv", 2, 2), ("b.csv", 0, 1), ("c.csv", 0, 0)]
    )


@pytest.mark.parametrize(
    "names", [["a", "_b", ".c", "_metadata", "_d=1", ""], ["_alone"]]
)
def test_hidden_landing_files_and_archives_are_read(spark, work, names):
    files = {f"{name}.csv": "x\n1" for name in names}
    input_dir = write_files(
        work, files | {f"{n}.zip": make_zip([("a.csv", "x\n1")]) for n in names}
    )
    profile_df = profile_files(landing.read_pages(spark, input_dir)).drop("file_id")
    assert_same_rows(profile_df, [(name, 1, 1) for name in files])
    unpacked_df = archives.unpack_text(archives.read_archives(spark, input_dir))
    assert_same_rows(
        unpacked_df.select("archive_id", "text"), [(name, "1") for name in names]
    )


def test_archive_over_binary_file_limit_is_read_from_path(spark, work):
    large_zip = make_zip([("a.csv", f"{HEADER}\n{line()}")])
    input_dir = write_files(
        work, {"größer+%41.zip": large_zip, "cut.zip": large_zip[:-30]}
    )
    with session_setting(spark, "spark.sql.sources.binaryFile.maxLength", "100"):
        unpacked_df = archives.unpack_text(
            archives.read_archives(spark, input_dir)
        ).drop("file_name")
        assert_same_rows(
            unpacked_df, [("größer+%41", "ok", line()), ("cut", "unreadable", None)]
        )


def test_directory_and_table_sources_produce_same_reports(spark, work):
    rows = [(name, name, text) for name, text in LANDING_FILES.items()]
    files_df = create_literal_df(
        spark, rows, "file_id string, file_path string, file_text string"
    )
    table_pages_df = landing.to_pages(landing.filter_csv_files(files_df))
    dir_pages_df = landing.read_pages(spark, write_files(work, LANDING_FILES))
    for report_fn in (profile_files, preview_files, infer_column_types):
        assert_same_rows(report_fn(dir_pages_df), report_fn(table_pages_df))


def test_files_in_subdirectories_are_never_opened(spark, work):
    input_dir = write_files(work, {"a.csv": "x", "old/too long to read.csv": "x" * 100})
    with session_setting(spark, "spark.sql.sources.binaryFile.maxLength", "10"):
        assert to_tuples(landing.read_files(spark, input_dir)) == [
            ("a.csv", "a.csv", "x")
        ]


def test_split_reads_match_whole_file_reads(spark, work):
    multiline_csv = "no,note\r\n" + "".join(
        f'{n},"a\r\n\r\n""b"", {n}"\r\n\r\n{n},c\n' for n in range(330)
    )
    files = LANDING_FILES | {
        "long notes.csv": multiline_csv,
        "stray.csv": 'a\n"b\nc\n\nd',
    }
    input_dir = write_files(work, files)
    whole_file_df = landing.read_pages(spark, input_dir)
    with session_setting(spark, MAX_PARTITION_BYTES_KEY, "3000"):
        split_df = landing.read_pages(spark, input_dir, whole_file_bytes=10)
    assert split_df.filter("file_path = 'long notes.csv'").count() > 3
    for report_fn in (profile_files, preview_files, infer_column_types):
        assert_same_rows(report_fn(split_df), report_fn(whole_file_df))
    assert_same_rows(preview_files(split_df, 1000), preview_files(whole_file_df, 1000))


def test_distributed_pages_have_same_records_as_whole_file_pages(spark):
    text_by_file = LANDING_FILES | {
        f"{n}.csv": "\n".join(map(str, range(n))) for n in (201, 202, 650)
    }
    rows = [(name, name, text) for name, text in text_by_file.items()]
    files_df = create_literal_df(
        spark, rows, "file_id string, file_path string, file_text string"
    )
    whole_file_df = landing.to_pages(files_df)
    distributed_df = landing.to_distributed_pages(files_df, large_bytes=2)
    assert distributed_df.count() == whole_file_df.count() + 4
    assert_same_rows(profile_files(distributed_df), profile_files(whole_file_df))
    assert_same_rows(
        preview_files(distributed_df, 1000), preview_files(whole_file_df, 1000)
    )


def test_read_lake_ignores_non_parquet_files(spark, work):
    df = replace_parquet(spark.range(3), str(work))
    write_files(work, {"notes.txt": "not Parquet"})
    assert read_lake(spark, str(work), df.schema).count() == 3
    with pytest.raises(FileNotFoundError):
        read_lake(spark, write_files(work / "other", {"notes.txt": "not Parquet"}))


def test_read_lake_rejects_incomplete_write(spark, work):
    df = replace_parquet(spark.range(3), str(work))
    (work / "_SUCCESS").rename(work / "_temporary")
    with pytest.raises(FileNotFoundError, match="not finished"):
        read_lake(spark, str(work), df.schema)


def test_overwrite_rejects_directory_containing_input_or_unrelated_files(spark, work):
    df = replace_parquet(spark.range(3), f"{work}/lake")
    for output_dir in (f"{work}/lake", str(work)):
        with pytest.raises(FileExistsError, match="input"):
            replace_parquet(df, output_dir)
    with pytest.raises(FileExistsError, match="no earlier output"):
        exports.write_csv(
            spark.range(1), write_files(work / "mine", {"export.csv": "a"})
        )
    assert df.count() == 3 and (work / "mine" / "export.csv").exists()


def read_csv_records(directory):
    return [
        row
        for part in directory.glob("*.csv")
        for row in csv.DictReader(part.open(newline=""))
    ]


def test_csv_round_trip_preserves_values(spark, work):
    values = [" padded ", 'a "b", c', "two\nlines", "back\\slash"]
    for columns in ("abcd", "Wxyz"):
        exports.write_csv(spark.createDataFrame([values], list(columns)), str(work))
        assert read_csv_records(work) == [dict(zip(columns, values))]


def test_failed_csv_write_preserves_previous_output(spark, work):
    exports.write_csv(spark.range(1), str(work))
    with expect_injected_failure():
        exports.write_csv(with_failing_row(spark.range(5, 9)), str(work))
    assert read_csv_records(work) == [{"id": "0"}]
    exports.write_csv(spark.range(0), str(work))
    assert read_csv_records(work) == []


def test_large_archive_member_is_split_on_line_boundaries(spark, work):
    lines = [line(country=str(i)) for i in range(3000)]
    input_dir = write_files(
        work, {"big.zip": make_zip([("a.csv", "\n".join([HEADER, *lines]))])}
    )
    unpacked_df = archives.unpack_text(archives.read_archives(spark, input_dir))
    blocks = [row.text for row in unpacked_df.collect()]
    assert len(blocks) > 5
    assert [text for block in blocks for text in block.splitlines()] == lines


def test_archive_ingest_matches_reference_unzip(spark, data_dir):
    assert_same_rows(
        queries.zip_csv_ingest(spark, data_dir), read_archived_responses(data_dir)
    )
