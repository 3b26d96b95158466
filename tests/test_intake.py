"""Tests for the ingestion jobs: stored output, idempotency and crash recovery."""

import logging
from unittest.mock import patch

import pytest
from py4j.protocol import MEMORY_COMMAND_NAME

from tallywell.operators.checks import DataTestError
from tallywell.plans import intake, queries, refresh, validated_load
from tallywell.plans.validated_load import load_validated_files
from tallywell.quality.exports import audit_exports
from tallywell.quality.files import check_headers
from tallywell.session import session_setting
from tallywell.sources import warehouse
from tallywell.sources.dataset import read_table
from tallywell.sources.exports import is_data_line, read_export_lines
from tallywell.sources.lake import replace_parquet
from tallywell.sources.landing import read_files, read_headers, read_large_lines
from tests.odd_dataset import LANDING_FILES, EDGE_CASE_LINES
from tests.plain_unzip import read_member_profiles
from tests.support import (
    HEADER,
    SimulatedCrash,
    assert_same_rows,
    line,
    stop_at,
    to_tuples,
    write_files,
    make_zip,
)


def export(*countries: str, day: int = 1) -> str:
    lines = (
        line(f"2025-03-0{day + n}", country=country)
        for n, country in enumerate(countries)
    )
    return "\n".join([HEADER, *lines])


def test_archive_verify_matches_reference_unzip(spark, filled_dir):
    assert_same_rows(
        queries.archive_verify(spark, filled_dir), read_member_profiles(filled_dir)
    )


def test_verify_archives_overwrites_and_previews_extracted_files(spark, work):
    def verify(text):
        download_dir = write_files(
            work / "in", {"day one.zip": make_zip([("a.csv", text)])}
        )
        return intake.verify_archives(
            spark, download_dir, f"{work}/landing", f"{work}/report"
        )

    write_files(work / "landing", {"unrelated.csv": "x"})
    verify("old\n1")
    report = verify('x,y\n"1\n",2\n\n' + "3\n" * 6)
    assert to_tuples(report.shapes) == [("day one", "a.csv", "ok", 7, 2)]
    previews = [["1\n", "2"], *[["3"]] * 4]
    assert_same_rows(
        report.previews, [("day one", "a.csv", *p) for p in enumerate(previews, 1)]
    )
    landing_file_names = {file.name for file in (work / "landing").iterdir()}
    assert landing_file_names == {"day one+a.csv", "unrelated.csv"}


def test_verify_archives_fails_when_no_archive_contains_csv(spark, work):
    download_dir = write_files(
        work / "in", {"a.zip": make_zip([("a.txt", "x")]), "b.zip": b"no ZIP"}
    )
    landing_dir = write_files(work / "landing", {"from yesterday.csv": "x"})
    with pytest.raises(FileNotFoundError):
        intake.verify_archives(spark, download_dir, landing_dir, f"{work}/report")


def test_csv_to_lake_overwrites_lake_unless_input_is_missing(spark, work, caplog):
    caplog.set_level(logging.INFO, "tallywell")
    input_dir = write_files(work / "in", {"a.csv": export(*"ABCDEFG")})
    lake_dir = f"{work}/lake"
    for _ in range(2):
        assert intake.csv_to_lake(spark, input_dir, lake_dir).count() == 7
    assert (
        '"Country":"E"' in caplog.messages[0]
        and '"Country":"F"' not in caplog.messages[0]
    )
    with pytest.raises(FileNotFoundError):
        intake.csv_to_lake(spark, f"{work}/absent", lake_dir)
    assert spark.read.parquet(lake_dir).count() == 7


def test_strict_header_failure_leaves_lake_unchanged(spark, work):
    input_dir = write_files(work / "in", {"a.csv": export("A")})
    lake_dir = f"{work}/lake"
    intake.csv_to_lake(spark, input_dir, lake_dir)
    write_files(work / "in", {"b.csv": "Country,Gender\nB,F"})
    with pytest.raises(DataTestError):
        intake.csv_to_lake(spark, input_dir, lake_dir, strict_header=True)
    assert to_tuples(spark.read.parquet(lake_dir).select("Country")) == [("A",)]


def test_csv_to_lake_loads_one_row_per_non_blank_line_and_matches_audit(spark, work):
    input_dir = write_files(
        work / "in", {"a.csv": "\r\n".join([HEADER, *EDGE_CASE_LINES])}
    )
    (audit,) = audit_exports(read_export_lines(spark, input_dir)).collect()
    non_blank_count = sum(bool(text.strip(" ")) for text in EDGE_CASE_LINES)
    assert (
        intake.csv_to_lake(spark, input_dir, f"{work}/lake").count() == non_blank_count
    )
    assert audit.loaded_rows == non_blank_count


def test_every_data_line_is_loaded_or_quarantined_idempotently(spark, datasets, work):
    lines_df = read_table(spark, datasets["odd"], "survey_csv_lines")
    for _ in range(2):
        result = intake.load_with_quarantine(
            lines_df, f"{work}/lake", f"{work}/quarantine"
        )
        assert (
            result.loaded.count() + result.quarantined.count()
            == lines_df.filter(is_data_line()).count()
        )


def test_unclosed_quote_takes_precedence_as_quarantine_reason(spark, work):
    input_dir = write_files(
        work / "in", {"a.csv": f'{HEADER}\nnonsense,"open\n{line(gender="F")}'}
    )
    result = intake.load_with_quarantine(
        read_export_lines(spark, input_dir), f"{work}/a", f"{work}/b"
    )
    assert to_tuples(result.quarantined.drop("export_id")) == [
        (2, "open_quote", 'nonsense,"open')
    ]
    assert to_tuples(result.loaded.select("Gender")) == [("F",)]


@pytest.fixture
def land(spark, work, database):
    """Add landing files, run the validated load, and return file statuses and loaded countries."""

    def run(files):
        files_df = read_files(spark, write_files(work / "landing", files))
        status_df = validated_load.load_validated_files(
            files_df, f"{database}.raw", f"{work}/state"
        )
        loaded_countries = sorted(
            row.Country for row in spark.table(f"{database}.raw").collect()
        )
        return [status for _, status, *_ in sorted(to_tuples(status_df))], "".join(
            loaded_countries
        )

    return run


def test_validated_load_ingests_whole_files_exactly_once(land):
    first_batch = {
        "survey 2.csv": export("A", "B"),
        "survey 3.csv": export("X") + "\nragged",
    }
    assert land(first_batch) == (["loaded", "ragged"], "AB")
    assert land({}) == (["loaded", "ragged"], "AB")
    second_batch = {
        "survey 1.csv": export("A", "B"),
        "survey 4.csv": export("C", "D", day=2),
    }
    assert land(second_batch) == (["duplicate", "loaded", "ragged", "loaded"], "ABCD")


@pytest.mark.parametrize(
    "module, step, call",
    [
        (validated_load, "touch", 1),
        (warehouse, "append_days", 1),
        (validated_load, "touch", 2),
    ],
)
def test_validated_load_recovers_from_crash_on_next_run(land, module, step, call):
    land({"survey 1.csv": export("A", "B")})
    with stop_at(module, step, call), pytest.raises(SimulatedCrash):
        land({"survey 2.csv": export("C", "D", "E")})
    assert land({"survey 3.csv": export("F")}) == (["loaded"] * 3, "ABCDEF")


def test_modified_file_is_loaded_if_previously_rejected_and_flagged_otherwise(land):
    land({"survey 1.csv": export("A"), "survey 2.csv": export("B") + "\nragged"})
    modified_files = {"survey 1.csv": export("X"), "survey 2.csv": export("B")}
    assert land(modified_files) == land({}) == (["changed", "loaded"], "AB")


def test_oversized_files_are_validated_and_loaded_like_small_files(
    spark, work, database
):
    landing_dir = write_files(work / "landing", LANDING_FILES)

    def run_load(name):
        small_files_df = read_files(spark, landing_dir)
        large_lines_df = read_large_lines(spark, landing_dir)
        table = f"{database}.{name}"
        status_df = load_validated_files(
            small_files_df, table, f"{work}/{name}", large_lines_df
        )
        headers_df = check_headers(read_headers(spark, landing_dir))
        return [to_tuples(df) for df in (status_df, spark.table(table), headers_df)]

    with session_setting(spark, "spark.sql.sources.binaryFile.maxLength", "10"):
        split_results = run_load("split")
    for actual, expected in zip(split_results, run_load("whole"), strict=True):
        assert_same_rows(actual, expected)


@pytest.mark.parametrize("job", ["verify", "archives", "validated", "overwrite"])
def test_py4j_call_count_does_not_grow_with_file_count(spark, work, database, job):
    def count_py4j_calls(num_files):
        run_dir = work / str(num_files)
        table = f"{database}.raw_{num_files}"
        csv_files = {
            f"survey {n}.csv": f"{HEADER}\n{line(f'{1900 + n}-01-01')}"
            for n in range(num_files)
        }
        zip_files = {
            f"{name}.zip": make_zip([(name, text)]) for name, text in csv_files.items()
        }
        input_dir = write_files(run_dir / "in", csv_files | zip_files)
        output_dir = f"{run_dir}/out"
        aux_dir = f"{run_dir}/more"
        spark.range(0, num_files, 1, num_files).write.parquet(output_dir)
        jobs = {
            "verify": lambda: intake.verify_archives(
                spark, input_dir, aux_dir, f"{run_dir}/report"
            ),
            "archives": lambda: refresh.load_archives_to_warehouse(
                spark, input_dir, output_dir, table, aux_dir
            ),
            "validated": lambda: load_validated_files(
                read_files(spark, input_dir), table, aux_dir
            ),
            "overwrite": lambda: replace_parquet(
                spark.range(0, num_files, 1, num_files), output_dir
            ),
        }
        client = spark.sparkContext._gateway._gateway_client
        with patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            jobs[job]()
        return sum(
            not call.args[0].startswith(MEMORY_COMMAND_NAME)
            for call in send_spy.call_args_list
        )

    baseline_calls = count_py4j_calls(3)
    assert count_py4j_calls(103) < baseline_calls + 50
