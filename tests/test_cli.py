"""Check that the CLI runs each job on input directories and returns the expected exit code."""

import shutil
from pathlib import Path

import pytest

from tallywell import cli
from tallywell.catalogue import all_queries, summary
from tallywell.plans.erasure import read_log
from tallywell.sources.dataset import table_path
from tests.support import HEADER, line, write_files, make_zip

EXPORT = "\n".join([HEADER, line(treatment="Yes"), line("3/8/2025 9:05")])


@pytest.fixture
def run(spark, work, database, monkeypatch):
    """Return a CLI runner that expands `@name` to a path under `work` and `DB` to the database."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    write_files(work / "csv", {"survey 1.csv": EXPORT})
    write_files(work / "zip", {"1.zip": make_zip([("a.csv", EXPORT)])})
    return lambda command: cli.main(
        [
            arg.replace("DB", database).replace("@", f"{work}/")
            for arg in command.split()
        ]
    )


@pytest.mark.parametrize(
    "command, output, rows",
    [
        (
            "verify-archives --downloads @zip --landing @landing --report @out",
            "out/previews",
            2,
        ),
        ("inspect-landing --landing @csv --report @out", "out/column_types", 17),
        ("check-headers --landing @csv --report @out", "out", 1),
        ("audit-exports --csv @csv --report @out", "out", 1),
        (
            "csv-to-lake --csv @csv --lake @out --time-formats iso slash --strict-header",
            "out",
            2,
        ),
        ("load-strictly --csv @csv --lake @lake --quarantine @out", "out", 1),
        ("load-by-name --landing @csv --output @out", "out", 2),
        ("load-validated --landing @csv --table DB.t --state @state", "database/t", 2),
        (
            "load-archives --downloads @zip --lake @l --table DB.t --rejected @r",
            "database/t",
            2,
        ),
        (
            "stream-archives --inbox @zip --output @out --rejected @r --state @state",
            "out",
            2,
        ),
    ],
)
def test_file_commands_write_output(spark, run, work, command, output, rows):
    assert run(command) == 0
    assert spark.read.parquet(f"{work}/{output}").count() == rows


def test_warehouse_commands_report_failed_data_tests(run, work, capsys):
    assert run("full-refresh --csv @csv --lake @lake --database DB") == 0
    assert run("resume-refresh --lake @lake --database DB") == 0
    assert run("run-and-test --database DB") == cli.FAILED_TEST
    assert "not_null_starter_first" in capsys.readouterr().out

    write_files(work / "csv", {"survey 2.csv": EXPORT})
    assert run("csv-to-lake --csv @csv --lake @lake") == 0
    assert run("load-changed-days --lake @lake --table DB.raw_responses") == 0
    assert (
        run("reconcile --lake @lake --database DB --report @report") == cli.FAILED_TEST
    )
    assert run("load-lake --lake @lake --table DB.raw_responses") == 0
    assert run("build-models --database DB --select mart") == 0
    assert run("reconcile --lake @lake --database DB --report @report") == 0
    assert run("row-counts --database DB") == 0
    assert "size_rank" in capsys.readouterr().out


@pytest.mark.parametrize(
    "command, table",
    [
        ("merge-feed --batch @in --quarantine @quarantine", "response_feed"),
        ("stream-feed --inbox @in --state @state", "response_feed"),
        ("stream-gap --inbox @in --state @state", "response_feed"),
        ("stream-scores --inbox @in --model @model --state @state", "response_feed"),
        ("stream-stress --inbox @in --state @state", "survey_responses"),
        ("stream-alerts --inbox @in --lake @lake --state @state", "survey_responses"),
    ],
)
def test_feed_and_stream_commands_write_output(
    spark, run, work, datasets, command, table
):
    shutil.copy(table_path(datasets["odd"], table), write_files(work / "in", {}))
    write_files(work / "csv", {"calm.csv": f"{HEADER}\n{line(country='Aland')}"})
    assert run("csv-to-lake --csv @csv --lake @lake") == 0
    if "@model" in command:
        assert (
            run("train-model --lake @lake --model @model --test-from 2025-05-01") == 0
        )
    assert run(f"{command} --output @out") == 0
    assert not spark.read.parquet(f"{work}/out").isEmpty()


def test_publish_commands_read_from_fact_table(spark, run, work, database, datasets):
    shutil.copy(
        table_path(datasets["odd"], "answer_codebook"), work / "codebook.parquet"
    )
    write_files(
        work / "csv",
        {"survey 1.csv": "\n".join([HEADER, *[line(treatment=" y")] * 10])},
    )
    assert run("publish-star --database DB") == cli.MISSING_INPUT
    assert run("full-refresh --csv @csv --lake @lake --database DB") == 0
    assert run("publish-star --database DB") == 0
    assert run("publish-extract --database DB --extract @extract") == 0
    assert run("publish-dashboard --database DB --codebook @codebook.parquet") == 0
    assert spark.table(f"{database}.dim_answers").count() == 1
    assert spark.read.csv(f"{work}/extract", header=True).first().responses == "10"
    assert spark.table(f"{database}.dashboard_cube").first().treatment_rate == 1


def test_stored_models_are_tested_and_previewed_without_rebuild(
    spark, run, work, database, capsys
):
    spark.sql("SELECT 'gender' AS question, 'No' AS answer").write.parquet(
        f"{work}/codebook"
    )
    spark.sql("SELECT 'No' AS country").write.parquet(f"{work}/countries")
    test_command = (
        "test-models --database DB --codebook @codebook --countries @countries"
    )
    assert (
        run(test_command)
        == run("preview --table DB.fct_responses")
        == cli.MISSING_INPUT
    )
    write_files(
        work / "csv",
        {"survey 1.csv": "\n".join([HEADER, *[line(occupation="Cook")] * 9])},
    )
    assert run("full-refresh --csv @csv --lake @lake --database DB") == 0
    assert run(test_command) == 0

    write_files(
        work / "csv", {"survey 2.csv": f"{HEADER}\n{line('', gender='?', country='?')}"}
    )
    assert run("csv-to-lake --csv @csv --lake @lake") == 0
    assert run("load-lake --lake @lake --table DB.raw_responses") == 0
    assert run(f"{test_command} --only mart") == 0
    capsys.readouterr()
    assert run(test_command) == cli.FAILED_TEST
    assert capsys.readouterr().out.count("|fail ") == 3

    assert run("load-lake --lake @lake --table DB.forgotten") == 0
    spark.sql(f"DROP TABLE {database}.forgotten")
    assert run("compact --table DB.forgotten --rows-per-file 100") == 0
    for options, expected_count in (
        ("DB.fct_responses", 5),
        ("DB.forgotten --rows 20", 9),
    ):
        assert run(f"preview --table {options}") == 0
        assert capsys.readouterr().out.count("Cook") == expected_count


def test_erases_withdrawn_responses_from_streamed_log(spark, run, work, datasets):
    assert run("erase-withdrawn --messages @log") == cli.MISSING_INPUT
    shutil.copy(
        table_path(datasets["odd"], "response_feed"), write_files(work / "in", {})
    )
    assert run("stream-feed --inbox @in --state @state --output @log") == 0
    assert run("erase-withdrawn --messages @log") == 0
    assert read_log(spark, f"{work}/log").filter("erased").count() > 0


def test_missing_input_and_invalid_output_have_distinct_exit_codes(run):
    assert run("csv-to-lake --csv @csv --lake @csv") == cli.BAD_USAGE
    assert run("build-models --database DB") == cli.MISSING_INPUT
    assert (
        run("full-refresh --csv @absent --lake @lake --database DB")
        == cli.MISSING_INPUT
    )


def test_queries_are_listed_and_run_by_name(spark, run, work, datasets, capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    shutil.copytree(datasets["odd"], work / "data")
    assert run("query --name column_profile --data @data --output @out") == 0
    assert spark.read.parquet(f"{work}/out").count() == 16
    with pytest.raises(SystemExit):
        run("query --name no_such_query --data @data")


def test_documentation_lists_every_query():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in all_queries().items():
        assert f"| `{name}` | {summary(query)} |" in docs_text
