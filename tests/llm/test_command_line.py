"""Test the CLI for corpus queries."""

import pytest

from tallywell.llm import __main__ as command_line
from tests.llm.plain import read_rows


def test_runs_named_query_and_writes_output(spark, odd_corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(
        ["document-licenses", "--data", odd_corpus, "--output", f"{tmp_path}/out"]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert output_df.count() == len(read_rows(odd_corpus, "documents", "doc_id"))


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "near-duplicate-groups" in capsys.readouterr().out
