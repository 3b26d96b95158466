"""Helpers for building small inputs and comparing results."""

import io
import math
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from types import ModuleType
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallywell.schema import QUESTIONS, RAW_COLUMNS, as_fact
from tallywell.sources.dataset import TABLE_SCHEMAS, table_path

HEADER = ",".join(RAW_COLUMNS)
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
RESPONSE_SCHEMA = pa.schema(
    [("submitted_at", TIMESTAMP_TYPE), *((name, pa.string()) for name in QUESTIONS)]
)
MESSAGE_SCHEMA = pa.schema(
    [
        ("message_id", pa.int64()),
        ("response_id", pa.int64()),
        ("received_at", TIMESTAMP_TYPE),
        ("withdrawn", pa.bool_()),
        *RESPONSE_SCHEMA,
    ]
)


def at(text: str | None) -> datetime | None:
    """Parse an ISO timestamp as UTC, passing None through."""
    return None if text is None else datetime.fromisoformat(text).replace(tzinfo=UTC)


def response(time: str | None = None, **answers: str | None) -> dict:
    """Build a response record, with unspecified answers set to null."""
    return {"submitted_at": at(time), **dict.fromkeys(QUESTIONS), **answers}


def make_message(
    message_id: int,
    response_id: int | None,
    received_at: str,
    withdrawn: bool | None = None,
    time: str | None = None,
    **answers: str | None,
) -> dict:
    """Build a feed message."""
    metadata = {
        "message_id": message_id,
        "response_id": response_id,
        "received_at": at(received_at),
    }
    return {**metadata, "withdrawn": withdrawn, **response(time, **answers)}


def line(time: str = "2025-03-07 09:05:00", width: int = 17, **answers: str) -> str:
    """Build a CSV export line, truncated or padded to `width` fields. Answers are not escaped."""
    fields = [time, *(answers.get(question, "No") for question in QUESTIONS)]
    return ",".join((fields + ["extra"] * width)[:width])


def make_fact_df(spark: SparkSession, responses: Iterable[dict]) -> DataFrame:
    """Build a fact table DataFrame from response records."""
    return as_fact(
        spark.createDataFrame(pa.Table.from_pylist(list(responses), RESPONSE_SCHEMA))
    )


def make_feed_df(spark: SparkSession, messages: Iterable[dict]) -> DataFrame:
    """Build a feed batch DataFrame from messages."""
    return as_fact(
        spark.createDataFrame(pa.Table.from_pylist(list(messages), MESSAGE_SCHEMA))
    )


def make_zip(
    members: Iterable[tuple[str, str]], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build an in-memory ZIP archive from (filename, text) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members:
            archive.writestr(name, text)
    return buffer.getvalue()


def write_files(output_dir: Path, files: Mapping[str, str | bytes]) -> str:
    """Write files under a directory and return its path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (output_dir / name).parent.mkdir(exist_ok=True)
        (output_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(output_dir)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a dataset table's rows without Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a dataset's tables."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.register(name, pq.read_table(table_path(data_dir, name)))
        return connection.sql(sql).to_arrow_table()


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def to_tuples(rows: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to a list of tuples."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = rows.to_pylist()
    return [tuple(row.values() if isinstance(row, dict) else row) for row in rows]


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names (case-sensitive), column order, types and rows match."""
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(
        expected
    ), f"{_get_column_types(table)} != {_get_column_types(expected)}"
    assert_same_rows(table, expected)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_at(module: ModuleType, function: str, call: int = 1) -> Iterator[None]:
    """Patch a module's function so its n-th call raises `SimulatedCrash` instead of running."""
    original = getattr(module, function)
    call_counter = count(1)

    def fail_or_run(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrash
        return original(*args, **kwargs)

    with patch.object(module, function, fail_or_run):
        yield


def with_failing_row(df: DataFrame) -> DataFrame:
    """Append a row whose last column raises an error when the final task evaluates it."""
    last_field = df.schema[-1]
    error_col = (
        F.raise_error("fails on purpose")
        .cast(last_field.dataType)
        .alias(last_field.name)
    )
    return df.unionByName(
        df.sparkSession.range(1).select(error_col), allowMissingColumns=True
    )


def expect_injected_failure():
    """Expect the error injected by `with_failing_row`."""
    return pytest.raises((PySparkException, Py4JJavaError), match="fails on purpose")


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("\n+- == Initial Plan")[0]
    )


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list]:
    """Yield a list that is populated on exit with the metrics of each stage run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, stage_ids))


def _get_column_types(table: pa.Table) -> list[tuple]:
    return [(field.name, field.type.id) for field in table.schema]


def _sort_key(row: tuple) -> tuple:
    def to_text(value: object) -> str:
        return repr(value.timestamp() if isinstance(value, datetime) else value)

    non_float_values = [to_text(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-9)
    return left == right
