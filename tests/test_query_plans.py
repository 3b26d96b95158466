"""Tests for physical plan properties that affect performance on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from tallywell.catalogue import all_queries
from tallywell.plans.marts import publish_star, standardize_answers
from tallywell.quality.exports import classify_lines
from tallywell.schema import QUESTIONS
from tallywell.session import clone_session
from tallywell.sources.dataset import read_fact, read_table
from tests.support import get_executed_plan


@pytest.fixture
def plan(spark, datasets):
    return lambda name: get_executed_plan(
        all_queries()[name](spark, datasets["typical"])
    )


@pytest.mark.parametrize(
    "name",
    [
        "csv_file_preview",
        "csv_header_check",
        "csv_scan_typed",
        "fact_projection",
        "filter_equals",
        "parse_timestamp",
        "preview_limit",
        "treatment_model",
        "union_all",
    ],
)
def test_row_wise_queries_have_no_shuffle_or_python_udf(plan, name):
    assert not re.search("Exchange|Python|InArrow|InPandas", plan(name))


@pytest.mark.parametrize(
    "name",
    [
        "approx_answer_profiles",
        "breakoff_profile",
        "care_funnel",
        "check_accepted_values",
        "column_profile",
        "priority_segments",
        "question_associations",
        "raking_weights",
        "region_rollup",
        "response_breakdown",
        "stress_month_shifts",
        "stress_rolling_rate",
        "stress_trend",
        "symptom_burden",
        "treatment_gap",
        "treatment_odds_ratios",
    ],
)
def test_responses_are_scanned_once_and_aggregated_before_any_shuffle_or_join(
    plan, name
):
    nodes = plan(name).splitlines()
    (scan_index,) = [
        i
        for i, node in enumerate(nodes)
        if re.search(r"FileScan.*(gender|_stress)#", node)
    ]
    downstream_plan = "\n".join(reversed(nodes[:scan_index]))
    assert (
        re.search("Aggregate|Exchange|Join|Window", downstream_plan)[0] == "Aggregate"
    )


def test_report_scan_prunes_unused_columns(plan):
    columns = "country:string,occupation:string,treatment:string,growing_stress:string"
    assert f"ReadSchema: struct<{columns}>" in plan("treatment_gap")


def test_filters_are_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: \[.*EqualTo\(treatment,Yes\)", plan("filter_equals")
    )
    assert re.search(
        r"PartitionFilters: \[.*event_date#\d+ >=", plan("partition_range_scan")
    )


def test_top_n_applies_partial_limit_before_shuffle(plan):
    assert re.search("WindowGroupLimit.*Partial", plan("priority_segments"))


def quarantined(spark, data_dir):
    return classify_lines(read_table(spark, data_dir, "survey_csv_lines")).dropna()


def standardized(spark, data_dir):
    codebook_df = read_table(spark, data_dir, "answer_codebook")
    return standardize_answers(read_fact(spark, data_dir), codebook_df)


@pytest.mark.parametrize(
    "query",
    [
        quarantined,
        standardized,
        all_queries()["impute_missing_answers"],
        all_queries()["question_associations"],
    ],
)
def test_wide_expression_codegen_stays_below_jit_limit(spark, datasets, capsys, query):
    """The JVM does not JIT-compile methods over 8,000 bytes, so they run about 10x slower."""
    df = query(spark, datasets["typical"])
    df.collect()
    df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < 8000


def test_each_answer_is_normalized_once(spark, datasets):
    session = clone_session(spark, {"spark.sql.debug.maxToStringFields": "1000"})
    assert get_executed_plan(standardized(session, datasets["odd"])).count(
        "java_method"
    ) == len(QUESTIONS)


def test_star_schema_joins_split_skewed_partitions(spark, database):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.shuffle.partitions": "64",
    }
    answer = F.when(F.col("id") % 2 == 0, F.col("id").cast("string")).otherwise("hot")
    columns = [
        F.timestamp_seconds("id").alias("created_at"),
        *map(answer.alias, QUESTIONS),
    ]
    fact_df = clone_session(spark, skew_conf).range(12_000).select(columns)
    assert (
        get_executed_plan(publish_star(fact_df, database).flattened()).count(
            "skew=true"
        )
        == 2
    )
