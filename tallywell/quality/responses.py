"""Data profiling and quality checks for the fact table."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywell.functions.hashing import row_hash
from tallywell.functions.measures import response_count, totals
from tallywell.functions.times import utc_day, utc_month
from tallywell.operators.grouping import count_answers, aggregate_with_subtotals
from tallywell.operators.packing import with_packed_strings
from tallywell.operators.relational import filter_not_null, create_literal_df
from tallywell.schema import QUESTIONS, questions_except
from tallywell.scratch import cut_lineage

BASELINE_DAYS = 7
ROWS_PER_TASK = 500_000
ANSWER_PROFILE_QUESTIONS = questions_except("gender", "country", "occupation")

# 2^14 HyperLogLog registers give a standard error below 1% using 16 KB per month.
_SKETCH_PRECISION = 14
_ANSWER_PROFILE_BUCKETS = 16_384
_ROW_BUCKETS = 16_384


def column_profile(fact: DataFrame, questions: Sequence[str] = QUESTIONS) -> DataFrame:
    """Return each question's null count, exact distinct count, maximum length and mode."""
    answer = F.col("answer")
    responses = F.col("responses")
    zero_counts = create_literal_df(
        fact.sparkSession,
        [(question, None, 0) for question in questions],
        "question string, answer string, responses bigint",
    )
    mode_sort_key = F.when(answer.isNotNull(), F.struct(-responses, answer))
    return (
        count_answers(fact, questions=questions)
        .union(zero_counts)
        .groupBy("question")
        .agg(
            F.sum(responses).alias("row_count"),
            F.sum(F.when(answer.isNull(), responses)).alias("null_count"),
            F.count(answer).alias("distinct_values"),
            F.max(F.length(answer)).alias("max_length"),
            F.min_by(answer, mode_sort_key).alias("top_value"),
            F.max(F.when(answer.isNotNull(), responses).otherwise(0)).alias(
                "top_count"
            ),
        )
    )


def find_duplicate_rows(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Return each duplicated row once, with its number of `copies`.

    Most rows are distinct, so map-side aggregation would hold a whole input split in memory. Rows
    are therefore repartitioned first, with up to about `rows_per_task` per task. A first pass finds
    skewed hash buckets that would overload a task, and only those are aggregated before the shuffle.
    """
    if rows_per_task < 1:
        raise ValueError("A task must be allowed at least one row")
    bucket = F.pmod(row_hash(df.columns), F.lit(_ROW_BUCKETS))
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_counts.values())
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(total_rows / rows_per_task))
    skew_threshold = total_rows / _ROW_BUCKETS + total_rows / num_partitions
    is_skewed = bucket.isin(
        [key for key, count in bucket_counts.items() if count > skew_threshold]
    )

    def count_duplicates(rows: DataFrame) -> DataFrame:
        return (
            rows.groupBy(*rows.columns)
            .agg(response_count("copies"))
            .where(F.col("copies") > 1)
        )

    def repartition_and_count(rows: DataFrame) -> DataFrame:
        return count_duplicates(rows.repartition(num_partitions, *rows.columns))

    unskewed_duplicates = with_packed_strings(
        df.where(~is_skewed), repartition_and_count
    )
    return unskewed_duplicates.union(count_duplicates(df.where(is_skewed)))


def check_daily_volume(fact: DataFrame) -> DataFrame:
    """Compare each calendar day's `responses` with the median of the previous seven days.

    `status` is `missing` for an empty day, `high` above twice the `baseline`, `low` below half of
    it, and `ok` otherwise. The first week has no baseline.
    """
    daily_counts = (
        filter_not_null(fact, "created_at")
        .groupBy(utc_day("created_at").alias("day"))
        .agg(response_count())
        .transform(cut_lineage)
    )
    calendar = daily_counts.agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    ).select(F.posexplode("days").alias("day_no", "event_date"))
    lags = range(BASELINE_DAYS + 1)
    lag_counts = [
        F.sum(F.when(F.col("lag") == lag, F.col("responses")).otherwise(0))
        for lag in lags
    ]
    trailing_counts = (
        daily_counts.withColumn("lag", F.explode(F.lit(list(lags))))
        .groupBy(F.date_add("day", "lag").alias("event_date"))
        .agg(
            lag_counts[0].alias("own"),
            F.sort_array(F.array(lag_counts[1:])).alias("before"),
        )
    )
    responses = F.coalesce("own", F.lit(0))
    median = F.coalesce(F.get("before", BASELINE_DAYS // 2), F.lit(0))
    baseline = F.when(F.col("day_no") >= BASELINE_DAYS, median)
    status = (
        F.when(responses == 0, "missing")
        .when(responses > 2 * baseline, "high")
        .when(2 * responses < baseline, "low")
        .otherwise("ok")
    )
    return calendar.join(trailing_counts, "event_date", "left").select(
        "event_date",
        responses.alias("responses"),
        baseline.alias("baseline"),
        status.alias("status"),
    )


def answer_drift(fact: DataFrame) -> DataFrame:
    """Measure month-over-month drift in each question's answer distribution.

    `drift` is the total variation distance between the two distributions, treating null as a value:
    0 if they are identical and 1 if the months have no answer in common.
    """
    dated = filter_not_null(fact, "created_at").withColumn(
        "month", utc_month("created_at")
    )
    monthly_totals = dated.groupBy("month").agg(response_count("month_rows"))
    is_current_month = F.col("months_later") == 0
    share = F.col("responses") / F.col("month_rows")
    paired_shares = (
        count_answers(dated, by=["month"])
        .join(monthly_totals, "month")
        .withColumn("months_later", F.explode(F.lit([0, 1])))
        .groupBy(
            "question",
            F.add_months("month", "months_later").alias("month_start"),
            "answer",
        )
        .agg(
            F.max(F.when(is_current_month, F.col("month_rows"))).alias("month_rows"),
            F.sum(F.when(is_current_month, share).otherwise(0)).alias("share"),
            F.sum(F.when(~is_current_month, share).otherwise(0)).alias("prior_share"),
        )
    )
    distance = F.sum(F.abs(F.col("share") - F.col("prior_share"))) / 2
    null_share = F.sum(F.when(F.col("answer").isNull(), F.col("share")).otherwise(0))
    return (
        paired_shares.groupBy("question", "month_start")
        .agg(
            F.max("month_rows").alias("responses"),
            F.least(distance, F.lit(1.0)).alias("drift"),
            null_share.alias("null_share"),
            F.max("prior_share").alias("any_prior"),
        )
        .where(F.col("responses").isNotNull() & (F.col("any_prior") > 0))
        .drop("any_prior")
    )


def breakoff_profile(fact: DataFrame) -> DataFrame:
    """Count respondents who `reached`, `skipped` or `broke_off` at each question, in form order.

    A response breaks off at the question after its last answer. A null before that is a skip. The
    two need different fixes: rewording the question for skips, shortening the form for breakoffs.
    """
    positions = list(enumerate(QUESTIONS, 1))
    last_pos = F.coalesce(
        *(F.when(F.isnotnull(q), n) for n, q in reversed(positions)), F.lit(0)
    )
    by_last_answer = fact.groupBy(last_pos.alias("last")).agg(
        response_count(), *(F.count(question).alias(question) for question in QUESTIONS)
    )

    def sum_if(condition: Column, value: Column = F.col("responses")) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))

    def summarize(number: int, question: str) -> Column:
        return F.struct(
            F.lit(number).alias("question_no"),
            F.lit(question).alias("question"),
            sum_if(F.col("last") >= number - 1).alias("reached"),
            sum_if(F.col("last") > number, F.col("responses") - F.col(question)).alias(
                "skipped"
            ),
            sum_if(F.col("last") == number - 1).alias("broke_off"),
        )

    return (
        by_last_answer.agg(
            F.array([summarize(*position) for position in positions]).alias("all")
        )
        .select(F.inline("all"))
        .withColumn("breakoff_rate", F.try_divide("broke_off", "reached"))
    )


def approx_distinct_profiles(fact: DataFrame) -> DataFrame:
    """Estimate the number of distinct answer combinations per month and overall.

    A single scan builds a HyperLogLog sketch per month. Their union gives the overall estimate.
    """
    sketch = F.hll_sketch_agg(row_hash(QUESTIONS), _SKETCH_PRECISION).alias("sketch")
    month = utc_month("created_at").alias("month_start")
    sketches = fact.groupBy(month).agg(response_count(), sketch)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("estimate")
    return aggregate_with_subtotals(
        sketches, [["month_start"]], [*totals("responses"), estimate]
    ).select(
        F.when(F.col("all_month_start"), "all").otherwise("month").alias("scope"),
        "month_start",
        "responses",
        F.least("estimate", "responses").alias("profiles"),
    )


def find_frequent_profiles(
    fact: DataFrame, min_share: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find answer combinations, excluding demographics, shared by at least `min_share` of responses.

    Counts are exact. The first pass hashes each combination to a bucket and counts responses per
    bucket. A frequent combination can only fall in a frequent bucket, so the second pass groups
    only the rows in those buckets, which avoids shuffling the long tail of rare combinations.
    """
    bucket = F.pmod(row_hash(ANSWER_PROFILE_QUESTIONS), F.lit(_ANSWER_PROFILE_BUCKETS))
    counts = (
        fact.groupBy(bucket.alias("bucket")).agg(response_count()).toArrow().to_pandas()
    )
    min_rows = math.ceil(int(counts["responses"].sum()) * min_share)
    frequent_buckets = counts["bucket"][counts["responses"] >= min_rows].tolist()
    candidates = (
        fact.where(bucket.isin(frequent_buckets))
        .groupBy(*ANSWER_PROFILE_QUESTIONS)
        .agg(response_count())
    )
    return candidates.where(F.col("responses") >= min_rows)
