"""Grouping operators that aggregate map-side, so a hot key shuffles only one row per task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallywell.functions.measures import response_count
from tallywell.schema import QUESTIONS


def count_answers(
    responses: DataFrame, by: Sequence[str] = (), questions: Sequence[str] = QUESTIONS
) -> DataFrame:
    """Count `responses` per `question` and `answer` in a single scan, including null answers."""
    answers = responses.select(
        *by, F.posexplode(F.array(*questions)).alias("index", "answer")
    )
    question = F.get(F.lit(list(questions)), F.col("index"))
    return (
        answers.groupBy(*by, "index", "answer")
        .agg(response_count())
        .select(*by, question.alias("question"), "answer", "responses")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to `order_by`."""
    return _deduplicate_by_key(
        df, keys, lambda values: F.max_by(values, F.struct(*order_by))
    )


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the earliest row for each key, according to `order_by`."""
    return _deduplicate_by_key(
        df, keys, lambda values: F.min_by(values, F.struct(*order_by))
    )


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    values = F.struct(*(column for column in df.columns if column not in keys))
    deduped = df.groupBy(*keys).agg(agg_func(values).alias("_row"))
    return deduped.select(*keys, "_row.*").select(*df.columns)


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_column`.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def aggregate_with_subtotals(
    df: DataFrame, levels: Sequence[Sequence[str]], measures: Sequence[Column]
) -> DataFrame:
    """Aggregate `df` by each grouping set in `levels` and add a grand total.

    A dimension outside a row's grouping set is null, and its `all_<dimension>` flag is true. Unlike
    a plain cube or rollup, this returns the grand total even if `df` is empty. Pass pre-aggregated
    input, as every row is replicated once per grouping set.
    """
    dimensions = list(dict.fromkeys(name for level in levels for name in level))
    flags = [(F.grouping(name) == 1).alias(f"all_{name}") for name in dimensions]
    grouped = df.groupingSets([list(level) for level in levels], *dimensions)
    grand_total = df.agg(*measures).withColumns(
        {f"all_{n}": F.lit(True) for n in dimensions}
    )
    return grouped.agg(*flags, *measures).unionByName(
        grand_total, allowMissingColumns=True
    )
