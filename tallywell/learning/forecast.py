"""Forecast weekly stress rates with a linear trend per group, and backtest the forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallywell.functions.measures import stress_counts
from tallywell.functions.statistics import clamp
from tallywell.functions.times import period_start, utc_day
from tallywell.scratch import cut_lineage


def stress_forecast(
    fact: DataFrame, dimension: str, weeks: int = 4, min_answers: int = 100
) -> DataFrame:
    """Return `forecast_rate` for the last (`backtest`) and next (`future`) `weeks` weeks.

    Backtest forecasts are fitted on earlier weeks only and include the `actual_rate`.
    Groups with fewer than `min_answers` answers before the backtest period are excluded.
    """
    weekly = cut_lineage(
        fact.dropna(subset=["created_at", dimension, "growing_stress"])
        .groupBy(
            dimension, period_start(utc_day("created_at"), "week").alias("week_start")
        )
        .agg(*stress_counts())
    )
    latest_week = F.lit(weekly.agg(F.max("week_start")).first()[0]).cast("date")
    # Week 0 is the latest week, so the backtest ends at 0 and the future starts at 1.
    history = weekly.withColumn(
        "week", (F.datediff("week_start", latest_week) / 7).cast("int")
    )

    train_trends = _fit_trends(history.filter(F.col("week") <= -weeks), dimension)
    backtest = cut_lineage(train_trends.filter(F.col("answers") >= min_answers))
    future = cut_lineage(
        _fit_trends(history.join(backtest, dimension, "left_semi"), dimension)
    )
    forecasts = _extrapolate_trends(backtest, "backtest", range(1 - weeks, 1)).union(
        _extrapolate_trends(future, "future", range(1, weeks + 1))
    )
    return forecasts.join(history, [dimension, "week"], "left").select(
        dimension,
        F.date_add(latest_week, 7 * F.col("week")).alias("week_start"),
        "phase",
        F.coalesce("answered", F.lit(0)).alias("answered"),
        (F.col("stressed") / F.col("answered")).alias("actual_rate"),
        "forecast_rate",
    )


def _fit_trends(history: DataFrame, dimension: str) -> DataFrame:
    """Fit a least-squares line per group: its `slope` and its `level` at the mean week `middle`.

    The slope's sampling variance is `noise` (the variance of one answer) divided by `spread`
    (the weighted sum of squared deviations from the mean week).
    """
    week = F.col("week").cast("double")
    answered = F.col("answered")
    stressed = F.col("stressed")
    n_answers = F.sum(answered)
    mean_rate = F.sum(stressed) / n_answers
    mean_week = F.sum(answered * week) / n_answers
    sum_squares = F.sum(answered * week * week) - n_answers * mean_week * mean_week
    slope = F.try_divide(
        F.sum(stressed * week) - n_answers * mean_week * mean_rate, sum_squares
    )
    return history.groupBy(dimension).agg(
        n_answers.alias("answers"),
        mean_rate.alias("level"),
        mean_week.alias("middle"),
        F.coalesce(slope, F.lit(0.0)).alias("slope"),
        (mean_rate * (1 - mean_rate)).alias("noise"),
        sum_squares.alias("spread"),
    )


def _extrapolate_trends(trends: DataFrame, phase: str, weeks: range) -> DataFrame:
    """Extrapolate each trend to the given weeks, with empirical Bayes shrinkage of its slope.

    The prior variance is estimated from all groups' slopes, net of sampling noise. A precisely
    estimated slope is barely shrunk. If the slopes show only noise, the forecast is each group's
    mean rate.
    """
    slope = F.col("slope")
    sum_squares = F.col("spread")
    noise = F.col("noise")
    prior_variance = F.try_divide(
        F.sum(slope * slope * sum_squares - noise), F.sum(sum_squares)
    )
    signal = sum_squares * trends.agg(F.greatest(prior_variance, F.lit(0.0))).scalar()
    slope_weight = F.coalesce(F.try_divide(signal, signal + noise), F.lit(0.0))
    rate = F.col("level") + slope_weight * slope * (F.col("week") - F.col("middle"))
    return trends.withColumn("week", F.explode(F.lit(list(weeks)))).withColumns(
        {"phase": F.lit(phase), "forecast_rate": clamp(rate, 0.0, 1.0)}
    )
