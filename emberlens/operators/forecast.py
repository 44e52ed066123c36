"""Forecasting the daily pollution index from the days before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.operators.one_row import with_one_row
from emberlens.operators.regression import fit_linear_model

FEATURES = ("yesterday", "last_3", "last_7", "last_28", "season")


def index_history(days: DataFrame, last_day: str) -> DataFrame:
    """``day``, ``actual`` and the features of every calendar day from the first fire to ``last_day``.

    Days without fires, or without an index, count as 0.  Every feature is a mean over
    earlier days only; ``season`` takes the two weeks around the same day one, two
    and three years before.
    """
    span = days.agg(F.least(F.min("acq_date"), F.to_date(F.lit(last_day))).alias("start"))
    calendar = span.select(F.explode(F.sequence("start", F.to_date(F.lit(last_day)))).alias("day"))
    series = calendar.join(days, F.col("day") == F.col("acq_date"), "left").select(
        "day", F.coalesce("pollution_index", F.lit(0.0)).alias("actual"))
    # One row per calendar day, whatever the number of fires, so one task can order them.
    order = Window.orderBy("day")

    def mean(first: int, last: int) -> Column:
        return F.avg("actual").over(order.rowsBetween(-first, -last))

    years = F.array_compact(F.array(*[mean(365 * k + 7, 365 * k - 7) for k in (1, 2, 3)]))
    season = F.aggregate(years, F.lit(0.0), lambda total, x: total + x) / F.greatest(F.size(years), F.lit(1))
    return series.select("day", "actual", *[F.coalesce(c, F.lit(0.0)).alias(n) for n, c in zip(
        FEATURES, (mean(1, 1), mean(3, 1), mean(7, 1), mean(28, 1), season))])


def fit_forecast(history: DataFrame, before: str) -> DataFrame:
    """The least-squares model of a day's index, from the days before ``before`` that have a year of history."""
    start = history.agg(F.date_add(F.min("day"), 372).alias("start"))
    known = with_one_row(history.where(F.col("day") < before), start).where("day >= start")
    return fit_linear_model(known, FEATURES, "actual")


def forecast(history: DataFrame, model: DataFrame) -> DataFrame:
    """``acq_date``, ``actual_index``, ``predicted_index`` and ``baseline``, the index of the day before.

    A forecast is never below 0.  A model without coefficients forecasts the baseline.
    """
    fitted = F.col("intercept")
    for name in FEATURES:
        fitted = fitted + F.col(f"coef_{name}") * F.col(name)
    return with_one_row(history, model.drop("n_rows")).select(
        F.col("day").alias("acq_date"), F.col("actual").alias("actual_index"),
        F.when(fitted.isNull(), F.col("yesterday")).otherwise(F.greatest(fitted, F.lit(0.0))).alias("predicted_index"), F.col("yesterday").alias("baseline"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Root mean squared errors of the forecast and of the baseline, in one row."""
    def error(name: str) -> Column:
        return F.sqrt(F.avg((F.col(name) - F.col("actual_index")) ** 2))

    return forecasts.agg(error("predicted_index").alias("forecast_error"), error("baseline").alias("baseline_error"))
