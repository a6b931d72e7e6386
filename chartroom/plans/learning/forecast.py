"""Forecast a charting track's streams in a country one week ahead.

The model is a linear regression of next week's growth (the change in log streams) on the track's
recent growth, weeks on chart, and log streams relative to its own peak and the chart average.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    date_add,
    exp,
    greatest,
    isnull,
    least,
    lit,
    ln,
    row_number,
    unix_date,
)

from chartroom.defaults import FORECAST_TEST_FROM
from chartroom.operators.joins import broadcast_if_small
from chartroom.plans.charts.tracks import filter_valid_entries
from chartroom.plans.learning.linear import LinearModel
from chartroom.runtime import materialize
from chartroom.sources.lake import Lake
from chartroom.sources.table import TableSpec

FORECAST_MODEL = TableSpec("models", "streams_forecast")

FEATURE_COLUMNS = (
    "growth",
    "earlier_growth",
    "entering",
    "youth",
    "log_age",
    "below_peak",
    "above_chart",
)

# Clip predicted log growth so forecasts stay within a factor of exp(MAX_GROWTH) of current streams.
MAX_GROWTH = 3.0


def build_weekly_features(country_chart: DataFrame) -> DataFrame:
    """Return streams and features per country, track and date, with no lookahead in the features.

    The target, ``next_streams``, is null unless the track also charts seven days later.
    """
    chart_keys = ["country_code", "chart_date"]
    entries = filter_valid_entries(country_chart).filter("streams > 0")
    chart_averages = entries.groupBy(*chart_keys).agg(
        avg(ln("streams")).alias("chart_level")
    )

    track_window = Window.partitionBy("country_code", "track_id").orderBy("day")
    log_streams = ln("streams")
    weeks_on_chart = row_number().over(track_window)

    def streams_at_offset(days: int) -> Column:
        return F.max("streams").over(track_window.rangeBetween(days, days))

    return (
        entries.groupBy(*chart_keys, "track_id")
        .agg(F.max("streams").alias("streams"))
        .join(broadcast_if_small(chart_averages), chart_keys)
        .withColumn("day", unix_date("chart_date"))
        .withColumns(
            {
                "growth": log_streams - ln(streams_at_offset(-7)),
                "earlier_growth": ln(streams_at_offset(-7) / streams_at_offset(-14)),
                "youth": 1 / weeks_on_chart,
                "log_age": ln(weeks_on_chart),
                "below_peak": F.max(log_streams).over(track_window) - log_streams,
                "above_chart": log_streams - col("chart_level"),
                "next_streams": streams_at_offset(7),
            }
        )
        .withColumn("entering", isnull("growth").cast("double"))
        .fillna(0, ["growth", "earlier_growth"])
        .withColumn("next_date", date_add("chart_date", 7))
    )


def train_forecast_model(lake: Lake, test_from: date) -> DataFrame:
    """Train on the weeks before ``test_from`` and return forecasts from that date onward.

    The model is stored with its mean squared log error and that of a naive last-week baseline.
    """
    examples = materialize(
        build_weekly_features(lake.read("country_weekly_chart"))
        .filter("next_streams is not null")
        .withColumn("label", ln("next_streams") - ln("streams"))
    )
    is_test = col("next_date") >= test_from
    model = LinearModel.fit("gaussian", examples.filter(~is_test), FEATURE_COLUMNS)
    forecasts = examples.filter(is_test).select(
        "country_code",
        "track_id",
        col("next_date").alias("chart_date"),
        col("streams").alias("prior_streams"),
        col("next_streams").alias("actual_streams"),
        _predict_streams(model),
    )
    metrics = forecasts.selectExpr(
        "count(*) as forecasts",
        "avg(pow(ln(predicted_streams / actual_streams), 2)) as model_error",
        "avg(pow(ln(prior_streams / actual_streams), 2)) as last_week_error",
    )
    model.store(lake, FORECAST_MODEL, metrics.first().asDict())
    return forecasts


def forecast_week(lake: Lake, chart_date: date) -> DataFrame:
    """Forecast ``chart_date`` with the stored model for tracks that charted seven days earlier."""
    features = build_weekly_features(lake.read("country_weekly_chart"))
    predicted_streams = _predict_streams(LinearModel.load(lake, FORECAST_MODEL))
    prior_week_features = features.filter(col("next_date") == chart_date)
    return prior_week_features.select("country_code", "track_id", predicted_streams)


def _predict_streams(model: LinearModel) -> Column:
    growth = least(greatest(model.value(), lit(-MAX_GROWTH)), lit(MAX_GROWTH))
    return (col("streams") * exp(growth)).alias("predicted_streams")


def next_week_streams_forecast(
    spark: SparkSession, data_dir: str, test_from: date = FORECAST_TEST_FROM
) -> DataFrame:
    """Return one-week-ahead forecasts and actual streams for the test period."""
    return train_forecast_model(Lake.sandbox(spark, data_dir), test_from)
