"""Chart performance of catalog artists and albums. Tracks are attributed to their lead artist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_diff,
    isnotnull,
    isnull,
    lag,
    lit,
    posexplode_outer,
    struct,
    unix_date,
    when,
)

from chartroom.functions.aggregates import total
from chartroom.operators.joins import salted_join
from chartroom.plans.analytics import models
from chartroom.sources.lake import read_tables

HISTORY_SOURCES = (
    "track_data",
    "artist_data",
    "global_weekly_chart",
    "global_yearly_chart",
)

ROLLING_DAYS = 28


def compute_best_ranks(
    tracks_df: DataFrame, artists_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute each artist's best rank and the date first reached, or nulls if never charted."""
    # The minimum struct gives the best rank at its earliest date; null dates sort last.
    sort_key = when(
        isnotnull("rank"), struct("rank", isnull("chart_date"), "chart_date")
    )
    track_ranks_df = history_df.groupBy("track_id").agg(
        F.min("peak_rank").alias("peak_rank"),
        F.min(sort_key).alias("standing"),
        lit(True).alias("charted"),
    )
    artist_ranks_df = (
        models.track_lead_artists(tracks_df)
        .join(track_ranks_df, "track_id", "left")
        .groupBy("artist_id")
        .agg(
            F.min("peak_rank").alias("best_peak_rank"),
            F.min("standing")["rank"].alias("best_rank"),
            F.min("standing")["chart_date"].alias("best_rank_date"),
            count("charted").alias("charted_tracks"),
        )
    )
    return models.artist_names(artists_df).join(artist_ranks_df, "artist_id")


def compute_rank_trend(
    tracks_df: DataFrame, artists_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    """Compute each track's best rank per date and the change since its previous appearance.

    A positive ``rank_change`` means the track moved up the chart.
    """
    track_window = Window.partitionBy("track_id").orderBy("chart_date")
    return (
        history_df.filter("rank is not null and chart_date is not null")
        .groupBy("track_id", "chart_date")
        .agg(F.min("rank").alias("rank"))
        .join(models.catalog_lead_artists(tracks_df, artists_df), "track_id")
        .select(
            "track_id",
            "chart_date",
            "artist_id",
            "rank",
            lag("chart_date").over(track_window).alias("prior_date"),
            lag("rank").over(track_window).alias("prior_rank"),
        )
        .withColumn("rank_change", col("prior_rank") - col("rank"))
    )


def compute_rolling_streams(
    country_chart_df: DataFrame, tracks_df: DataFrame
) -> DataFrame:
    """Compute weekly streams per artist and country, with rolling four-week and running totals.

    The rolling window is based on calendar days, so weeks without entries do not extend it.
    """
    running_window = Window.partitionBy("artist_id", "country_code").orderBy(
        unix_date("chart_date")
    )
    rolling_window = running_window.rangeBetween(1 - ROLLING_DAYS, 0)
    return (
        country_chart_df.filter("chart_date is not null")
        .select("track_id", "country_code", "chart_date", "streams")
        .transform(salted_join, models.track_lead_artists(tracks_df), "track_id")
        .groupBy("artist_id", "country_code", "chart_date")
        .agg(total("streams").alias("week_streams"))
        .withColumns(
            {
                "four_week_streams": F.sum("week_streams").over(rolling_window),
                "running_streams": F.sum("week_streams").over(running_window),
            }
        )
    )


def compute_album_performance(
    albums_df: DataFrame, tracks_df: DataFrame, country_chart_df: DataFrame
) -> DataFrame:
    """Compute country chart metrics per album, including days from release to first entry.

    ``days_to_chart`` is null unless the release date has day precision.
    """
    aggregations = [
        F.sum("streams").alias("streams"),
        F.min("rank").alias("rank"),
        F.min("chart_date").alias("chart_date"),
    ]
    track_metrics_df = (
        country_chart_df.groupBy("track_id")
        .agg(collect_set("country_code").alias("countries"), *aggregations)
        .join(
            tracks_df.select(col("id").alias("track_id"), "album_id"),
            "track_id",
            "right",
        )
    )
    # Exploding gives each track one row per country; sum only the first to avoid double counting.
    is_first_row = coalesce(col("position"), lit(0)) == 0
    album_metrics_df = (
        track_metrics_df.select(
            "*", posexplode_outer("countries").alias("position", "country_code")
        )
        .groupBy("album_id")
        .agg(
            count_if(is_first_row).alias("stored_tracks"),
            count_if(col("position") == 0).alias("charted_tracks"),
            count_distinct("country_code").alias("countries"),
            F.sum(when(is_first_row, col("streams"))).alias("total_streams"),
            F.min("rank").alias("best_rank"),
            F.min("chart_date").alias("first_chart_date"),
        )
    )
    days_to_chart = when(
        col("release_date_precision") == "day",
        date_diff("first_chart_date", "release_date"),
    )
    return (
        albums_df.withColumnRenamed("id", "album_id")
        .select("album_id", "album_type", "release_date", "release_date_precision")
        .join(album_metrics_df, "album_id", "left")
        .fillna(0, ["stored_tracks", "charted_tracks", "countries", "total_streams"])
        .withColumn("days_to_chart", days_to_chart)
        .drop("release_date_precision")
    )


def artist_best_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog artist's best rank in the global charts."""
    tracks_df, artists_df, weekly_df, yearly_df = read_tables(
        spark, data_dir, *HISTORY_SOURCES
    )
    return compute_best_ranks(
        tracks_df, artists_df, models.global_history(weekly_df, yearly_df)
    )


def artist_rank_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global rank history of each catalog artist's tracks."""
    tracks_df, artists_df, weekly_df, yearly_df = read_tables(
        spark, data_dir, *HISTORY_SOURCES
    )
    return compute_rank_trend(
        tracks_df, artists_df, models.global_history(weekly_df, yearly_df)
    )


def artist_rolling_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, four-week and running stream totals per lead artist and country."""
    return compute_rolling_streams(
        *read_tables(spark, data_dir, "country_weekly_chart", "track_data")
    )


def album_chart_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every catalog album with country chart metrics aggregated over its tracks."""
    return compute_album_performance(
        *read_tables(
            spark, data_dir, "album_data", "track_data", "country_weekly_chart"
        )
    )
