"""Means, quantiles and correlations of the audio features.

Nulls are ignored per feature. Averages over chart entries weight each track by its number of
entries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    get,
    isnotnull,
    lit,
    ln,
    percentile_approx,
    stddev_pop,
    try_divide,
    when,
)

from chartroom.functions.aggregates import weighted_count, weighted_mean
from chartroom.functions.audio import FEATURES, finite_or_null
from chartroom.operators.frames import union_all
from chartroom.operators.joins import salted_join
from chartroom.operators.measures import aggregate_columns
from chartroom.plans.analytics import models
from chartroom.plans.charts.countries import PREFERENCE_SOURCES, count_catalog_entries
from chartroom.sources.lake import read_tables

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Approximate quantiles have a relative rank error of at most 1/500.
QUANTILE_ACCURACY = 500

MIN_CORRELATION_TRACKS = 3


def compute_country_profiles(
    country_chart: DataFrame, track_data: DataFrame, audio_data: DataFrame
) -> DataFrame:
    """Compute mean features per country over the chart entries of catalog tracks."""
    mean_exprs = [weighted_mean(name, "entries").alias(name) for name in FEATURES]
    return (
        count_catalog_entries(country_chart, track_data, audio_data, "country_code")
        .groupBy("country_code")
        .agg(F.sum("entries").alias("entries"), *mean_exprs)
    )


def compute_cohort_profiles(
    famous_audio: DataFrame,
    country_chart: DataFrame,
    track_data: DataFrame,
    audio_data: DataFrame,
) -> DataFrame:
    """Compute feature means for famous tracks, famous catalog tracks and charting catalog tracks.

    Always returns 24 rows: an empty cohort has counts of 0 and null means.
    """
    famous_tracks = models.scaled_audio(famous_audio).withColumn("entries", lit(1))
    cohorts = {
        "famous": famous_tracks,
        "famous_catalog": salted_join(
            famous_tracks, track_data.select("id"), "id", "left_semi"
        ),
        "catalog": count_catalog_entries(country_chart, track_data, audio_data),
    }

    def build_mean_aggs(feature: str) -> dict[str, Column]:
        return {
            "value_count": weighted_count(feature, "entries"),
            "mean_value": weighted_mean(feature, "entries"),
        }

    def compute_profile(cohort: str, df: DataFrame) -> DataFrame:
        feature_means = aggregate_columns(df, [], FEATURES, "feature", build_mean_aggs)
        return feature_means.select(lit(cohort).alias("cohort"), "*")

    return union_all(compute_profile(*cohort) for cohort in cohorts.items())


def compute_artist_profiles(
    track_data: DataFrame, audio_data: DataFrame, artist_data: DataFrame
) -> DataFrame:
    """Compute mean features per catalog artist over tracks where they are the primary artist."""
    feature_means = (
        models.track_lead_artists(track_data)
        .join(models.track_audio(audio_data), "track_id")
        .groupBy("artist_id")
        .agg(count("*").alias("tracks"), *[avg(name).alias(name) for name in FEATURES])
    )
    return models.artist_names(artist_data).join(feature_means, "artist_id")


def compute_stream_correlations(
    country_chart: DataFrame, audio_data: DataFrame
) -> DataFrame:
    """Compute each feature's Pearson correlation with log total streams per track, by country.

    The correlation is null if there are fewer than three tracks or either variable is constant.
    """
    track_features = (
        country_chart.filter("streams > 0")
        .groupBy("country_code", "track_id")
        .agg(ln(F.sum("streams")).alias("success"))
        .join(_select_finite_features(audio_data), "track_id")
        .unpivot(["country_code", "success"], list(FEATURES), "feature", "value")
        .withColumn("success", when(isnotnull("value"), col("success")))
    )
    is_defined = (
        (count("value") >= MIN_CORRELATION_TRACKS)
        & (F.min("value") < F.max("value"))
        & (F.min("success") < F.max("success"))
    )
    # Spark's corr fails on a constant column in ANSI mode, even where its result is not used.
    correlation = try_divide(
        covar_pop("value", "success"), stddev_pop("value") * stddev_pop("success")
    )
    return track_features.groupBy("country_code", "feature").agg(
        count("value").alias("tracks"),
        when(is_defined, correlation).alias("correlation"),
    )


def compute_country_quantiles(
    country_chart: DataFrame, audio_data: DataFrame
) -> DataFrame:
    """Compute the approximate p10, p50 and p90 of each feature over each country's chart entries.

    Each task partially aggregates its rows, so only a small sketch per country is shuffled.
    """

    def build_quantile_aggs(feature: str) -> dict[str, Column]:
        estimates = percentile_approx(
            feature, list(QUANTILES.values()), QUANTILE_ACCURACY
        )
        return {"value_count": count(feature)} | {
            name: get(estimates, index) for index, name in enumerate(QUANTILES)
        }

    chart_entries = country_chart.select("track_id", "country_code")
    entry_features = salted_join(
        chart_entries, _select_finite_features(audio_data), "track_id"
    )
    quantiles = aggregate_columns(
        entry_features, ["country_code"], FEATURES, "feature", build_quantile_aggs
    )
    return quantiles.filter("value_count > 0")


def _select_finite_features(audio_data: DataFrame) -> DataFrame:
    return models.track_audio(audio_data).withColumns(
        {name: finite_or_null(name) for name in FEATURES}
    )


def country_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean audio features of the catalog tracks that chart in each country."""
    return compute_country_profiles(*read_tables(spark, data_dir, *PREFERENCE_SOURCES))


def cohort_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean audio features of globally famous tracks and catalog tracks."""
    return compute_cohort_profiles(
        *read_tables(spark, data_dir, "global_famous_audio_data", *PREFERENCE_SOURCES)
    )


def artist_audio_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean audio features of each catalog artist."""
    return compute_artist_profiles(
        *read_tables(spark, data_dir, "track_data", "audio_data", "artist_data")
    )


def audio_stream_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation between each audio feature and log streams per country."""
    return compute_stream_correlations(
        *read_tables(spark, data_dir, "country_weekly_chart", "audio_data")
    )


def approx_country_audio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles of each audio feature in each country's charts."""
    return compute_country_quantiles(
        *read_tables(spark, data_dir, "country_weekly_chart", "audio_data")
    )
