"""Track, artist and genre preferences by country, and chart similarity between countries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    map_from_entries,
    struct,
)

from chartroom.functions.aggregates import total
from chartroom.functions.credits import credited_names
from chartroom.operators.joins import salted_join
from chartroom.operators.overlap import compute_set_overlaps
from chartroom.operators.ranking import rank_by_count
from chartroom.plans.analytics import models
from chartroom.runtime import computed_once
from chartroom.sources.lake import read_tables

PREFERENCE_SOURCES = ("country_weekly_chart", "track_data", "audio_data")


def count_catalog_entries(
    country_chart_df: DataFrame,
    tracks_df: DataFrame,
    audio_df: DataFrame,
    *group_keys: str,
) -> DataFrame:
    """Count chart entries per catalog track and ``group_keys``, and inner join audio features.

    Equivalent to the country audio table with duplicate rows collapsed into an ``entries`` count.
    Aggregating before the join reduces a track that charts in every week and country to a few rows.
    """
    counts_df = country_chart_df.groupBy("track_id", *group_keys).agg(
        count("*").alias("entries")
    )
    features_df = models.catalog_track_audio(audio_df, tracks_df)
    if set(group_keys) <= {"country_code"}:
        return counts_df.join(features_df, "track_id")
    # A track can appear under any number of titles or credits, so the join key may still be skewed.
    return salted_join(counts_df, features_df, "track_id", keys_from=country_chart_df)


def compute_track_preference(
    country_chart_df: DataFrame, tracks_df: DataFrame, audio_df: DataFrame
) -> DataFrame:
    """Rank catalog track titles by chart frequency within each country; ties share a rank."""
    group_keys = ("country_code", "track_name")
    named_entries_df = country_chart_df.filter("track_name is not null")
    frequencies_df = (
        count_catalog_entries(named_entries_df, tracks_df, audio_df, *group_keys)
        .groupBy(*group_keys)
        .agg(total("entries").alias("frequency"))
    )
    return rank_by_count(frequencies_df, ["country_code"], "frequency")


def compute_artist_preference(
    country_chart_df: DataFrame, tracks_df: DataFrame, audio_df: DataFrame
) -> DataFrame:
    """Compute the count and share of each country's catalog entries per credited artist name."""
    counts_df = computed_once(
        count_catalog_entries(
            country_chart_df, tracks_df, audio_df, "country_code", "artist_names"
        )
    )
    # Look up country totals in a map, since a join would shuffle by country.
    entries_by_country = (
        counts_df.groupBy("country_code")
        .agg(F.sum("entries").alias("entries"))
        .agg(map_from_entries(collect_list(struct("country_code", "entries"))))
        .scalar()
    )
    return (
        counts_df.withColumn("artist_name", explode(credited_names()))
        .groupBy("country_code", "artist_name")
        .agg(
            total("entries").alias("frequency"),
            count_distinct("track_id").alias("tracks"),
        )
        .withColumn("share", col("frequency") / entries_by_country[col("country_code")])
    )


def compute_genre_streams(
    country_chart_df: DataFrame, tracks_df: DataFrame, artists_df: DataFrame
) -> DataFrame:
    """Aggregate entry, stream and artist counts by country and genre.

    Each entry is fully attributed to every genre found in any snapshot of its lead artist.
    """
    genres_df = artists_df.select(
        col("id").alias("artist_id"), explode("genres").alias("genre")
    )
    aggregations = [
        total("entries").alias("entries"),
        total("total_streams").alias("total_streams"),
    ]
    return (
        country_chart_df.groupBy("country_code", "track_id")
        .agg(count("*").alias("entries"), F.sum("streams").alias("total_streams"))
        .join(models.track_lead_artists(tracks_df), "track_id")
        .groupBy("country_code", "artist_id")
        .agg(*aggregations)
        .join(genres_df.dropna().distinct(), "artist_id")
        .groupBy("country_code", "genre")
        .agg(*aggregations, count("*").alias("artists"))
    )


def compute_country_overlap(country_chart_df: DataFrame) -> DataFrame:
    """Compute pairwise Jaccard similarity between countries over their (track, week) sets."""
    entries_df = country_chart_df.filter(
        "track_id is not null and chart_date is not null"
    )
    return compute_set_overlaps(
        entries_df, "country_code", ["track_id", "chart_date"]
    ).selectExpr(
        "a as country_a",
        "b as country_b",
        "shared as shared_pairs",
        "either as all_pairs",
        "shared / either as overlap",
    )


def country_track_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog tracks ranked by chart frequency in each country."""
    return compute_track_preference(*read_tables(spark, data_dir, *PREFERENCE_SOURCES))


def country_artist_preference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart frequency of catalog artists in each country."""
    return compute_artist_preference(*read_tables(spark, data_dir, *PREFERENCE_SOURCES))


def genre_streams_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog stream totals by country and lead artist genre."""
    return compute_genre_streams(
        *read_tables(
            spark, data_dir, "country_weekly_chart", "track_data", "artist_data"
        )
    )


def country_taste_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart similarity for each pair of countries."""
    return compute_country_overlap(
        *read_tables(spark, data_dir, "country_weekly_chart")
    )
