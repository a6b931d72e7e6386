"""Transformations that build the analytics tables from the stored tables.

The source models at the top are never materialized: Spark inlines them into downstream queries.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from chartroom.functions.audio import scaled_features
from chartroom.functions.chart_fields import remove_double_quotes
from chartroom.functions.credits import lead_id
from chartroom.functions.dates import subtract_years
from chartroom.operators.joins import find_hot_keys, salted_join
from chartroom.runtime import computed_once, is_broadcastable

WEEKLY_HISTORY_YEARS = 1
LONG_HISTORY_YEARS = 6

ENTRY_COLUMNS = ("rank", "track_id", "track_name", "artist_names", "streams")


def artists(artist_data: DataFrame) -> DataFrame:
    """Return all artist snapshots without the image and link columns."""
    return artist_data.select("id", "name", "genres", "popularity", "followers_total")


def artist_names(artist_data: DataFrame) -> DataFrame:
    """Return one row per ``artist_id`` with the lexicographically first name in its snapshots."""
    by_artist = artist_data.groupBy(col("id").alias("artist_id"))
    return by_artist.agg(F.min("name").alias("artist_name"))


def select_track_ids(track_data: DataFrame) -> DataFrame:
    """Return the ``track_id`` of each catalog track."""
    return track_data.select(col("id").alias("track_id"))


def track_lead_artists(track_data: DataFrame) -> DataFrame:
    """Return ``track_id`` and ``artist_id`` for each track that has a lead artist."""
    lead_artists = track_data.select(
        col("id").alias("track_id"), lead_id().alias("artist_id")
    )
    return lead_artists.filter("artist_id is not null")


def catalog_lead_artists(track_data: DataFrame, artist_data: DataFrame) -> DataFrame:
    """Return :func:`track_lead_artists` filtered to artists present in the artist table."""
    artist_ids = artist_data.select(col("id").alias("artist_id")).distinct()
    return salted_join(track_lead_artists(track_data), artist_ids, "artist_id")


def scaled_audio(audio_data: DataFrame) -> DataFrame:
    """Return ``id`` and the eight audio features normalized to a common scale."""
    return audio_data.select("id", *scaled_features())


def track_audio(audio_data: DataFrame) -> DataFrame:
    """Return the scaled audio features keyed by ``track_id``, the join key for charts."""
    return scaled_audio(audio_data).withColumnRenamed("id", "track_id")


def catalog_snapshots(snapshots: DataFrame, track_data: DataFrame) -> DataFrame:
    """Return the scaled audio snapshots whose ``id`` matches a catalog track."""
    return salted_join(
        scaled_audio(snapshots), track_data.select("id"), "id", "left_semi"
    )


def catalog_track_audio(audio_data: DataFrame, track_data: DataFrame) -> DataFrame:
    """Return :func:`track_audio` filtered to catalog tracks."""
    return track_audio(audio_data).join(
        select_track_ids(track_data), "track_id", "left_semi"
    )


def normalize_global_entries(global_chart: DataFrame) -> DataFrame:
    """Project either global chart to a common schema, casting ``chart_date`` to a date."""
    return global_chart.select(
        *ENTRY_COLUMNS, "peak_rank", col("chart_date").cast("date")
    )


def global_history(weekly_chart: DataFrame, yearly_chart: DataFrame) -> DataFrame:
    """Union the entries of the weekly and yearly global charts."""
    return normalize_global_entries(weekly_chart).unionByName(
        normalize_global_entries(yearly_chart)
    )


def filter_trailing_years(entries: DataFrame, as_of: date, years: int) -> DataFrame:
    """Keep entries dated on or after ``as_of`` minus ``years``."""
    return entries.filter(col("chart_date") >= subtract_years(as_of, years))


def recent_country_entries(country_chart: DataFrame, as_of: date) -> DataFrame:
    """Return the trailing year of country chart entries."""
    entries = country_chart.select(*ENTRY_COLUMNS, "country_code", "chart_date")
    return filter_trailing_years(entries, as_of, WEEKLY_HISTORY_YEARS)


def recent_weekly_entries(weekly_chart: DataFrame, as_of: date) -> DataFrame:
    """Return the trailing year of global weekly chart entries."""
    return filter_trailing_years(
        normalize_global_entries(weekly_chart), as_of, WEEKLY_HISTORY_YEARS
    )


def recent_yearly_entries(yearly_chart: DataFrame, as_of: date) -> DataFrame:
    """Return the trailing six years of the long-history (global yearly) chart."""
    return filter_trailing_years(
        normalize_global_entries(yearly_chart), as_of, LONG_HISTORY_YEARS
    )


def artist_track_history(
    track_data: DataFrame,
    artist_data: DataFrame,
    weekly_chart: DataFrame,
    yearly_chart: DataFrame,
) -> DataFrame:
    """Join each track to its lead artist's snapshots and its global chart entries.

    The result is deduplicated. Tracks with no matching artist or chart entry are kept, with nulls.
    """
    snapshots = artist_data.selectExpr(
        "id as artist_id",
        "name as artist_name",
        "genres as artist_genres",
        "followers_total as artist_followers",
        "popularity as artist_popularity",
    ).distinct()
    artist_ids = artist_data.selectExpr("id as lead", "id as artist_id").distinct()
    tracks = track_data.select(
        col("id").alias("track_id"),
        col("name").alias("track_name"),
        remove_double_quotes(lead_id()).alias("lead"),
    )
    tracks = salted_join(tracks, artist_ids, "lead", "left").drop("lead")

    chart_cols = ["streams", "peak_rank", "rank", "chart_date"]
    entries = global_history(weekly_chart, yearly_chart).select("track_id", *chart_cols)
    # Reuse the per-track counts to find hot track keys, hot artist keys and uncharted tracks.
    entry_counts = computed_once(entries.groupBy("track_id").count())
    hot_tracks = hot_artists = {}
    if not is_broadcastable(entries):
        hot_tracks = find_hot_keys(entry_counts, "track_id", weight="count")
        hot_artists = find_hot_keys(
            entry_counts.join(tracks, "track_id"), "artist_id", weight="count"
        )

    # The chart side of a left join cannot be salted, so handle uncharted tracks separately.
    charted_df = salted_join(entries, tracks, "track_id", hot=hot_tracks)
    uncharted_df = tracks.join(entry_counts, "track_id", "left_anti")
    history = charted_df.unionByName(uncharted_df, allowMissingColumns=True).drop(
        "track_id"
    )

    # Deduplicating both sides makes the join output distinct without shuffling the wide rows.
    joined_df = salted_join(
        history.distinct(), snapshots, "artist_id", "left", hot=hot_artists
    )
    return joined_df.select(*snapshots.columns, "track_name", *chart_cols)


def country_entries_with_audio(
    country_chart: DataFrame, track_data: DataFrame, audio_data: DataFrame
) -> DataFrame:
    """Join the country chart entries of catalog tracks to their audio features.

    Duplicates are kept intentionally: they reflect how often the track charted in the country.
    """
    entries = country_chart.select(
        "track_id", "country_code", "artist_names", "track_name"
    )
    features = catalog_track_audio(audio_data, track_data)
    return salted_join(entries, features, "track_id").drop("track_id")
