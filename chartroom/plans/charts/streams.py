"""Stream totals by week, country and month, and rankings of the top tracks and artists."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    isnotnull,
    lag,
    lit,
    size,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from chartroom.defaults import AS_OF
from chartroom.functions.aggregates import total
from chartroom.functions.credits import credited_names
from chartroom.operators.ranking import top, top_k_per_group
from chartroom.plans.analytics import models
from chartroom.sources.lake import read_tables


def compute_weekly_streams(entries: DataFrame) -> DataFrame:
    """Return the entry count, distinct track count and total streams per chart date."""
    return entries.groupBy("chart_date").agg(
        count("*").alias("entries"),
        count_distinct("track_id").alias("tracks"),
        total("streams").alias("total_streams"),
    )


def compute_country_weekly_streams(entries: DataFrame) -> DataFrame:
    """Aggregate entries and streams by country and date, with the share of that date's streams."""
    date_total_streams = F.sum("total_streams").over(Window.partitionBy("chart_date"))
    return (
        entries.groupBy("country_code", "chart_date")
        .agg(count("*").alias("entries"), total("streams").alias("total_streams"))
        .withColumn("share", try_divide("total_streams", date_total_streams))
    )


def get_top_tracks(entries: DataFrame, k: int = 100) -> DataFrame:
    """Return the ``k`` most streamed tracks, each with its latest non-null name."""
    name_sort_key = when(
        isnotnull("track_name"),
        struct((-unix_date("chart_date")).alias("age"), "track_name"),
    )
    track_totals = (
        entries.filter("track_id is not null")
        .groupBy("track_id")
        .agg(
            F.min(name_sort_key)["track_name"].alias("track_name"),
            total("streams").alias("total_streams"),
            size(collect_set("chart_date")).cast("long").alias("weeks"),
            F.min("rank").alias("best_rank"),
        )
    )
    return top(track_totals, k, desc("total_streams"), "track_id").select(
        "track_id", "place", "track_name", "total_streams", "weeks", "best_rank"
    )


def get_top_artists_by_year(entries: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` artists per year. Streams count in full for every credited artist."""
    totals = (
        entries.withColumn("artist_name", explode(credited_names()))
        .groupBy(year("chart_date").alias("chart_year"), "artist_name")
        .agg(
            total("streams").alias("total_streams"),
            count_distinct("track_id").alias("tracks"),
        )
    )
    return top_k_per_group(
        totals, ["chart_year"], k, desc("total_streams"), "artist_name"
    ).select("chart_year", "artist_name", "place", "total_streams", "tracks")


def compute_catalog_totals(
    entries: DataFrame, track_data: DataFrame, *group_keys: str
) -> DataFrame:
    """Aggregate entries and streams per group, for all tracks and for catalog tracks only.

    Entries are pre-aggregated by track, so even a popular track joins to the catalog only once
    per group.
    """
    catalog = models.select_track_ids(track_data).withColumn("in_catalog", lit(True))
    in_catalog = col("in_catalog")
    return (
        entries.groupBy(*group_keys, "track_id")
        .agg(count("*").alias("rows"), F.sum("streams").alias("streams"))
        .join(catalog, "track_id", "left")
        .groupBy(*group_keys)
        .agg(
            total("rows").alias("entries"),
            total(when(in_catalog, col("rows"))).alias("catalog_entries"),
            total("streams").alias("total_streams"),
            total(when(in_catalog, col("streams"))).alias("catalog_streams"),
        )
    )


def compute_monthly_catalog_share(
    country_chart: DataFrame, track_data: DataFrame
) -> DataFrame:
    """Compute the catalog's stream share by country and month, with the prior month's share."""
    entries = country_chart.filter("chart_date is not null").withColumn(
        "chart_month", trunc("chart_date", "month")
    )
    window = Window.partitionBy("country_code").orderBy("chart_month")
    has_prior_month = lag("chart_month").over(window) == add_months("chart_month", -1)
    return (
        compute_catalog_totals(entries, track_data, "country_code", "chart_month")
        .withColumn("stream_share", try_divide("catalog_streams", "total_streams"))
        .withColumn(
            "prior_share", when(has_prior_month, lag("stream_share").over(window))
        )
    )


def global_streams_by_week(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return global chart streams per week over the last year."""
    (chart,) = read_tables(spark, data_dir, "global_weekly_chart")
    return compute_weekly_streams(models.recent_weekly_entries(chart, as_of))


def country_streams_by_week(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return chart streams per country and week over the last year."""
    (chart,) = read_tables(spark, data_dir, "country_weekly_chart")
    return compute_country_weekly_streams(models.recent_country_entries(chart, as_of))


def global_top_tracks(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the 100 most streamed tracks on the global weekly chart over the last year."""
    (chart,) = read_tables(spark, data_dir, "global_weekly_chart")
    return get_top_tracks(models.recent_weekly_entries(chart, as_of))


def yearly_top_artists(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the ten most streamed artists per calendar year over the last six years."""
    (chart,) = read_tables(spark, data_dir, "global_yearly_chart")
    return get_top_artists_by_year(models.recent_yearly_entries(chart, as_of))


def catalog_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog's share of chart entries and streams per country and month."""
    return compute_monthly_catalog_share(
        *read_tables(spark, data_dir, "country_weekly_chart", "track_data")
    )
