"""Build the eight analytics tables from the stored source tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartroom.defaults import AS_OF
from chartroom.operators.frames import create_report_df
from chartroom.plans.analytics import models
from chartroom.runtime import run_concurrently
from chartroom.sources.lake import Lake
from chartroom.sources.table import Table, TableSpec


@dataclass(frozen=True)
class AnalyticsTable:
    """A table that ``model`` computes from named ``sources`` and, if ``dated``, an as-of date."""

    name: str
    model: Callable[..., DataFrame]
    sources: tuple[str, ...]
    dated: bool = False

    @property
    def spec(self) -> TableSpec:
        """The table spec in the analytics zone."""
        return TableSpec("analytics", self.name)

    def rows(self, lake: Lake, as_of: date) -> DataFrame:
        """Apply the model to its source tables and return the lazily evaluated result."""
        source_dfs = [lake.read(source) for source in self.sources]
        return self.model(*source_dfs, as_of) if self.dated else self.model(*source_dfs)

    def build(self, lake: Lake, as_of: date = AS_OF) -> Table:
        """Atomically overwrite the stored table with the model's output."""
        return lake.table(self.spec).overwrite(self.rows(lake, as_of))


COUNTRY_WEEKLY_SUMMARY = AnalyticsTable(
    "country_weekly_chart_summary",
    models.recent_country_entries,
    ("country_weekly_chart",),
    dated=True,
)
GLOBAL_WEEKLY_SUMMARY = AnalyticsTable(
    "global_weekly_chart_summary",
    models.recent_weekly_entries,
    ("global_weekly_chart",),
    dated=True,
)
GLOBAL_YEARLY_SUMMARY = AnalyticsTable(
    "global_yearly_chart_summary",
    models.recent_yearly_entries,
    ("global_yearly_chart",),
    dated=True,
)
ARTIST_SUMMARY = AnalyticsTable("artist_summary", models.artists, ("artist_data",))
ARTIST_TRACK_CHART_SUMMARY = AnalyticsTable(
    "artist_track_chart_summary",
    models.artist_track_history,
    ("track_data", "artist_data", "global_weekly_chart", "global_yearly_chart"),
)
COUNTRY_AUDIO_SUMMARY = AnalyticsTable(
    "country_audio_summary",
    models.country_entries_with_audio,
    ("country_weekly_chart", "track_data", "audio_data"),
)
POPULAR_AUDIO_SUMMARY = AnalyticsTable(
    "popular_audio_summary", models.scaled_audio, ("global_famous_audio_data",)
)
POPULAR_CATALOG_AUDIO_SUMMARY = AnalyticsTable(
    "popular_catalog_audio_summary",
    models.catalog_snapshots,
    ("global_famous_audio_data", "track_data"),
)

ANALYTICS_TABLES = (
    COUNTRY_WEEKLY_SUMMARY,
    GLOBAL_WEEKLY_SUMMARY,
    GLOBAL_YEARLY_SUMMARY,
    ARTIST_SUMMARY,
    ARTIST_TRACK_CHART_SUMMARY,
    COUNTRY_AUDIO_SUMMARY,
    POPULAR_AUDIO_SUMMARY,
    POPULAR_CATALOG_AUDIO_SUMMARY,
)


def rebuild_analytics(lake: Lake, as_of: date) -> DataFrame:
    """Rebuild all eight tables concurrently and return the row count of each."""

    def rebuild_table(table: AnalyticsTable) -> dict:
        return {
            "table_name": table.name,
            "row_count": table.build(lake, as_of).read().count(),
        }

    row_counts = run_concurrently(
        lake.spark, *[partial(rebuild_table, table) for table in ANALYTICS_TABLES]
    )
    return create_report_df(
        lake.spark, row_counts, "table_name string, row_count bigint"
    )


def analytics_rebuild(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a full rebuild and return the row count of each analytics table."""
    return rebuild_analytics(Lake.sandbox(spark, data_dir), as_of)


def country_weekly_chart_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build and return the table of country chart entries from the last year."""
    return COUNTRY_WEEKLY_SUMMARY.build(Lake.sandbox(spark, data_dir), as_of).read()


def global_weekly_chart_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build and return the table of global weekly chart entries from the last year."""
    return GLOBAL_WEEKLY_SUMMARY.build(Lake.sandbox(spark, data_dir), as_of).read()


def global_yearly_chart_summary(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Build and return the table of global yearly chart entries from the last six years."""
    return GLOBAL_YEARLY_SUMMARY.build(Lake.sandbox(spark, data_dir), as_of).read()


def artist_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of artist snapshots with genres, popularity and followers."""
    return ARTIST_SUMMARY.build(Lake.sandbox(spark, data_dir)).read()


def artist_track_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of catalog tracks with primary artist and global chart history."""
    return ARTIST_TRACK_CHART_SUMMARY.build(Lake.sandbox(spark, data_dir)).read()


def country_audio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of catalog tracks' country chart entries with audio features."""
    return COUNTRY_AUDIO_SUMMARY.build(Lake.sandbox(spark, data_dir)).read()


def popular_audio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of audio features for globally famous tracks."""
    return POPULAR_AUDIO_SUMMARY.build(Lake.sandbox(spark, data_dir)).read()


def popular_catalog_audio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the table of audio features for famous tracks in the catalog."""
    return POPULAR_CATALOG_AUDIO_SUMMARY.build(Lake.sandbox(spark, data_dir)).read()
