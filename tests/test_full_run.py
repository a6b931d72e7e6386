"""Tests for the full pipeline on a persistent lake and for file cleanup after reloads."""

from pathlib import Path

from chartroom.defaults import FULL_RUN_AS_OF
from chartroom.plans.analytics.full_run import run_full_pipeline
from chartroom.plans.analytics.retention import replaced_files_cleanup
from chartroom.plans.analytics.sql import (
    ALL_SOURCES_TO_ANALYTICS,
    COUNTRY_WEEKLY_CHART_SUMMARY,
)
from chartroom.plans.catalog.sql import CATALOG_ALBUM_LOAD, CATALOG_ARTIST_LOAD
from chartroom.plans.charts.sql import COUNTRY_WEEKLY_CHART_LOAD
from tests.odd_tables import EdgeCaseTableGenerator
from tests.support import assert_same_rows, collect_records, run_sql, collect_tuples


def test_pipeline_resumes_after_interruption_and_is_idempotent(lake_of, stopped_at):
    lake = lake_of(**EdgeCaseTableGenerator(seed=3).tables())

    def list_commit_files():
        zone_dirs = [Path(lake.root.path, zone) for zone in ("tables", "analytics")]
        return {
            file
            for zone_dir in zone_dirs
            for file in zone_dir.glob("*/_commits/*.json")
        }

    with stopped_at("tables/global_weekly_chart"):
        run_full_pipeline(lake, FULL_RUN_AS_OF)
    assert not (lake.root / "analytics").exists()

    report = collect_records(run_full_pipeline(lake, FULL_RUN_AS_OF))
    assert_same_rows(report, run_sql(ALL_SOURCES_TO_ANALYTICS, lake.root.path))
    commits_before_rerun = list_commit_files()
    run_full_pipeline(lake, FULL_RUN_AS_OF)
    assert list_commit_files() == commits_before_rerun


def test_cleanup_retains_only_current_version_of_each_table(spark, lake_of):
    data_dir = lake_of(**EdgeCaseTableGenerator(seed=4).tables()).root.path
    before_after_queries = {
        "album_data": ("FROM album_data", CATALOG_ALBUM_LOAD),
        "artist_data": ("FROM artist_data", CATALOG_ARTIST_LOAD),
        "country_weekly_chart": (
            "FROM country_weekly_chart",
            COUNTRY_WEEKLY_CHART_LOAD,
        ),
        "country_weekly_chart_summary": (
            COUNTRY_WEEKLY_CHART_SUMMARY,
            f"FROM ({COUNTRY_WEEKLY_CHART_LOAD}) WHERE chart_date >= '2022-06-30'",
        ),
    }
    report = collect_tuples(replaced_files_cleanup(spark, data_dir))
    for row, (table_name, queries) in zip(
        report, before_after_queries.items(), strict=True
    ):
        count_before, count_after = (len(run_sql(query, data_dir)) for query in queries)
        assert row[:4] == (table_name, count_before, count_after, count_after)
        assert (row.files_removed > 0) == (table_name != "artist_data")
