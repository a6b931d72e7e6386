"""Weekly refresh of the streams dashboard from global chart downloads."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartroom.defaults import REFRESH_AS_OF
from chartroom.plans.analytics.tables import GLOBAL_WEEKLY_SUMMARY
from chartroom.plans.charts.archive import Source
from chartroom.plans.charts.downloads import GLOBAL_WEEKLY
from chartroom.plans.charts.loads import catch_up_chart
from chartroom.plans.charts.streams import compute_catalog_totals
from chartroom.sources.lake import Lake
from chartroom.sources.table import Table, TableSpec

WEEKLY_DASHBOARD = TableSpec("dashboards", "weekly_streams")


def build_weekly_dashboard(
    entries: DataFrame, track_data: DataFrame, reloaded_dates: Iterable[date]
) -> DataFrame:
    """Aggregate entries, streams and catalog streams by week, flagging weeks loaded from files."""
    return compute_catalog_totals(entries, track_data, "chart_date").select(
        "chart_date",
        "entries",
        "total_streams",
        "catalog_streams",
        col("chart_date").isin(list(reloaded_dates)).alias("reloaded"),
    )


def refresh_weekly(lake: Lake, downloads: Source, as_of: date) -> DataFrame:
    """Load the global weekly chart, then rebuild its trailing-year summary and the dashboard.

    Each step's receipt records the versions of its input tables. Up-to-date steps are skipped,
    so a restart resumes at the first incomplete step.
    """
    reloaded_dates = [
        row["chart_date"] for row in catch_up_chart(lake, GLOBAL_WEEKLY, downloads)
    ]

    summary = lake.table(GLOBAL_WEEKLY_SUMMARY.spec)
    input_state = {
        "as_of": str(as_of),
        "chart": lake.table(GLOBAL_WEEKLY.table_name).version,
    }
    rebuild_if_stale(
        summary, lambda: GLOBAL_WEEKLY_SUMMARY.rows(lake, as_of), input_state
    )

    dashboard = lake.table(WEEKLY_DASHBOARD)
    tracks = lake.table("track_data")
    input_state = {
        "summary": summary.version,
        "tracks": tracks.version,
        "weeks": len(reloaded_dates),
    }
    dashboard_df = build_weekly_dashboard(summary.read(), tracks.read(), reloaded_dates)
    rebuild_if_stale(dashboard, lambda: dashboard_df, input_state)
    return dashboard.read()


def rebuild_if_stale(
    table: Table, build_df: Callable[[], DataFrame], input_state: dict
) -> None:
    """Overwrite a table unless it was last built from the same ``input_state``."""
    # The receipt includes the table's own version, so a write by another job invalidates it.
    if table.receipts.get("refresh") != input_state | {"version": table.version}:
        table.overwrite(
            build_df(), {"refresh": input_state | {"version": table.version + 1}}
        )


def weekly_refresh_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = REFRESH_AS_OF
) -> DataFrame:
    """Load all global chart downloads in a sandbox and return the weekly streams dashboard."""
    lake = Lake.sandbox(spark, data_dir)
    return refresh_weekly(lake, lake.read("chart_downloads"), as_of)
