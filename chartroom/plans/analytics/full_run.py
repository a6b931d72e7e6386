"""End-to-end pipeline: run every load, then rebuild the analytics tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chartroom.defaults import CATALOG_RUN_DATE, FULL_RUN_AS_OF
from chartroom.operators.frames import union_all
from chartroom.plans.analytics.refresh import rebuild_if_stale
from chartroom.plans.analytics.tables import ANALYTICS_TABLES, AnalyticsTable
from chartroom.plans.catalog.loads import load_famous_audio, refresh_catalog
from chartroom.plans.charts.loads import backfill_charts
from chartroom.plans.forum.loads import FORUM_TABLES, run_forum
from chartroom.runtime import run_concurrently
from chartroom.sources.lake import Lake
from chartroom.sources.tables import STORED_TABLES


def run_full_pipeline(
    lake: Lake, as_of: date, famous_run_date: date = CATALOG_RUN_DATE
) -> DataFrame:
    """Refresh all tables and report each one's row count, total streams and latest chart date.

    The chart, catalog and forum loads run concurrently. Famous tracks load after the charts, and
    analytics tables are rebuilt after all loads. Each step skips work recorded in its receipts,
    so an interrupted run resumes where it stopped and reruns are idempotent.
    """

    def load_charts_then_famous_tracks() -> None:
        backfill_charts(lake, lake.read("chart_downloads"))
        load_famous_audio(lake, famous_run_date)

    def rebuild_model(model: AnalyticsTable) -> None:
        input_state = {"as_of": str(as_of)} | {
            name: lake.table(name).version for name in model.sources
        }
        rebuild_if_stale(
            lake.table(model.spec), partial(model.rows, lake, as_of), input_state
        )

    load_jobs = (
        load_charts_then_famous_tracks,
        partial(refresh_catalog, lake),
        partial(run_forum, lake),
    )
    run_concurrently(lake.spark, *load_jobs)
    run_concurrently(
        lake.spark, *[partial(rebuild_model, model) for model in ANALYTICS_TABLES]
    )

    tables = [
        *[(spec.name, "raw", spec) for spec in STORED_TABLES],
        *[
            (f"{name}_data", "raw", table.stored)
            for name, table in FORUM_TABLES.items()
        ],
        *[(model.name, "analytics", model.spec) for model in ANALYTICS_TABLES],
    ]
    return union_all(
        _summarize_table(lake.table(spec).read(), name, layer)
        for name, layer, spec in tables
    )


def _summarize_table(df: DataFrame, table_name: str, layer: str) -> DataFrame:
    missing_cols = {"streams", "chart_date"} - set(df.columns)
    return df.withColumns(dict.fromkeys(missing_cols, lit(None))).agg(
        lit(table_name).alias("table_name"),
        lit(layer).alias("layer"),
        count("*").alias("row_count"),
        F.sum(col("streams").cast("bigint")).alias("total_streams"),
        F.max(col("chart_date").cast("date")).alias("last_date"),
    )


def all_sources_to_analytics(
    spark: SparkSession, data_dir: str, as_of: date = FULL_RUN_AS_OF
) -> DataFrame:
    """Run the full pipeline in a sandbox and return summary statistics for every table."""
    return run_full_pipeline(Lake.sandbox(spark, data_dir), as_of)
