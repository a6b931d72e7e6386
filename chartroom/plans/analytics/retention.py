"""Cleanup of obsolete data files left by reloads and rebuilds."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from chartroom.defaults import CATALOG_RUN_DATE
from chartroom.operators.frames import create_report_df
from chartroom.plans.analytics.tables import COUNTRY_WEEKLY_SUMMARY
from chartroom.plans.catalog.loads import load_objects
from chartroom.plans.catalog.objects import ALBUMS, ARTISTS, list_run_dates
from chartroom.plans.charts.downloads import COUNTRY_WEEKLY
from chartroom.plans.charts.loads import catch_up_chart
from chartroom.runtime import run_concurrently
from chartroom.sources.lake import Lake
from chartroom.sources.table import Table, TableSpec
from chartroom.sources.tables import TABLES_BY_NAME

REPORT_SCHEMA = """table_name string, rows_before bigint, table_rows bigint, file_rows bigint,
    files_removed bigint"""


def clean_up_table(lake: Lake, spec: TableSpec, retention: timedelta) -> dict:
    """Vacuum a Parquet table and report row counts for the table and all of its stored files."""
    table = lake.table(spec)
    return {
        "table_name": spec.name,
        "files_removed": table.clean_up(retention),
        "table_rows": table.read().count(),
        "file_rows": _count_stored_rows(table),
    }


def _count_stored_rows(table: Table) -> int:
    if not table.folder.exists():
        return 0
    reader = table.folder.spark.read.schema(table.read().schema)
    return reader.parquet(table.folder.literal, recursiveFileLookup=True).count()


def replaced_files_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, reload and vacuum four tables in a sandbox, then report what remains in storage."""
    lake = Lake.sandbox(spark, data_dir)
    raw_specs = [
        TABLES_BY_NAME[job.table_name] for job in (COUNTRY_WEEKLY, ALBUMS, ARTISTS)
    ]

    def seed_table(spec: TableSpec) -> int:
        return lake.table(spec).overwrite(lake.read(spec.name)).read().count()

    def build_summary() -> int:
        return COUNTRY_WEEKLY_SUMMARY.build(lake).read().count()

    def reload_chart() -> None:
        catch_up_chart(lake, COUNTRY_WEEKLY, lake.read("chart_downloads"))
        COUNTRY_WEEKLY_SUMMARY.build(lake)

    def append_artists() -> None:
        for run_date in list_run_dates(lake):
            load_objects(lake, ARTISTS, run_date)

    initial_counts = run_concurrently(
        spark, *[partial(seed_table, spec) for spec in raw_specs], build_summary
    )
    replace_albums = partial(load_objects, lake, ALBUMS, CATALOG_RUN_DATE)
    run_concurrently(spark, reload_chart, replace_albums, append_artists)
    specs = [*raw_specs, COUNTRY_WEEKLY_SUMMARY.spec]
    report_rows = run_concurrently(
        spark, *[partial(clean_up_table, lake, spec, timedelta(0)) for spec in specs]
    )
    report_rows = [
        row | {"rows_before": count}
        for row, count in zip(report_rows, initial_counts, strict=True)
    ]
    return create_report_df(spark, report_rows, REPORT_SCHEMA)
