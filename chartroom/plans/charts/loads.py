"""Chart ingestion: archive raw files, clean rows, quarantine rejects, overwrite date partitions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, timedelta
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from chartroom.errors import MissingInputError
from chartroom.operators.frames import create_report_df
from chartroom.plans.charts.archive import Downloads, Metrics, Source
from chartroom.plans.charts.downloads import (
    CHARTS,
    COUNTRY_WEEKLY,
    GLOBAL_WEEKLY,
    GLOBAL_YEARLY,
    Chart,
    get_rejected_rows,
    validate_downloads,
)
from chartroom.runtime import run_concurrently, scratch_scope
from chartroom.sources.lake import Lake

# A chart is published, and therefore loaded, two days after its chart date.
PUBLICATION_LAG = timedelta(days=2)

# Backfills commit in batches of this many dates to limit the work lost if a run is interrupted.
DATES_PER_COMMIT = 52

REPORT_SCHEMA = """table_name string, chart_date date, run_date date, files bigint,
    rows_loaded bigint, rows_rejected bigint, rows_replaced bigint"""


def load_chart(
    lake: Lake, chart: Chart, run_date: date, download_dir: str | None = None
) -> Metrics:
    """Load the chart dated two days before ``run_date``, overwriting that date's partition.

    Reads the CSV files in ``download_dir`` if given, otherwise the lake's ``chart_downloads``
    table. Raises ``MissingInputError`` before writing anything if the date has no file.
    """
    chart_date = run_date - PUBLICATION_LAG
    downloads = Downloads(lake, chart, download_dir or lake.read("chart_downloads"))
    metrics_by_date = downloads.delivered(chart_date, chart_date)
    if not metrics_by_date:
        raise MissingInputError(f"no download is named {chart.file_glob(chart_date)}")
    _load_dates(downloads, metrics_by_date)
    return _build_report(lake, chart, [chart_date])[0]


def catch_up_chart(
    lake: Lake,
    chart: Chart,
    source: Source,
    first_run: date = date.min,
    last_run: date = date.max,
    dates_per_commit: int = DATES_PER_COMMIT,
) -> list[Metrics]:
    """Backfill one chart over a range of run dates and return metrics for every downloaded date.

    A date is skipped if its load receipt matches the current download metrics, so a restart
    loads only pending dates and a corrected file triggers a reload of its date.
    """
    downloads = Downloads(lake, chart, source)
    earliest_run = date.min + PUBLICATION_LAG
    start_date, end_date = (
        max(run, earliest_run) - PUBLICATION_LAG for run in (first_run, last_run)
    )
    metrics_by_date = downloads.delivered(start_date, end_date)
    receipts = lake.table(chart.table_name).receipts
    pending_loads = [
        (day, metrics)
        for day, metrics in sorted(metrics_by_date.items())
        if not metrics.items() <= receipts.get(str(day), {}).items()
    ]
    for batch in batched(pending_loads, dates_per_commit):
        with scratch_scope():
            _load_dates(downloads, dict(batch))
    return _build_report(lake, chart, sorted(metrics_by_date))


def backfill_charts(
    lake: Lake,
    source: Source,
    first_run: date = date.min,
    last_run: date = date.max,
    dates_per_commit: int = DATES_PER_COMMIT,
) -> DataFrame:
    """Backfill all three chart tables concurrently and return one report row per table and date."""
    jobs = [
        partial(
            catch_up_chart, lake, chart, source, first_run, last_run, dates_per_commit
        )
        for chart in CHARTS.values()
    ]
    report_rows = [
        row for report in run_concurrently(lake.spark, *jobs) for row in report
    ]
    return create_report_df(lake.spark, report_rows, REPORT_SCHEMA)


def _load_dates(downloads: Downloads, metrics_by_date: Mapping[date, Metrics]) -> None:
    """Load a batch of dates into all zones, updating the target table last in a single commit."""
    lake, chart = downloads.lake, downloads.chart
    target_table = lake.table(chart.table_name)
    partitions = {day: chart.stored_partition(day) for day in metrics_by_date}
    validated_df = validate_downloads(downloads.rows(metrics_by_date))

    def quarantine_rejected_rows() -> None:
        lake.table(chart.quarantine).replace(
            [(day,) for day in metrics_by_date], get_rejected_rows(validated_df)
        )

    cleaned_df, partition_counts, *_ = run_concurrently(
        lake.spark,
        lambda: downloads.publish_cleaned(metrics_by_date, validated_df),
        lambda: target_table.read(partitions.values())
        .groupBy("chart_date")
        .count()
        .collect(),
        lambda: downloads.keep_raw(metrics_by_date, validated_df),
        quarantine_rejected_rows,
    )
    replaced_counts = {(value,): row_count for value, row_count in partition_counts}
    receipts = {}
    for day, metrics in metrics_by_date.items():
        # Preserve ``rows_replaced`` from a date's first load across later reloads.
        initial_receipt = {"rows_replaced": replaced_counts.get(partitions[day], 0)}
        receipts[str(day)] = (
            target_table.receipts.get(str(day), initial_receipt) | metrics
        )
    target_table.replace(partitions.values(), cleaned_df, receipts)


def _build_report(lake: Lake, chart: Chart, dates: list[date]) -> list[Metrics]:
    receipts = lake.table(chart.table_name).receipts
    return [
        {
            "table_name": chart.table_name,
            "chart_date": day,
            "run_date": day + PUBLICATION_LAG,
        }
        | receipts[str(day)]
        for day in dates
    ]


def _load_and_read_table(spark: SparkSession, data_dir: str, chart: Chart) -> DataFrame:
    lake = Lake.sandbox(spark, data_dir)
    catch_up_chart(lake, chart, lake.read("chart_downloads"))
    return lake.read(chart.table_name)


def country_weekly_chart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country weekly chart table after overwriting each downloaded week."""
    return _load_and_read_table(spark, data_dir, COUNTRY_WEEKLY)


def global_weekly_chart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global weekly chart table after overwriting each downloaded week."""
    return _load_and_read_table(spark, data_dir, GLOBAL_WEEKLY)


def global_yearly_chart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global daily chart history after overwriting each downloaded date."""
    return _load_and_read_table(spark, data_dir, GLOBAL_YEARLY)


def chart_backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all downloads and report rows loaded, rejected and replaced per table and date."""
    lake = Lake.sandbox(spark, data_dir)
    return backfill_charts(lake, lake.read("chart_downloads"))
