"""Archive raw chart downloads and one cleaned dataset per date at deterministic paths.

::

    raw_data/chart/2023-07-06/regional-kr-weekly-2023-07-06.csv
    transformed_data/chart/2023-07-06/country-weekly-2023-07-06.csv/part-00000.csv
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    regexp_extract,
    split_part,
)

from chartroom import schemas
from chartroom.functions.aggregates import total
from chartroom.operators.frames import create_report_df, union_all
from chartroom.plans.charts.downloads import (
    CHARTS,
    Chart,
    get_accepted_rows,
    dated,
    summarize_downloads,
    filter_chart_downloads,
    validate_downloads,
)
from chartroom.runtime import run_concurrently
from chartroom.sources.chart_files import list_files, read_chart_files
from chartroom.sources.formats import CSV_WITH_HEADER
from chartroom.sources.lake import Lake
from chartroom.sources.published import (
    publish_bytes,
    publish_csv_files,
    publish_csv_folders,
)

RAW_ZONE = "raw_data/chart"
CLEANED_ZONE = "transformed_data/chart"

LISTING_SCHEMA = """path string, zone string, chart_date date, row_count bigint,
    source_rows bigint, total_streams bigint"""

# Download source: a DataFrame with the ``chart_downloads`` schema, or a directory of CSV files.
Source = DataFrame | str
Metrics = dict[str, Any]


@dataclass(frozen=True)
class Downloads:
    """Reads and archives one chart's downloads. Files with non-matching names are never opened."""

    lake: Lake
    chart: Chart
    source: Source

    def delivered(
        self, first: date = date.min, last: date = date.max
    ) -> dict[date, Metrics]:
        """Return metrics for each chart date in the range that has a file, even an empty one."""
        in_range = col("chart_date").between(str(first), str(last))
        if isinstance(self.source, DataFrame):
            return _collect_metrics_by_date(
                summarize_downloads(
                    self.rows([first] if first == last else ()).filter(in_range)
                )
            )
        last_download = F.max("downloaded_at").cast("string").alias("last_download")
        files_by_date = self._files(()).filter(in_range).groupBy("chart_date")
        file_metrics = _collect_metrics_by_date(
            files_by_date.agg(count("*").alias("files"), last_download)
        )
        row_metrics = (
            _collect_metrics_by_date(summarize_downloads(self.rows(file_metrics)))
            if file_metrics
            else {}
        )
        zero_counts = {"rows_loaded": 0, "rows_rejected": 0}
        return {
            day: row_metrics.get(day, zero_counts) | metrics
            for day, metrics in file_metrics.items()
        }

    def rows(self, dates: Collection[date]) -> DataFrame:
        """Return the downloaded rows for ``dates`` (all if empty), with ``chart_date`` added."""
        df = self.source
        if not isinstance(df, DataFrame):
            df = read_chart_files(self.lake.spark, df, self.chart.file_glob(*dates))
        elif len(dates) == 1:
            df = df.filter(col("file_name").endswith(f"{min(dates)}.csv"))
        df = filter_chart_downloads(df, self.chart)
        return df.filter(col("chart_date").isin(*dates)) if dates else df

    def keep_raw(self, dates: Collection[date], validated_df: DataFrame) -> None:
        """Write the files for ``dates`` to the raw zone.

        Files are copied byte for byte, or rebuilt from the latest download for a DataFrame source.
        """
        path = concat_ws("/", lit(RAW_ZONE), "chart_date", "file_name").alias("path")
        if isinstance(self.source, DataFrame):
            latest_df = validated_df.filter("reason is distinct from 'superseded'")
            publish_csv_files(
                latest_df.select(path, *schemas.CHART_FILE.names), self.lake.root
            )
        else:
            publish_bytes(self._files(dates).select(path, "content"), self.lake.root)

    def publish_cleaned(
        self, dates: Collection[date], validated_df: DataFrame
    ) -> DataFrame:
        """Write the accepted rows for ``dates`` to the cleaned zone and read them back."""
        template = f"{CLEANED_ZONE}/%s/{self.chart.kind}-%s.csv"
        root = self.lake.root
        paths = [template % (day, day) for day in dates]
        date_col = col("chart_date").cast("string")
        accepted_df = get_accepted_rows(validated_df, self.chart)
        accepted_df = accepted_df.withColumn(
            "path", format_string(template, date_col, date_col)
        )
        publish_csv_folders(accepted_df, root, paths)
        reader = self.lake.spark.read.schema(self.chart.cleaned_schema)
        return CSV_WITH_HEADER.read(reader, [(root / path).literal for path in paths])

    def _files(self, dates: Collection[date]) -> DataFrame:
        files_df = list_files(
            self.lake.spark, self.source, self.chart.file_glob(*dates)
        )
        return filter_chart_downloads(files_df, self.chart)


def _collect_metrics_by_date(metrics_df: DataFrame) -> dict[date, Metrics]:
    records = [row.asDict() for row in metrics_df.collect()]
    return {record.pop("chart_date"): record for record in records}


def archive_charts(
    lake: Lake, source: Source, first: date = date.min, last: date = date.max
) -> None:
    """Write raw and cleaned files for all charts in a chart date range, without loading tables."""

    def archive_downloads(downloads: Downloads) -> None:
        if dates := downloads.delivered(first, last):
            validated_df = validate_downloads(downloads.rows(dates))
            steps = (downloads.keep_raw, downloads.publish_cleaned)
            run_concurrently(
                lake.spark, *[partial(step, dates, validated_df) for step in steps]
            )

    jobs = [
        partial(archive_downloads, Downloads(lake, chart, source))
        for chart in CHARTS.values()
    ]
    run_concurrently(lake.spark, *jobs)


def list_archive(lake: Lake) -> DataFrame:
    """List each archive path with summary statistics of its CSV records."""
    listing_dfs = [create_report_df(lake.spark, [], LISTING_SCHEMA)]
    if (lake.root / RAW_ZONE).exists():
        listing_dfs.append(_list_raw_zone(lake))
    if (lake.root / CLEANED_ZONE).exists():
        listing_dfs.append(_list_cleaned_zone(lake))
    return union_all(listing_dfs)


def _list_raw_zone(lake: Lake) -> DataFrame:
    zone = (lake.root / RAW_ZONE).path
    pattern = "*/*.csv"
    # Add a placeholder row per file so that files with no records are still listed.
    files_df = list_files(lake.spark, zone, pattern).select("file_name")
    records_df = read_chart_files(lake.spark, zone, pattern).withColumn(
        "record", lit(1)
    )
    rows_by_file = union_all([files_df, records_df]).groupBy("file_name")
    counts_df = rows_by_file.agg(
        count("record").alias("row_count"),
        count_if(col("source") != "").alias("source_rows"),
    )
    path = concat_ws("/", lit(RAW_ZONE), "chart_date", "file_name")
    listing_df = dated(counts_df, *CHARTS.values()).withColumns(
        {"path": path, "zone": lit("raw")}
    )
    return listing_df.drop("file_name")


def _list_cleaned_zone(lake: Lake) -> DataFrame:
    zone = lake.root / CLEANED_ZONE
    path = regexp_extract(
        "_metadata.file_path", f"({CLEANED_ZONE}/[^/]+/[^/]+)/[^/]+$", 1
    )
    files_df = lake.spark.read.format("binaryFile").load(f"{zone.literal}/*/*.csv")
    dfs = [files_df.select(path.alias("path"))]
    for chart in CHARTS.values():
        if zone.last_child(pattern := f"*/{chart.kind}-*.csv"):
            reader = lake.spark.read.schema(chart.cleaned_schema)
            records_df = CSV_WITH_HEADER.read(reader, [f"{zone.literal}/{pattern}"])
            dfs.append(
                records_df.select(path.alias("path"), "streams", lit(1).alias("record"))
            )
    date_col = split_part("path", lit("/"), lit(-2)).cast("date")
    return (
        union_all(dfs)
        .groupBy("path")
        .agg(
            count("record").alias("row_count"), total("streams").alias("total_streams")
        )
        .withColumns(
            {"zone": lit("cleaned"), "chart_date": date_col, "source_rows": lit(0)}
        )
    )


def chart_file_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all downloads twice to exercise idempotency, then return the archive listing."""
    lake = Lake.sandbox(spark, data_dir)
    for _ in range(2):
        archive_charts(lake, lake.read("chart_downloads"))
    return list_archive(lake)
