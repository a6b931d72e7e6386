"""Track metrics for the country charts: chart runs, geographic spread and distinct counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_diff,
    date_format,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    min_by,
    sort_array,
    struct,
    when,
)

from chartroom.sources.lake import Lake, read_tables
from chartroom.sources.table import TableSpec

REACH_SKETCHES = TableSpec("analytics", "chart_reach_sketches")

# 2^14 registers give a standard error of 0.8% using at most 16 KB per sketch.
SKETCH_BITS = 14

# Label for totals across all countries or all months in the reach report.
ALL = "ALL"


def filter_valid_entries(country_chart: DataFrame) -> DataFrame:
    """Return entries with a non-null track ID and chart date."""
    return country_chart.filter("track_id is not null and chart_date is not null")


def compute_chart_runs(country_chart: DataFrame) -> DataFrame:
    """Sessionize entries into runs per track and country. A gap of over a week ends a run.

    Entries are deduplicated by date first, so each window partition is bounded by the number
    of chart dates.
    """
    partition_keys = ("country_code", "track_id")
    window = Window.partitionBy(*partition_keys).orderBy("chart_date")
    is_reentry = date_diff("chart_date", lag("chart_date").over(window)) > 7
    return (
        filter_valid_entries(country_chart)
        .groupBy(*partition_keys, "chart_date")
        .agg(F.min("rank").alias("rank"))
        .withColumn("run_no", (count_if(is_reentry).over(window) + 1).cast("int"))
        .groupBy(*partition_keys, "run_no")
        .agg(
            F.min("chart_date").alias("first_date"),
            F.max("chart_date").alias("last_date"),
            count("*").alias("weeks"),
            min_by("rank", "chart_date").alias("entry_rank"),
            F.min("rank").alias("best_rank"),
        )
    )


def compute_country_spread(country_chart: DataFrame) -> DataFrame:
    """Compute each track's debut countries, mean delay to chart by country, and peak-reach week."""
    entries = filter_valid_entries(country_chart)
    first_date = F.min("arrival").over(Window.partitionBy("track_id"))
    debut_country = when(col("arrival") == col("first_date"), col("country_code"))
    debut_stats = (
        entries.groupBy("track_id", "country_code")
        .agg(F.min("chart_date").alias("arrival"))
        .withColumn("first_date", first_date)
        .groupBy("track_id", "first_date")
        .agg(
            sort_array(collect_list(debut_country)).alias("first_countries"),
            count("*").alias("countries"),
            avg(date_diff("arrival", "first_date")).alias("mean_delay_days"),
        )
    )
    reach_desc_date_asc = struct(-col("reach"), "chart_date")
    peak_reach = (
        entries.groupBy("track_id", "chart_date")
        .agg(count_distinct("country_code").alias("reach"))
        .groupBy("track_id")
        .agg(
            F.max("reach").alias("widest_reach"),
            min_by("chart_date", reach_desc_date_asc).alias("widest_date"),
        )
    )
    return debut_stats.join(peak_reach, "track_id")


def build_reach_sketches(country_chart: DataFrame) -> DataFrame:
    """Count entries and build a HyperLogLog sketch of track IDs per country and month."""
    month = date_format("chart_date", "yyyy-MM").alias("chart_month")
    return (
        filter_valid_entries(country_chart)
        .groupBy("country_code", month)
        .agg(
            count("*").alias("entries"),
            hll_sketch_agg("track_id", SKETCH_BITS).alias("tracks"),
        )
    )


def store_reach_sketches(lake: Lake) -> DataFrame:
    """Rebuild the sketches from the country chart, overwrite the sketch table and read it back."""
    sketches = build_reach_sketches(lake.read("country_weekly_chart"))
    return lake.table(REACH_SKETCHES).overwrite(sketches).read()


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct tracks per country and month, with subtotals and a grand total.

    Only the sketches are read, so new ones can be added without rescanning the charts.
    """
    return (
        sketches.cube("country_code", "chart_month")
        .agg(
            F.sum("entries").alias("entries"),
            hll_sketch_estimate(hll_union_agg("tracks")).alias("approx_tracks"),
        )
        .fillna(ALL, ["country_code", "chart_month"])
    )


def track_chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive chart weeks for each track and country."""
    return compute_chart_runs(*read_tables(spark, data_dir, "country_weekly_chart"))


def track_country_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how quickly and widely each charting track spread across countries."""
    return compute_country_spread(*read_tables(spark, data_dir, "country_weekly_chart"))


def approx_chart_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of charting tracks per country, per month and overall."""
    return reach(store_reach_sketches(Lake.sandbox(spark, data_dir)))
