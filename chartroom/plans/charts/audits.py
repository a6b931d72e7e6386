"""Data quality checks for chart downloads and stored chart tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    when,
)

from chartroom.functions.dates import chart_week_end
from chartroom.operators.frames import diff
from chartroom.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from chartroom.plans.charts.downloads import (
    CHARTS,
    COUNTRY_WEEKLY,
    REJECTED_DOWNLOADS,
    get_accepted_rows,
    extract_country_code,
    dated,
    filter_chart_downloads,
    get_rejected_rows,
    validate_downloads,
)
from chartroom.runtime import computed_once, is_broadcastable
from chartroom.sources.lake import Lake, read_tables
from chartroom.sources.table import TableSpec

DOWNLOAD_QUARANTINE = TableSpec("quarantine", "chart_downloads", REJECTED_DOWNLOADS)

COUNTRY_WEEK_KEYS = ["country_code", "chart_date"]
ENTRY_KEYS = [*COUNTRY_WEEK_KEYS, "track_id"]

# The publisher's ``previous_rank`` sentinel for a track that was not in last week's chart.
ABSENT = -1


def quarantine_downloads(lake: Lake) -> DataFrame:
    """Quarantine and return all rejected download rows, including those from unrecognized files."""
    validated_df = validate_downloads(
        dated(lake.read("chart_downloads"), *CHARTS.values())
    )
    return (
        lake.table(DOWNLOAD_QUARANTINE)
        .overwrite(get_rejected_rows(validated_df))
        .read()
    )


def find_revisions(downloads_df: DataFrame, country_chart_df: DataFrame) -> DataFrame:
    """Find the tracks that loading the downloads would add, remove or change in a stored chart.

    Only charts present in both inputs are compared. Duplicate entries for a track within a chart
    are aggregated to the best rank and maximum stream count.
    """
    country_downloads_df = filter_chart_downloads(downloads_df, COUNTRY_WEEKLY)
    downloaded_keys_df = country_downloads_df.select(
        extract_country_code().alias("country_code"), "chart_date"
    ).distinct()
    dates = [
        day for (day,) in country_downloads_df.select("chart_date").distinct().collect()
    ]
    country_chart_df = country_chart_df.filter(col("chart_date").isin(dates))
    stored_keys_df = country_chart_df.select(*COUNTRY_WEEK_KEYS).distinct()
    common_keys_df = broadcast_if_small(
        stored_keys_df.join(downloaded_keys_df, COUNTRY_WEEK_KEYS)
    )

    def aggregate_by_track(entries_df: DataFrame) -> DataFrame:
        return (
            entries_df.filter("track_id is not null")
            .join(common_keys_df, COUNTRY_WEEK_KEYS, "left_semi")
            .groupBy(*ENTRY_KEYS)
            .agg(F.min("rank").alias("rank"), F.max("streams").alias("streams"))
        )

    old_df = aggregate_by_track(country_chart_df)
    new_df = aggregate_by_track(
        get_accepted_rows(validate_downloads(country_downloads_df), COUNTRY_WEEKLY)
    )
    return diff(old_df, new_df, ENTRY_KEYS).selectExpr(
        *ENTRY_KEYS,
        "change",
        "old.rank as old_rank",
        "new.rank as new_rank",
        "old.streams as old_streams",
        "new.streams as new_streams",
    )


def find_missing_weeks(
    country_chart_df: DataFrame, global_chart_df: DataFrame
) -> DataFrame:
    """Find each chart's missing Thursdays within the overall date range of the weekly charts.

    ``gap`` is ``inside``, ``before_first`` or ``after_last``, relative to the chart's own range.
    Collecting a chart's distinct dates is safe because there is at most one per calendar day.
    """
    dates_agg = collect_list("chart_date").alias("dates")
    global_dates_df = global_chart_df.select("chart_date").distinct().agg(dates_agg)
    chart_dates_df = (
        country_chart_df.select(col("country_code").alias("chart"), "chart_date")
        .distinct()
        .groupBy("chart")
        .agg(dates_agg)
        .unionByName(global_dates_df.withColumn("chart", lit("global")))
        .withColumns({"first": array_min("dates"), "last": array_max("dates")})
        .transform(computed_once)
    )
    start = chart_week_end(F.min("first"))
    end = F.max("last")
    expected_dates_df = chart_dates_df.agg(
        when(start <= end, sequence(start, end, expr("interval 7 days")))
    )
    gap_type = (
        when(isnull("first") | (col("chart_date") < col("first")), "before_first")
        .when(col("chart_date") > col("last"), "after_last")
        .otherwise("inside")
    )
    return (
        chart_dates_df.withColumn("expected", expected_dates_df.scalar())
        .withColumn("chart_date", explode(array_except("expected", "dates")))
        .select("chart", "chart_date", gap_type.alias("gap"))
    )


def find_previous_rank_errors(country_chart_df: DataFrame) -> DataFrame:
    """Find entries whose ``previous_rank`` differs from the track's stored rank a week earlier.

    Weeks that follow a missing chart cannot be validated and are excluded.
    """
    entries_df = country_chart_df.select(*ENTRY_KEYS, "rank", "previous_rank").filter(
        "track_id is not null and chart_date is not null and rank is not null"
    )
    prior_week_df = entries_df.withColumn("chart_date", date_add("chart_date", 7))
    prior_ranks_df = computed_once(
        prior_week_df.groupBy(*ENTRY_KEYS).agg(
            F.min("rank").alias("expected_rank"), count("*").alias("n")
        )
    )
    key_counts_df = prior_ranks_df.withColumn("chart_date", date_sub("chart_date", 7))
    hot_keys = (
        {}
        if is_broadcastable(entries_df)
        else find_hot_keys(key_counts_df, *ENTRY_KEYS, weight="n")
    )
    return (
        salted_join(entries_df, prior_ranks_df.drop("n"), ENTRY_KEYS, "left", hot_keys)
        .fillna({"expected_rank": ABSENT})
        .filter("previous_rank != expected_rank")
        .join(
            broadcast_if_small(prior_ranks_df.select(*COUNTRY_WEEK_KEYS).distinct()),
            COUNTRY_WEEK_KEYS,
        )
        .distinct()
    )


def chart_download_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected chart download rows with their rejection reasons."""
    return quarantine_downloads(Lake.sandbox(spark, data_dir)).select(
        "file_name", "downloaded_at", "rank", "uri", "streams", "reason", "bad_fields"
    )


def chart_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the downloaded country charts against the stored charts for the same weeks."""
    return find_revisions(
        *read_tables(spark, data_dir, "chart_downloads", "country_weekly_chart")
    )


def chart_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks missing from each stored weekly chart."""
    return find_missing_weeks(
        *read_tables(spark, data_dir, "country_weekly_chart", "global_weekly_chart")
    )


def chart_previous_rank_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country chart entries with an incorrect ``previous_rank``."""
    return find_previous_rank_errors(
        *read_tables(spark, data_dir, "country_weekly_chart")
    )
