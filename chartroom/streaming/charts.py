"""Streaming updates to the country chart and its per-artist totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartroom import schemas
from chartroom.functions.aggregates import total
from chartroom.plans.analytics.models import track_lead_artists
from chartroom.plans.charts.downloads import (
    COUNTRY_WEEKLY,
    DATED_DOWNLOADS,
    get_accepted_rows,
    filter_chart_downloads,
    get_rejected_rows,
    validate_downloads,
)
from chartroom.runtime import run_concurrently
from chartroom.sources.lake import Lake
from chartroom.sources.table import Receipts, Table, TableSpec
from chartroom.sources.tables import BY_CHART_DATE
from chartroom.streaming.runner import MicroBatch, StreamJob

ARTIST_TOTAL = schemas.struct(
    country_code=schemas.STRING,
    artist_id=schemas.STRING,
    entries=schemas.LONG,
    total_streams=schemas.LONG,
    best_rank=schemas.INT,
    last_date=schemas.DATE,
)

RECEIVED_DOWNLOADS = TableSpec(
    "raw", "streamed_chart_downloads", DATED_DOWNLOADS, BY_CHART_DATE
)
ARTIST_TOTALS = TableSpec("tables", "artist_country_totals", ARTIST_TOTAL)

# Compaction threshold: caps the number of partial aggregates a reader has to combine.
MAX_TOTAL_PARTS = 64


def load_chart_rows(batch: MicroBatch) -> None:
    """Append the batch to the raw table, then rebuild the affected date partitions from that table.

    A download may span batches, and an older version may arrive after its correction, so a
    partition cannot be computed from a single batch.
    """
    downloads_df = filter_chart_downloads(batch.rows, COUNTRY_WEEKLY)
    raw_table, partitions = run_concurrently(
        batch.lake.spark,
        lambda: batch.append(RECEIVED_DOWNLOADS, downloads_df),
        lambda: batch.lake.table(RECEIVED_DOWNLOADS).partitions_of(downloads_df),
    )
    validated_df = validate_downloads(raw_table.read(partitions))
    accepted_df = get_accepted_rows(validated_df, COUNTRY_WEEKLY)
    rejected_df = get_rejected_rows(validated_df)
    run_concurrently(
        batch.lake.spark,
        lambda: batch.replace(COUNTRY_WEEKLY.table_name, partitions, accepted_df),
        lambda: batch.replace(COUNTRY_WEEKLY.quarantine, partitions, rejected_df),
    )


def add_to_artist_totals(batch: MicroBatch) -> None:
    """Add the batch's chart entries to the totals per country and lead artist.

    Each batch appends only its own partial aggregates, which are compacted periodically.
    """
    entries_df = batch.rows.selectExpr(
        "country_code",
        "track_id",
        "1L as entries",
        "streams as total_streams",
        "rank as best_rank",
        "chart_date as last_date",
    )
    lead_artists_df = track_lead_artists(batch.lake.read("track_data"))
    updates_df = (
        _aggregate_totals(entries_df, "track_id")
        .join(lead_artists_df, "track_id")
        .drop("track_id")
    )

    def merge_totals(table: Table, receipt: Receipts) -> None:
        if len(table.locations) < MAX_TOTAL_PARTS:
            table.append(_aggregate_totals(updates_df, "artist_id"), receipt)
        else:
            table.overwrite(
                _aggregate_totals(table.read().unionByName(updates_df), "artist_id"),
                receipt,
            )

    batch.once(ARTIST_TOTALS, merge_totals)


def artist_totals(lake: Lake) -> DataFrame:
    """Return the current totals, one row per country and lead artist."""
    return _aggregate_totals(lake.table(ARTIST_TOTALS).read(), "artist_id")


def _aggregate_totals(partials_df: DataFrame, key: str) -> DataFrame:
    return partials_df.groupBy("country_code", key).agg(
        total("entries").alias("entries"),
        total("total_streams").alias("total_streams"),
        F.min("best_rank").alias("best_rank"),
        F.max("last_date").alias("last_date"),
    )


CHART_LOAD = StreamJob("chart_load", ("chart_downloads",), load_chart_rows)
COUNTRY_TOTALS = StreamJob(
    "country_totals", ("country_weekly_chart",), add_to_artist_totals
)


def stream_chart_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all chart downloads as a stream and return the country chart."""
    return CHART_LOAD.replay(spark, data_dir).read(COUNTRY_WEEKLY.table_name)


def stream_catalog_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the country chart as a stream and return the totals per country and lead artist."""
    return artist_totals(COUNTRY_TOTALS.replay(spark, data_dir))
