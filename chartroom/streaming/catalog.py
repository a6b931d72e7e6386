"""Streaming ingestion of artist search responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json

from chartroom import schemas
from chartroom.operators.merge import get_latest_per_key
from chartroom.plans.catalog.objects import ARTISTS
from chartroom.plans.catalog.responses import (
    REJECTED_RESPONSES,
    catalog_artists,
    find_rejected_responses,
)
from chartroom.runtime import run_concurrently
from chartroom.sources.table import Receipts, Table, TableSpec
from chartroom.sources.tables import BY_RUN_DATE
from chartroom.streaming.runner import MicroBatch, StreamJob

ARTIST_PROFILE_SCHEMA = schemas.struct(
    name=schemas.STRING, genres=schemas.STRING_ARRAY, popularity=schemas.INT
)
ARTIST_SEARCH_SCHEMA = schemas.struct(
    ARTIST_PROFILE_SCHEMA, followers=schemas.struct(total=schemas.LONG)
)
SNAPSHOT_SCHEMA = schemas.struct(
    schemas.struct(run_date=schemas.DATE, id=schemas.STRING, response_id=schemas.LONG),
    ARTIST_PROFILE_SCHEMA,
    followers_total=schemas.LONG,
    position=schemas.INT,
)

ARTIST_SNAPSHOTS = TableSpec("tables", "artist_snapshots", SNAPSHOT_SCHEMA, BY_RUN_DATE)
REJECTED_SEARCHES = TableSpec(
    "quarantine", "streamed_artist_search", REJECTED_RESPONSES
)


def ingest_artists(batch: MicroBatch) -> None:
    """Upsert the latest record per run date and artist, and quarantine malformed responses."""
    searches_df = batch.rows.filter(col("endpoint") == ARTISTS.endpoint)
    updates_df = (
        catalog_artists(searches_df)
        .withColumn("artist", from_json("object", ARTIST_SEARCH_SCHEMA))
        .select("*", "artist.*")
        .withColumn("followers_total", col("followers.total"))
        .select(*SNAPSHOT_SCHEMA.names)
    )

    def upsert_snapshots(table: Table, receipt: Receipts) -> None:
        partitions = table.partitions_of(searches_df)
        combined_df = table.read(partitions).unionByName(updates_df)
        latest_df = get_latest_per_key(
            combined_df, ["run_date", "id"], ["response_id", "position"]
        )
        table.replace(partitions, latest_df, receipt)

    run_concurrently(
        batch.lake.spark,
        lambda: batch.once(ARTIST_SNAPSHOTS, upsert_snapshots),
        lambda: batch.append(REJECTED_SEARCHES, find_rejected_responses(searches_df)),
    )


ARTIST_INGEST = StreamJob("artist_ingest", ("api_responses",), ingest_artists)


def stream_artist_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all responses as a stream and return the artist snapshots per run date."""
    return (
        ARTIST_INGEST.replay(spark, data_dir)
        .table(ARTIST_SNAPSHOTS)
        .read()
        .drop("position")
    )
