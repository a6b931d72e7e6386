"""Data quality checks on API responses and the stored catalog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, explode, from_json, lit
from pyspark.sql.types import StructType

from chartroom import schemas
from chartroom.defaults import CATALOG_RUN_DATE
from chartroom.functions.credits import credited_ids
from chartroom.operators.frames import diff, union_all
from chartroom.plans.catalog.objects import TRACKS, deduplicate_objects
from chartroom.plans.catalog.responses import (
    REJECTED_RESPONSES,
    album_tracks,
    find_rejected_responses,
)
from chartroom.runtime import spread
from chartroom.sources.lake import Lake, read_tables
from chartroom.sources.table import TableSpec

RESPONSE_QUARANTINE = TableSpec("quarantine", "api_responses", REJECTED_RESPONSES)

COMPARED_TRACK_FIELDS = ("name", "duration_ms", "explicit", "available_markets")


def quarantine_responses(lake: Lake) -> DataFrame:
    """Quarantine and return the rejected responses of all runs and endpoints."""
    rejects = find_rejected_responses(spread(lake.read("api_responses")))
    return lake.table(RESPONSE_QUARANTINE).overwrite(rejects).read()


def diff_tracks(
    api_responses: DataFrame, track_data: DataFrame, run_date: date
) -> DataFrame:
    """Return the tracks a run would add, remove or change, for review before the overwrite."""
    compared_schema = StructType(
        [schemas.TRACK[name] for name in COMPARED_TRACK_FIELDS]
    )
    incoming_tracks = (
        deduplicate_objects(album_tracks(TRACKS.responses(api_responses, [run_date])))
        .select("id", from_json("object", compared_schema).alias("track"))
        .select("id", "track.*")
    )
    return diff(
        track_data.select("id", *COMPARED_TRACK_FIELDS), incoming_tracks, ["id"]
    ).selectExpr(
        "id", "change", "changed_fields", "old.name as old_name", "new.name as new_name"
    )


def find_orphan_ids(
    track_data: DataFrame,
    album_data: DataFrame,
    artist_data: DataFrame,
    audio_data: DataFrame,
) -> DataFrame:
    """Return the missing ids and their referencing row counts per referential integrity check."""
    primary_key = col("id")
    album_id = col("album_id")
    artist_id = explode(credited_ids())
    checks = {
        "track_album": (
            _select_ids(track_data, album_id),
            _select_ids(album_data, primary_key),
        ),
        "track_artist": (
            _select_ids(track_data, artist_id),
            _select_ids(artist_data, primary_key),
        ),
        "album_artist": (
            _select_ids(album_data, artist_id),
            _select_ids(artist_data, primary_key),
        ),
        "track_audio": (
            _select_ids(track_data, primary_key),
            _select_ids(audio_data, primary_key),
        ),
        "audio_track": (
            _select_ids(audio_data, primary_key),
            _select_ids(track_data, primary_key),
        ),
        "album_tracks": (
            _select_ids(album_data, primary_key),
            _select_ids(track_data, album_id),
        ),
    }
    # A single aggregation replaces six anti joins and combines hot keys before the shuffle.
    tagged_ids = union_all(
        ids.withColumns({"check_name": lit(name), "present": lit(is_present)})
        for name, sides in checks.items()
        for ids, is_present in zip(sides, (False, True), strict=True)
    )
    return (
        tagged_ids.groupBy("check_name", "missing_id")
        .agg(count("*").alias("referrers"), bool_or("present").alias("present"))
        .filter("not present")
        .drop("present")
    )


def _select_ids(df: DataFrame, id_col: Column) -> DataFrame:
    return df.select(id_col.alias("missing_id"))


def api_response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the API responses that failed, are malformed or contain invalid elements."""
    return quarantine_responses(Lake.sandbox(spark, data_dir)).select(
        "response_id", "run_date", "endpoint", "status_code", "reason", "bad_count"
    )


def catalog_track_changes(
    spark: SparkSession, data_dir: str, run_date: date = CATALOG_RUN_DATE
) -> DataFrame:
    """Return the differences between one catalog run's tracks and the stored tracks."""
    return diff_tracks(
        *read_tables(spark, data_dir, "api_responses", "track_data"), run_date
    )


def catalog_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orphaned id references across the four catalog tables."""
    return find_orphan_ids(
        *read_tables(
            spark, data_dir, "track_data", "album_data", "artist_data", "audio_data"
        )
    )
