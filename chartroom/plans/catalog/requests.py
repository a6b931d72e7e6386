"""Build the lists of ids that the fetcher requests from the catalog API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    expr,
    inline_outer,
    isnotnull,
    lit,
    sort_array,
    transform,
)

from chartroom.operators.ranking import number_rows
from chartroom.plans.catalog.responses import (
    ELEMENT_ID_SCHEMA,
    zip_with_requested_ids,
    parse_response_list,
)
from chartroom.runtime import spread
from chartroom.sources.lake import read_tables

# Maximum batch size for each endpoint that accepts a list of ids.
IDS_PER_REQUEST = {"album_tracks": 20, "audio_features": 100, "famous_audio": 100}

# A track is famous once it has reached this rank or better in the global weekly chart.
FAMOUS_RANK_THRESHOLD = 10


def select_famous_tracks(weekly_chart: DataFrame) -> DataFrame:
    """Select up to one batch of famous tracks, taking the smallest ids to stay deterministic."""
    return (
        weekly_chart.filter(
            (col("rank") <= FAMOUS_RANK_THRESHOLD) & isnotnull("track_id")
        )
        .select("track_id")
        .distinct()
        .orderBy("track_id")
        .limit(IDS_PER_REQUEST["famous_audio"])
    )


def build_request_batches(ids_to_fetch: DataFrame) -> DataFrame:
    """Group distinct (``endpoint``, ``id``) rows into numbered batches of comma-separated ids.

    Only the last batch of each endpoint can be partial.
    """
    batch_sizes = create_map(
        *[lit(part) for entry in IDS_PER_REQUEST.items() for part in entry]
    )
    return (
        number_rows(ids_to_fetch, ["endpoint"], "id")
        .withColumn("size", batch_sizes[col("endpoint")])
        .groupBy("endpoint", expr("position div size").alias("batch_no"))
        .agg(
            count("*").cast("int").alias("id_count"),
            array_join(sort_array(collect_list("id")), ",").alias("ids"),
        )
    )


def find_ids_to_refetch(api_responses: DataFrame) -> DataFrame:
    """Return the ids requested in each run for which no attempt returned an element."""
    attempts = zip_with_requested_ids(
        transform(parse_response_list(ELEMENT_ID_SCHEMA), isnotnull)
    )
    return (
        spread(api_responses.filter(col("endpoint").isin(*IDS_PER_REQUEST)))
        .select("run_date", "endpoint", inline_outer(attempts))
        .filter("requested_id != ''")
        .groupBy("run_date", "endpoint", "requested_id")
        .agg(count("*").alias("attempts"), count_if("answer").alias("successes"))
        .filter("successes = 0")
        .drop("successes")
    )


def catalog_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request batches for every album's tracks and every track's audio features."""
    albums, tracks = read_tables(spark, data_dir, "album_data", "track_data")
    return build_request_batches(
        albums.selectExpr("'album_tracks' as endpoint", "id").unionByName(
            tracks.selectExpr("'audio_features' as endpoint", "id")
        )
    )


def catalog_refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the album and track ids that each run needs to refetch."""
    return find_ids_to_refetch(*read_tables(spark, data_dir, "api_responses"))


def famous_track_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the famous track ids to fetch for the weekly audio feature snapshot."""
    return select_famous_tracks(*read_tables(spark, data_dir, "global_weekly_chart"))
