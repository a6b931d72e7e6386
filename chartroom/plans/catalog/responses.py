"""Parse catalog API responses: extract their objects and classify invalid responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    from_json,
    get_json_object,
    isnotnull,
    lit,
    posexplode,
    split,
    struct,
    transform,
    when,
)

from chartroom import schemas
from chartroom.functions.payloads import is_valid_json, parse_json_array
from chartroom.operators.frames import filter_on_computed_column

# Maps the JSON path of the list in a response body to the endpoints that use that path.
LIST_PATHS = {
    "artists.items": ("artist_search",),
    "items": ("artist_albums",),
    "albums": ("album_tracks",),
    "audio_features": ("audio_features", "famous_audio"),
}

ALBUM_WITH_TRACKS = "struct<tracks: struct<items: array<string>>>"

# The minimal schema needed to validate a list element.
ELEMENT_ID_SCHEMA = (
    "struct<id: string, tracks: struct<items: array<struct<id: string>>>>"
)

STATUS_OK = 200

# An artist belongs to the catalog if it has one of these genres (exact match).
CATALOG_GENRES = (
    "k-pop",
    "k-pop girl group",
    "k-pop boy group",
    "k-rap",
    "korean r&b",
    "korean pop",
    "korean ost",
    "korean city pop",
    "classic k-pop",
    "korean singer-songwriter",
)

REJECTED_RESPONSES = schemas.struct(
    schemas.API_RESPONSES, reason=schemas.STRING, bad_count=schemas.INT
)


def parse_response_list(element_schema: str | None = None) -> Column:
    """Parse the list in a response body; return null if the call failed or the body is invalid.

    Elements are JSON strings, which preserve unknown fields, or structs if ``element_schema`` is
    given. Falls back to per-element parsing only if the list as a whole does not match the schema.
    """
    body, endpoint_cases = col("body"), []
    for path, endpoints in LIST_PATHS.items():
        elements = parse_json_array(body, path)
        if element_schema:
            fallback = transform(
                elements, lambda json_str: from_json(json_str, element_schema)
            )
            elements = coalesce(parse_json_array(body, path, element_schema), fallback)
        endpoint_cases.append(when(col("endpoint").isin(*endpoints), elements))
    return when(col("status_code") == STATUS_OK, coalesce(*endpoint_cases))


def zip_with_requested_ids(elements: Column) -> Column:
    """Pair each ``requested_id`` with the ``answer`` at the same position; either may be null."""
    requested_ids = coalesce(split("requested_ids", ","), array()).alias("requested_id")
    return arrays_zip(requested_ids, coalesce(elements, array()).alias("answer"))


def _with_id(objects: DataFrame) -> DataFrame:
    return filter_on_computed_column(
        objects, "id", get_json_object("object", "$.id"), isnotnull
    )


def listed_objects(responses: DataFrame) -> DataFrame:
    """Return one row per list element that has an ``id``, with its JSON string as ``object``.

    Sorting by ``response_id`` and then ``position`` gives the arrival order.
    """
    elements = posexplode(parse_response_list()).alias("position", "object")
    return _with_id(responses.select("run_date", "response_id", elements))


def catalog_artists(responses: DataFrame) -> DataFrame:
    """Extract only artists with a catalog genre, since searches also return inexact matches."""
    genres = from_json("object", "genres array<string>")["genres"]
    return listed_objects(responses).filter(
        arrays_overlap(genres, lit(list(CATALOG_GENRES)))
    )


def album_tracks(responses: DataFrame) -> DataFrame:
    """Extract each album's tracks that have an ``id``, in the format of :func:`listed_objects`.

    ``album_id`` is the id requested at the album's position, even if the album's own id differs,
    and is null if no id was requested at that position.
    """
    albums = posexplode(
        zip_with_requested_ids(parse_response_list(ALBUM_WITH_TRACKS))
    ).alias("position", "album")
    tracks = posexplode("album.answer.tracks.items").alias("slot", "object")
    return _with_id(
        responses.select("run_date", "response_id", albums)
        .select("*", col("album.requested_id").alias("album_id"), tracks)
        .withColumn("position", struct("position", "slot"))
        .drop("album", "slot")
    )


def requested_tracks(responses: DataFrame) -> DataFrame:
    """Extract the tracks that can be matched to a requested album."""
    return album_tracks(responses).filter("album_id is not null")


def find_rejected_responses(responses: DataFrame) -> DataFrame:
    """Return the full responses that fail validation, with the first ``reason`` that applies.

    The reasons are ``bad_status``, ``bad_json``, ``no_list`` and ``bad_elements``. The last means
    that ``bad_count`` elements are null or lack an id (for ``album_tracks``, a track list); the
    valid elements of such a response are still loaded.
    """

    def is_invalid_element(element: Column) -> Column:
        missing_tracks = element["tracks"]["items"].isNull()
        missing_id = element["id"].isNull()
        return when(col("endpoint") == "album_tracks", missing_tracks).otherwise(
            missing_id
        )

    reason = (
        when(isnotnull("bad_count"), "bad_elements")
        .when(~col("status_code").eqNullSafe(STATUS_OK), "bad_status")
        .when(~is_valid_json(col("body")), "bad_json")
        .otherwise("no_list")
    )
    bad_count = array_size(
        F.filter(parse_response_list(ELEMENT_ID_SCHEMA), is_invalid_element)
    )
    rejects = filter_on_computed_column(
        responses, "bad_count", bad_count, lambda count: ~count.eqNullSafe(0)
    )
    return rejects.withColumn("reason", reason)
