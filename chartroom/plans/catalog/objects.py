"""The raw zone for catalog objects: JSON partitioned by kind and run date, deduplicated by id."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from chartroom import schemas
from chartroom.functions.dates import padded_date
from chartroom.operators.frames import union_all
from chartroom.operators.merge import get_latest_per_key
from chartroom.plans.catalog.responses import (
    REJECTED_RESPONSES,
    catalog_artists,
    listed_objects,
    requested_tracks,
)
from chartroom.runtime import run_concurrently, spread
from chartroom.sources.formats import JSON_OBJECTS
from chartroom.sources.lake import Lake
from chartroom.sources.table import TableSpec
from chartroom.sources.tables import BY_RUN_DATE, TABLES_BY_NAME

# Schema of a raw zone record. Only tracks have an album_id.
OBJECT_METADATA = schemas.struct(
    run_date=schemas.DATE,
    id=schemas.STRING,
    album_id=schemas.STRING,
    response_id=schemas.LONG,
    writes=schemas.LONG,
)
RAW_OBJECT = schemas.struct(OBJECT_METADATA, object=schemas.STRING)

# API object fields whose shape or type differs from the table columns derived from them.
NESTED_FIELDS = {
    "external_urls": schemas.struct(web=schemas.STRING),
    "followers": schemas.struct(total=schemas.LONG, href=schemas.STRING),
    "release_date": schemas.STRING,
}


@dataclass(frozen=True)
class ObjectKind:
    """A kind of catalog object, with its source endpoint, extract function and target table."""

    name: str
    endpoint: str
    table_name: str
    extract: Callable[[DataFrame], DataFrame] = listed_objects
    accumulates: bool = False

    @property
    def raw(self) -> TableSpec:
        """The raw zone table spec for this kind."""
        return TableSpec("raw", self.name, RAW_OBJECT, BY_RUN_DATE, JSON_OBJECTS)

    @property
    def quarantine(self) -> TableSpec:
        """The quarantine table spec for this endpoint's rejected responses."""
        return TableSpec("quarantine", self.endpoint, REJECTED_RESPONSES, BY_RUN_DATE)

    def responses(
        self, api_responses: DataFrame, run_dates: Iterable[date]
    ) -> DataFrame:
        """Return this endpoint's responses for the given runs, repartitioned for parsing."""
        run_filter = col("run_date").isin(list(run_dates))
        return spread(
            api_responses.filter((col("endpoint") == self.endpoint) & run_filter)
        )


ARTISTS = ObjectKind(
    "artists", "artist_search", "artist_data", catalog_artists, accumulates=True
)
ALBUMS = ObjectKind("albums", "artist_albums", "album_data")
TRACKS = ObjectKind("tracks", "album_tracks", "track_data", requested_tracks)
AUDIO = ObjectKind("audio_features", "audio_features", "audio_data")
FAMOUS_AUDIO = ObjectKind(
    "global_famous_audio_features",
    "famous_audio",
    "global_famous_audio_data",
    accumulates=True,
)

EXPORTED_KINDS = (ALBUMS, AUDIO, FAMOUS_AUDIO)


def deduplicate_objects(objects: DataFrame) -> DataFrame:
    """Keep the latest object per run date and id, counting its occurrences in ``writes``."""
    latest_objects = get_latest_per_key(
        objects, ["run_date", "id"], ["response_id", "position"], writes=count("*")
    )
    return latest_objects.to(RAW_OBJECT)


def read_as_table(lake: Lake, kind: ObjectKind, run_date: date) -> DataFrame:
    """Parse one run's raw objects with an explicit schema and flatten them to table columns."""
    table_schema = TABLES_BY_NAME[kind.table_name].schema
    derived_cols = {
        "id": col("id"),
        "album_id": col("album_id"),
        "recorded_at": col("run_date"),
        "external_url": col("object.external_urls.web"),
        "followers_total": col("object.followers.total"),
        "followers_href": col("object.followers.href"),
        "release_date": padded_date(col("object.release_date")),
    }
    raw_objects = lake.table(kind.raw).read([(run_date,)], _parsed_schema(table_schema))
    return raw_objects.select(
        *[
            derived_cols.get(name, col(f"object.{name}")).alias(name)
            for name in table_schema.names
        ]
    )


def _parsed_schema(table_schema: StructType) -> StructType:
    field_types = {field.name: field.dataType for field in table_schema} | NESTED_FIELDS
    return schemas.struct(OBJECT_METADATA, object=schemas.struct(**field_types))


def export_objects(
    lake: Lake, run_dates: Sequence[date], kinds: Sequence[ObjectKind]
) -> None:
    """Write the given runs' objects to the raw zone, overwriting those runs' partitions."""
    api_responses = lake.read("api_responses")

    def export_kind(kind: ObjectKind) -> None:
        objects = deduplicate_objects(
            kind.extract(kind.responses(api_responses, run_dates))
        )
        lake.table(kind.raw).replace([(run_date,) for run_date in run_dates], objects)

    run_concurrently(lake.spark, *[partial(export_kind, kind) for kind in kinds])


def read_exported_objects(lake: Lake, kinds: Sequence[ObjectKind]) -> DataFrame:
    """Read raw zone objects as JSON strings. Kind and run date come from the object's directory."""
    kind_dfs = [
        lake.table(kind.raw).read().withColumn("kind", lit(kind.name)) for kind in kinds
    ]
    return union_all(kind_dfs).selectExpr(
        "kind",
        "run_date",
        "id",
        "concat(kind, '/', string(run_date), '/', id, '.json') as path",
        "writes",
        "response_id",
        "object as object_json",
    )


def list_run_dates(lake: Lake) -> list[date]:
    """Return the dates of all catalog runs, oldest first."""
    runs = lake.read("api_responses").select("run_date").distinct()
    return sorted(row.run_date for row in runs.collect())


def catalog_object_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the album and audio objects of all runs to the raw zone and read them back."""
    lake = Lake.sandbox(spark, data_dir)
    export_objects(lake, list_run_dates(lake), EXPORTED_KINDS)
    return read_exported_objects(lake, EXPORTED_KINDS)
