"""Load catalog runs into quarantine and the raw zone, then into the target table.

The artist and famous track tables are append-only, with one snapshot per run. The album, track
and audio feature tables are overwritten by each run.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get_json_object, lit

from chartroom.defaults import CATALOG_RUN_DATE
from chartroom.errors import MissingInputError
from chartroom.functions.payloads import is_valid_json
from chartroom.operators.frames import create_report_df
from chartroom.plans.catalog.objects import (
    ALBUMS,
    ARTISTS,
    AUDIO,
    FAMOUS_AUDIO,
    RAW_OBJECT,
    TRACKS,
    ObjectKind,
    deduplicate_objects,
    read_as_table,
    list_run_dates,
)
from chartroom.plans.catalog.requests import select_famous_tracks
from chartroom.plans.catalog.responses import (
    REJECTED_RESPONSES,
    listed_objects,
    find_rejected_responses,
)
from chartroom.runtime import run_concurrently, observe_metrics
from chartroom.sources.lake import Lake
from chartroom.sources.object_files import read_object_files

log = logging.getLogger(__name__)

CATALOG_KINDS = {kind.name: kind for kind in (ARTISTS, ALBUMS, TRACKS, AUDIO)}

REPORT_SCHEMA = "run_date date, table_name string, objects bigint, rows_loaded bigint, table_rows bigint"

Metrics = dict[str, int]


def load_objects(
    lake: Lake, kind: ObjectKind, run_date: date, required: bool = False
) -> Metrics:
    """Load one kind of object from one run's API responses and return the load metrics.

    Loads into append-only tables are idempotent: reloading a run is a no-op. If ``required`` is
    set, a run with no objects fails and leaves the table unchanged.
    """
    responses = kind.responses(lake.read("api_responses"), [run_date])
    objects = deduplicate_objects(kind.extract(responses))
    return _load(
        lake, kind, run_date, objects, find_rejected_responses(responses), required
    )


def load_object_files(
    lake: Lake, kind: ObjectKind, run_date: date, object_dir: str
) -> Metrics:
    """Like :func:`load_objects`, but read one JSON file per object and fail if none is valid.

    The small files are only read here; they are compacted into large files in the raw zone.
    """
    files = read_object_files(lake.spark, object_dir, kind.name, run_date)
    is_valid = is_valid_json(col("object"))
    objects = files.filter(is_valid).withColumns(
        {"album_id": get_json_object("object", "$.album_id"), "writes": lit(1)}
    )
    rejects = files.filter(~is_valid).selectExpr(
        "run_date", "id as requested_ids", "object as body", "'bad_json' as reason"
    )
    rebalanced = objects.to(RAW_OBJECT).hint("rebalance")
    return _load(
        lake, kind, run_date, rebalanced, rejects.to(REJECTED_RESPONSES), required=True
    )


def _load(
    lake: Lake,
    kind: ObjectKind,
    run_date: date,
    objects: DataFrame,
    rejects: DataFrame,
    required: bool,
) -> Metrics:
    table = lake.table(kind.table_name)
    partitions = [(run_date,)]
    if kind.accumulates and str(run_date) in table.receipts:
        return table.receipts[str(run_date)]

    objects, get_load_metrics = observe_metrics(
        objects, objects=F.sum("writes"), rows_loaded=count("*")
    )
    rejects, get_reject_metrics = observe_metrics(
        rejects, responses=count("*"), bad_elements=F.sum("bad_count")
    )
    existing_row_count, *_ = run_concurrently(
        lake.spark,
        lambda: table.read().count() if kind.accumulates else 0,
        lambda: lake.table(kind.raw).replace(partitions, objects),
        lambda: lake.table(kind.quarantine).replace(partitions, rejects),
    )
    metrics = get_load_metrics()
    if get_reject_metrics()["responses"]:
        log.warning(
            "%s of %s in quarantine: %s", kind.endpoint, run_date, get_reject_metrics()
        )
    if required and not metrics["rows_loaded"]:
        raise MissingInputError(
            f"the raw folder of {kind.name} has no object for {run_date}"
        )

    metrics["table_rows"] = existing_row_count + metrics["rows_loaded"]
    write = table.append if kind.accumulates else table.overwrite
    write(read_as_table(lake, kind, run_date), {str(run_date): metrics})
    return metrics


def load_famous_audio(lake: Lake, run_date: date) -> Metrics:
    """Append one run's audio features for famous tracks, with ``recorded_at`` set to the run date.

    Fails if there are no famous tracks or the run contains none of them.
    """
    famous_ids = [
        row.track_id
        for row in select_famous_tracks(lake.read("global_weekly_chart")).collect()
    ]
    if not famous_ids:
        raise MissingInputError(
            "no track has reached the top of the worldwide weekly chart"
        )

    def extract_famous_objects(responses: DataFrame) -> DataFrame:
        return listed_objects(responses).filter(col("id").isin(famous_ids))

    kind = replace(FAMOUS_AUDIO, extract=extract_famous_objects)
    return load_objects(lake, kind, run_date, required=True)


def refresh_catalog(lake: Lake, run_date: date | None = None) -> DataFrame:
    """Load the four catalog tables for one run, or all runs oldest first; return a row per load.

    Each table resumes from its first incomplete run, so a restart skips completed work. The four
    tables are independent and are loaded concurrently. A date with no responses raises an error,
    because loading it would empty three of the tables.
    """
    run_dates = [day for day in list_run_dates(lake) if run_date in (None, day)]
    if run_date and not run_dates:
        raise MissingInputError(f"there is no API response of {run_date}")

    def load_pending_runs(kind: ObjectKind) -> list[dict]:
        loaded_dates = sorted(
            map(date.fromisoformat, lake.table(kind.table_name).receipts)
        )
        # After backfilling an older run, reload the latest run.
        for day in dropwhile(
            lambda day: day in loaded_dates, sorted({*run_dates, *loaded_dates[-1:]})
        ):
            load_objects(lake, kind, day)
        metrics_by_run = lake.table(kind.table_name).receipts
        return [
            {"run_date": day, "table_name": kind.table_name, **metrics_by_run[str(day)]}
            for day in run_dates
        ]

    jobs = [partial(load_pending_runs, kind) for kind in CATALOG_KINDS.values()]
    report_rows = [
        row for report in run_concurrently(lake.spark, *jobs) for row in report
    ]
    return create_report_df(lake.spark, report_rows, REPORT_SCHEMA)


def _load_and_read_table(
    lake: Lake, kind: ObjectKind, run_dates: Sequence[date]
) -> DataFrame:
    for run_date in run_dates:
        load_objects(lake, kind, run_date)
    return lake.table(kind.table_name).read()


def catalog_artist_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the catalog artists from every run and return the artist table."""
    lake = Lake.sandbox(spark, data_dir)
    return _load_and_read_table(lake, ARTISTS, list_run_dates(lake))


def catalog_album_load(
    spark: SparkSession, data_dir: str, run_date: date = CATALOG_RUN_DATE
) -> DataFrame:
    """Overwrite the album table with one run's discographies and return it."""
    return _load_and_read_table(Lake.sandbox(spark, data_dir), ALBUMS, [run_date])


def catalog_track_load(
    spark: SparkSession, data_dir: str, run_date: date = CATALOG_RUN_DATE
) -> DataFrame:
    """Overwrite the track table with one run's album tracks and return it."""
    return _load_and_read_table(Lake.sandbox(spark, data_dir), TRACKS, [run_date])


def catalog_audio_load(
    spark: SparkSession, data_dir: str, run_date: date = CATALOG_RUN_DATE
) -> DataFrame:
    """Overwrite the audio table with one run's audio features and return it."""
    return _load_and_read_table(Lake.sandbox(spark, data_dir), AUDIO, [run_date])


def famous_track_audio_load(
    spark: SparkSession, data_dir: str, run_date: date = CATALOG_RUN_DATE
) -> DataFrame:
    """Append one run's snapshot and return the famous track audio table."""
    lake = Lake.sandbox(spark, data_dir)
    load_famous_audio(lake, run_date)
    return lake.read(FAMOUS_AUDIO.table_name)


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four loads for every catalog run and return the metrics of each load."""
    return refresh_catalog(Lake.sandbox(spark, data_dir))
