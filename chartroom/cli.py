"""Run data lake jobs and queries from a scheduler or a shell."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from chartroom import defaults
from chartroom.errors import ChartroomError
from chartroom.plans.analytics.full_run import run_full_pipeline
from chartroom.plans.analytics.health import require_non_empty_tables
from chartroom.plans.analytics.refresh import refresh_weekly
from chartroom.plans.analytics.tables import ANALYTICS_TABLES, rebuild_analytics
from chartroom.plans.analytics.views import publish_analytics, query_lake
from chartroom.plans.catalog import loads as catalog_loads
from chartroom.plans.catalog.audits import quarantine_responses
from chartroom.plans.catalog.objects import EXPORTED_KINDS, FAMOUS_AUDIO, export_objects
from chartroom.plans.charts import lookups
from chartroom.plans.charts.archive import Source, archive_charts, list_archive
from chartroom.plans.charts.audits import quarantine_downloads
from chartroom.plans.charts.downloads import CHARTS
from chartroom.plans.charts.loads import backfill_charts, load_chart
from chartroom.plans.charts.tracks import reach, store_reach_sketches
from chartroom.plans.forum import loads as forum_loads
from chartroom.plans.forum.records import LISTING_TYPES
from chartroom.plans.forum.upserts import upsert_comments, upsert_posts
from chartroom.plans.learning.chart_entry import train_chart_entry_model, score_tracks
from chartroom.plans.learning.forecast import forecast_week, train_forecast_model
from chartroom.plans.learning.opinions import train_sentiment_model, score_reactions
from chartroom.plans.learning.recommendations import recommend_tracks
from chartroom.plans.learning.sound import assign_styles, train_style_clusters
from chartroom.plans.learning.topics import assign_topics, train_topic_model
from chartroom.queries import all_queries
from chartroom.runtime import build_session
from chartroom.sources.lake import Lake
from chartroom.sources.table import TableSpec
from chartroom.streaming import catalog, charts, comments, listings
from chartroom.streaming.runner import read_file_stream

log = logging.getLogger("chartroom")

MAX_DISPLAY_ROWS = 50

STREAM_JOBS = {
    job.name: job
    for job in (
        catalog.ARTIST_INGEST,
        charts.CHART_LOAD,
        charts.COUNTRY_TOTALS,
        listings.POSTS_MERGE,
        listings.COMMENT_MATCH,
        comments.HOURLY_COUNTING,
        comments.BURST_DETECTION,
    )
}

TRAINERS: dict[str, Callable[[Lake, date | None], Any]] = {
    "styles": lambda lake, _: train_style_clusters(lake),
    "chart-entry": lambda lake, _: train_chart_entry_model(lake),
    "topics": lambda lake, _: train_topic_model(lake),
    "opinions": lambda lake, _: train_sentiment_model(lake),
    "forecast": lambda lake, test_from: train_forecast_model(
        lake, test_from or defaults.FORECAST_TEST_FROM
    ),
    "spread": lambda lake, test_from: recommend_tracks(
        lake, test_from or defaults.RECOMMENDATION_TEST_FROM
    ),
}

Option = tuple[str, dict[str, Any]]
Command = Callable[[Lake, Namespace], Any]

COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}


def _register_command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, options
        return handler

    return register


def _option(flag: str, **kwargs: Any) -> Option:
    return flag, kwargs


def _date_option(flag: str, **kwargs: Any) -> Option:
    return _option(flag, type=date.fromisoformat, metavar="YYYY-MM-DD", **kwargs)


RUN_DATE_OPTION = _date_option("--run-date", required=True)
AS_OF_OPTION = _date_option("--as-of", required=True)
DOWNLOADS_OPTION = _option(
    "--downloads", help="folder of chart CSV files; else chart_downloads is read"
)
OBJECTS_OPTION = _option(
    "--objects", help="folder of KIND/DATE/ID.json files; else api_responses is read"
)
PARAMS_OPTION = _option(
    "--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
)


def _resolve_downloads(lake: Lake, given: Namespace) -> Source:
    return given.downloads or lake.read("chart_downloads")


@_register_command(
    "load-chart", _option("table", choices=CHARTS), RUN_DATE_OPTION, DOWNLOADS_OPTION
)
def _load_chart(lake: Lake, given: Namespace) -> dict:
    """Load the chart dated two days before the run date."""
    return load_chart(lake, CHARTS[given.table], given.run_date, given.downloads)


@_register_command(
    "backfill-charts",
    _date_option("--first-run", default=date.min),
    _date_option("--last-run", default=date.max),
    DOWNLOADS_OPTION,
)
def _backfill_charts(lake: Lake, given: Namespace) -> DataFrame:
    """Load all chart dates that are not loaded yet."""
    return backfill_charts(
        lake, _resolve_downloads(lake, given), given.first_run, given.last_run
    )


@_register_command(
    "archive-charts",
    _date_option("--first", default=date.min),
    _date_option("--last", default=date.max),
    DOWNLOADS_OPTION,
)
def _archive_charts(lake: Lake, given: Namespace) -> DataFrame:
    """Archive the downloads for a range of chart dates and publish their cleaned copies."""
    archive_charts(lake, _resolve_downloads(lake, given), given.first, given.last)
    return list_archive(lake)


@_register_command("refresh-catalog", RUN_DATE_OPTION)
def _refresh_catalog(lake: Lake, given: Namespace) -> DataFrame:
    """Run the pending artist, album, track and audio loads for a run date."""
    return catalog_loads.refresh_catalog(lake, given.run_date)


@_register_command(
    "load-catalog",
    _option("kind", choices=catalog_loads.CATALOG_KINDS),
    RUN_DATE_OPTION,
    OBJECTS_OPTION,
)
def _load_catalog_table(lake: Lake, given: Namespace) -> dict:
    """Load one catalog table for a run date."""
    kind = catalog_loads.CATALOG_KINDS[given.kind]
    if given.objects:
        return catalog_loads.load_object_files(
            lake, kind, given.run_date, given.objects
        )
    return catalog_loads.load_objects(lake, kind, given.run_date, required=True)


@_register_command("load-famous-audio", RUN_DATE_OPTION, OBJECTS_OPTION)
def _load_famous_audio(lake: Lake, given: Namespace) -> dict:
    """Append a snapshot of the famous tracks' audio features."""
    if given.objects:
        return catalog_loads.load_object_files(
            lake, FAMOUS_AUDIO, given.run_date, given.objects
        )
    return catalog_loads.load_famous_audio(lake, given.run_date)


@_register_command("export-objects", RUN_DATE_OPTION)
def _export_objects(lake: Lake, given: Namespace) -> None:
    """Write a run's album and audio objects to the raw zone."""
    export_objects(lake, [given.run_date], EXPORTED_KINDS)


@_register_command("run-forum", RUN_DATE_OPTION)
def _run_forum(lake: Lake, given: Namespace) -> DataFrame:
    """Load the posts and comments of a run's pending listings."""
    return forum_loads.run_forum(lake, given.run_date)


@_register_command(
    "load-listing",
    _option("table", choices=forum_loads.FORUM_TABLES),
    _option("type", choices=LISTING_TYPES),
    RUN_DATE_OPTION,
    _option(
        "--csv",
        help="the listing as cleaned CSV; else the fetched forum tables are read",
    ),
)
def _load_listing(lake: Lake, given: Namespace) -> dict | None:
    """Load the posts or the comments of one listing."""
    table = forum_loads.FORUM_TABLES[given.table]
    listing = (given.run_date, given.type)
    if given.csv:
        return forum_loads.load_listing_file(lake, table, listing, given.csv)
    return forum_loads.load_listings(lake, table, given.run_date, [given.type]).get(
        listing
    )


@_register_command("upsert-forum", RUN_DATE_OPTION)
def _upsert_forum(lake: Lake, given: Namespace) -> None:
    """Upsert a run's posts and comments into the current-state tables."""
    fetched = forum_loads.FetchedForumData.of(lake, given.run_date)
    upsert_posts(lake, fetched.posts)
    upsert_comments(lake, fetched.comments)


@_register_command("quarantine")
def _quarantine(lake: Lake, given: Namespace) -> dict:
    """Quarantine all rejected chart rows and API responses."""
    return {
        "chart_downloads": quarantine_downloads(lake).count(),
        "api_responses": quarantine_responses(lake).count(),
    }


@_register_command(
    "rebuild-analytics",
    AS_OF_OPTION,
    _option("--database", help="publish them there as views"),
)
def _rebuild_analytics(lake: Lake, given: Namespace) -> DataFrame:
    """Rebuild the eight analytics tables, failing if any source table is empty."""
    require_non_empty_tables(
        lake, sorted({name for t in ANALYTICS_TABLES for name in t.sources})
    )
    table_sizes = rebuild_analytics(lake, given.as_of)
    if given.database:
        publish_analytics(lake, given.database)
    return table_sizes


@_register_command("refresh-weekly", AS_OF_OPTION, DOWNLOADS_OPTION)
def _refresh_weekly(lake: Lake, given: Namespace) -> DataFrame:
    """Refresh the weekly streams dashboard from the global chart downloads."""
    return refresh_weekly(lake, _resolve_downloads(lake, given), given.as_of)


@_register_command(
    "run-all",
    AS_OF_OPTION,
    _date_option("--famous-run-date", default=defaults.CATALOG_RUN_DATE),
)
def _run_all(lake: Lake, given: Namespace) -> DataFrame:
    """Run all pending loads, then rebuild stale analytics tables."""
    return run_full_pipeline(lake, given.as_of, given.famous_run_date)


@_register_command(
    "list-expired",
    _option("zone"),
    _option("table"),
    _option("--retention-hours", type=float, default=168),
)
def _list_expired(lake: Lake, given: Namespace) -> list[str]:
    """List a table's superseded folders that are past the retention period and can be deleted."""
    table = lake.table(TableSpec(given.zone, given.table))
    return table.expired_folders(timedelta(hours=given.retention_hours))


@_register_command("sketch-reach")
def _build_reach_sketches(lake: Lake, given: Namespace) -> DataFrame:
    """Store a sketch of the charting tracks for each country and month."""
    return reach(store_reach_sketches(lake))


@_register_command(
    "learn", _option("model", choices=TRAINERS), _date_option("--test-from")
)
def _train_model(lake: Lake, given: Namespace) -> DataFrame | None:
    """Train a model, save it, and log its evaluation metrics."""
    return TRAINERS[given.model](lake, given.test_from)


@_register_command("assign-styles")
def _assign_styles(lake: Lake, given: Namespace) -> DataFrame:
    """Assign each track to the nearest saved style cluster."""
    return assign_styles(lake, lake.read("audio_data"))


@_register_command("assign-topics")
def _assign_topics(lake: Lake, given: Namespace) -> DataFrame:
    """Infer each forum thread's topic distribution with the saved topic model."""
    return assign_topics(lake)


@_register_command("score-reactions")
def _score_reactions(lake: Lake, given: Namespace) -> DataFrame:
    """Score each forum thread and artist with the saved sentiment model."""
    return score_reactions(lake)


@_register_command("score-tracks")
def _score_tracks(lake: Lake, given: Namespace) -> DataFrame:
    """Predict each track's probability of charting with the saved model."""
    return score_tracks(lake, lake.read("track_data"))


@_register_command("forecast", _date_option("--chart-date", required=True))
def _forecast(lake: Lake, given: Namespace) -> DataFrame:
    """Forecast streams for an upcoming chart with the saved model."""
    return forecast_week(lake, given.chart_date)


@_register_command(
    "stream",
    _option("job", choices=STREAM_JOBS),
    _option(
        "inbox", nargs="+", help="folder of arriving Parquet files, one per source"
    ),
    _option("--files-per-batch", type=int),
    _option(
        "--every",
        help="keep polling, such as every '5 minutes'; else stop once caught up",
    ),
)
def _run_stream(lake: Lake, given: Namespace) -> None:
    """Process the files that have arrived since the streaming job last ran."""
    job = STREAM_JOBS[given.job]
    if len(given.inbox) != len(job.sources):
        raise ChartroomError(
            f"{job.name} needs one inbox for each of {', '.join(job.sources)}"
        )
    streams = [
        read_file_stream(lake.spark, source, input_dir, given.files_per_batch)
        for source, input_dir in zip(job.sources, given.inbox, strict=True)
    ]
    job.start(lake, *streams, every=given.every).awaitTermination()


@_register_command(
    "query",
    _option("name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"),
    _date_option("--date", help="the as-of, run or test date of a query that has one"),
)
def _query(lake: Lake, given: Namespace) -> DataFrame:
    """Run a named query without modifying the lake."""
    query = all_queries()[given.name]
    if given.date and len(inspect.signature(query).parameters) < 3:
        raise ChartroomError(f"{given.name} takes no date")
    return query(lake.spark, lake.root.path, *filter(None, [given.date]))


@_register_command(
    "lookup",
    _option("table", choices=lookups.TABLES),
    _option("statement", choices=lookups.STATEMENTS),
    PARAMS_OPTION,
    _option(
        "--show", action="store_true", help="print the statement instead of running it"
    ),
)
def _run_lookup(lake: Lake, given: Namespace) -> DataFrame | None:
    """Run a named SQL statement on a chart table."""
    if given.show:
        return print(
            lookups.show_lookup(given.table, given.statement, **dict(given.set))
        )
    return lookups.run_lookup(lake, given.table, given.statement, **dict(given.set))


@_register_command(
    "sql",
    _option("statement"),
    _date_option("--as-of", default=defaults.AS_OF),
    PARAMS_OPTION,
)
def _run_sql(lake: Lake, given: Namespace) -> DataFrame:
    """Run Spark SQL over the named tables and analytics models."""
    return query_lake(lake, given.statement, given.as_of, dict(given.set))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="chartroom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument("--lake", required=True, help="the lake's folder")
        subparser.add_argument(
            "--out", help="a new folder for a tabular result, as Parquet"
        )
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
        subparser.set_defaults(run=handler)
    return parser


def _output_result(result: Any, output_path: str | None) -> None:
    if isinstance(result, DataFrame) and output_path:
        result.write.parquet(output_path)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=40)
    elif result is not None:
        print(json.dumps(result, default=str))


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 on an expected error, such as missing input or an invalid path."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        _output_result(args.run(Lake(build_session(), args.lake), args), args.out)
    except (ChartroomError, AnalysisException) as exc:
        log.error("%s", exc)
        return 1
    return 0
