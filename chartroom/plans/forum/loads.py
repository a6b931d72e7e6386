"""The daily forum load: clean each listing, stage it as CSV, and merge it into the tables.

Both merges use the duplicate-key rule in :func:`chartroom.operators.merge.drop_superseded_rows`.
A thread's comments are replaced whenever a listing contains more than one comment for it. Posts
rarely appear twice in a listing, so their history accumulates. See
:mod:`chartroom.plans.forum.upserts` for tables that hold only the current rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from chartroom import schemas
from chartroom.errors import MissingInputError
from chartroom.functions.aggregates import total
from chartroom.functions.dates import utc_time
from chartroom.functions.text import clean_text
from chartroom.operators.frames import create_report_df
from chartroom.operators.joins import salted_join
from chartroom.operators.merge import merge_batches, find_duplicate_keys
from chartroom.plans.forum.records import (
    LISTING_TYPES,
    has_known_type,
    is_removed,
    listing_order,
    require_known_types,
)
from chartroom.runtime import ScratchTables, run_concurrently, spread
from chartroom.sources.formats import CSV_WITH_HEADER
from chartroom.sources.lake import Lake
from chartroom.sources.listing_files import read_listing_files
from chartroom.sources.table import TableSpec
from chartroom.sources.tables import BY_RUN_DATE

LISTING_KEYS = ("run_date", "type")

# Commit a backlog one month of listings at a time to limit the work lost if the job is interrupted.
LISTINGS_PER_COMMIT = 31 * len(LISTING_TYPES)

LISTING_QUARANTINE = TableSpec(
    "quarantine", "forum_posts", schemas.FORUM_POSTS, BY_RUN_DATE
)

REPORT_SCHEMA = """run_date date, type string, posts bigint, repeated_ids bigint,
    comments bigint, removed_comments bigint, replaced_threads bigint"""

Listing = tuple[date, str]
Report = dict[Listing, dict[str, int]]


@dataclass(frozen=True)
class FetchedForumData:
    """The posts and comments fetched by a set of runs."""

    posts: DataFrame
    comments: DataFrame

    @classmethod
    def of(cls, lake: Lake, run_date: date | None = None) -> FetchedForumData:
        """Read one run, or all runs by default. Raise if the requested run has no posts."""
        posts = lake.read("forum_posts")
        comments = lake.table("forum_comments").read()
        if not run_date:
            return cls(posts, comments)
        in_run = col("run_date") == run_date
        if posts.filter(in_run).isEmpty():
            raise MissingInputError(f"no forum post was fetched on {run_date}")
        return cls(posts.filter(in_run), comments.filter(in_run))

    def of_types(self, types: Sequence[str]) -> FetchedForumData:
        """Filter posts to the given listing types."""
        return FetchedForumData(
            self.posts.filter(col("type").isin(list(types))), self.comments
        )

    def of_listings(self, listings: Sequence[Listing]) -> FetchedForumData:
        """Filter posts to the given listings, and comments to those listings' run dates."""
        in_runs = col("run_date").isin(sorted({run_date for run_date, _ in listings}))
        in_listings = concat_ws("/", *LISTING_KEYS).isin(
            [_checkpoint_key(listing) for listing in listings]
        )
        return FetchedForumData(
            self.posts.filter(in_runs & in_listings), self.comments.filter(in_runs)
        )


def count_listing_post_ids(posts: DataFrame) -> DataFrame:
    """Count the occurrences of each ``post_id`` per listing as ``copies``."""
    return posts.groupBy(*LISTING_KEYS, col("id").alias("post_id")).agg(
        count("*").alias("copies")
    )


def clean_posts(fetched: FetchedForumData) -> DataFrame:
    """Clean post titles and bodies, and convert ``created`` to a timestamp."""
    return spread(fetched.posts).withColumns(
        {
            "title": clean_text("title"),
            "body": clean_text("body"),
            "created": utc_time("created"),
        }
    )


def clean_comments(fetched: FetchedForumData) -> DataFrame:
    """Clean non-removed comments and emit each once per occurrence of its post in a listing.

    Listings are pre-aggregated, which limits join fan-out to three rows per comment.
    """
    return (
        spread(fetched.comments.filter(~is_removed()))
        .withColumns({"body": clean_text("body"), "created": utc_time("created")})
        .transform(
            salted_join, count_listing_post_ids(fetched.posts), ["run_date", "post_id"]
        )
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .drop("copy", "copies")
    )


def post_figures(fetched: FetchedForumData) -> DataFrame:
    """Count posts and duplicated post IDs per listing."""
    return (
        count_listing_post_ids(fetched.posts)
        .groupBy(*LISTING_KEYS)
        .agg(
            total("copies").alias("posts"),
            count_if(col("copies") > 1).alias("repeated_ids"),
        )
    )


def comment_figures(fetched: FetchedForumData) -> DataFrame:
    """Count active comments, removed comments and replaced threads per listing."""
    thread_counts = fetched.comments.groupBy("run_date", "post_id").agg(
        count_if(~is_removed()).alias("standing"),
        count_if(is_removed()).alias("removed"),
    )
    active_count = col("standing") * col("copies")
    return (
        count_listing_post_ids(fetched.posts)
        .join(thread_counts, ["run_date", "post_id"], "left")
        .groupBy(*LISTING_KEYS)
        .agg(
            total(active_count).alias("comments"),
            total(col("removed") * col("copies")).alias("removed_comments"),
            count_if(active_count > 1).alias("replaced_threads"),
        )
    )


@dataclass(frozen=True)
class ForumTable:
    """A forum table's schema, merge key, and functions to clean listings and compute metrics.

    ``file_figures`` builds the metrics for a cleaned file from its row and duplicate key counts.
    """

    name: str
    schema: StructType
    key: str
    clean: Callable[[FetchedForumData], DataFrame]
    figures: Callable[[FetchedForumData], DataFrame]
    file_figures: Callable[[int, int], dict[str, int]]

    @property
    def staged(self) -> TableSpec:
        """The staging table of cleaned CSV, partitioned by listing. ``type`` is the first column."""
        schema = schemas.struct(self.schema, listing=schemas.STRING)
        return TableSpec(
            "staged", self.name, schema, ("run_date", "listing"), CSV_WITH_HEADER
        )

    @property
    def quarantine(self) -> TableSpec:
        """The quarantine table for rows rejected from cleaned files, with the rejection reason."""
        return TableSpec(
            "quarantine", f"{self.name}_lines", None, ("run_date", "listing")
        )

    @property
    def stored(self) -> TableSpec:
        """The merge target table, partitioned by run date."""
        return TableSpec("tables", self.name, self.schema, BY_RUN_DATE)


POSTS = ForumTable(
    "posts",
    schemas.LISTED_POST,
    "id",
    clean_posts,
    post_figures,
    lambda row_count, dup_count: {"posts": row_count, "repeated_ids": dup_count},
)
COMMENTS = ForumTable(
    "comments",
    schemas.LISTED_COMMENT,
    "post_id",
    clean_comments,
    comment_figures,
    lambda row_count, dup_count: {
        "comments": row_count,
        "removed_comments": 0,
        "replaced_threads": dup_count,
    },
)
FORUM_TABLES = {table.name: table for table in (POSTS, COMMENTS)}


def load_listings(
    lake: Lake,
    table: ForumTable,
    run_date: date | None = None,
    types: Sequence[str] = LISTING_TYPES,
    listings_per_commit: int = LISTINGS_PER_COMMIT,
) -> Report:
    """Merge listings from one run, or all runs, into a table and return metrics per listing.

    Merge precedence is by run date and then type (hot, new, top), regardless of load order.
    The load is idempotent: listings already checkpointed in the table's ``receipts`` are skipped.
    """
    require_known_types(types)
    fetched = FetchedForumData.of(lake, run_date).of_types(types)
    metric_rows = [row.asDict() for row in table.figures(fetched).collect()]
    metric_rows.sort(
        key=lambda row: (row["run_date"], LISTING_TYPES.index(row["type"]))
    )
    listing_metrics = {
        (row.pop("run_date"), row.pop("type")): row for row in metric_rows
    }

    staging = lake.table(table.staged)
    target = lake.table(table.stored)
    pending = [
        listing
        for listing in listing_metrics
        if _checkpoint_key(listing) not in target.receipts
    ]
    for listings in batched(pending, listings_per_commit):
        cleaned_df = table.clean(fetched.of_listings(listings))
        staging.replace(listings, cleaned_df.withColumn("listing", col("type")))
        checkpoints = {
            _checkpoint_key(listing): listing_metrics[listing] for listing in listings
        }
        with ScratchTables() as scratch:
            staged_df = scratch.keep(staging.read(listings).drop("listing"))
            merge_batches(target, staged_df, table.key, listing_order(), checkpoints)
    return {
        listing: target.receipts[_checkpoint_key(listing)]
        for listing in listing_metrics
    }


def load_listing_file(
    lake: Lake, table: ForumTable, listing: Listing, path: str
) -> dict[str, int]:
    """Merge one listing from a cleaned CSV file, unless already loaded, and return its metrics.

    Rows with an invalid value, a null key or a different listing type are quarantined. If the
    file has only rejected rows or a mismatched header, the load fails without a checkpoint.
    """
    (run_date, listing_type), checkpoint_key = listing, _checkpoint_key(listing)
    require_known_types([listing_type])
    target = lake.table(table.stored)
    if checkpoint_key in target.receipts:
        return target.receipts[checkpoint_key]

    file_schema = StructType(
        [field for field in table.schema if field.name != "run_date"]
    )
    reason = coalesce(
        "reason",
        when(~col("type").eqNullSafe(listing_type), "other_listing"),
        when(isnull(table.key), "no_key"),
    )
    audit_cols = {
        "reason": reason,
        "run_date": lit(run_date),
        "listing": lit(listing_type),
    }
    with ScratchTables() as scratch:
        parsed_df = scratch.keep(
            read_listing_files(lake.spark, path, file_schema).withColumns(audit_cols)
        )
        reason_counts = dict(parsed_df.groupBy("reason").count().collect())
        if "bad_header" in reason_counts or (
            reason_counts and None not in reason_counts
        ):
            expected_header = ",".join(file_schema.names)
            raise MissingInputError(
                f"{path} is no {listing_type} listing laid out as {expected_header}"
            )
        rejected_df = parsed_df.filter("reason is not null").select(
            "fields", *audit_cols
        )
        lake.table(table.quarantine).replace([listing], rejected_df)

        valid_df = parsed_df.filter("reason is null").select(*table.schema.names)
        dup_count = find_duplicate_keys(valid_df, table.key, listing_order()).count()
        metrics = table.file_figures(reason_counts.get(None, 0), dup_count)
        merge_batches(
            target, valid_df, table.key, listing_order(), {checkpoint_key: metrics}
        )
    return metrics


def run_forum(lake: Lake, run_date: date | None = None) -> DataFrame:
    """Load posts and comments from one run, or all runs, and return one report row per listing.

    Rows with an unknown listing type are quarantined.
    """
    post_report, comment_report, _ = run_concurrently(
        lake.spark,
        lambda: load_listings(lake, POSTS, run_date),
        lambda: load_listings(lake, COMMENTS, run_date),
        lambda: _quarantine_unknown_types(lake, run_date),
    )
    report_rows = [
        dict(zip(LISTING_KEYS, listing, strict=True))
        | metrics
        | comment_report[listing]
        for listing, metrics in post_report.items()
    ]
    return create_report_df(lake.spark, report_rows, REPORT_SCHEMA)


def _quarantine_unknown_types(lake: Lake, run_date: date | None) -> None:
    unknown_type_posts = FetchedForumData.of(lake, run_date).posts.filter(
        ~has_known_type()
    )
    if run_date:
        lake.table(LISTING_QUARANTINE).replace([(run_date,)], unknown_type_posts)
    else:
        lake.table(LISTING_QUARANTINE).overwrite(unknown_type_posts)


def _checkpoint_key(listing: Listing) -> str:
    return "/".join(map(str, listing))


def _load_and_read_table(
    spark: SparkSession, data_dir: str, table: ForumTable
) -> DataFrame:
    lake = Lake.sandbox(spark, data_dir)
    load_listings(lake, table)
    return lake.table(table.stored).read().drop("run_date")


def forum_posts_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge the posts from all fetched listings, and return the posts table."""
    return _load_and_read_table(spark, data_dir, POSTS)


def forum_comments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and merge the comments from all fetched listings, and return the comments table."""
    return _load_and_read_table(spark, data_dir, COMMENTS)


def forum_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily forum load for all run dates and return the metrics for each listing."""
    return run_forum(Lake.sandbox(spark, data_dir))
