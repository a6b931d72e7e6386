"""Upserts of daily fetches into deduplicated tables of current posts and comments.

A batch may contain one run or a backlog of many. The merges are idempotent and independent of
how runs are batched or ordered, so there is no need to track which runs have been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    flatten,
    lit,
    sort_array,
    unix_date,
)

from chartroom import schemas
from chartroom.functions.dates import utc_time
from chartroom.operators.merge import (
    get_latest_per_key,
    merge_by_key,
    filter_latest_version,
)
from chartroom.plans.forum.records import has_known_type, is_removed
from chartroom.sources.lake import Lake
from chartroom.sources.table import TableSpec
from chartroom.sources.tables import BY_RUN_DATE

CURRENT_POST = schemas.struct(
    id=schemas.STRING,
    fetch_id=schemas.LONG,
    title=schemas.STRING,
    body=schemas.STRING,
    score=schemas.INT,
    num_comments=schemas.INT,
    first_run_date=schemas.DATE,
    last_run_date=schemas.DATE,
    listings=schemas.STRING_ARRAY,
)
CURRENT_COMMENT = schemas.struct(
    post_id=schemas.STRING,
    run_date=schemas.DATE,
    body=schemas.STRING,
    created=schemas.TIME,
)

# Partition posts by last run date so that those no longer listed are not rewritten.
CURRENT_POSTS = TableSpec("tables", "current_posts", CURRENT_POST, ("last_run_date",))
CURRENT_COMMENTS = TableSpec("tables", "current_comments", CURRENT_COMMENT, BY_RUN_DATE)


def upsert_posts(lake: Lake, fetched_posts: DataFrame) -> None:
    """Upsert posts, keeping the latest fetch's values and accumulating run and listing history."""
    batch = (
        fetched_posts.filter(has_known_type())
        .withColumns(
            {
                "first_run_date": col("run_date"),
                "last_run_date": col("run_date"),
                "listings": array("type"),
            }
        )
        .select(*CURRENT_POST.names)
    )

    def merge(existing: DataFrame) -> DataFrame:
        return get_latest_per_key(
            existing.unionByName(batch),
            ["id"],
            ["fetch_id"],
            first_run_date=F.min("first_run_date"),
            last_run_date=F.max("last_run_date"),
            listings=sort_array(array_distinct(flatten(collect_set("listings")))),
        )

    merge_by_key(lake.table(CURRENT_POSTS), batch.select("id"), merge)


def upsert_comments(lake: Lake, fetched_comments: DataFrame) -> None:
    """Replace the comments of each fetched thread, unless a later run of it is already stored.

    Removed comments are stored as tombstones, so a thread with only removed comments stays
    empty when an older run arrives late.
    """
    batch = fetched_comments.withColumn("created", utc_time("created"))

    def merge(existing: DataFrame) -> DataFrame:
        combined = existing.withColumn("fresh", lit(False)).unionByName(
            batch.withColumn("fresh", lit(True))
        )
        version = 2 * unix_date("run_date") + col("fresh").cast("int")
        return (
            filter_latest_version(combined, "post_id", version).drop("fresh").distinct()
        )

    merge_by_key(lake.table(CURRENT_COMMENTS), batch.select("post_id"), merge)


def current_posts(lake: Lake) -> DataFrame:
    """Return one row per post, with its first and last run dates and the listings it was in."""
    return lake.table(CURRENT_POSTS).read().drop("fetch_id")


def current_comments(lake: Lake) -> DataFrame:
    """Return the comments from each thread's latest fetch, excluding removed ones."""
    return lake.table(CURRENT_COMMENTS).read().filter(~is_removed())


def forum_posts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs and return the current posts."""
    lake = Lake.sandbox(spark, data_dir)
    upsert_posts(lake, lake.read("forum_posts"))
    return current_posts(lake)


def forum_comments_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs and return the current comments."""
    lake = Lake.sandbox(spark, data_dir)
    upsert_comments(lake, lake.read("forum_comments"))
    return current_comments(lake)
