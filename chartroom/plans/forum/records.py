"""Shared filters and transformations for raw forum listings, posts and comments.

Every daily run fetches three listings and the full thread of each listed post, so the raw
tables contain many duplicates of each post and comment.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    sha2,
    unhex,
    unix_date,
)

from chartroom.functions.dates import format_local_time
from chartroom.operators.merge import get_latest_per_key
from chartroom.operators.ranking import top_k_per_group
from chartroom.sources.lake import read_tables

# Listing types, in the order they are applied within a run.
LISTING_TYPES = ("hot", "new", "top")

# Maximum number of posts the forum shows per listing.
LISTING_LENGTH = 1_000

# Placeholder bodies the forum shows for removed or deleted comments.
REMOVED_BODIES = ("[removed]", "[deleted]")

LOCAL_ZONE = "Asia/Seoul"


def has_known_type() -> Column:
    """Check whether ``type`` exactly matches one of ``LISTING_TYPES``."""
    return col("type").isin(*LISTING_TYPES)


def require_known_types(types: Iterable[str]) -> None:
    """Raise ``ValueError`` if any listing type is unknown."""
    if unknown := sorted(set(types) - set(LISTING_TYPES)):
        raise ValueError(
            f"unknown listing types {unknown}; choose from {LISTING_TYPES}"
        )


def is_removed() -> Column:
    """Check whether a comment was removed or deleted; false for a null body."""
    return isnotnull("body") & col("body").isin(*REMOVED_BODIES)


def listing_order() -> Column:
    """Return a numeric sort key that orders listings by ``run_date``, then by ``type``."""
    type_position = array_position(lit(list(LISTING_TYPES)), col("type"))
    return unix_date("run_date") * len(LISTING_TYPES) + type_position


def get_latest_posts(forum_posts: DataFrame, *columns: str) -> DataFrame:
    """Return ``post_id`` and the given columns from the latest fetch of each post."""
    fetches = forum_posts.select(col("id").alias("post_id"), "fetch_id", *columns)
    return get_latest_per_key(fetches, ["post_id"], ["fetch_id"]).drop("fetch_id")


def deduplicate_comments(forum_comments: DataFrame) -> DataFrame:
    """Drop removed and duplicate comments. Comments have no id, so edits count as new comments."""
    return (
        forum_comments.filter(~is_removed())
        .select("post_id", "created", "body")
        .distinct()
    )


def get_thread_texts(forum_posts: DataFrame, forum_comments: DataFrame) -> DataFrame:
    """Union deduplicated comments with the latest posts, prepending each title to its body."""
    posts = get_latest_posts(forum_posts, "created", "title", "body").withColumns(
        {"body": concat_ws("\n", "title", "body"), "is_post": lit(True)}
    )
    comments = deduplicate_comments(forum_comments).withColumn("is_post", lit(False))
    return comments.unionByName(posts.drop("title"))


def hash_body() -> Column:
    """Return a compact, non-null hash of ``body`` for steps that only need equality checks."""
    return unhex(coalesce(sha2("body", 256), lit("")))


def limit_listings(forum_posts: DataFrame, limit: int = LISTING_LENGTH) -> DataFrame:
    """Return the first ``limit`` posts of each forum listing, with rank and local creation time."""
    listing_keys = ["run_date", "forum", "type"]
    ranked = top_k_per_group(
        forum_posts.filter(has_known_type()), listing_keys, limit, "fetch_id"
    )
    created_local = format_local_time("created", LOCAL_ZONE).alias("created_local")
    return ranked.select("fetch_id", *listing_keys, "place", "id", created_local)


def forum_listing_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 posts of each daily listing."""
    return limit_listings(*read_tables(spark, data_dir, "forum_posts"))
