"""Streaming jobs that merge forum listings and join them with their comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from chartroom import schemas
from chartroom.functions.dates import utc_time
from chartroom.operators.frames import union_all
from chartroom.operators.joins import salted_join
from chartroom.operators.merge import merge_batches
from chartroom.plans.forum.records import has_known_type, is_removed, listing_order
from chartroom.runtime import run_concurrently
from chartroom.sources.table import Receipts, Table, TableSpec
from chartroom.sources.tables import BY_RUN_DATE
from chartroom.streaming.runner import MicroBatch, StreamJob

LISTING_SCHEMA = schemas.struct(
    fetch_id=schemas.LONG, run_date=schemas.DATE, type=schemas.STRING
)
MERGED_POST_SCHEMA = schemas.struct(
    LISTING_SCHEMA,
    id=schemas.STRING,
    score=schemas.INT,
    num_comments=schemas.INT,
    created=schemas.TIME,
)
LISTING_COMMENT_SCHEMA = schemas.struct(
    LISTING_SCHEMA, post_id=schemas.STRING, body=schemas.STRING, created=schemas.TIME
)

MERGED_POSTS = TableSpec("tables", "streamed_posts", MERGED_POST_SCHEMA, BY_RUN_DATE)
UNKNOWN_LISTINGS = TableSpec("quarantine", "streamed_forum_posts", schemas.FORUM_POSTS)
LISTING_COMMENTS = TableSpec(
    "tables", "listing_comments", LISTING_COMMENT_SCHEMA, BY_RUN_DATE
)

# Stream-stream join state: all posts and comments received so far. Each row populates only its
# own side's columns, so comments have a null fetch_id.
JOIN_STATE = TableSpec("state", "listing_comments", LISTING_COMMENT_SCHEMA, BY_RUN_DATE)


def merge_posts(batch: MicroBatch) -> None:
    """Upsert the batch's posts by ID, rewriting only partitions that contain superseded rows."""
    posts_df = (
        batch.rows.filter(has_known_type())
        .withColumn("created", utc_time("created"))
        .select(*MERGED_POST_SCHEMA.names)
    )

    def upsert_posts(table: Table, receipt: Receipts) -> None:
        merge_batches(table, posts_df, "id", listing_order(), receipt)

    run_concurrently(
        batch.lake.spark,
        lambda: batch.once(MERGED_POSTS, upsert_posts),
        lambda: batch.append(UNKNOWN_LISTINGS, batch.rows.filter(~has_known_type())),
    )


def halves(forum_posts: DataFrame, forum_comments: DataFrame) -> DataFrame:
    """Union listed posts and non-removed comments into one stream so they share a checkpoint."""
    posts_df = forum_posts.filter(has_known_type()).select(
        *LISTING_SCHEMA.names, col("id").alias("post_id")
    )
    comments_df = forum_comments.filter(~is_removed()).withColumn(
        "created", utc_time("created")
    )
    return union_all([posts_df, comments_df])


def match_comments(batch: MicroBatch) -> None:
    """Incrementally join posts and comments, appending pairs where at least one side is new."""
    state_table = batch.lake.table(JOIN_STATE)

    def append_pairs(table: Table, receipt: Receipts) -> None:
        state_df = state_table.read(state_table.partitions_of(batch.rows))
        new_df = batch.rows
        table.append(
            _join_comments_to_posts(state_df.unionByName(new_df), new_df).unionByName(
                _join_comments_to_posts(new_df, state_df)
            ),
            receipt,
        )

    # Order matters: update the state last, so it never contains a batch with uncommitted pairs.
    batch.once(LISTING_COMMENTS, append_pairs)
    batch.append(JOIN_STATE, batch.rows)


def _join_comments_to_posts(
    post_source_df: DataFrame, comment_source_df: DataFrame
) -> DataFrame:
    posts_df = post_source_df.filter("fetch_id is not null").drop("body", "created")
    comments_df = comment_source_df.filter("fetch_id is null").drop("fetch_id", "type")
    return salted_join(comments_df, posts_df, ["run_date", "post_id"])


POSTS_MERGE = StreamJob("posts_merge", ("forum_posts",), merge_posts)
COMMENT_MATCH = StreamJob(
    "listing_comments", ("forum_posts", "forum_comments"), match_comments, halves
)


def stream_forum_posts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all listings as a stream and return the merged posts."""
    return POSTS_MERGE.replay(spark, data_dir).table(MERGED_POSTS).read()


def stream_listing_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both streams and return each comment joined with every listing of its post."""
    return COMMENT_MATCH.replay(spark, data_dir).table(LISTING_COMMENTS).read()
