"""Activity metrics per forum thread, computed from a comment stream that contains duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, pmod, trunc

from chartroom import schemas
from chartroom.functions.dates import to_epoch_seconds, utc_time
from chartroom.operators.joins import join_few, sift
from chartroom.operators.sessions import build_event_spans, merge_spans
from chartroom.plans.forum.records import hash_body, is_removed
from chartroom.sources.lake import Lake
from chartroom.sources.table import Receipts, Table, TableSpec
from chartroom.streaming.runner import MicroBatch, StreamJob

SECONDS_PER_HOUR = 3_600

# Session gap: a burst ends after more than 30 minutes of inactivity.
BURST_GAP_SECONDS = 1_800

SEEN_COMMENT_SCHEMA = schemas.struct(
    post_id=schemas.STRING,
    created=schemas.LONG,
    digest=schemas.BINARY,
    month=schemas.DATE,
    batch=schemas.LONG,
)
HOURLY_COUNT_SCHEMA = schemas.struct(
    post_id=schemas.STRING,
    hour_start=schemas.TIME,
    comments=schemas.LONG,
    month=schemas.DATE,
)
BURST_SCHEMA = schemas.struct(
    post_id=schemas.STRING,
    first_time=schemas.TIME,
    last_time=schemas.TIME,
    comments=schemas.LONG,
    month=schemas.DATE,
)

BY_MONTH = ("month",)
HOURLY_COUNTS = TableSpec(
    "tables", "comment_hourly_counts", HOURLY_COUNT_SCHEMA, BY_MONTH
)
BURSTS = TableSpec("tables", "comment_bursts", BURST_SCHEMA, BY_MONTH)


def _truncate_to_month(epoch_seconds: Column | str) -> Column:
    return trunc(utc_time(epoch_seconds).cast("date"), "month")


def deduplicate_comments(batch: MicroBatch) -> DataFrame:
    """Return the timestamped, non-removed comments not seen in any earlier batch.

    Each stream's state table stores a hash of every comment and the batch it first appeared in,
    so retries are idempotent. Only the state partitions for the batch's months are read, and only
    rows that pass a Bloom filter built from the batch are shuffled.
    """
    comments_df = (
        batch.rows.filter(~is_removed() & isnotnull("created"))
        .select("post_id", "created", hash_body().alias("digest"))
        .withColumn("month", _truncate_to_month("created"))
    )
    state_spec = TableSpec("state", batch.stream, SEEN_COMMENT_SCHEMA, BY_MONTH)
    state_table = batch.lake.table(state_spec)
    partitions = state_table.partitions_of(comments_df)
    seen_df, _ = sift(state_table.read(partitions), comments_df, "post_id", "created")
    new_df = comments_df.distinct().join(seen_df, comments_df.columns, "left_anti")
    state_table = batch.append(
        state_spec, new_df.withColumn("batch", lit(batch.number))
    )
    return state_table.read(partitions).filter(col("batch") == batch.number)


def count_by_hour(batch: MicroBatch) -> None:
    """Append counts of the batch's new comments per thread and hour, without rewriting data."""
    hour_start = utc_time(col("created") - pmod("created", lit(SECONDS_PER_HOUR)))
    hourly_groups = deduplicate_comments(batch).groupBy(
        "post_id", hour_start.alias("hour_start"), "month"
    )
    batch.append(HOURLY_COUNTS, hourly_groups.agg(count("*").alias("comments")))


def hourly_counts(lake: Lake) -> DataFrame:
    """Return the current counts per thread and hour. Filtering on ``month`` prunes partitions."""
    hourly_groups = (
        lake.table(HOURLY_COUNTS).read().groupBy("post_id", "hour_start", "month")
    )
    return hourly_groups.agg(F.sum("comments").alias("comments"))


def detect_bursts(batch: MicroBatch) -> None:
    """Sessionize new comments and merge them into the stored bursts; a late one may bridge two.

    Bursts are partitioned by end month. Months before the earliest new comment are pruned, and a
    partition is rewritten only if it has a burst near new comments in the same thread.
    """
    new_spans_df = build_event_spans(
        deduplicate_comments(batch), "post_id", "created", BURST_GAP_SECONDS
    )
    bounds_df = new_spans_df.groupBy("post_id").agg(
        (F.min("first") - BURST_GAP_SECONDS).alias("since"),
        (F.max("last") + BURST_GAP_SECONDS).alias("until"),
    )

    def merge_bursts(table: Table, receipt: Receipts) -> None:
        affected_partitions = []
        if table.exists and (
            earliest_month := bounds_df.agg(_truncate_to_month(F.min("since"))).first()[
                0
            ]
        ):
            recent_df = _bursts_to_spans(
                table.read().filter(col("month") >= earliest_month)
            )
            overlapping_df = join_few(recent_df, bounds_df, "post_id").filter(
                "last >= since and first <= until"
            )
            affected_partitions = table.partitions_of(_spans_to_bursts(overlapping_df))
        spans_df = _bursts_to_spans(table.read(affected_partitions)).unionByName(
            new_spans_df
        )
        merged_df = merge_spans(spans_df, "post_id", BURST_GAP_SECONDS)
        table.replace(affected_partitions, _spans_to_bursts(merged_df), receipt)

    batch.once(BURSTS, merge_bursts)


def _bursts_to_spans(bursts_df: DataFrame) -> DataFrame:
    return bursts_df.select(
        "post_id",
        to_epoch_seconds("first_time").alias("first"),
        to_epoch_seconds("last_time").alias("last"),
        col("comments").alias("events"),
    )


def _spans_to_bursts(spans_df: DataFrame) -> DataFrame:
    return spans_df.select(
        "post_id",
        utc_time("first").alias("first_time"),
        utc_time("last").alias("last_time"),
        col("events").alias("comments"),
        _truncate_to_month("last").alias("month"),
    )


HOURLY_COUNTING = StreamJob("hourly_counts", ("forum_comments",), count_by_hour)
BURST_DETECTION = StreamJob("comment_bursts", ("forum_comments",), detect_bursts)


def stream_comment_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all fetched comments as a stream and return the counts per thread and hour."""
    return hourly_counts(HOURLY_COUNTING.replay(spark, data_dir)).drop("month")


def stream_comment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all fetched comments as a stream and return each thread's activity bursts."""
    return BURST_DETECTION.replay(spark, data_dir).table(BURSTS).read().drop("month")
