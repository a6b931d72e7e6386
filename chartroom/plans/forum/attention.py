"""Forum engagement metrics: comment activity on posts and artist mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from chartroom.functions.aggregates import total
from chartroom.functions.dates import chart_week_end, utc_time
from chartroom.functions.text import name_words
from chartroom.operators.frames import union_all
from chartroom.operators.joins import salted_join
from chartroom.operators.measures import compute_lower_median
from chartroom.operators.words import find_phrases
from chartroom.plans.analytics import models
from chartroom.plans.forum.records import (
    hash_body,
    deduplicate_comments,
    get_latest_posts,
)
from chartroom.runtime import computed_once
from chartroom.sources.lake import read_tables

SECONDS_PER_DAY = 86_400


def compute_comment_delays(posts: DataFrame, forum_comments: DataFrame) -> DataFrame:
    """Return one row per comment on ``posts``, with its ``delay`` in seconds after the post.

    The delay is null if either timestamp is missing or the comment predates the post.
    """
    post_times = posts.select("post_id", col("created").alias("posted"))
    delay = col("created") - col("posted")
    return (
        deduplicate_comments(forum_comments)
        .transform(salted_join, post_times, "post_id", keys_from=forum_comments)
        .select("post_id", when(delay >= 0, delay).alias("delay"))
    )


def compute_thread_engagement(
    forum_posts: DataFrame, forum_comments: DataFrame
) -> DataFrame:
    """Compute comment counts and the first and median comment delay in seconds for each post.

    Comments that have no timestamp or predate their post are counted but have a null delay.
    """
    posts = get_latest_posts(forum_posts, "score", "num_comments", "created")
    delays = computed_once(compute_comment_delays(posts, forum_comments))
    comment_stats = delays.groupBy("post_id").agg(
        count("*").alias("comments"),
        count_if(col("delay") < SECONDS_PER_DAY).alias("first_day_comments"),
        F.min("delay").alias("first_delay"),
    )
    return (
        posts.drop("created")
        .join(comment_stats, "post_id", "left")
        .join(compute_lower_median(delays, "post_id", "delay"), "post_id", "left")
        .withColumnRenamed("median", "median_delay")
        .fillna(0, ["comments", "first_day_comments"])
    )


def find_artist_mentions(
    df: DataFrame, text_col: str, artist_data: DataFrame
) -> DataFrame:
    """Pair each distinct row of ``df`` with every ``artist_id`` mentioned by name in ``text_col``.

    Matches current and former artist names, ignoring case and punctuation between words.
    Artists with identical or overlapping names all match. The text column is dropped.
    """
    names = artist_data.select(
        col("id").alias("artist_id"), name_words("name").alias("words")
    )
    return find_phrases(
        df.withColumn("words", name_words(text_col)).drop(text_col), names
    ).distinct()


def count_comment_mentions(
    forum_comments: DataFrame, artist_data: DataFrame
) -> DataFrame:
    """Count the comments and distinct threads mentioning each artist, including zero counts."""
    comments = deduplicate_comments(forum_comments).withColumn("digest", hash_body())
    mentions = find_artist_mentions(comments, "body", artist_data).select(
        "artist_id", "post_id"
    )
    return (
        union_all([mentions, artist_data.select(col("id").alias("artist_id"))])
        .groupBy("artist_id")
        .agg(
            count("post_id").alias("comments"), count_distinct("post_id").alias("posts")
        )
    )


def compute_mentions_and_streams(
    forum_posts: DataFrame,
    artist_data: DataFrame,
    track_data: DataFrame,
    weekly_chart: DataFrame,
) -> DataFrame:
    """Aggregate post title mentions, their scores and global streams by artist and chart week."""
    posts = get_latest_posts(forum_posts, "title", "score", "created").filter(
        "created is not null"
    )
    mentions = find_artist_mentions(posts, "title", artist_data).select(
        "artist_id",
        chart_week_end(utc_time("created")).alias("week_end"),
        "post_id",
        "score",
    )
    streams = (
        weekly_chart.filter("chart_date is not null")
        .groupBy("track_id", chart_week_end(col("chart_date")).alias("week_end"))
        .agg(F.sum("streams").alias("streams"))
        .join(models.catalog_lead_artists(track_data, artist_data), "track_id")
    )
    return (
        union_all([mentions, streams])
        .groupBy("artist_id", "week_end")
        .agg(
            count("post_id").alias("posts"),
            total("score").alias("total_score"),
            total("streams").alias("streams"),
        )
    )


def forum_thread_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comment counts and delays for each forum post."""
    return compute_thread_engagement(
        *read_tables(spark, data_dir, "forum_posts", "forum_comments")
    )


def artist_forum_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how often each catalog artist is mentioned in forum comments."""
    return count_comment_mentions(
        *read_tables(spark, data_dir, "forum_comments", "artist_data")
    )


def artist_buzz_and_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly forum mentions and global chart streams for each artist."""
    source_tables = ("forum_posts", "artist_data", "track_data", "global_weekly_chart")
    return compute_mentions_and_streams(*read_tables(spark, data_dir, *source_tables))
