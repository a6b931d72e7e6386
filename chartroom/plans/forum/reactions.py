"""Forum sentiment aggregated by thread and by artist."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, count_if, lit

from chartroom.functions.sentiment import sentiment
from chartroom.operators.frames import union_all
from chartroom.plans.forum.attention import find_artist_mentions
from chartroom.plans.forum.records import hash_body, get_thread_texts
from chartroom.runtime import materialize
from chartroom.sources.lake import read_tables

REACTION_SOURCES = ("forum_posts", "forum_comments", "artist_data")


def scored_by_word_list(texts: DataFrame) -> DataFrame:
    """Add a lexicon-based sentiment ``score`` in [-1, 1]; a neutral or null ``body`` scores 0."""
    return texts.withColumn("score", coalesce(sentiment("body"), lit(0.0)))


def aggregate_sentiment(
    forum_posts: DataFrame,
    forum_comments: DataFrame,
    artist_data: DataFrame,
    scored: Callable[[DataFrame], DataFrame] = scored_by_word_list,
) -> DataFrame:
    """Aggregate text sentiment to one row per ``scope`` (thread or artist) and ``subject_id``.

    A thread covers its post and comments; an artist covers the texts that mention it. Each row
    has positive, negative and neutral counts, and ``sentiment``, the mean score in [-1, 1].
    ``sentiment`` is null for artists with no mentions.
    """
    texts = materialize(scored(get_thread_texts(forum_posts, forum_comments)))
    mentions = find_artist_mentions(
        texts.withColumn("digest", hash_body()), "body", artist_data
    )
    subject_dfs = [
        texts.selectExpr("'thread' as scope", "post_id as subject_id", "score"),
        mentions.selectExpr("'artist' as scope", "artist_id as subject_id", "score"),
        artist_data.selectExpr("'artist' as scope", "id as subject_id"),
    ]
    score = col("score")
    return (
        union_all(subject_dfs)
        .groupBy("scope", "subject_id")
        .agg(
            count(score).alias("texts"),
            count_if(score > 0).alias("positive"),
            count_if(score < 0).alias("negative"),
            count_if(score == 0).alias("neutral"),
            avg(score).alias("sentiment"),
        )
    )


def forum_reaction_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lexicon-based sentiment for every forum thread and catalog artist."""
    return aggregate_sentiment(*read_tables(spark, data_dir, *REACTION_SOURCES))
