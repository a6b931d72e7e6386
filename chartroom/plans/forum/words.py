"""Word frequencies of posts and comments, for word clouds and trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    date_diff,
    desc,
    explode,
    lag,
    size,
    when,
)

from chartroom.functions.aggregates import total
from chartroom.functions.dates import utc_time, week_start
from chartroom.functions.text import words
from chartroom.operators.measures import find_heavy_hitters
from chartroom.operators.ranking import top, top_k_per_group
from chartroom.operators.words import explode_word_occurrences
from chartroom.plans.forum.records import (
    deduplicate_comments,
    is_removed,
    get_latest_posts,
)
from chartroom.runtime import spread
from chartroom.sources.lake import read_tables

# Minimum number of weekly comments containing a word for its growth to be meaningful.
MIN_RISING_COMMENTS = 3


def count_post_words(forum_posts: DataFrame) -> DataFrame:
    """Count each word's total occurrences, its title occurrences and the posts containing it."""
    title_words, body_words = (
        coalesce(words(column), array()) for column in ("title", "body")
    )
    posts = (
        get_latest_posts(forum_posts, "title", "body")
        .select(title_words.alias("title"), body_words.alias("body"))
        .withColumn("title_length", size("title"))
    )
    return (
        explode_word_occurrences(posts, concat("title", "body"), "title_length")
        .groupBy("word")
        .agg(
            count_if("is_use").alias("occurrences"),
            count_if(col("position") < col("title_length")).alias("title_occurrences"),
            count_if(~col("is_use")).alias("posts"),
        )
    )


def get_top_comment_words(forum_comments: DataFrame, k: int = 500) -> DataFrame:
    """Return the ``k`` most frequent words in comments, with their comment and thread counts."""
    word_counts = (
        explode_word_occurrences(
            deduplicate_comments(forum_comments), words("body"), "post_id"
        )
        .groupBy("word", "post_id")
        .agg(
            count_if("is_use").alias("uses"), count_if(~col("is_use")).alias("comments")
        )
        .groupBy("word")
        .agg(
            total("uses").alias("occurrences"),
            total("comments").alias("comments"),
            count("*").alias("posts"),
        )
    )
    return top(word_counts, k, desc("occurrences"), "word").select(
        "word", "place", "occurrences", "comments", "posts"
    )


def find_rising_words(forum_comments: DataFrame, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` words by week-over-week growth in comment count.

    Both counts use add-one smoothing, so growth is finite for new words.
    """
    word_window = Window.partitionBy("word").orderBy("week_start")
    is_consecutive_week = (
        date_diff("week_start", lag("week_start").over(word_window)) == 7
    )
    prior_comments = when(
        is_consecutive_week, lag("comments").over(word_window)
    ).otherwise(0)
    rising_words = (
        deduplicate_comments(forum_comments.filter("created is not null"))
        .withColumn("week_start", week_start(utc_time("created")))
        .select("week_start", explode(array_distinct(words("body"))).alias("word"))
        .groupBy("week_start", "word")
        .agg(count("*").alias("comments"))
        .withColumn("prior_comments", prior_comments)
        .withColumn("growth", (col("comments") + 1) / (col("prior_comments") + 1))
        .filter((col("comments") >= MIN_RISING_COMMENTS) & (col("growth") > 1))
    )
    return top_k_per_group(
        rising_words, ["week_start"], k, desc("growth"), "word"
    ).select("week_start", "word", "place", "comments", "prior_comments", "growth")


def find_frequent_words(
    forum_comments: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Find words with at least ``min_share`` of all fetched comment words, without a word shuffle."""
    visible_comments = spread(forum_comments.filter(~is_removed()))
    tokens = visible_comments.select(explode(words("body")).alias("word"))
    return find_heavy_hitters(tokens, "word", min_share).withColumnRenamed(
        "total", "total_words"
    )


def post_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of every word in forum posts."""
    return count_post_words(*read_tables(spark, data_dir, "forum_posts"))


def comment_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most frequent words in forum comments."""
    return get_top_comment_words(*read_tables(spark, data_dir, "forum_comments"))


def forum_rising_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's ten fastest-growing words in forum comments."""
    return find_rising_words(*read_tables(spark, data_dir, "forum_comments"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words estimated to make up at least 0.1% of all words in fetched comments."""
    return find_frequent_words(*read_tables(spark, data_dir, "forum_comments"))
