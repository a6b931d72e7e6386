"""Topic modelling of forum threads with probabilistic latent semantic analysis (PLSA).

A single comment is too short to infer a topic from, so a document is a post with all its comments.
Only English stop words are removed; rare and short words are kept. Words are hashed into a fixed
number of features, so neither the model nor a thread's vector grows with the vocabulary. The
vocabulary is never collected to the driver: a Spark aggregation finds each topic's top words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    inline,
    isnotnull,
    lit,
    log,
    log2,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)

from chartroom.functions.text import words
from chartroom.operators.joins import salted_join
from chartroom.operators.ranking import top_k_per_group
from chartroom.plans.forum.records import get_thread_texts
from chartroom.runtime import materialize, spread
from chartroom.sources.lake import Lake
from chartroom.sources.table import TableSpec

TOPICS_TABLE = TableSpec("models", "forum_themes")

# Expected weighted word counts, with one row per ``feature`` and one column per topic.
TOPIC_WORD_WEIGHTS = TableSpec("models", "forum_theme_uses")

NUM_TOPICS = 8
NUM_TOP_WORDS = 10
NUM_FEATURES = 1 << 18

# Expectation-maximization (EM) passes over all threads, and topic mixture updates per pass.
EM_ITERATIONS = 15
INFERENCE_ITERATIONS = 12

# Pseudo-counts. A thread is expected to cover few topics, and a rare word is weak evidence.
DOC_TOPIC_PRIOR = 0.1
TOPIC_WORD_PRIOR = 0.5

# Beyond about this many words, a thread's total weight grows only logarithmically with its length.
LONG_THREAD_THRESHOLD = 100

# Initialize topics almost identically so they diverge along the strongest contrasts in the data.
INITIAL_CONTRAST = 0.05

Batches = Iterator[pa.RecordBatch]


def thread_word_counts(texts: DataFrame) -> DataFrame:
    """Return each word's ``weight`` per thread. A null word preserves threads with no words.

    Weights are log-scaled term frequencies, so repetition cannot dominate a thread's topic mixture.
    """
    default_stop_words = StopWordsRemover.loadDefaultStopWords("english")
    stop_words = [word.replace("'", "") for word in default_stop_words]
    word = col("word")
    return (
        texts.select("post_id", explode_outer(words("body")).alias("word"))
        .groupBy("post_id", when(~word.isin(stop_words), word).alias("word"))
        .agg(log2(count("*") + 1).alias("weight"))
    )


def _build_bags_of_words(word_counts: DataFrame) -> DataFrame:
    feature = when(isnotnull("word"), pmod(F.hash("word"), lit(NUM_FEATURES))).alias(
        "feature"
    )
    entry = when(isnotnull("feature"), struct("feature", "weight"))
    return (
        word_counts.groupBy("post_id", feature)
        .agg(F.sum("weight").alias("weight"))
        .groupBy("post_id")
        .agg(sort_array(collect_list(entry)).alias("bag"))
        .selectExpr("post_id", "bag.feature as features", "bag.weight as weights")
    )


def _make_e_step(model: Broadcast, of_threads: bool) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function that fits each thread's topic mixture.

    It yields the mixtures if ``of_threads`` is true, and the expected topic-word counts otherwise.
    """

    def e_step(batches: Batches) -> Batches:
        model_features, *topic_columns = (
            column.to_numpy() for column in model.value.columns
        )
        topic_word = np.zeros((len(topic_columns), NUM_FEATURES))
        topic_word[:, model_features] = topic_columns
        totals = topic_word.sum(axis=1, keepdims=True) + TOPIC_WORD_PRIOR * max(
            len(model_features), 1
        )
        for batch in batches:
            features, weights = (
                batch[name].flatten().to_numpy() for name in ("features", "weights")
            )
            thread_idx = pc.list_parent_indices(batch["features"]).to_numpy()
            relative_lengths = (
                np.bincount(thread_idx, weights)[thread_idx] / LONG_THREAD_THRESHOLD
            )
            weights = weights * np.log1p(relative_lengths) / relative_lengths
            likelihoods = (topic_word[:, features] + TOPIC_WORD_PRIOR) / totals
            mixtures = np.ones((len(topic_word), len(batch)))
            for _ in range(INFERENCE_ITERATIONS):
                expected_counts = likelihoods * mixtures[:, thread_idx]
                expected_counts *= weights / expected_counts.sum(axis=0)
                doc_topic = [
                    np.bincount(thread_idx, counts, len(batch))
                    for counts in expected_counts
                ]
                mixtures = np.stack(doc_topic) + DOC_TOPIC_PRIOR
            if of_threads:
                proportions = pa.array(
                    list((mixtures / mixtures.sum(axis=0)).T), pa.list_(pa.float64())
                )
                yield pa.record_batch({"post_id": batch["post_id"], "mix": proportions})
            elif len(features):
                unique_features, inverse_idx = np.unique(features, return_inverse=True)
                feature_counts = [
                    np.bincount(inverse_idx, counts) for counts in expected_counts
                ]
                yield pa.record_batch(
                    [unique_features, *feature_counts], model.value.column_names
                )

    return e_step


def _fit_topic_word_weights(corpus: DataFrame, topics: int) -> DataFrame:
    """Fit ``TOPIC_WORD_WEIGHTS`` by EM. Each pass is one job and does not shuffle the corpus."""
    topic_columns = [f"theme_{topic}" for topic in range(topics)]
    entries = corpus.select(inline(arrays_zip("features", "weights"))).toDF(
        "feature", "weight"
    )
    jitter_factors = [
        1 + INITIAL_CONTRAST * F.hash("feature", lit(name)) / 2**31
        for name in topic_columns
    ]
    initial_weights = [F.sum("weight") * jitter / topics for jitter in jitter_factors]
    weights = (
        entries.groupBy("feature").agg(*initial_weights).toDF("feature", *topic_columns)
    )
    for _ in range(EM_ITERATIONS):
        expected_counts = corpus.mapInArrow(
            _make_e_step(_broadcast_model(weights), of_threads=False), weights.schema
        )
        weights = (
            expected_counts.groupBy("feature")
            .sum(*topic_columns)
            .toDF("feature", *topic_columns)
        )
    return weights


def _broadcast_model(weights: DataFrame) -> Broadcast:
    """Broadcast the topic-word weights as an Arrow table of at most ``NUM_FEATURES`` rows."""
    return weights.sparkSession.sparkContext.broadcast(weights.toArrow())


def _infer_topic_mixtures(lake: Lake, corpus: DataFrame) -> DataFrame:
    e_step = _make_e_step(
        _broadcast_model(lake.table(TOPIC_WORD_WEIGHTS).read()), of_threads=True
    )
    return corpus.mapInArrow(e_step, "post_id string, mix array<double>")


def _select_top_words(
    word_counts: DataFrame, mixtures: DataFrame, topics: int
) -> DataFrame:
    """Return each topic's top words: those frequent in its threads and rarer elsewhere."""
    topic_sums = [F.sum(col("weight") * col("mix")[topic]) for topic in range(topics)]
    word_weights = materialize(
        salted_join(word_counts.dropna(), mixtures, "post_id")
        .groupBy("word")
        .agg(array(*topic_sums).alias("uses"), F.sum("weight").alias("all_uses"))
    )
    totals = word_weights.agg(
        *[F.sum(col("uses")[topic]) for topic in range(topics)]
    ).first()
    totals = [total or 1.0 for total in totals]
    p_word_given_topic = col("use") / lit(totals)[col("topic")]
    relevance = F.round(
        p_word_given_topic * log(p_word_given_topic * sum(totals) / col("all_uses")), 12
    )
    exploded = word_weights.select(
        "word", "all_uses", posexplode("uses").alias("topic", "use")
    )
    top_words = top_k_per_group(
        exploded, ["topic"], NUM_TOP_WORDS, relevance.desc(), "word"
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(ranked_words.alias("top_words"))


def _join_topic_words(lake: Lake, mixtures: DataFrame) -> DataFrame:
    return (
        mixtures.select("post_id", posexplode("mix").alias("topic", "weight"))
        .join(broadcast(lake.table(TOPICS_TABLE).read()), "topic", "left")
        .select(
            "post_id",
            "topic",
            "weight",
            coalesce("top_words", array()).alias("top_words"),
        )
    )


def _load_forum_word_counts(lake: Lake) -> DataFrame:
    return thread_word_counts(
        get_thread_texts(lake.read("forum_posts"), lake.read("forum_comments"))
    )


def train_topic_model(lake: Lake, topics: int = NUM_TOPICS) -> DataFrame:
    """Train and store the model, and return ``weight`` and ``top_words`` per thread and topic.

    A thread's weights sum to 1. A thread with no words gets a uniform distribution.
    """
    word_counts = materialize(_load_forum_word_counts(lake))
    corpus = materialize(spread(_build_bags_of_words(word_counts)))
    lake.table(TOPIC_WORD_WEIGHTS).overwrite(_fit_topic_word_weights(corpus, topics))
    mixtures = materialize(_infer_topic_mixtures(lake, corpus))
    lake.table(TOPICS_TABLE).overwrite(_select_top_words(word_counts, mixtures, topics))
    return _join_topic_words(lake, mixtures)


def assign_topics(lake: Lake) -> DataFrame:
    """Apply the stored model to the current threads. Columns match :func:`train_topic_model`."""
    return _join_topic_words(
        lake,
        _infer_topic_mixtures(
            lake, _build_bags_of_words(_load_forum_word_counts(lake))
        ),
    )


def forum_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forum thread's topic mixture, with the top words of each topic."""
    return train_topic_model(Lake.sandbox(spark, data_dir))
