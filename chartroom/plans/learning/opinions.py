"""Classify forum texts as negative, neutral or positive, training on readers' ratings.

A fixed lexicon cannot keep up with fan slang, so a multinomial logistic regression is trained on
the labeled texts. Terms are hashed into a fixed number of features, so model size is independent
of the vocabulary, and scoring takes a single pass with no shuffle.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    crc32,
    lit,
    lower,
    pmod,
    posexplode,
    transform,
    trim,
    when,
)

from chartroom import schemas
from chartroom.functions.sentiment import extract_sentiment_features, sentiment
from chartroom.plans.forum.reactions import REACTION_SOURCES, aggregate_sentiment
from chartroom.plans.forum.records import hash_body
from chartroom.plans.learning.linear import EvaluationMetrics
from chartroom.runtime import ScratchTables, materialize, spread
from chartroom.sources.lake import Lake
from chartroom.sources.table import TableSpec

log = logging.getLogger(__name__)

# One row per ``feature``, with a weight column for each sentiment class.
SENTIMENT_MODEL = TableSpec("models", "forum_opinions")

# Order matters: ties between classes resolve to the first one listed.
SENTIMENT_LABELS = ("neutral", "negative", "positive")

NUM_FEATURES = 1 << 18
MAX_ITERATIONS = 25

# Ridge penalty relative to the summed loss, so regularization weakens as the training set grows.
L2_PENALTY = 4.0

# Threads are hashed into this many folds; one is held out from training for evaluation.
NUM_FOLDS = 5


@dataclass(frozen=True)
class SentimentModel:
    """A classifier with a feature-by-class ``weights`` matrix (6 MB); the last row holds biases."""

    weights: np.ndarray

    @classmethod
    def fit(cls, examples: DataFrame) -> SentimentModel:
        """Fit a model predicting the ``opinion`` class index from ``terms``, weighted by ``weight``.

        With fewer than two classes in the training data, the model always predicts neutral.
        """
        weights = np.zeros((NUM_FEATURES + 1, len(SENTIMENT_LABELS)))
        weight_by_class = dict(examples.groupBy("opinion").sum("weight").collect())
        if len(weight_by_class) < 2:
            return cls(weights)
        # Fit parameters only for observed features and classes to keep each iteration cheap.
        observed_classes = sorted(weight_by_class)
        indexed_examples = examples.select(
            _hash_features().cast("array<string>").alias("names"),
            (array_position(lit(observed_classes), col("opinion")) - 1).alias("label"),
            "weight",
        )
        vectorizer = CountVectorizer(
            inputCol="names", outputCol="features", vocabSize=NUM_FEATURES
        )
        vectorizer = vectorizer.fit(indexed_examples)
        model = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=L2_PENALTY / sum(weight_by_class.values()),
            maxIter=MAX_ITERATIONS,
            standardization=False,
        ).fit(vectorizer.transform(indexed_examples))
        feature_ids = [int(name) for name in vectorizer.vocabulary]
        weights[np.ix_(feature_ids, observed_classes)] = (
            model.coefficientMatrix.toArray().T
        )
        weights[-1, observed_classes] = model.interceptVector.toArray()
        return cls(weights)

    @classmethod
    def load(cls, lake: Lake) -> SentimentModel:
        """Load the most recently stored model."""
        stored = lake.table(SENTIMENT_MODEL).read().toArrow()
        weights = np.zeros((NUM_FEATURES + 1, len(SENTIMENT_LABELS)))
        weights[stored["feature"].to_numpy()] = np.column_stack(
            [stored[name] for name in SENTIMENT_LABELS]
        )
        return cls(weights)

    def store(self, lake: Lake, metrics: EvaluationMetrics) -> None:
        """Overwrite the stored model, and record and log its evaluation metrics."""
        feature_ids = np.flatnonzero(self.weights.any(axis=1))
        table = pa.table(
            [feature_ids, *self.weights[feature_ids].T], ["feature", *SENTIMENT_LABELS]
        )
        lake.table(SENTIMENT_MODEL).overwrite(
            lake.spark.createDataFrame(table), {"quality": metrics}
        )
        log.info("%s: %s", SENTIMENT_MODEL.name, metrics)

    def scored(self, texts: DataFrame) -> DataFrame:
        """Replace ``terms`` with a ``score`` in [-1, 1], equal to P(positive) - P(negative).

        The score is exactly 0 when neutral is the most likely class or the text has no terms.
        """
        weights = self.weights

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                row_indices = pc.list_parent_indices(batch["terms"]).to_numpy()
                term_weights = weights[batch["terms"].flatten().to_numpy()].T
                logits = np.stack(
                    [np.bincount(row_indices, w, len(batch)) for w in term_weights]
                )
                logits = logits + np.outer(
                    weights[-1], np.isin(np.arange(len(batch)), row_indices)
                )
                exp_logits = np.exp(logits - logits.max(axis=0))
                _, p_negative, p_positive = exp_logits / exp_logits.sum(axis=0)
                scores = np.where(
                    logits.argmax(axis=0) == 0, 0.0, p_positive - p_negative
                )
                yield batch.drop_columns("terms").append_column(
                    "score", pa.array(scores)
                )

        schema = schemas.struct(texts.drop("terms").schema, score=schemas.DOUBLE)
        return texts.withColumn("terms", _hash_features()).mapInArrow(
            score_batches, schema
        )


def _hash_features() -> Column:
    return array_distinct(
        transform("terms", lambda term: pmod(term, lit(NUM_FEATURES)))
    )


def _score_to_sentiment(score: Column) -> Column:
    return when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def _extract_labeled_terms(forum_rated_texts: DataFrame) -> DataFrame:
    label = lower(trim("label"))
    return spread(forum_rated_texts).select(
        "text_id",
        "post_id",
        when(label.isin(*SENTIMENT_LABELS), label).alias("label"),
        (crc32("post_id") % NUM_FOLDS == 0).alias("held_out"),
        hash_body().alias("digest"),
        extract_sentiment_features("body").alias("terms"),
        _score_to_sentiment(sentiment("body")).alias("by_word_list"),
    )


def _build_training_examples(texts: DataFrame) -> DataFrame:
    """Split a weight of 1 across each distinct body's ratings, excluding bodies in the holdout."""
    label_counts = array(*[count_if(col("label") == name) for name in SENTIMENT_LABELS])
    return (
        texts.filter("label is not null")
        .groupBy("digest", "terms")
        .agg(
            label_counts.alias("votes"),
            count("*").alias("ratings"),
            F.max("held_out").alias("tested"),
        )
        .filter("not tested")
        .select("terms", "ratings", posexplode("votes").alias("opinion", "votes"))
        .filter("votes > 0")
        .selectExpr("terms", "opinion", "votes / ratings as weight")
    )


def _evaluate_predictions(predictions: DataFrame) -> EvaluationMetrics:
    metrics = predictions.filter("held_out and label is not null").selectExpr(
        "count(*) as held_out_texts",
        "avg(double(predicted = label)) as accuracy",
        "avg(double(by_word_list = label)) as word_list_accuracy",
    )
    return metrics.first().asDict()


def train_sentiment_model(lake: Lake) -> DataFrame:
    """Fit and store the model; return every text's label, split, predicted class and score.

    Labels are trimmed and lowercased, and unrecognized labels become null. Texts without a label
    or body are still scored. The holdout split is grouped by thread because a single reader rates
    all of a thread's texts.
    """
    with ScratchTables() as scratch:
        texts = scratch.keep(_extract_labeled_terms(lake.read("forum_rated_texts")))
        model = SentimentModel.fit(scratch.keep(_build_training_examples(texts)))
        predictions = materialize(model.scored(texts.drop("digest")))
    predictions = predictions.withColumn("predicted", _score_to_sentiment(col("score")))
    model.store(lake, _evaluate_predictions(predictions))
    return predictions.select(
        "text_id", "post_id", "label", "held_out", "predicted", "score"
    )


def score_reactions(lake: Lake) -> DataFrame:
    """Aggregate sentiment for every current thread and artist using the stored model."""
    model = SentimentModel.load(lake)
    return aggregate_sentiment(
        *map(lake.read, REACTION_SOURCES),
        scored=lambda texts: model.scored(
            texts.withColumn("terms", extract_sentiment_features("body"))
        ),
    )


def forum_opinion_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted sentiment and the reader's label for every text collected for rating."""
    return train_sentiment_model(Lake.sandbox(spark, data_dir))


def forum_learned_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on readers' ratings and return sentiment for every thread and artist."""
    lake = Lake.sandbox(spark, data_dir)
    train_sentiment_model(lake)
    return score_reactions(lake)
