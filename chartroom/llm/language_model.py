"""Text scoring with an n-gram model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform estimate with the maximum-likelihood estimates of every
order whose context occurs in training. The interpolation weights depend on the token's bucket,
defined by the length of the longest such context and its frequency, binned by powers of two.

The weights are learned by expectation-maximization on leave-one-out counts: each training text's
own counts are subtracted from the totals, and the remaining counts are used to predict it.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, shiftright, size, when

from chartroom.llm.batches import Batches
from chartroom.llm.ngram_counts import TokenBlock, build_token_blocks, with_ngram_counts
from chartroom.runtime import (
    ScratchTables,
    materialize,
    observe_metrics,
    shuffles_freed_early,
    spread,
)

# Number of buckets per context length: one for each power of two that a count can reach.
FREQUENCY_BUCKETS = 64

# Held-out tokens are counted by bucket and by the ratios of their estimates, each quantized to
# half-steps on a log2 scale and stored in a byte. The packed key must fit in a 64-bit integer.
STEPS_PER_OCTAVE = 2
MAX_QUANTIZATION_STEP = 255
MAX_ORDER = 5

# Pseudocount added to each usable estimate so that no weight becomes 0.
PRIOR_TOKENS = 0.5
MAX_ITERATIONS = 1_000
TOLERANCE = 1e-7


class TrainingStats(NamedTuple):
    """Token count, text count and vocabulary size of the training corpus."""

    tokens: int
    texts: int
    vocabulary: int


class ScoringResult(NamedTuple):
    """Per-text ``scores``, with the model's interpolation ``weights`` and ``training`` statistics.

    ``weights[n, f]`` interpolates the uniform, unigram, bigram, ... estimates when ``n`` orders are
    usable and the longest context occurs from 2^f to 2^(f+1) - 1 times.
    """

    scores: DataFrame
    weights: np.ndarray
    training: TrainingStats


def score_texts(docs: DataFrame, is_train: Column, order: int = 3) -> ScoringResult:
    """Train on the rows where ``is_train`` is true, then score all rows.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end token appended. Output
    columns: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, and the
    text's log10 probability as ``base_score`` (add-one unigrams) and ``score`` (the model).

    A null or empty text contains only the end token. Duplicate rows are counted each time, and
    rows where ``is_train`` is null are held out. Out-of-vocabulary tokens map to a single unknown
    token; with no training data it has probability 1, so all scores are 0. Scores of training
    texts are in-sample and should only be compared with each other.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 1 to {MAX_ORDER}")
    texts = spread(
        docs.select("doc_id", "text", is_train.eqNullSafe(True).alias("trains"))
    )
    with ScratchTables() as scratch, shuffles_freed_early(docs.sparkSession):
        blocks, get_metrics = observe_metrics(
            build_token_blocks(texts),
            all_tokens=F.sum("n_tokens"),
            tokens=F.sum(when(col("trains"), col("n_tokens"))),
            texts=F.sum(when(col("trains"), size("lengths"))),
        )
        blocks, metrics = scratch.keep(blocks), get_metrics()
        vocab_size = (
            blocks.filter("trains").select(explode("vocabulary")).distinct().count()
        )
        stats = TrainingStats(metrics["tokens"], metrics["texts"], vocab_size)
        blocks = with_ngram_counts(blocks, order, metrics["all_tokens"], scratch)
        weights = _fit_interpolation_weights(blocks.filter("trains"), order, stats)
        return ScoringResult(
            materialize(_score_blocks(blocks, order, stats, weights)), weights, stats
        )


def _estimate_probabilities(
    counts: np.ndarray, text_starts: np.ndarray, stats: TrainingStats
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's bucket and its uniform and maximum-likelihood estimates.

    Every word is followed by a token, so a context's count equals that of the shorter n-gram
    ending one token earlier. The count of the start-of-text context is the number of texts.
    """
    context_counts = np.empty_like(counts)
    context_counts[0] = stats.tokens
    context_counts[1:, 1:] = counts[:-1, :-1]
    context_counts[1:, text_starts] = stats.texts
    usable_orders = np.count_nonzero(context_counts, axis=0)
    np.maximum(context_counts, 1, out=context_counts)
    longest_context_counts = context_counts[
        usable_orders - 1, np.arange(len(usable_orders))
    ]
    estimates = np.full(
        (len(counts) + 1, len(usable_orders)), 1 / (stats.vocabulary + 1)
    )
    np.divide(counts, context_counts, out=estimates[1:])
    return (
        usable_orders * FREQUENCY_BUCKETS + np.frexp(longest_context_counts)[1] - 1,
        estimates,
    )


def _fit_interpolation_weights(
    blocks: DataFrame, order: int, stats: TrainingStats
) -> np.ndarray:
    """Count all held-out tokens in one pass, then fit each bucket's weights in a separate task.

    Quantization bounds the size of each bucket's histogram, regardless of corpus size.
    """
    shifts = 8 * np.arange(order + 2)

    def build_histograms(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in TokenBlock.each(batches, order):
            leave_one_out_stats = stats._replace(
                tokens=stats.tokens - np.repeat(block.lengths, block.lengths),
                texts=stats.texts - 1,
            )
            leave_one_out_counts = block.corpus_counts() - block.own_counts()
            buckets, estimates = _estimate_probabilities(
                leave_one_out_counts, block.starts, leave_one_out_stats
            )
            packed_keys = buckets << shifts[-1]
            max_estimates = estimates.max(axis=0)
            for estimate, shift in zip(estimates, shifts[:-1], strict=True):
                ratio = np.maximum(
                    estimate / max_estimates,
                    2 ** (-MAX_QUANTIZATION_STEP / STEPS_PER_OCTAVE),
                )
                packed_keys |= (
                    np.rint(-STEPS_PER_OCTAVE * np.log2(ratio)).astype(np.int64)
                    << shift
                )
            yield pa.record_batch(
                list(np.unique(packed_keys, return_counts=True)), ["cell", "tokens"]
            )

    def fit_bucket(table: pa.Table) -> pa.Table:
        bucket = table["bucket"][0].as_py()
        steps = (
            table["cell"].to_numpy() >> shifts[: bucket // FREQUENCY_BUCKETS + 1, None]
        ) & 255
        estimates = 2.0 ** (-steps / STEPS_PER_OCTAVE)
        weights = fit_mixture_weights(estimates, table["tokens"].to_numpy())
        return pa.table({"bucket": [bucket], "weights": [weights.tolist()]})

    weights_df = (
        blocks.mapInArrow(build_histograms, "cell bigint, tokens bigint")
        .groupBy("cell")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("bucket", shiftright("cell", int(shifts[-1])))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket bigint, weights array<double>")
    )
    weights_by_bucket = dict(weights_df.collect())

    # A bucket with no held-out tokens falls back to the weights of the next lower frequency
    # bucket, or to uniform weights if there is none.
    weight_table = np.zeros((order + 1, FREQUENCY_BUCKETS, order + 1))
    for usable_orders in range(order + 1):
        weights = 1 / (usable_orders + 1)
        for frequency_bin in range(FREQUENCY_BUCKETS):
            weights = weights_by_bucket.get(
                usable_orders * FREQUENCY_BUCKETS + frequency_bin, weights
            )
            weight_table[usable_orders, frequency_bin, : usable_orders + 1] = weights
    return weight_table


def fit_mixture_weights(estimates: np.ndarray, token_counts: np.ndarray) -> np.ndarray:
    """Fit one mixture weight per row of ``estimates`` by expectation-maximization.

    Column i represents ``token_counts[i]`` tokens.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(MAX_ITERATIONS):
        expected_counts = (
            weights * (estimates @ (token_counts / (weights @ estimates)))
            + PRIOR_TOKENS
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < TOLERANCE:
            break
    return weights


def _score_blocks(
    blocks: DataFrame, order: int, stats: TrainingStats, weights: np.ndarray
) -> DataFrame:
    weights_by_order = weights.reshape(-1, order + 1).T

    def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for block in TokenBlock.each(batches, order):
            counts = block.corpus_counts()
            n_texts = len(block.lengths)
            buckets, estimates = _estimate_probabilities(counts, block.starts, stats)
            interpolated_probs = sum(
                weights_by_order[n][buckets] * estimates[n] for n in range(order + 1)
            )
            add_one_probs = (counts[0] + 1) / (stats.tokens + stats.vocabulary + 1)
            columns = {
                "doc_id": block.row["doc_ids"].values,
                "held_out": np.full(n_texts, not block.trains),
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
                "train_tokens": np.full(n_texts, stats.tokens),
                "base_score": np.add.reduceat(np.log10(add_one_probs), block.starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
            }
            yield pa.record_batch(columns)

    return blocks.mapInArrow(
        score_batches,
        f"doc_id {blocks.schema['doc_ids'].dataType.elementType.simpleString()}, held_out boolean, "
        "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
