"""Test the deleted-interpolation language model against an in-memory reference model."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from chartroom.llm import ngram_counts
from chartroom.llm.language_model import fit_mixture_weights, score_texts
from chartroom.llm.queries import language_model_scores
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    lowered,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, make_df, collect_records, collect_tuples

START, END = object(), object()


def events(text, order):
    """Yield ``(contexts, token)`` for each token, with contexts ordered from empty to longest."""
    tokens = [*[START] * order, *words(lowered(text)), END]
    for i in range(order, len(tokens)):
        yield [tuple(tokens[i - length : i]) for length in range(order)], tokens[i]


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.counts = Counter()
        self.contexts = Counter()
        for text in texts:
            self.add(text, 1)
        self.vocabulary = sum(not context for context, _ in self.counts)

    def add(self, text, delta):
        for contexts, token in events(text, self.order):
            for context in contexts:
                self.counts[context, token] += delta
                self.contexts[context] += delta

    def estimates(self, text):
        for contexts, token in events(text, self.order):
            seen_contexts = [context for context in contexts if self.contexts[context]]
            bucket = (
                len(seen_contexts),
                self.contexts[seen_contexts[-1]].bit_length() - 1,
            )
            probs = [
                self.counts[context, token] / self.contexts[context]
                for context in seen_contexts
            ]
            yield bucket, [1 / (self.vocabulary + 1), *probs]

    def row(self, doc_id, text, held_out, weights):
        counts = [self.counts[(), token] for _, token in events(text, self.order)]
        train_tokens = self.contexts[()]
        interpolated_probs = [
            weights[bucket][: len(probs)] @ probs
            for bucket, probs in self.estimates(text)
        ]
        return {
            "doc_id": doc_id,
            "held_out": held_out,
            "n_tokens": len(counts),
            "n_known": sum(count > 0 for count in counts),
            "train_tokens": train_tokens,
            "base_score": sum(
                math.log10((c + 1) / (train_tokens + self.vocabulary + 1))
                for c in counts
            ),
            "score": sum(map(math.log10, interpolated_probs)),
        }


def generate_markov_text(rng, length):
    """Generate text from a noisy second-order Markov chain."""
    word_ids = [rng.randrange(20), rng.randrange(20)]
    for _ in range(length):
        use_context = rng.random() < 0.6
        word_ids.append(
            (word_ids[-1] + 3 * word_ids[-2]) % 20 if use_context else rng.randrange(25)
        )
    return " ".join(f"W{word_id}" for word_id in word_ids)


@pytest.mark.parametrize("order", [1, 3, 5])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 2_000)
    rng = Random(order)
    texts = [generate_markov_text(rng, rng.randrange(80)) for _ in range(120)]
    texts += [*EDGE_CASE_TEXTS * 3, generate_markov_text(rng, 20_000), "the " * 5_000]
    train_flags = [True, False, True, None, True]
    rows = [(n % 100 or None, text, train_flags[n % 5]) for n, text in enumerate(texts)]
    docs = with_clashing_columns(
        make_df(spark, "doc_id bigint, text string, block boolean", rows)
    )
    result = score_texts(docs, col("block"), order)
    reference = ReferenceLanguageModel(
        [text for _, text, is_train in rows if is_train], order
    )
    expected = [
        reference.row(n, text, not is_train, result.weights)
        for n, text, is_train in rows
    ]
    assert_same_rows(collect_records(result.scores), expected)
    assert result.weights.sum(axis=2) == pytest.approx(1)
    assert all(not result.weights[n, :, n + 1 :].any() for n in range(order))


def test_weights_perform_as_well_as_exact_leave_one_out_fit(spark):
    rng = Random(4)
    texts = [generate_markov_text(rng, 100) for _ in range(150)]
    weights = score_texts(documents(spark, texts), lit(True)).weights
    reference = ReferenceLanguageModel(texts, 3)
    held_out_probs = defaultdict(list)
    for text in texts:
        reference.add(text, -1)
        for bucket, probs in reference.estimates(text):
            held_out_probs[bucket].append(probs)
        reference.add(text, 1)
    for bucket, probs in held_out_probs.items():
        probs = np.array(probs).T
        optimal_weights = fit_mixture_weights(probs, np.ones(probs.shape[1]))
        loss = np.log(optimal_weights @ probs) - np.log(
            weights[bucket][: len(probs)] @ probs
        )
        assert loss.mean() < 0.01
    rare_context_weights = weights[3, 1]
    frequent_context_weights = weights[3, 5]
    assert frequent_context_weights[3] > max(0.5, rare_context_weights[3])


def test_expectation_maximisation_recovers_known_mixture():
    component_probs = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0, 0], [0, 0.1, 0.9, 0]]
    )
    true_weights = np.array([0.2, 0.5, 0.3])
    assert fit_mixture_weights(
        component_probs, 1e7 * true_weights @ component_probs
    ) == pytest.approx(true_weights, abs=1e-4)


def test_handles_empty_and_single_document_training_sets(spark):
    docs = documents(spark, [None, "two words"])
    untrained_df = score_texts(docs, lit(False)).scores
    assert collect_tuples(untrained_df) == [
        (0, True, 1, 0, 0, 0, 0),
        (1, True, 3, 0, 0, 0, 0),
    ]
    assert all(
        -9 < row.score < 0
        for row in collect_tuples(score_texts(docs, expr("doc_id = 1")).scores)
    )
    assert collect_records(score_texts(documents(spark, []), lit(True)).scores) == []


def test_query_outperforms_baseline_on_held_out_documents(
    spark, corpus_dir, sample_documents
):
    rows = collect_records(language_model_scores(spark, corpus_dir))
    assert {row["doc_id"]: row["held_out"] for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_documents
    }
    assert sum(row["score"] - row["base_score"] for row in rows if row["held_out"]) > 0
