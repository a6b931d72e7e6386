"""Test the toxicity model on held-out texts."""

import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest

from chartroom.errors import ChartroomError
from chartroom.llm.factorization import FactorizationMachine
from chartroom.llm.queries import toxicity_scores
from chartroom.llm.toxicity import MODEL_FILE, load_model, save_model, score, train
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_random_words,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_records,
    sample_dir,
    collect_tuples,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic data: each word is toxic for one target group and neutral for the other.
INSULTS = {"rusty": "robots", "slimy": "robots", "flat": "snails", "cold": "snails"}


@pytest.fixture(scope="module")
def remarks(spark):
    rng, texts, labels = Random(1), [], []
    for _ in range(2_000):
        word = rng.choice(list(INSULTS))
        group = rng.choice(["robots", "snails"])
        tokens = [f"{word.upper()}!", group, *generate_random_words(rng, 20, 200)]
        texts.append(" ".join(rng.sample(tokens, len(tokens))))
        labels.append(int(INSULTS[word] == group))
    return (
        documents(spark, texts),
        make_df(spark, LABELS_SCHEMA, enumerate(labels[:1_500])),
        labels,
    )


@pytest.fixture(scope="module")
def model(remarks):
    return train(*remarks[:2])


def held_out_accuracy(remarks, model):
    docs, _, labels = remarks
    held_out = collect_tuples(score(docs, model))[1_500:]
    return np.mean([row.predicted == labels[row.doc_id] for row in held_out])


def test_factors_learn_pairwise_interactions_that_linear_model_cannot(remarks, model):
    assert held_out_accuracy(remarks, model) > 0.98
    assert held_out_accuracy(remarks, train(*remarks[:2], rank=0)) < 0.6


def test_unseen_word_forms_are_matched_by_stem(spark, model):
    # Synthetic examples, like the insults in the training data.
    docs = documents(spark, ["rusty robotkind", "flat robotkind", "cold snailfolk"])
    assert [row.predicted for row in collect_tuples(score(docs, model))] == [1, 0, 1]


def test_learns_rare_interactions_despite_large_vocabulary_and_long_duplicates(spark):
    # Synthetic data: each word appears equally often in toxic and non-toxic examples.
    pair_labels = {
        "rusty robots": 1,
        "cold snails": 1,
        "rusty snails": 0,
        "cold robots": 0,
    }
    rng = Random(2)
    labelled_prefixes = [*pair_labels.items()] * 30 + [("", 0)] * 1_500
    rows = [
        (" ".join([prefix, *generate_random_words(rng, 20, 6_000)]), toxic)
        for prefix, toxic in labelled_prefixes
    ]
    rows += [(" ".join(f"c{i}" for i in range(5_000)), 1)] * 300
    texts, toxic = zip(*rows, strict=True)
    trained_model = train(
        documents(spark, texts), make_df(spark, LABELS_SCHEMA, enumerate(toxic))
    )
    scores = collect_tuples(score(documents(spark, pair_labels), trained_model))
    assert [row.predicted for row in scores] == list(pair_labels.values())


def test_factorization_machine_sums_each_pairwise_interaction_once():
    rng = np.random.default_rng(1)
    fm = FactorizationMachine(-1, rng.normal(size=(5, 1)), rng.normal(size=(5, 3)))
    weights, factors = fm.weights[:, 0], fm.factors
    interactions = (
        factors[0] @ factors[2] + factors[0] @ factors[3] + factors[2] @ factors[3]
    )
    log_odds = np.array([weights[[0, 2, 3]].sum() + interactions, 0, weights[4]]) - 1
    scores = fm.probabilities(np.array([0, 0, 0, 2]), np.array([0, 2, 3, 4]), 3)
    assert scores == pytest.approx(1 / (1 + np.exp(-log_odds)))


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = f"rusty {'padding ' * 400_000} robots"
    rows = [(None, text, None, None) for text in EDGE_CASE_TEXTS]
    rows += [(1, long_text, "en", "web"), (1, "Robots: rusty?", None, None)]
    scores = collect_tuples(
        score(with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)), model)
    )
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert len(set(scores)) == 2 and scores[-1].predicted == 1
    assert collect_records(score(documents(spark, []), model)) == []


def test_training_sample_is_independent_of_partitioning_and_ignores_invalid_labels(
    spark, remarks
):
    docs, labels, _ = remarks
    invalid_labels = make_df(
        spark, LABELS_SCHEMA, [(None, 1), (1_600, None), (1_601, 7), (-5, 1)]
    )
    baseline_model = train(docs, labels, sample_rows=200)
    repartitioned_model = train(
        docs.repartition(7), labels.union(invalid_labels), sample_rows=200
    )
    assert len(baseline_model.terms) >= 8 and np.array_equal(
        baseline_model.terms, repartitioned_model.terms
    )
    assert collect_tuples(score(docs, baseline_model)) == collect_tuples(
        score(docs, repartitioned_model)
    )


def test_trained_and_untrained_models_round_trip(spark, remarks, model, tmp_path):
    docs = remarks[0].filter("doc_id < 20")
    untrained_model = train(docs, make_df(spark, LABELS_SCHEMA, []))
    assert [
        row.score for row in collect_tuples(score(docs, untrained_model))
    ] == pytest.approx([1 / 3] * 20)
    for name, original_model in {
        "trained": model,
        "untrained": untrained_model,
    }.items():
        save_model(spark, original_model, str(tmp_path / name))
        loaded_model = load_model(spark, str(tmp_path / name))
        assert_same_rows(
            collect_records(score(docs, loaded_model)),
            collect_records(score(docs, original_model)),
        )


def test_load_rejects_model_with_incompatible_term_hashing(spark, tmp_path):
    model_json = '{"terms": [9000000], "bias": 0, "weights": [[1]], "factors": [[0]]}'
    (tmp_path / MODEL_FILE).write_text(model_json)
    with pytest.raises(ChartroomError, match="train it again"):
        load_model(spark, str(tmp_path))


def test_query_detects_held_out_toxic_documents(spark):
    data_dir = sample_dir("sf0.1")
    labels = {
        row["doc_id"]: row["toxic"] for row in run_corpus_sql("FROM labels", data_dir)
    }
    rows = collect_tuples(toxicity_scores(spark, data_dir))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] < 0.01 * confusion_matrix[0, 0]
