"""Test the sentiment model. All forum texts and ratings are synthetic."""

import zlib
from datetime import date
from random import Random

import pytest

from chartroom import Lake
from chartroom.plans.learning.opinions import (
    SENTIMENT_MODEL,
    train_sentiment_model,
    score_reactions,
)
from tests.support import sample_dir, collect_tuples, write_tables

# These slang words are in no sentiment lexicon, and each occurs in positive and negative texts.
LABELED_TEXTS = {
    "zorb": "positive",
    "isn't grelt": "positive",
    "grelt to start but zorb": "positive",
    "grelt": "negative",
    "not zorb": "negative",
    "zorb to start but grelt": "negative",
    "": "neutral",
}
EDGE_CASE_BODIES = [None, "", "?!", "tour " * 50_000 + "ZORB"]


def is_held_out(post_id):
    return zlib.crc32(post_id.encode()) % 5 == 0


def make_rated_rows(texts):
    return [
        {"text_id": text_id, "post_id": post_id, "body": body, "label": label}
        for text_id, (post_id, body, label) in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def learned(spark, tmp_path_factory):
    rng = Random(1)
    threads = [f"t{i}" for i in range(60)]
    test_thread = max(threads, key=is_held_out)
    train_thread = min(threads, key=is_held_out)
    texts = [(train_thread, body, "unsure") for body in EDGE_CASE_BODIES]
    texts += [
        (
            test_thread,
            "alpha beta gamma delta epsilon zeta eta theta iota kappa",
            "negative",
        )
    ]
    texts += [(train_thread, texts[-1][1], "negative")] * 50
    for thread in threads:
        for phrase, label in LABELED_TEXTS.items():
            filler = " ".join(f"w{rng.randrange(40)}" for _ in range(4))
            raw_label = rng.choice([label, f"{label.title()} "])
            texts.append((thread, f"{filler} {phrase}", raw_label))
    comments = [("praise", "Mina: zorb"), ("blame", "not zorb"), ("blame", None)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("opinions"),
        forum_rated_texts=make_rated_rows(texts),
        forum_comments=[
            {"post_id": post_id, "run_date": date(2023, 6, 30), "body": body}
            for post_id, body in comments
        ],
        artist_data=[{"id": "M", "name": "Mina"}],
    )
    lake = Lake(spark, data_dir)
    return lake, collect_tuples(train_sentiment_model(lake))


def test_model_learns_slang_negation_and_concession(learned):
    rows = [row for row in learned[1][len(EDGE_CASE_BODIES) + 1 :] if row.held_out]
    assert rows and all(row.predicted == row.label for row in rows)
    assert all(row.held_out == is_held_out(row.post_id) for row in learned[1])


def test_texts_with_invalid_labels_are_scored_without_truncation(learned):
    edge_case_rows = learned[1][: len(EDGE_CASE_BODIES)]
    assert [row.predicted for row in edge_case_rows] == ["neutral"] * 3 + ["positive"]
    assert {row.label for row in edge_case_rows} == {None} and edge_case_rows[
        0
    ].score == 0


def test_duplicates_of_held_out_text_do_not_leak_into_training(learned):
    assert learned[1][len(EDGE_CASE_BODIES)][2:5] == ("negative", True, "neutral")


def test_saved_model_scores_threads_and_artists(learned):
    mina, negative_thread, positive_thread = collect_tuples(score_reactions(learned[0]))
    assert (
        mina[:6] == ("artist", "M", 1, 1, 0, 0)
        and mina.sentiment == positive_thread.sentiment > 0
    )
    assert (
        negative_thread[:6] == ("thread", "blame", 2, 0, 1, 1)
        and negative_thread.sentiment < 0
    )


def test_single_class_training_data_yields_neutral_predictions(lake_of):
    lake = lake_of(
        forum_rated_texts=make_rated_rows(
            (f"t{n}", f"w{n}", "positive") for n in range(9)
        )
    )
    assert set(collect_tuples(train_sentiment_model(lake), "predicted", "score")) == {
        ("neutral", 0)
    }


def test_model_beats_lexicon_baseline_on_held_out_sample_threads(spark):
    lake = Lake.sandbox(spark, sample_dir("sf0.01"))
    assert train_sentiment_model(lake).count() == lake.read("forum_rated_texts").count()
    metrics = lake.table(SENTIMENT_MODEL).receipts["quality"]
    assert metrics["accuracy"] > max(0.75, metrics["word_list_accuracy"] + 0.05)
