"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from chartroom.llm import set_join
from chartroom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    half_keys,
    find_near_duplicate_groups,
    build_shingle_sets,
)
from chartroom.llm.queries import near_duplicate_components
from chartroom.llm.sql import NEAR_DUPLICATE_COMPONENTS
from chartroom.operators.joins import sift
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    generate_random_words,
    lowered,
    run_corpus_sql,
    with_clashing_columns,
    words,
)
from tests.support import assert_same_rows, make_df, collect_records, collect_tuples


def shingles(text, width=5):
    tokens = words(lowered(text))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, 1))
        if tokens
    }


def find_similar_pairs(shingle_sets):
    pairs = combinations(
        [(n, items) for n, items in enumerate(shingle_sets) if items], 2
    )
    return [(m, n) for (m, a), (n, b) in pairs if 100 * len(a & b) >= 80 * len(a | b)]


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(rng, tokens, num_edits):
    edited = list(tokens)
    for i in rng.sample(range(len(edited)), num_edits):
        edited[i] = f"edit{rng.randrange(3)}"
    return edited


def make_near_duplicate_corpus():
    """Generate duplicates, near-threshold variants, chained edits and texts sharing a passage."""
    rng = Random(1)
    base, shared_passage, chain_doc = (
        generate_random_words(rng, length) for length in (120, 60, 100)
    )
    texts = [base] * 40 + [
        apply_random_edits(rng, base, rng.randrange(1, 6)) for _ in range(150)
    ]
    texts += [chain_doc := apply_random_edits(rng, chain_doc, 1) for _ in range(60)]
    texts += [
        shared_passage + generate_random_words(rng, rng.randrange(4, 40))
        for _ in range(120)
    ]
    long_doc = generate_random_words(rng, 30_000)
    texts += [long_doc, apply_random_edits(rng, long_doc, 300)]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "one  TWO\n",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("plan", ["spark", "nothing_fits"])
def test_groups_match_all_pairs_reference(spark, request, plan):
    request.getfixturevalue(plan)
    texts = make_near_duplicate_corpus()
    shingle_sets = [shingles(text) for text in texts]
    labels = reference_connected_components(
        len(texts), find_similar_pairs(shingle_sets)
    )
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert collect_tuples(
        groups_df, "doc_id", "n_shingles", "component_id", "component_rows", "kept"
    ) == [
        (n, len(shingle_sets[n]), label, labels.count(label), n == label)
        for n, label in enumerate(labels)
    ]


def test_unrelated_texts_do_not_probe_every_hash_table(
    spark, nothing_fits, monkeypatch
):
    lookup_counts = []

    def sift_spy(df, *args):
        lookup_counts.append(df.count())
        return sift(df, *args)

    monkeypatch.setattr("chartroom.operators.joins.sift", sift_spy)
    rng = Random(4)
    texts = [generate_random_words(rng, 100) for _ in range(200)]
    texts.append(texts[7][:-1])
    groups_df = find_near_duplicate_groups(documents(spark, map(" ".join, texts)))
    assert collect_tuples(groups_df.filter("not kept"), "doc_id", "component_id") == [
        (200, 7)
    ]
    assert max(lookup_counts) <= SimilarityConfig().collections * len(texts)


def test_similarity_threshold_is_inclusive_and_exact(spark):
    rng = Random(2)
    at_threshold = generate_random_words(rng, 104)
    below_threshold = generate_random_words(rng, 104)
    texts = map(
        " ".join,
        [at_threshold, at_threshold[:84], below_threshold, below_threshold[:83]],
    )
    groups_df = find_near_duplicate_groups(documents(spark, texts))
    assert collect_tuples(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_exact_set_join_components_match_all_pairs_reference(spark, monkeypatch):
    monkeypatch.setattr(set_join, "BLOCK_LOAD", 20_000)
    monkeypatch.setattr(set_join, "PRODUCT_WIDTH", 8)
    rng = Random(3)
    shingle_sets = [
        set(rng.sample(range(22), rng.randrange(10, 17))) for _ in range(300)
    ]
    group_ids = [0 if n % 3 == 0 else n for n in range(len(shingle_sets))]
    rows = [(n, group_ids[n], list(items)) for n, items in enumerate(shingle_sets)]
    nodes_df = make_df(spark, "node bigint, group bigint, shingles array<bigint>", rows)
    expected = reference_connected_components(
        300, [(group_ids[a], group_ids[b]) for a, b in find_similar_pairs(shingle_sets)]
    )
    assert 150 < len(set(expected)) < 298
    assert (
        reference_connected_components(
            300, collect_tuples(set_join.find_cross_group_edges(nodes_df, 80))
        )
        == expected
    )


@pytest.mark.parametrize("shared", [30, 50, 80])
def test_bucket_collision_rate_matches_predicted_recall(shared):
    rng = Random(shared)
    config = SimilarityConfig(shingle_words=1)
    token_lists = [generate_random_words(rng, 100, 10**12) for _ in range(3_000)]
    texts = pa.array(
        [
            " ".join(tokens[:length])
            for tokens in token_lists
            for length in (100, shared)
        ]
    )
    keys = half_keys(*build_shingle_sets(texts, 1), config)
    collision_rate = np.mean((keys[::2] == keys[1::2]).sum(axis=1) >= 2)
    expected_rate = config.recall(shared / 100)
    assert collision_rate == pytest.approx(
        expected_rate, abs=4 * (expected_rate * (1 - expected_rate) / 3_000) ** 0.5
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (None, "a B"),
        (None, "c"),
        (None, "c"),
    ]
    rows += [(3, "other text"), (8, None), (8, None), (9, " ")]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None) for row in rows])
    deduplicated_df = drop_near_duplicates(with_clashing_columns(docs))
    expected = [
        (None, "c"),
        (3, "A  b"),
        (3, "other text"),
        (8, None),
        (8, None),
        (9, " "),
    ]
    assert collect_tuples(deduplicated_df, "doc_id", "text") == expected
    assert clashing_columns_preserved(collect_records(deduplicated_df))


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert collect_records(drop_near_duplicates(documents(spark, []))) == []
    with pytest.raises(ValueError, match="out of range"):
        SimilarityConfig(collections=1)


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(NEAR_DUPLICATE_COMPONENTS, corpus_dir)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(
        collect_records(near_duplicate_components(spark, corpus_dir)), expected
    )
