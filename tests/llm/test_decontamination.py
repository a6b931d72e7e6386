"""Test the positional index and contamination report against a brute-force scan."""

import re
from random import Random

import pytest

from chartroom.llm.decontamination import compute_benchmark_overlap, decontaminate
from chartroom.llm.phrase_index import PhraseIndex
from chartroom.llm.queries import benchmark_contamination
from chartroom.llm.sql import BENCHMARK_CONTAMINATION
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    generate_random_words,
    lowered,
    run_corpus_sql,
    with_clashing_columns,
)
from tests.support import assert_same_rows, make_df, collect_records, collect_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
PHRASES = [
    [],
    ["w0"],
    ["w1", "w1"],
    ["w0", "w1", "w2"],
    ["w2", "w0", "w2", "w3"],
    ["w0", "absent"],
]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def reference_contamination(doc_id, text, items):
    doc_terms = terms(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in items:
        item = terms(item)
        width = min(13, len(item))
        ngrams = {
            tuple(item[i : i + width]) for i in range(len(item) - width + 1) if item
        }
        for start in range(len(doc_terms) - width + 1):
            if tuple(doc_terms[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_item_ids.add(item_id)
    return {
        "doc_id": doc_id,
        "n_words": len(doc_terms),
        "n_hit": len(hit_positions),
        "item_ids": sorted(matched_item_ids - {None}),
        "contaminated": bool(hit_positions)
        and 20 * len(hit_positions) >= len(doc_terms),
    }


@pytest.fixture(scope="module")
def searchable(spark, tmp_path_factory):
    rng = Random(1)
    texts = [generate_random_words(rng, length, 5) for length in range(0, 300, 10)]
    docs = documents(spark, map(" ".join, texts))
    path = str(tmp_path_factory.mktemp("index"))
    PhraseIndex.build(docs.union(docs), path)
    phrases_df = make_df(spark, "phrase int, terms array<string>", enumerate(PHRASES))
    return texts, PhraseIndex(spark, path), phrases_df


def test_exact_search_finds_every_occurrence_once(searchable):
    texts, index, phrases_df = searchable
    expected = [
        (phrase_id, doc_id, start, start + len(phrase))
        for phrase_id, phrase in enumerate(PHRASES)
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        if phrase and text[start : start + len(phrase)] == phrase
    ]
    matches_df = index.find_exact(phrases_df)
    assert (
        collect_tuples(matches_df, "phrase", "document.doc_id", "start", "end")
        == expected
    )


@pytest.mark.parametrize("width", [1, 4])
def test_proximity_search_finds_shortest_span_per_start_position(searchable, width):
    texts, index, phrases_df = searchable
    expected = [
        (phrase_id, doc_id, start, end)
        for phrase_id, phrase in enumerate(map(set, PHRASES))
        for doc_id, text in enumerate(texts)
        for start in range(len(text))
        for end in range(start + 1, start + width + 1)
        if text[start] in phrase and phrase <= set(text[start:end])
        if not phrase <= set(text[start : end - 1])
    ]
    matches_df = index.find_near(phrases_df, width)
    assert (
        collect_tuples(matches_df, "phrase", "document.doc_id", "start", "end")
        == expected
    )


@pytest.mark.parametrize("plan", ["spark", "nothing_fits"])
def test_overlap_report_matches_brute_force_scan(spark, request, plan):
    request.getfixturevalue(plan)
    rng = Random(2)
    benchmark_words = generate_random_words(rng, 30)

    def make_filler(length):
        return " ".join(generate_random_words(rng, length))

    def get_excerpt(start, end):
        return " ".join(benchmark_words[start:end])

    items = [
        (10, get_excerpt(0, 30)),
        (9, get_excerpt(5, 20)),
        (9, "École; 안녕하세요"),
        (2, "ONE"),
    ]
    items += [
        (3, None),
        (4, "?!"),
        (None, "nameless item"),
        (5, "la " * 14),
        (6, get_excerpt(3, 6)),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        get_excerpt(0, 30).upper().replace(" ", ",\n"),
        f"{get_excerpt(7, 19)} {make_filler(1)} {get_excerpt(19, 30)}",
        f"{make_filler(247)} {get_excerpt(17, 30)}",
        f"{make_filler(248)} {get_excerpt(17, 30)}",
        f"{get_excerpt(0, 14)} {make_filler(30_000)} {get_excerpt(0, 14)}",
        "la " * 40,
        "a nameless item, École 안녕하세요 école 안녕하세요",
    ]
    rows = [*enumerate(texts), (8, texts[8])]
    # Split an n-gram at aligned positions across two texts with the same ID to catch false matches.
    split_texts = [
        f"{get_excerpt(10, 16)} {make_filler(7)}",
        f"{make_filler(6)} {get_excerpt(16, 23)}",
        get_excerpt(10, 23),
    ]
    rows += [
        (doc_id, split_text) for doc_id in (50, None) for split_text in split_texts
    ]
    docs = make_df(spark, "doc_id bigint, text string", rows)
    report_df = compute_benchmark_overlap(
        docs, make_df(spark, BENCHMARK_SCHEMA, items * 2)
    )
    expected = [reference_contamination(doc_id, text, items) for doc_id, text in rows]
    assert_same_rows(collect_records(report_df.select(*expected[0])), expected)


def test_removes_only_contaminated_rows(spark):
    rows = [
        (1, "the answer is 42", None, None),
        (1, "a clean twin", None, None),
        (None,) * 4,
    ]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows * 2))
    clean_rows = collect_records(
        decontaminate(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, "Answer is 42.")]))
    )
    assert sorted(row["text"] or "" for row in clean_rows) == [
        "",
        "",
        "a clean twin",
        "a clean twin",
    ]
    assert clashing_columns_preserved(clean_rows)


def test_handles_empty_tables(spark):
    assert (
        decontaminate(
            documents(spark, ["text"]), make_df(spark, BENCHMARK_SCHEMA, [])
        ).count()
        == 1
    )
    assert (
        collect_records(
            decontaminate(
                documents(spark, []), make_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, corpus_dir):
    expected = run_corpus_sql(BENCHMARK_CONTAMINATION, corpus_dir)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_records(benchmark_contamination(spark, corpus_dir)), expected
    )
