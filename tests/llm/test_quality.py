"""Test quality rules against reference counts, threshold boundaries and labelled data."""

import re
from collections import Counter
from random import Random

import pytest

from chartroom.llm.quality import Threshold, assess_quality, filter_by_quality
from chartroom.llm.queries import quality_assessments
from chartroom.runtime import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    generate_random_words,
    is_jvm_only_plan,
    run_corpus_sql,
    with_clashing_columns,
    words,
)
from tests.support import (
    make_df,
    get_physical_plan,
    collect_records,
    sample_dir,
    collect_tuples,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def reference_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_prose(length, start=0):
    return " ".join("the" if n % 4 == 3 else f"word{start + n}" for n in range(length))


def test_counts_match_reference_implementation(spark):
    rng = Random(1)
    fragments = ["a", "b", "A", "#b", "é", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(200))) for _ in range(100)),
        *(" ".join(generate_random_words(rng, length, 2)) for length in range(60)),
        " ".join(generate_random_words(rng, 200_000, 15)),
        "same " * 100_000,
    ]
    rows = collect_tuples(
        assess_quality(documents(spark, texts)), "doc_id", *COUNT_COLUMNS
    )
    assert [row[1:] for row in rows] == [reference_counts(text) for text in texts]


def test_each_rule_rejects_its_violations_and_bounds_are_inclusive(spark):
    repeated_phrase = "one two three four five"
    cases = {
        make_prose(10): [],
        make_prose(9): ["words"],
        f"{repeated_phrase} {make_prose(40)} {repeated_phrase}": [],
        f"{repeated_phrase} {make_prose(39)} {repeated_phrase}": [
            "repeated_word_share"
        ],
        make_prose(12) + "x" * 200: ["mean_word_length"],
        make_prose(20) + "#" * 5: [],
        make_prose(20) + "#" * 6: ["symbols_per_word"],
        make_prose(49).replace("the", "teh"): [],
        make_prose(50).replace("the", "teh"): ["stop_word_share"],
        " ".join(f"word{n // 2}" for n in range(20)): ["doubled_word_share"],
        "\n".join(["go home"] * 3 + [make_prose(40)] + ["go home"]): [
            "duplicate_line_share"
        ],
        "\n".join(f"• {make_prose(5, 9 * n)}" for n in range(5)): ["bullet_line_share"],
        "\n".join(f"{make_prose(5, 9 * n)}..." for n in range(5)): [
            "ellipsis_line_share"
        ],
        make_prose(20).replace(" ", "\n"): ["words_per_line"],
    }
    docs = documents(spark, cases)
    assert {
        row["text"]: row["failed_rules"]
        for row in collect_records(assess_quality(docs))
    } == cases
    assert {row.text for row in collect_tuples(filter_by_quality(docs))} == {
        t for t in cases if not cases[t]
    }


def test_stop_word_rule_applies_only_to_supported_languages(spark):
    text = " ".join(f"слово{n}" for n in range(80))
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, text, lang, None) for lang in ("en", "ru", None, None)],
    )
    expected = [(None, True), (None, True), ("en", False), ("ru", True)]
    assert collect_tuples(assess_quality(docs), "lang", "kept") == expected
    assert filter_by_quality(docs.drop("lang")).count() == 4


def test_thresholds_are_configurable(spark):
    docs = documents(spark, [None, "a", "a b", "a b c"])
    assert collect_tuples(
        filter_by_quality(docs, [Threshold("words", 1, 2)]), "doc_id"
    ) == [(1,), (2,)]
    assert filter_by_quality(docs, []).count() == 4
    with pytest.raises(ValueError, match="unknown measure"):
        Threshold("beauty")


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_clashing_columns(documents(spark, [make_prose(12)])).selectExpr(
        "*", "'old' as kept"
    )
    rows = collect_records(assess_quality(docs))
    assert clashing_columns_preserved(rows) and rows[0]["kept"] is True
    assert collect_records(filter_by_quality(docs)) == collect_records(docs)
    assert collect_records(assess_quality(documents(spark, []))) == []


def test_plan_is_jvm_only_projection_that_tokenizes_once(spark):
    assessed_df = assess_quality(materialize(documents(spark, ["text"])))
    plan = get_physical_plan(assessed_df)
    assert is_jvm_only_plan(assessed_df) and not re.search("Exchange|Generate", plan)
    assert len(re.findall(r"regexp_extract_all\([^\[]*\[\^", plan)) == 1


def test_query_counts_match_reference_for_all_sample_documents(
    spark, corpus_dir, sample_documents
):
    rows = collect_records(quality_assessments(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_documents)
    for row in rows:
        counts = reference_counts(sample_documents[row["doc_id"]]["text"])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (
            counts[0] < 10 or 100 * counts[-1] > 20 * counts[0]
        )
        assert not (row["base_failed"] and row["kept"])


def test_assessments_agree_with_quality_labels(spark):
    data_dir = sample_dir("sf0.1")
    labels = {
        row["doc_id"]: row["quality"] for row in run_corpus_sql("FROM labels", data_dir)
    }
    assessments = collect_records(
        quality_assessments(spark, data_dir).filter("not base_failed")
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"]) for row in assessments
    )
    assert confusion_matrix[1, False] <= 0.002 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]
