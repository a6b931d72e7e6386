"""Test mix targets against iterative redistribution, and check dependent rounding guarantees."""

from collections import Counter, defaultdict
from random import Random

import pytest

from chartroom.llm.mixing import MixConfig, mix, plan_mix, compute_source_targets
from chartroom.llm.queries import source_mix
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    with_clashing_columns,
    words,
)
from tests.support import make_df, collect_records, collect_tuples


def reference_mix_targets(sizes, weight_cycle, volume, max_copies):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: weight_cycle[n % len(weight_cycle)]
        for n, source in enumerate(sorted_sources)
    }
    targets = {}
    while weights:
        scale = (volume * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name for name in weights if scale * weights[name] > max_copies * sizes[name]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = max_copies * sizes[source]
            del weights[source]
    return targets


def assert_targets_are_met(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    for group in by_source.values():
        sampling_rate = group[0]["target"] / max(group[0]["source_size"], 1)
        sampled_size = sum(row["size"] * row["copies"] for row in group)
        assert abs(sampled_size - group[0]["target"]) <= max(
            row["size"] for row in group
        )
        assert all(
            abs(row["copies"] - sampling_rate) < 1 for row in group if row["size"]
        )


@pytest.mark.parametrize("volume", [0, 0.3, 1.5, 1.99, 5])
def test_targets_match_iterative_redistribution(spark, volume):
    sizes = {
        "b": 10,
        "B": 5_000,
        "é": 300,
        None: 300,
        "": 0,
        "a": 900,
        "😀": 40,
        "\uffff": 2_000,
    }
    sources_df = make_df(spark, "source string, source_size bigint", sizes.items())
    targets_df = compute_source_targets(
        sources_df, MixConfig((3, 1, 2), volume, max_copies=2)
    )
    expected = reference_mix_targets(sizes, (3, 1, 2), volume, 2)
    assert dict(collect_tuples(targets_df, "source", "target")) == pytest.approx(
        expected
    )


def test_named_weights_exclude_unlisted_sources(spark):
    sources_df = make_df(
        spark, "source string, source_size bigint", [("a", 90), ("b", 90), (None, 20)]
    )
    targets_df = compute_source_targets(
        sources_df, MixConfig({"a": 1, None: 1}, volume=0.5)
    )
    assert collect_tuples(targets_df, "source", "target") == [
        (None, 20),
        ("a", 80),
        ("b", 0),
    ]
    with pytest.raises(ValueError, match="no mix"):
        MixConfig({"a": -1})


def test_deep_rounding_tree_meets_target_without_size_bias(spark):
    docs = spark.range(30_000).selectExpr(
        "id as doc_id",
        "repeat('word ', array(1, 7, 50)[id % 3]) as text",
        "'web' as source",
    )
    rows = collect_records(plan_mix(docs, MixConfig((1,), volume=1.3, max_copies=2)))
    assert_targets_are_met(rows)
    upsampled_by_size = Counter(row["size"] for row in rows if row["copies"] == 2)
    assert all(
        upsampled_by_size[size] == pytest.approx(3_000, abs=200) for size in (1, 7, 50)
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    rng = Random(2)
    docs = documents(spark, ["word " * rng.randrange(1, 4) for _ in range(300)])
    config = MixConfig((1,), volume=0.5)
    baseline = collect_tuples(plan_mix(docs, config))
    assert baseline == collect_tuples(plan_mix(docs.repartition(5), config))
    assert baseline != collect_tuples(
        plan_mix(docs, MixConfig((1,), volume=0.5, seed=1))
    )


def test_mix_matches_planned_copy_counts_for_edge_case_rows(spark):
    rows = [
        (n, text, None, [None, "a", "b"][n % 3])
        for n, text in enumerate(EDGE_CASE_TEXTS * 4)
    ]
    rows += [
        (None, "no id", "en", "a"),
        (None, "nor an id", "en", "a"),
        (99, None, "en", "mute"),
    ]
    rows += [(3, "twin rows", "en", "b")] * 2
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    config = MixConfig((3, 1, 2), 1.5, 2)
    plan = collect_records(plan_mix(docs, config))
    mixed = collect_records(mix(with_clashing_columns(docs), config))
    assert Counter((row["doc_id"], row["size"]) for row in plan) == Counter(
        (doc_id, len(words(text))) for doc_id, text, _, _ in rows
    )
    assert all(row["copies"] == 0 for row in plan if not row["size"])
    assert Counter(
        (row["doc_id"], len(words(row["text"]))) for row in mixed
    ) == Counter(
        (row["doc_id"], row["size"]) for row in plan for _ in range(row["copies"])
    )
    assert clashing_columns_preserved(mixed)


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    assert (
        collect_records(plan_mix(empty_df, MixConfig((1,))))
        == collect_records(mix(empty_df, MixConfig((1,))))
        == []
    )


def test_query_meets_targets_on_sample_corpus(spark, corpus_dir, sample_documents):
    sizes = Counter()
    for document in sample_documents.values():
        sizes[document["source"]] += len(words(document["text"]))
    targets = reference_mix_targets(sizes, (3, 1, 2), 1.5, 2)
    rows = collect_records(source_mix(spark, corpus_dir))
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_documents)
    assert_targets_are_met(rows)
    for row in rows:
        assert row["source_size"] == sizes[row["source"]]
        assert row["target"] == pytest.approx(targets[row["source"]])
        assert row["taken"] == row["size"] * row["copies"] <= 2 * row["size"]
