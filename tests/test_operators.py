"""Test generic operators against brute-force results on small inputs with hot keys and ties."""

import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random
from statistics import median_low
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from chartroom.operators import joins
from chartroom.operators.frames import diff
from chartroom.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    join_few,
    salted_join,
    sift,
)
from chartroom.operators.measures import find_heavy_hitters, compute_lower_median
from chartroom.operators.merge import get_latest_per_key, drop_superseded_rows
from chartroom.operators.neighbours import (
    _make_neighbour_search,
    find_nearest_neighbours,
)
from chartroom.operators.overlap import compute_set_overlaps
from chartroom.operators.ranking import number_rows, rank_by_count
from chartroom.operators.sessions import build_event_spans, merge_spans
from chartroom.operators.words import find_phrases
from chartroom.runtime import ScratchTables, materialize
from tests.support import make_df, get_physical_plan, collect_tuples


@pytest.fixture
def chance():
    return Random(0)


def test_drop_superseded_rows_matches_applying_batches_sequentially(spark, chance):
    rows = [(chance.randrange(40), chance.randrange(12)) for _ in range(200)]
    expected = []
    for batch_id in range(12):
        batch = [row for row in rows if row[1] == batch_id]
        key_counts = Counter(key for key, _ in batch)
        expected = [row for row in expected if key_counts[row[0]] < 2] + batch
    result_df = drop_superseded_rows(
        make_df(spark, "key int, n int", rows), "key", col("n")
    )
    assert collect_tuples(result_df) == sorted(expected)


def test_get_latest_per_key_preserves_nulls(spark):
    df = make_df(
        spark,
        "key int, n int, value string",
        [(1, 1, "old"), (1, 2, None), (2, 1, "x")],
    )
    latest_df = get_latest_per_key(df, ["key"], ["n"], seen=F.count("*"))
    assert collect_tuples(latest_df) == [(1, 2, None, 2), (2, 1, "x", 1)]


def test_diff_is_null_safe(spark):
    old_df = make_df(spark, "key int, value int", [(1, None), (2, None), (3, None)])
    new_df = make_df(spark, "key int, value int", [(2, None), (3, 0), (4, None)])
    changes = collect_tuples(
        diff(old_df, new_df, ["key"]), "key", "change", "changed_fields"
    )
    assert changes == [(1, "removed", []), (3, "changed", ["value"]), (4, "added", [])]


def test_broadcast_if_small_respects_byte_threshold(
    spark, without_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10_000)
    narrow_df, wide_df = (
        spark.range(5).selectExpr("id", f"repeat('x', {n}) name") for n in (9, 9_000)
    )
    assert "Broadcast" in get_physical_plan(
        spark.range(100).join(broadcast_if_small(narrow_df), "id")
    )
    assert "Broadcast" not in get_physical_plan(
        spark.range(100).join(broadcast_if_small(wide_df), "id")
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BLOOM_CELLS", 256)
    keys_df = spark.range(0, 20_000, 20).selectExpr("int(id) as id")
    splits = sift(spark.range(20_000), keys_df, "id")
    candidate_ids, unmatched_ids = (
        {row.id for row in collect_tuples(df)} for df in splits
    )
    assert candidate_ids >= set(range(0, 20_000, 20))
    assert candidate_ids == set(range(20_000)) - unmatched_ids
    assert len(candidate_ids) < 1_400


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_selective_join_matches_regular_join(spark, nothing_fits, how):
    large_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 50, id % 5)) as key", "id"
    )
    lookup_df = make_df(
        spark, "key int, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    assert collect_tuples(join_few(large_df, lookup_df, "key", how)) == collect_tuples(
        large_df.join(lookup_df, "key", how)
    )


def test_precomputed_key_counts_avoid_extra_scan_of_large_side(spark, nothing_fits):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    large_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 500, id % 5)) as key", "id"
    )
    key_counts_df = large_df.groupBy("key").count().where("count > 1")
    joined_df = join_few(
        large_df.mapInArrow(count_rows, large_df.schema),
        key_counts_df,
        "key",
        weight="count",
    )
    assert "salt" in get_physical_plan(joined_df)
    assert collect_tuples(joined_df) == collect_tuples(
        large_df.join(key_counts_df, "key")
    )
    assert rows_read.value == 900


def test_scratch_tables_are_freed_on_request_and_on_exit(spark):
    with ScratchTables() as scratch:
        first_df, (second_df, row_count) = scratch.keep(
            spark.range(3)
        ), scratch.keep_and_count(spark.range(4))
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (first_df, second_df)
        ]
        scratch.free(first_df)
        assert (row_count, [file.exists() for file in files]) == (4, [False, True])
    assert not files[1].exists()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, without_broadcasts, how):
    large_df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 7, nullif(id % 50, id % 5)) as key", "id"
    )
    lookup_df = make_df(
        spark, "key int, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    assert find_hot_keys(large_df, "key")
    assert collect_tuples(
        salted_join(large_df, lookup_df, "key", how)
    ) == collect_tuples(large_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(("tasks", "value"), [(8, "0"), (1, "id")])
def test_salting_distributes_duplicates_from_many_tasks_and_distinct_rows_from_one(
    spark, tasks, value
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(0, 8_000, 1, tasks).selectExpr("0 as key", f"{value} as value")
    materialized_df = materialize(df)
    joined_df = salted_join(
        materialized_df, materialized_df.groupBy("key").count(), "key"
    )
    partition_sizes = [
        size
        for _, size in collect_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 8_000 and max(partition_sizes) <= 3_000


def test_rank_by_count_gives_ties_the_same_rank(spark, chance):
    rows = [(chance.choice("aab"), chance.randrange(1, 9)) for _ in range(60)]
    expected = [(g, n, 1 + sum(h == g and m > n for h, m in rows)) for g, n in rows]
    ranked_df = rank_by_count(make_df(spark, "g string, n int", rows), ["g"], "n")
    assert collect_tuples(ranked_df) == sorted(expected)


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(5_000).selectExpr("id < 10 as rare", "id")
    numbered = collect_tuples(number_rows(df, ["rare"], "id"))
    assert sorted(position for rare, _, position in numbered if rare) == list(range(10))
    assert sorted(position for rare, _, position in numbered if not rare) == list(
        range(4_990)
    )
    assert collect_tuples(number_rows(df.repartition(3), ["rare"], "id")) == numbered


@pytest.mark.parametrize("bucket_bits", [0, 3, 14])
def test_lower_median(spark, chance, bucket_bits):
    values_by_key = {
        key: [chance.randrange(-40, 90) for _ in range(key)]
        for key in (*range(1, 30), 900)
    }
    rows = [
        (key, value)
        for key, values in values_by_key.items()
        for value in (*values, None)
    ]
    df = make_df(spark, "k int, v bigint", [*rows, (0, None)])
    medians_df = compute_lower_median(df, "k", "v", bucket_bits)
    assert collect_tuples(medians_df) == [
        (key, median_low(values)) for key, values in values_by_key.items()
    ]


def test_late_events_merge_into_existing_sessions(spark, chance):
    timestamps = [chance.randrange(-500, 500) for _ in range(150)]
    expected = []
    for ts in sorted(timestamps):
        if expected and ts - expected[-1][2] <= 10:
            expected[-1] = (0, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((0, ts, ts, 1))
    early_df, late_df = (
        build_event_spans(
            make_df(spark, "k int, s bigint", [(0, ts) for ts in batch]), "k", "s", 10
        )
        for batch in (timestamps[:90], timestamps[90:])
    )
    assert (
        collect_tuples(
            merge_spans(merge_spans(early_df, "k", 10).unionByName(late_df), "k", 10)
        )
        == expected
    )


def test_set_overlaps_include_disjoint_sets(spark, chance):
    rows = [(chance.choice("aaabcd"), chance.randrange(50)) for _ in range(200)] + [
        ("z", 99)
    ]
    sets = {
        label: {element for row_label, element in rows if row_label == label}
        for label in "abcdz"
    }
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    ]
    assert (
        collect_tuples(
            compute_set_overlaps(make_df(spark, "l string, e int", rows), "l", ["e"])
        )
        == expected
    )


def test_find_phrases_reports_every_occurrence(spark, chance):
    texts = [(i, chance.choices("abc", k=i % 12)) for i in range(60)]
    phrases = [(i, chance.choices("abcd", k=i % 6)) for i in range(40)]
    expected = [
        (text_id, phrase_id)
        for text_id, text_tokens in texts
        for phrase_id, phrase_tokens in phrases
        for start in range(len(text_tokens))
        if phrase_tokens
        and text_tokens[start : start + len(phrase_tokens)] == phrase_tokens
    ]
    result_df = find_phrases(
        make_df(spark, "text int, words array<string>", [*texts, (99, None)]),
        make_df(
            spark, "phrase int, words array<string>", [*phrases, *phrases, (99, None)]
        ),
    )
    assert collect_tuples(result_df, "text", "phrase") == sorted(expected)


def test_find_phrases_shuffles_only_matching_ngrams_without_broadcast(
    spark, nothing_fits
):
    phrases_df = make_df(
        spark, "words array<string>", [(["the", "band"],), (["long"] * 1_000,)]
    )
    texts_df = spark.range(500).selectExpr(
        "id", "split('the band and the long tour', ' ') words"
    )
    result_df = find_phrases(texts_df, phrases_df)
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*\bid#.*)\]", get_physical_plan(result_df)
    )
    assert [re.sub(r"#\w+", "", columns) for columns in shuffle_inputs] == [
        "id, words, salt"
    ]
    assert collect_tuples(result_df) == [(i,) for i in range(500)]


def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark, chance):
    counts = {f"w{rank}": max(1, 9_000 // rank) for rank in range(1, 60_000)}
    items = [(item,) for item, count in counts.items() for _ in range(count)]
    chance.shuffle(items)
    actual = collect_tuples(
        find_heavy_hitters(
            make_df(spark, "item string", items).repartition(3), "item", 0.002
        )
    )

    threshold = 0.002 * len(items)
    assert {item for item, *_ in actual} >= {
        item for item in counts if counts[item] >= threshold
    }
    for item, estimate, total in actual:
        assert counts[item] >= threshold / 2
        assert abs(estimate - counts[item]) <= threshold / 4
        assert total == len(items)


def collect_neighbours(spark, vectors, k):
    rows = [(f"{i:06}", vector.tolist()) for i, vector in enumerate(vectors)]
    neighbours_df = find_nearest_neighbours(
        make_df(spark, "id string, vector array<double>", rows), k
    )
    return neighbours_df.toArrow().to_pandas().astype({"id": int, "neighbour": int})


def test_nearest_neighbours_of_uniform_points_with_duplicates_and_an_outlier(spark):
    vectors = np.random.default_rng(0).random((30_000, 8))
    vectors[20_000:] = vectors[0]
    vectors[1] = 1e6
    actual = collect_neighbours(spark, vectors, 5).sort_values(["id", "place"])

    assert actual["place"].tolist() == [1, 2, 3, 4, 5] * len(vectors)
    assert actual.equals(actual.sort_values(["id", "distance", "neighbour"]))
    assert not actual.duplicated(["id", "neighbour"]).any()
    assert (actual["id"] != actual["neighbour"]).all()
    true_distances = np.linalg.norm(
        vectors[actual["id"]] - vectors[actual["neighbour"]], axis=1
    )
    assert np.allclose(actual["distance"], true_distances, rtol=0, atol=1e-9)

    distances = actual["distance"].to_numpy().reshape(-1, 5)
    kth_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors[:400]
    ]
    assert (distances[:400] <= np.c_[kth_distances] + 1e-12).mean() >= 0.95
    assert not distances[20_000:].any()


@pytest.mark.parametrize("size", [1, 2, 6])
def test_nearest_neighbours_include_all_pairs_for_small_inputs(spark, size):
    assert len(collect_neighbours(spark, np.zeros((size, 3)), 5)) == size * (size - 1)


@pytest.mark.parametrize(("spread", "cloud"), [(0.001, 0), (0.0003, 0), (1e-6, 10_000)])
def test_nearest_neighbours_in_a_dense_cluster(spark, spread, cloud):
    rng = np.random.default_rng(1)
    vectors = np.r_[
        rng.normal(0.5, spread, (20_000 - cloud, 8)), rng.random((cloud, 8))
    ]
    actual = collect_neighbours(spark, vectors, 5).sort_values(["id", "place"])
    distances = actual["distance"].to_numpy().reshape(-1, 5)[::50]
    kth_distances = [
        np.sort(np.linalg.norm(vectors - vector, axis=1))[5] for vector in vectors[::50]
    ]
    assert (distances <= np.c_[kth_distances] * (1 + 1e-9)).mean() >= 0.95


def make_points_on_curves(*sizes):
    vectors = np.random.default_rng(2).random((sum(sizes), 3))
    ids = map(str, range(len(vectors)))
    curves = np.repeat(range(len(sizes)), sizes)
    return pa.table({"id": list(ids), "vector": vectors.tolist(), "curve": curves})


def test_neighbour_search_uses_bounded_buffer():
    buffered_rows = 0

    def generate_batches():
        nonlocal buffered_rows
        for batch in make_points_on_curves(20_000).to_batches(500):
            buffered_rows += len(batch)
            assert buffered_rows <= 2_000
            yield batch

    for output_batch in _make_neighbour_search(5, 384)(generate_batches()):
        buffered_rows -= len(output_batch)
    assert buffered_rows == 0


@pytest.mark.parametrize("reach", [5, 200, 384])
@pytest.mark.parametrize("batch_rows", [7, 128, 1_000])
def test_neighbour_search_is_independent_of_batch_size(reach, batch_rows):
    points = make_points_on_curves(3_000, 1, 4, 640)
    search = _make_neighbour_search(5, reach)
    unbatched, batched = (
        pa.Table.from_batches(search(points.to_batches(size)))
        for size in (None, batch_rows)
    )
    assert unbatched["id"].equals(points["id"])
    assert batched.equals(unbatched)
