"""Test sharding invariants and check jump consistent hashing against the published algorithm."""

import zlib
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from chartroom.llm.queries import shard_manifest
from chartroom.llm.sharding import (
    assign_shards,
    jump_hash,
    find_shard_moves,
    write_shards,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    clashing_columns_preserved,
    documents,
    is_jvm_only_plan,
    with_clashing_columns,
)
from tests.support import make_df, collect_records, collect_tuples


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def has_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row["shard"]].append(row["slot"])
    return all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("shards", [1, 2, 40, 1_000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = Random(shards)
    keys = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    hashed_df = make_df(spark, "key bigint", zip(keys)).select(
        "key", jump_hash(col("key"), shards)
    )
    assert collect_tuples(hashed_df) == sorted(
        (key, reference_jump_hash(key, shards)) for key in keys
    )


def test_adding_shards_moves_proportional_share_of_rows_to_new_shards_only(spark):
    df = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(collect_tuples(assign_shards(df, n), "doc_id", "shard")) for n in (8, 10)
    )
    moves = [
        (key, before[key], after[key]) for key in before if before[key] != after[key]
    ]
    assert collect_tuples(find_shard_moves(df, 8, 10)) == moves
    assert {target for _, _, target in moves} == {8, 9}
    assert len(moves) == pytest.approx(4_000, rel=0.05)
    assert all(
        size == pytest.approx(2_000, rel=0.1)
        for size in Counter(after.values()).values()
    )


def test_null_and_duplicate_keys_shard_consistently_with_contiguous_slots(spark):
    rows = [
        (key, text, None, None) for key in (None, 7, 7, -1) for text in EDGE_CASE_TEXTS
    ]
    docs = with_clashing_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).withColumn(
        "slot", lit("old")
    )
    sharded_rows = collect_records(assign_shards(docs, 5))
    assert len(sharded_rows) == len(rows) and has_contiguous_slots(sharded_rows)
    assert len({(row["doc_id"], row["shard"]) for row in sharded_rows}) == 3
    assert clashing_columns_preserved(sharded_rows)


def test_hot_key_is_spread_across_tasks_and_slots_are_independent_of_partitioning(
    spark,
):
    sharded_dfs = []
    for num_partitions in (3, 16):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        df = session.range(3_000).selectExpr("id as doc_id", "'hot' as host")
        sharded_dfs.append(
            assign_shards(df, 4, key="host").withColumn("task", spark_partition_id())
        )
    assert collect_tuples(sharded_dfs[0].drop("task")) == collect_tuples(
        sharded_dfs[1].drop("task")
    )
    assert (
        max(Counter(row.task for row in collect_tuples(sharded_dfs[1])).values()) < 750
    )


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = assign_shards(documents(spark, EDGE_CASE_TEXTS * 5), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == collect_tuples(sharded_df)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert collect_records(assign_shards(documents(spark, []), 4)) == []
    with pytest.raises(ValueError, match="0 shards"):
        assign_shards(documents(spark, []), 0)


def test_manifest_covers_all_sample_documents(spark, corpus_dir, sample_documents):
    manifest = shard_manifest(spark, corpus_dir)
    rows = collect_records(manifest)
    assert is_jvm_only_plan(manifest) and has_contiguous_slots(rows)
    assert sorted(row["doc_id"] for row in rows) == sorted(sample_documents)
    assert {row["shard"] for row in rows} == set(range(40))
    for row in rows:
        encoded = sample_documents[row["doc_id"]]["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(encoded) + 16,
            zlib.crc32(encoded),
        )
        assert row["law"] == "key" and row["grown_shard"] in (row["shard"], 40)
