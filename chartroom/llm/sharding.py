"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using built-in functions.

A row's shard depends only on its key and the number of shards, with no hash ring or lookup table.
When shards are added, a row either stays or moves to a new shard, and only the new shards'
proportional share of the rows moves.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    lit,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from chartroom.llm.corpus import let
from chartroom.runtime import get_shuffle_partitions

# The multiplier of the algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757

# A key jumps about ln(num_shards) times. For 2^31 shards, the chance of exceeding this is < 1e-50.
MAX_JUMPS = 128

# Slots are assigned in hash-range splits: target splits per shuffle partition, and the overall cap.
SPLITS_PER_PARTITION = 8
MAX_SPLITS = 1 << 20

LOW_32_MASK = (1 << 32) - 1


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the zero-based shard of a 64-bit key, matching the published algorithm exactly."""
    if not 0 < num_shards < 1 << 31:
        raise ValueError(f"cannot make {num_shards} shards")

    def build_state(seed: Column, shard: Column, target: Column) -> Column:
        fields = {"seed": seed, "shard": shard, "target": target}
        return struct(
            *[value.cast("bigint").alias(name) for name, value in fields.items()]
        )

    def jump(state: Column, _: Column) -> Column:
        def advance_state(seed: Column) -> Column:
            scale = float(1 << 31) / (shiftrightunsigned(seed, 33) + 1)
            return build_state(
                seed, state["target"], floor((state["target"] + 1) * scale)
            )

        next_state = let(_next_seed(state["seed"]), advance_state)
        return when(state["target"] < num_shards, next_state).otherwise(state)

    jumps = sequence(lit(1), lit(min(num_shards, MAX_JUMPS)))
    return aggregate(jumps, build_state(key, lit(-1), lit(0)), jump)["shard"].cast(
        "int"
    )


def _next_seed(seed: Column) -> Column:
    """Compute ``seed * LCG_MULTIPLIER + 1`` mod 2^64 in 32-bit halves, as Spark raises on overflow."""
    multiplier_high = (LCG_MULTIPLIER + (1 << 31)) >> 32
    multiplier_low = LCG_MULTIPLIER - (multiplier_high << 32)
    seed_high = shiftrightunsigned(seed, 32)
    seed_low = seed.bitwiseAND(LOW_32_MASK)
    result_low = seed_low * multiplier_low + 1
    cross_terms = (seed_high * multiplier_low).bitwiseAND(LOW_32_MASK) + (
        seed_low * multiplier_high
    ).bitwiseAND(LOW_32_MASK)
    result_high = cross_terms + shiftright(result_low, 32)
    return shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(LOW_32_MASK))


def shard_for_key(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings; null is a valid key."""
    return jump_hash(xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    id_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, a contiguous zero-based index within the shard.

    Rows with the same key, including null, share a shard. Slots are ordered by a hash of
    ``id_columns``, giving a pseudorandom order that is independent of partitioning. Rows with
    duplicate ids are kept and get adjacent slots. Existing ``shard`` and ``slot`` columns are
    overwritten.

    No single task numbers a whole shard, even for a hot key: hash ranges are numbered separately
    and offset by the row counts of the preceding ranges. ``df`` is scanned twice, once for only
    the key and id columns.
    """
    target_splits = min(
        SPLITS_PER_PARTITION * get_shuffle_partitions(df), MAX_SPLITS // 2
    )
    split_bits = max(1, math.ceil(math.log2(target_splits / max(num_shards, 1))))
    sort_key = xxhash64(lit("slot"), *id_columns)
    sharded_df = df.select(
        struct("*").alias("row"),
        shard_for_key(col(key), num_shards).alias("shard"),
        sort_key.alias("order"),
        shiftright(sort_key, 64 - split_bits).alias("piece"),
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece")
    ) - col("count")
    offsets = (
        sharded_df.groupBy("shard", "piece")
        .count()
        .withColumn("offset", preceding_count)
    )
    if num_shards << split_bits <= MAX_SPLITS:
        offsets = broadcast(offsets)
    split_row_number = row_number().over(
        Window.partitionBy("shard", "piece").orderBy("order")
    )
    slot = col("offset") + split_row_number - 1
    numbered_df = sharded_df.join(offsets, ["shard", "piece"]).withColumn("slot", slot)
    row = col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    return numbered_df.select(row.alias("row")).select("row.*")


def find_shard_moves(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``grown_shard`` when shards are added."""
    if new_num_shards < num_shards:
        raise ValueError(f"{new_num_shards} shards are fewer than {num_shards}")
    shard_columns = {
        "shard": shard_for_key(col(key), num_shards),
        "grown_shard": shard_for_key(col(key), new_num_shards),
    }
    return df.withColumns(shard_columns).filter(col("grown_shard") >= num_shards)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to the new directory ``path``, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
