"""Join helpers for skewed keys.

Adaptive query execution (AQE) splits a hot key only if both sides come directly from a shuffle and
nothing downstream relies on the join's partitioning. Aggregating or joining one side on the same
key just before, which is common here, silently disables that optimization. These helpers do not
rely on it, and they add no overhead when the input is small enough for the planner to broadcast.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from chartroom.operators.measures import find_heavy_hitters
from chartroom.runtime import (
    is_broadcastable,
    materialize_with_metrics,
    get_shuffle_partitions,
)

BROADCAST_BYTES = 32 << 20

# Per-row hash table overhead, excluding the values themselves.
ROW_OVERHEAD_BYTES = 96

# Number of 64-bit Bloom filter blocks. Five million keys give a false positive rate of about 1%.
BLOOM_CELLS = 1 << 20

# Limits the heavy-hitter sketch used for hot key detection to a few megabytes.
MIN_HOT_SHARE = 1e-4

# Maps a salt count to the hashes of the hot keys that need that many salts.
HotKeys = dict[int, list[int]]


def broadcast_if_small(summary: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table and add a broadcast hint if it is small enough.

    Otherwise, Spark only learns the aggregate's size after it has started shuffling the other side.
    Above ``BROADCAST_BYTES``, Spark uses a shuffle join and can split its skewed partitions.
    """
    if is_broadcastable(summary):
        return summary
    summary, can_broadcast = _materialize_and_check_size(summary)
    return broadcast(summary) if can_broadcast else summary


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and check whether its estimated size is within the broadcast threshold."""
    row_bytes = (
        octet_length(struct("*").cast("string")).cast("bigint") + ROW_OVERHEAD_BYTES
    )
    df, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    return df, metrics["size"] <= BROADCAST_BYTES


def sift(df: DataFrame, lookup: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose keys may be in ``lookup`` and the rest.

    Uses a blocked Bloom filter in which each key sets three bits of one block. The filter is
    broadcast, since it has at most ``BLOOM_CELLS`` blocks regardless of the number of keys.
    """
    key_hash = _hash_join_keys(df, keys)
    block_index = pmod(shiftright(key_hash, 18), lit(BLOOM_CELLS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    one = lit(1).cast("bigint")
    mask = reduce(
        Column.bitwiseOR,
        [call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = lookup.groupBy(block_index.alias("bloom_cell")).agg(
        bit_or(mask).alias("bloom_bits")
    )
    joined = df.withColumn("bloom_cell", block_index).join(
        broadcast(bloom_filter), "bloom_cell", "left"
    )
    might_match = col("bloom_bits").bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        joined.filter(condition).drop(*bloom_filter.columns)
        for condition in (might_match, ~might_match)
    )


def join_few(
    large: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    weight: str | None = None,
) -> DataFrame:
    """Join ``large`` to ``lookup``, optimized for when most rows of ``large`` have no match.

    ``lookup`` is materialized once and broadcast if small enough. Otherwise, only rows that pass
    its Bloom filter are shuffled, and their hot keys are salted. Detecting hot keys takes an extra
    pass over ``large``, unless ``weight`` names a column of ``lookup`` with each key's row count.
    """
    lookup, can_broadcast = _materialize_and_check_size(lookup)
    if can_broadcast:
        return large.join(broadcast(lookup), on, how)
    candidates, unmatched = sift(large, lookup, on)
    hot_keys = find_hot_keys(lookup, on, weight=weight) if weight else None
    joined = salted_join(candidates, lookup, on, how, hot_keys)
    keeps_unmatched = how in ("left", "left_anti")
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if keeps_unmatched
        else joined
    )


def find_hot_keys(df: DataFrame, *keys: str, weight: str | None = None) -> HotKeys:
    """Find keys that would fill at least half a shuffle partition, using a fixed-size sketch.

    ``df`` may instead be pre-aggregated, with ``weight`` naming its row count column.

    Each key's salt count is proportional to its row count, rounded up to a power of two. The
    total number of salts is a small multiple of the partition count.
    """
    if not weight and is_broadcastable(df):
        return {}
    min_share = max(0.5 / get_shuffle_partitions(df), MIN_HOT_SHARE)
    key_hash = xxhash64(*keys)
    if weight:
        key_counts = df.groupBy(key_hash).agg(F.sum(weight).alias("size"))
        key_counts = key_counts.withColumn("total", df.agg(F.sum(weight)).scalar())
        heavy_hitters = key_counts.filter(col("size") >= min_share * col("total"))
    else:
        heavy_hitters = find_heavy_hitters(
            df.select(key_hash.alias("key")), "key", min_share
        )
    hot_keys = defaultdict(list)
    for key, row_count, total_rows in heavy_hitters.collect():
        hot_keys[
            2 ** math.ceil(math.log2(2 * row_count / total_rows / min_share))
        ].append(key)
    return dict(hot_keys)


def salted_join(
    large: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``large`` to ``other``, salting the hot keys of ``large`` to spread them across tasks.

    Only the rows of ``other`` that match a hot key are replicated, once per salt. If ``hot`` is
    omitted, hot keys are detected in ``large``, or in ``keys_from`` when given as a cheaper source
    to scan. The choice of hot keys never affects the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the other side")
    keys = [on] if isinstance(on, str) else list(on)
    if hot is None:
        hot = (
            {} if is_broadcastable(other) else find_hot_keys(keys_from or large, *keys)
        )
    if not hot:
        return large.join(other, keys, how)

    key_hash = _hash_join_keys(large, keys)
    num_salts = coalesce(
        *[when(key_hash.isin(hashes), count) for count, hashes in hot.items()], lit(1)
    )
    # The partition ID spreads even duplicate rows. Unlike a random salt, it is stable on task retry.
    row_hash = xxhash64(spark_partition_id(), *large.columns)
    salt = when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0).cast("int")
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        large.withColumn("salt", salt)
        .join(other.withColumn("salt", all_salts), [*keys, "salt"], how)
        .drop("salt")
    )


def _hash_join_keys(model: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys, cast to their types in ``model`` so that both sides hash consistently."""
    dtypes = dict(model.dtypes)
    return xxhash64(*[col(name).cast(dtypes[name]) for name in keys])
