"""Ranking and row numbering that avoid sorting a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, pmod, xxhash64

from chartroom.operators.joins import broadcast_if_small
from chartroom.runtime import computed_once, get_shuffle_partitions

BUCKETS_PER_PARTITION = 8


def top(df: DataFrame, k: int, *order_by: Column | str) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``place``, shuffling at most ``k`` rows per task."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``place``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by default), each task
    keeps only ``k`` rows per group before the shuffle, so skewed groups add no extra cost.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def rank_by_count(df: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    """Add a ``place`` rank: 1 plus the number of rows in the group with a greater ``count_col``.

    Only the histogram of the counts is sorted. Counts that sum to n have fewer than
    sqrt(2n) distinct values, regardless of group size.
    """
    df = computed_once(df)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy(desc(count_col))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = coalesce(F.sum("ties").over(preceding_window), lit(0)) + 1
    ranks_df = (
        df.groupBy(*keys, count_col)
        .agg(count("*").alias("ties"))
        .select(*keys, count_col, rank.cast("int").alias("place"))
    )
    return df.join(broadcast_if_small(ranks_df), [*keys, count_col]).select(
        *df.columns, "place"
    )


def number_rows(df: DataFrame, keys: Sequence[str], unique_col: str) -> DataFrame:
    """Add a consecutive 0-based ``position`` within each group.

    Rows are numbered within hash buckets of ``unique_col`` and offset by the total size of the
    preceding buckets. Numbering is independent of row order, so task retries are deterministic.
    """
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(df)
    bucketed_df = df.withColumn("bucket", pmod(xxhash64(unique_col), lit(num_buckets)))
    bucket_offset = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("bucket")
    ) - col("size")
    offsets_df = (
        bucketed_df.groupBy(*keys, "bucket")
        .agg(count("*").alias("size"))
        .select(*keys, "bucket", bucket_offset.alias("offset"))
    )
    bucket_row_number = F.row_number().over(
        Window.partitionBy(*keys, "bucket").orderBy(unique_col)
    )
    return bucketed_df.join(broadcast_if_small(offsets_df), [*keys, "bucket"]).select(
        *df.columns, (col("offset") + bucket_row_number - 1).alias("position")
    )
