"""Aggregations that would be inefficient or run in a single task with a plain ``groupBy``."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

# Pre-merge sketches in this many buckets so no task receives a sketch from every partition.
SKETCH_MERGE_BUCKETS = 256


def aggregate_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    label_col: str,
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Apply the same aggregates to several columns, returning one row per group and column.

    Unpivots after aggregating to avoid exploding the input.
    """
    agg_structs = [
        struct(
            lit(column).alias(label_col),
            *[
                agg_expr.alias(name)
                for name, agg_expr in build_aggregates(column).items()
            ],
        )
        for column in columns
    ]
    return (
        df.groupBy(*keys)
        .agg(array(*agg_structs).alias("lines"))
        .select(*keys, inline("lines"))
    )


def find_heavy_hitters(df: DataFrame, item_col: str, min_support: float) -> DataFrame:
    """Find items in at least a ``min_support`` fraction of rows, using a fixed-size sketch.

    Returns each item with its ``approx_count`` and the exact ``total``. Every item that reaches
    the threshold is returned, no item below half the threshold is returned, and the count error
    is at most a quarter of the threshold.
    """
    # A frequent-items sketch that tracks m items has an error below 3.5/m of the total.
    max_tracked = int(3.5 / (min_support / 4))
    max_reported = int(2 / min_support)
    return (
        df.withColumn("lane", spark_partition_id() % SKETCH_MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            expr(f"approx_top_k_accumulate({item_col}, {max_tracked}) as sketch"),
            count(item_col).alias("total"),
        )
        # approx_top_k_combine fails on empty partitions; a grouped aggregation avoids that.
        .groupBy(col("lane") >= 0)
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked}) as sketch"),
            F.sum("total").alias("total"),
        )
        .selectExpr(f"approx_top_k_estimate(sketch, {max_reported}) as items", "total")
        .select(inline("items").alias(item_col, "approx_count"), "total")
        .filter(col("approx_count") >= 0.75 * min_support * col("total"))
    )


def compute_lower_median(
    df: DataFrame, key: str, value_col: str, bucket_bits: int = 14
) -> DataFrame:
    """Compute the exact lower ``median`` of each key's non-null integer values.

    Spark's built-in median collects all values of a key in one task. This instead builds a
    histogram per key with buckets of width ``2 ** bucket_bits``, finds the bucket that contains
    the median, and scans only the value counts in that bucket.
    """
    value_counts = (
        df.filter(isnotnull(value_col))
        .groupBy(key, col(value_col).alias("value"))
        .agg(count("*").alias("size"))
        .withColumn("bucket", shiftright("value", bucket_bits))
    )
    key_window = Window.partitionBy(key)
    median_buckets = (
        value_counts.groupBy(key, "bucket")
        .agg(F.sum("size").alias("size"))
        .withColumn("wanted", shiftright(F.sum("size").over(key_window) + 1, 1))
        .transform(_select_row_at_position, [key], "bucket")
        .select(key, "bucket", "wanted")
    )
    return (
        value_counts.join(median_buckets, [key, "bucket"])
        .transform(_select_row_at_position, [key, "bucket"], "value")
        .select(key, col("value").alias("median"))
    )


def _select_row_at_position(
    counts: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Select the histogram row that contains each group's ``wanted`` position.

    In the result, ``wanted`` is relative to the start of that row.
    """
    offset = F.sum("size").over(Window.partitionBy(*keys).orderBy(order)) - col("size")
    return counts.withColumn("wanted", col("wanted") - offset).filter(
        "wanted between 1 and size"
    )
