"""Deduplication and merge strategies for combining new rows with an existing table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, inline, lit, max_by, struct

from chartroom.operators.frames import union_all
from chartroom.operators.joins import broadcast_if_small, join_few, salted_join
from chartroom.runtime import computed_once
from chartroom.sources.table import Partition, Receipts, Table


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the greatest ``order_by`` for each key, preserving its null values.

    ``aggregates`` are computed over all rows of the key and add or replace columns. Uses an
    aggregation instead of a window so that hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *aggregates)]
    return (
        df.groupBy(*keys)
        .agg(
            max_by(struct(*value_cols), struct(*order_by)).alias("latest"),
            *[agg_expr.alias(name) for name, agg_expr in aggregates.items()],
        )
        .select(*keys, "latest.*", *aggregates)
    )


def filter_latest_version(df: DataFrame, key: str, version: Column) -> DataFrame:
    """Keep all rows with the latest ``version`` for each non-null key."""
    versioned_df = df.withColumn("version", version)
    latest_versions = versioned_df.groupBy(key).agg(F.max("version").alias("newest"))
    return (
        salted_join(versioned_df, latest_versions, key)
        .filter("version = newest")
        .select(*df.columns)
    )


def find_duplicate_keys(df: DataFrame, key: str, batch: Column) -> DataFrame:
    """Return keys duplicated within a batch, with the latest such batch as ``cutoff``."""
    return (
        df.groupBy(key, batch.alias("batch"))
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
        .groupBy(key)
        .agg(F.max("batch").alias("cutoff"))
    )


def drop_superseded_rows(df: DataFrame, key: str, batch: Column) -> DataFrame:
    """Drop rows whose key is duplicated within a later ``batch``.

    This applies the duplicate-key rule to any number of batches at once: a batch deletes the
    earlier rows of every key that it contains more than once, then appends all of its own rows.
    """
    return _filter_from_cutoff(df, find_duplicate_keys(df, key, batch), key, batch)


def _filter_from_cutoff(
    df: DataFrame, cutoffs: DataFrame, key: str, batch: Column
) -> DataFrame:
    return (
        salted_join(df, cutoffs.select(key, "cutoff"), key, "left")
        .filter(col("cutoff").isNull() | (batch >= col("cutoff")))
        .select(*df.columns)
    )


def merge_by_key(
    table: Table,
    keys_df: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
    receipts: Receipts | None = None,
) -> Table:
    """Rewrite only the partitions that contain a key from ``keys_df``, in a single commit.

    ``merge_fn`` receives all existing rows of those partitions and returns their replacement.
    Any rows it returns for other partitions are appended.
    """
    affected_partitions: list[Partition] = []
    if table.exists:
        distinct_keys = broadcast_if_small(keys_df.distinct())
        affected_partitions = table.partitions_of(
            table.read().join(distinct_keys, keys_df.columns, "left_semi")
        )
    return table.replace(
        affected_partitions, merge_fn(table.read(affected_partitions)), receipts
    )


def merge_batches(
    table: Table,
    source_df: DataFrame,
    key: str,
    batch: Column,
    receipts: Receipts | None = None,
) -> Table:
    """Merge the batches in ``source_df`` into a table, following :func:`drop_superseded_rows`.

    Batches may arrive out of order or split across calls. No state is needed beyond the table:
    it retains the latest batch that duplicated each key, which supersedes late-arriving rows from
    earlier batches. Only the keys of existing rows are scanned, and only partitions with rows to
    delete are rewritten. ``source_df`` is evaluated several times.
    """
    if not table.exists:
        return table.append(drop_superseded_rows(source_df, key, batch), receipts)

    batch_partition = struct(batch.alias("batch"), *table.spec.partition_by).alias(
        "place"
    )
    existing_keys = join_few(
        table.read().select(key, batch_partition), source_df.select(key).distinct(), key
    )
    cutoffs = computed_once(
        union_all(
            [
                existing_keys.withColumn("stored", lit(True)),
                source_df.select(key, batch_partition),
            ]
        )
        .groupBy(key, "place")
        .agg(count("*").alias("copies"), F.max("stored").alias("stored"))
        .groupBy(key)
        .agg(
            expr("max(if(copies > 1, place.batch, null)) as cutoff"),
            expr("collect_list(if(stored, place, null)) as places"),
        )
        .filter("cutoff is not null")
    )
    superseded_df = cutoffs.select("cutoff", inline("places")).filter("batch < cutoff")
    affected_partitions = table.partitions_of(superseded_df)
    merged_df = _filter_from_cutoff(
        table.read(affected_partitions).unionByName(source_df), cutoffs, key, batch
    )
    return table.replace(affected_partitions, merged_df, receipts)
