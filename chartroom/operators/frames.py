"""General-purpose DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    size,
    struct,
    when,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def filter_on_computed_column(
    df: DataFrame, name: str, expr: Column, predicate: Callable[[Column], Column]
) -> DataFrame:
    """Add an expensive column and filter on it with ``predicate``, evaluating it only once.

    With a plain filter, predicate pushdown would duplicate the expression at the scan.
    """
    return df.withColumn(name, explode(F.filter(array(expr), predicate)))


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small job report DataFrame without starting Python workers."""
    records_json = json.dumps(list(records), default=str)
    parsed = from_json(
        lit(records_json), f"array<struct<{schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(inline(parsed))


def diff(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two versions of a table whose ``keys`` are unique and non-null.

    Returns the keys of the rows that differ, with ``change`` (added, removed or changed), the
    sorted ``changed_fields``, and both versions as the structs ``old`` and ``new``. Comparisons
    are null-safe.
    """
    fields = sorted(set(old.columns) - set(keys))
    joined = old.select(*keys, struct(*fields).alias("old")).join(
        new.select(*keys, struct(*fields).alias("new")), list(keys), "full"
    )
    change = (
        when(isnull("old"), "added").when(isnull("new"), "removed").otherwise("changed")
    )
    in_both = col("change") == "changed"
    changed_fields = [
        when(in_both & ~equal_null(f"old.{name}", f"new.{name}"), name)
        for name in fields
    ]
    return (
        joined.withColumn("change", change)
        .withColumn("changed_fields", array_compact(array(*changed_fields)))
        .filter(~in_both | (size("changed_fields") > 0))
    )
