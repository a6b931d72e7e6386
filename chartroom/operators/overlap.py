"""Exact pairwise overlaps between a small number of very large sets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    expr,
    inline_outer,
    lit,
    map_from_entries,
    sort_array,
    struct,
    try_element_at,
)

from chartroom.runtime import computed_once


def compute_set_overlaps(
    memberships: DataFrame, label_col: str, element_cols: Sequence[str]
) -> DataFrame:
    """Compute intersection (``shared``) and union (``either``) sizes for labels ``a`` < ``b``.

    Each row of ``memberships`` assigns an element to its label's set. Labels must have low
    cardinality (e.g. countries) because the result has one row per pair; the sets may be of any
    size. To avoid generating pairs per element, elements with the same labels are aggregated into
    one weighted row, and each task computes the Gram matrix of its slice of the element-by-label
    matrix.
    """

    def compute_gram_matrix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            exploded_labels = batch["labels"].reset_index(drop=True).explode()
            label_codes, labels = pd.factorize(exploded_labels, sort=True)
            matrix = np.zeros((len(batch), len(labels)))
            matrix[exploded_labels.index, label_codes] = 1
            gram = np.triu((matrix.T * batch["count"].to_numpy()) @ matrix)
            a, b = gram.nonzero()
            yield pd.DataFrame(
                {"a": labels[a], "b": labels[b], "shared": gram[a, b].astype("int64")}
            )

    intersections = (
        memberships.groupBy(*element_cols)
        .agg(sort_array(collect_set(label_col)).alias("labels"))
        .groupBy("labels")
        .count()
        .mapInPandas(compute_gram_matrix, "a string, b string, shared bigint")
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .groupBy("a")
        .agg(map_from_entries(collect_list(struct("b", "shared"))).alias("shared_with"))
        .withColumn("size_a", element_at("shared_with", col("a")))
        .transform(computed_once)
    )
    set_sizes = intersections.agg(
        collect_list(expr("struct(a as b, size_a as size_b)"))
    )
    return (
        intersections.withColumn("sizes", set_sizes.scalar())
        .select("a", "size_a", "shared_with", inline_outer("sizes"))
        .where("a < b")
        .withColumn("shared", coalesce(try_element_at("shared_with", "b"), lit(0)))
        .selectExpr("a", "b", "shared", "size_a + size_b - shared as either")
    )
