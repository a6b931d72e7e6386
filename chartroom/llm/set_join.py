"""An exact set similarity join that only determines which groups of sets are connected.

Near-duplicate detection passes in the texts from buckets it could not resolve. These buckets are
oversized for one of two reasons, and neither requires an all-pairs comparison:

* Many texts share a passage. Unless nearly all of a text also occurs in other groups, it cannot
  match one and is pruned. The rest are paired only through their rarest shingles (the prefix
  filter of Chaudhuri, Ganti and Kaushik, 2006).
* Many texts are near duplicates. They already share a group and are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from chartroom.llm.batches import flatten_list_array, lengths_to_parent_indices
from chartroom.operators.joins import join_few
from chartroom.runtime import ScratchTables, materialize

# A task compares two blocks of sets. A set's load is its shingle count plus a fixed overhead,
# so a block holds at most about a thousand sets or a million shingles.
BLOCK_LOAD = 1_000_000
SET_LOAD = 1_000

# Number of shingles per matrix multiplication.
PRODUCT_WIDTH = 2_048


def find_cross_group_edges(sets: DataFrame, percent: int) -> DataFrame:
    """Return edges ``a``, ``b`` connecting groups with sets of Jaccard similarity >= ``percent``.

    Each row of ``sets`` has a unique ``node``, its ``group`` and distinct ``shingles``, all 64-bit
    integers. Connectivity is exact, but transitively implied edges may be omitted.
    """
    with ScratchTables() as scratch:
        tiles = _build_tiles(
            scratch.keep(_prefix_filter_candidates(sets, percent))
        ).groupBy("arena", "low", "high")
        edges = tiles.applyInArrow(
            lambda tile: _find_tile_edges(tile, percent), "a bigint, b bigint"
        )
        return materialize(edges)


def _prefix_filter_candidates(sets: DataFrame, percent: int) -> DataFrame:
    """Return the sets that could match another group, keeping only their cross-group shingles.

    Each such shingle maps to a bucket (``arena``). A set is assigned to the buckets of its rarest
    shingles, using a prefix long enough that any sufficiently similar set must share one of them.
    """
    postings = sets.select(
        "node",
        "group",
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("holders"),
        F.min("group").alias("arena"),
        F.max("group").alias("last"),
    )
    cross_group_shingles = shingle_stats.filter("arena < last").drop("last")
    rarest_first = sort_array(collect_list(struct("holders", "shingle", "arena")))
    min_overlap = expr(f"(bigint(size) * {percent} + 99) div 100")
    return (
        join_few(postings, cross_group_shingles, "shingle", weight="holders")
        .groupBy("node", "group", "size")
        .agg(rarest_first.alias("shared"))
        .withColumn("prefix", (size("shared") - min_overlap + 1).cast("int"))
        .filter("prefix > 0")
        .withColumn("arenas", array_distinct(F.slice("shared.arena", 1, "prefix")))
        .select(
            "node", "group", "size", "arenas", col("shared.shingle").alias("shingles")
        )
    )


def _build_tiles(candidates: DataFrame) -> DataFrame:
    """Split each bucket into blocks and replicate every set to its block pairs (tiles).

    A bucket's largest group (``host``) gets its own blocks, which are never paired with each other.
    """
    bucketed_sets = candidates.withColumn("arena", explode("arenas")).drop("arenas")
    largest_group = F.max(struct("load", "group"))
    total_load = F.sum("load")
    buckets = (
        bucketed_sets.groupBy("arena", "group")
        .agg(F.sum(size("shingles") + SET_LOAD).alias("load"))
        .groupBy("arena")
        .agg(
            largest_group["group"].alias("host"),
            ceil(largest_group["load"] / BLOCK_LOAD).alias("host_blocks"),
            ceil((total_load - largest_group["load"]) / BLOCK_LOAD).alias(
                "guest_blocks"
            ),
        )
        .filter("guest_blocks > 0")
    )
    in_other_group = col("group") != col("host")
    node_hash = xxhash64("node")
    other_group_blocks = col("guest_blocks")
    largest_group_blocks = col("host_blocks")
    block = when(in_other_group, pmod(node_hash, other_group_blocks))
    num_paired_blocks = other_group_blocks + when(
        in_other_group, largest_group_blocks
    ).otherwise(0)
    return (
        join_few(bucketed_sets, buckets, "arena")
        .withColumn(
            "block",
            block.otherwise(other_group_blocks + pmod(node_hash, largest_group_blocks)),
        )
        .withColumn("partner", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select("arena", "low", "high", "block", "group", "size", "shingles")
    )


def _find_tile_edges(tile: pa.Table, percent: int) -> pa.Table:
    blocks = tile["block"].to_numpy()
    groups = tile["group"].to_numpy()
    sizes = tile["size"].to_numpy().astype(np.int64)
    left, right = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    overlap = _intersection_sizes(
        tile["shingles"].take(left), tile["shingles"].take(right)
    )
    is_similar = 100 * overlap >= percent * (sizes[left, None] + sizes[right] - overlap)
    is_similar &= groups[left, None] != groups[right]
    edges = np.array(
        list(_iter_spanning_edges(is_similar, left, right, groups)), np.int64
    ).reshape(-1, 2)
    return pa.table({"a": edges[:, 0], "b": edges[:, 1]})


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Count the shingles shared by each left/right pair of sets using binary matrix products."""
    sides = [flatten_list_array(left), flatten_list_array(right)]
    shared_shingles = np.intersect1d(sides[0][0], sides[1][0])

    def iter_matrix_chunks(
        shingles: np.ndarray, lengths: np.ndarray
    ) -> Iterator[np.ndarray]:
        is_shared = np.isin(shingles, shared_shingles)
        rows = lengths_to_parent_indices(lengths)[is_shared]
        chunk_ids, columns = np.divmod(
            np.searchsorted(shared_shingles, shingles[is_shared]), PRODUCT_WIDTH
        )
        for chunk_id in range(-(-len(shared_shingles) // PRODUCT_WIDTH)):
            chunk = np.zeros(
                (len(lengths), min(len(shared_shingles), PRODUCT_WIDTH)), np.float32
            )
            in_chunk = chunk_ids == chunk_id
            chunk[rows[in_chunk], columns[in_chunk]] = 1
            yield chunk

    sizes = np.zeros((len(left), len(right)), np.int64)
    for left_chunk, right_chunk in zip(
        iter_matrix_chunks(*sides[0]), iter_matrix_chunks(*sides[1]), strict=True
    ):
        sizes += (left_chunk @ right_chunk.T).astype(np.int64)
    return sizes


def _iter_spanning_edges(
    is_similar: np.ndarray, left: np.ndarray, right: np.ndarray, groups: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges, skipping pairs of groups that are already connected."""
    components = groups.copy()
    for row in np.flatnonzero(is_similar.any(axis=1)):
        component = components[left[row]]
        neighbors = np.setdiff1d(components[right[is_similar[row]]], component)
        components[np.isin(components, neighbors)] = component
        yield from ((component, neighbor) for neighbor in neighbors)
