"""Exact unweighted shortest paths from a start node.

Plain breadth-first search needs one iteration per hop, which is impractical on long chains. This
implementation also follows shortcut edges across degree-2 nodes, doubling their length in every
iteration (path doubling). There are at most two shortcuts per degree-2 node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from chartroom.operators.frames import union_all
from chartroom.operators.graph.links import Hyperedges, to_directed_edges
from chartroom.operators.joins import find_hot_keys, salted_join
from chartroom.runtime import ScratchTables, materialize, observe_metrics

# Shortcuts in a cycle would grow indefinitely, and they are not useful beyond this length.
MAX_SHORTCUT_HOPS = 1 << 29

# Each iteration writes only its frontier. Compact them into one table once this many accumulate.
MAX_FRONTIERS = 16


def shortest_paths_from(
    start: DataFrame, nodes: DataFrame, edges: DataFrame, hyperedges: Hyperedges = None
) -> DataFrame:
    """Return each node's minimum ``hops`` from any ``start`` node and its predecessor ``via``.

    Ties between predecessors go to the smallest node ID. Both are null for unreachable nodes.
    """
    directed_edges = materialize(to_directed_edges(edges).drop("weight"))
    join_on_source = partial(
        salted_join, on="source", hot=find_hot_keys(directed_edges, "source")
    )

    def expand_one_hop(sources: DataFrame) -> DataFrame:
        paths = [join_on_source(directed_edges, sources)]
        if hyperedges is not None:
            paths.append(_expand_hyperedges(hyperedges, sources))
        return union_all(paths).withColumn("length", lit(1))

    with ScratchTables() as scratch:
        frontier, frontier_size = scratch.keep_and_count(
            start.selectExpr("node as source", "0 as hops")
        )
        frontiers, shortcuts = [frontier], _iter_shortcuts(directed_edges, scratch)
        while frontier_size:
            visited = union_all(frontiers)
            paths = union_all(
                [expand_one_hop(frontier), join_on_source(next(shortcuts), visited)]
            )
            candidates = paths.selectExpr("target as source", "hops + length as offer")
            frontier, frontier_size = scratch.keep_and_count(
                _next_frontier(visited, candidates)
            )
            if len(frontiers) == MAX_FRONTIERS:
                compacted = scratch.keep(_min_hops_per_node(frontiers))
                scratch.free(*frontiers)
                frontiers = [compacted]
            frontiers.append(frontier)
        visited = materialize(_min_hops_per_node(frontiers))

    # A node's minimum-distance neighbours are exactly its shortest-path predecessors.
    predecessors = (
        expand_one_hop(visited)
        .groupBy(col("target").alias("node"))
        .agg(min_by("source", struct("hops", "source")).alias("via"))
    )
    return (
        nodes.join(visited.withColumnRenamed("source", "node"), "node", "left")
        .join(predecessors, "node", "left")
        .selectExpr("node", "hops", "if(hops > 0, via, null) as via")
    )


def _next_frontier(visited: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the nodes that are newly reached or have a shorter candidate distance."""
    return (
        union_all([visited, candidates])
        .groupBy("source")
        .agg(F.min("hops").alias("known"), F.min("offer").alias("hops"))
        .filter("known is null or hops < known")
        .drop("known")
    )


def _min_hops_per_node(frontiers: list[DataFrame]) -> DataFrame:
    return union_all(frontiers).groupBy("source").agg(F.min("hops").alias("hops"))


def _iter_shortcuts(
    directed_edges: DataFrame, scratch: ScratchTables
) -> Iterator[DataFrame]:
    """Yield the shortcuts for each iteration, rewriting them only until they converge."""
    shortcuts = None
    next_shortcuts = _build_initial_shortcuts(directed_edges)
    previous_length = None
    while True:
        next_shortcuts, get_metrics = observe_metrics(
            next_shortcuts, length=F.sum(col("length").cast("decimal(38)"))
        )
        previous_shortcuts = shortcuts
        shortcuts = scratch.keep(next_shortcuts)
        scratch.free(previous_shortcuts)
        if get_metrics()["length"] in (0, previous_length):
            yield from repeat(shortcuts)
        yield shortcuts
        next_shortcuts = _double_shortcuts(shortcuts)
        previous_length = get_metrics()["length"]


def _expand_hyperedges(hyperedges: DataFrame, sources: DataFrame) -> DataFrame:
    """Emit an edge from each hyperedge's minimum-distance node in ``sources`` to every member."""
    nearest = (
        salted_join(hyperedges.withColumnRenamed("member", "source"), sources, "source")
        .groupBy("crowd")
        .agg(F.min(struct("hops", "source")).alias("nearest"))
    )
    return salted_join(hyperedges, nearest, "crowd").selectExpr(
        "nearest.*", "member as target"
    )


def _build_initial_shortcuts(directed_edges: DataFrame) -> DataFrame:
    """Build a two-hop shortcut in each direction across every degree-2 node.

    That node is both the ``first`` and the ``last`` intermediate node of the shortcut.
    """
    return (
        directed_edges.groupBy(col("source").alias("first"))
        .agg(
            count("*").alias("links"),
            F.min("target").alias("a"),
            F.max("target").alias("b"),
        )
        .filter("links = 2")
        .selectExpr(
            "stack(2, a, b, b, a) as (source, target)",
            "first",
            "first as last",
            "2 as length",
        )
    )


def _double_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut by prepending the one that ends with its first edge, if any."""
    prefixes = shortcuts.select(
        "last", "target", struct("source", "first", "length")
    ).toDF("source", "first", "prefix")
    return (
        shortcuts.join(prefixes, ["source", "first"], "left")
        .selectExpr(
            "coalesce(prefix.source, source) as source",
            "target",
            "coalesce(prefix.first, first) as first",
            "last",
            "length + coalesce(prefix.length - 1, 0) as length",
        )
        .filter(col("length") <= MAX_SHORTCUT_HOPS)
    )
