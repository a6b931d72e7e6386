"""Connected components and community detection by iterative graph contraction.

Each iteration assigns every node a ``parent`` and merges the nodes that share one. The graph
shrinks geometrically, so even very long chains need few iterations and the first dominates the
cost. Randomized choices use hashes of the node IDs, so results are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, min_by, struct

from chartroom.operators.graph.links import to_directed_edges
from chartroom.operators.joins import find_hot_keys, salted_join
from chartroom.runtime import ScratchTables, materialize, materialize_with_metrics

# Stop merging after an iteration whose modularity gain is below this threshold.
MIN_MODULARITY_GAIN = 0.005

# Number of edges each task holds in memory while computing local components.
LINKS_PER_TASK = 500_000

_QUEUE_SLOTS = 1 << 20

Batches = Iterator[pd.DataFrame]


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its component's smallest node ID (``group``) and ``size``."""
    return _assign_final_groups(
        nodes, [find_component_roots(edges).toDF("node", "parent")]
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each ``node`` that is an edge endpoint (``a`` or ``b``) to its component's ``root``.

    In each iteration, every task computes the components of its own partition, and each node is
    merged into the local root with the lowest hash across all tasks. This contracts the graph at
    least as fast as merging into the minimum neighbour (Bögeholz, Brand and Todor, 2020).
    """
    node_type = edges.schema["a"].dataType.simpleString()
    current_edges = edges.selectExpr("a as source", "b as target", "1 as weight")
    parent_maps = []
    with ScratchTables() as scratch:
        current_edges, num_edges = scratch.keep_and_count(current_edges)
        while True:
            num_partitions = max(1, math.ceil(num_edges / LINKS_PER_TASK))
            hash_exprs = [
                f"{_draw(endpoint, len(parent_maps))} as {endpoint}_draw"
                for endpoint in ("source", "target")
            ]
            local_roots = (
                current_edges.repartition(num_partitions)
                .selectExpr("source", "target", *hash_exprs)
                .mapInPandas(
                    _make_local_root_finder(),
                    f"node {node_type}, parent {node_type}, draw bigint",
                )
            )
            if num_partitions == 1:
                return materialize(
                    _resolve_roots([*parent_maps, local_roots.drop("draw")])
                ).toDF("node", "root")
            min_parent = min_by("parent", struct("draw", "parent")).alias("parent")
            parent_maps.append(
                scratch.keep(local_roots.groupBy("node").agg(min_parent))
            )
            cross_edges = _contract_graph(current_edges, parent_maps[-1]).where(
                "source != target"
            )
            contracted, num_edges = scratch.keep_and_count(cross_edges)
            scratch.free(current_edges)
            current_edges = contracted


def _make_local_root_finder() -> Callable[[Batches], Batches]:
    """Build a function mapping each node to the min-hash node of its partition-local component."""

    def find_local_roots(batches: Batches) -> Batches:
        if not (pdfs := list(batches)):
            return
        edges = pd.concat(pdfs)
        codes, node_ids = pd.factorize(edges[["source", "target"]].to_numpy().ravel())
        hashes = np.empty(len(node_ids), np.int64)
        hashes[codes] = edges[["source_draw", "target_draw"]].to_numpy().ravel()
        # Union-find: index nodes in hash order, then hook roots onto lower ones until no edges remain.
        hash_order = np.argsort(hashes)
        endpoints = np.argsort(hash_order)[codes].reshape(-1, 2)
        parent = np.arange(len(node_ids))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(parent, endpoints.max(axis=1), endpoints.min(axis=1))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            endpoints = parent[endpoints]
        roots = hash_order[parent]
        yield pd.DataFrame(
            {
                "node": node_ids[hash_order],
                "parent": node_ids[roots],
                "draw": hashes[roots],
            }
        )

    return find_local_roots


def detect_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its community's smallest node ID (``group``) and ``size``.

    Communities are merged greedily and in parallel to increase weighted modularity. Merges only
    happen along edges, so every community is connected.
    """
    directed_edges, graph_metrics = materialize_with_metrics(
        to_directed_edges(edges), volume=F.sum("weight")
    )
    parent_maps: list[DataFrame] = []
    while graph_metrics["volume"]:
        merges = _select_modularity_merges(
            directed_edges, graph_metrics["volume"], len(parent_maps)
        )
        merges, merge_metrics = materialize_with_metrics(
            merges, modularity=F.sum("gain")
        )
        parent_maps.append(merges.select("node", "parent"))
        if merge_metrics["modularity"] < MIN_MODULARITY_GAIN:
            break
        directed_edges = materialize(_contract_graph(directed_edges, parent_maps[-1]))
    return _assign_final_groups(nodes, parent_maps)


def _select_modularity_merges(
    directed_edges: DataFrame, total_volume: int, iteration: int
) -> DataFrame:
    """Select the community merges for one iteration.

    Each community proposes merging into its highest-gain neighbour (``host``), if that neighbour
    is of similar or greater volume. A host with a proposal of its own rejects all incoming ones.
    Other hosts order their proposals randomly and accept those that still increase modularity if
    all earlier ones are accepted. This prevents a hub from absorbing the entire graph.
    """
    volumes = directed_edges.groupBy("source").agg(F.sum("weight").cast("double"))
    hubs = find_hot_keys(directed_edges, "source")

    def build_gain_sql(host_volume: str) -> str:
        return (
            f"2 * (weight - volume * ({host_volume}) / {total_volume}) / {total_volume}"
        )

    def build_rank_sql(node_col: str, volume_col: str) -> str:
        # Order similar volumes by hash, or a chain of increasing volumes would merge one at a time.
        return f"(floor(log2({volume_col})), {_draw(node_col, iteration)})"

    sort_fields = (
        f"{build_gain_sql('host_volume')} as gain, {_draw('host', iteration)} as draw"
    )
    candidate = f"struct({sort_fields}, host, host_volume, weight)"
    has_lower_rank = (
        f"{build_rank_sql('node', 'volume')} < {build_rank_sql('host', 'host_volume')}"
    )
    best_candidates = materialize(
        directed_edges.toDF("node", "host", "weight")
        .transform(salted_join, volumes.toDF("node", "volume"), "node", hot=hubs)
        .transform(salted_join, volumes.toDF("host", "host_volume"), "host", hot=hubs)
        .groupBy("node", "volume")
        .agg(expr(f"max(if(node = host, null, {candidate})) as best"))
        .selectExpr("node", "volume", "best.*")
        .selectExpr("*", f"gain > 0 and {has_lower_rank} as applies")
    )
    # Each proposer adds its volume to its host's total and emits a null to block merges into itself.
    incoming_volumes = (
        best_candidates.where("applies")
        .selectExpr("stack(2, host, volume, node, null) as (host, volume)")
        .groupBy("host")
        .agg(expr("if(count(volume) = count(*), sum(volume), null) as queued"))
    )
    queue_fraction = (
        f"pmod({_draw('node', iteration)}, {_QUEUE_SLOTS}) / {_QUEUE_SLOTS}"
    )
    final_gain = build_gain_sql(f"host_volume + {queue_fraction} * (queued - volume)")
    return (
        salted_join(best_candidates, incoming_volumes, "host", "left")
        .selectExpr(
            "node", "host", f"if(applies, greatest({final_gain}, 0), 0) as gain"
        )
        .selectExpr("node", "if(gain > 0, host, node) as parent", "gain")
    )


def _draw(node_col: str, iteration: int) -> str:
    return f"xxhash64({node_col}, '{iteration}')"


def _contract_graph(directed_edges: DataFrame, parents: DataFrame) -> DataFrame:
    hubs = find_hot_keys(
        directed_edges.selectExpr("explode(array(source, target)) as node"), "node"
    )
    return (
        salted_join(
            directed_edges, parents.toDF("source", "new_source"), "source", hot=hubs
        )
        .transform(
            salted_join, parents.toDF("target", "new_target"), "target", hot=hubs
        )
        .groupBy("new_source", "new_target")
        .agg(F.sum("weight"))
        .toDF("source", "target", "weight")
    )


def _resolve_roots(parent_maps: list[DataFrame]) -> DataFrame:
    """Resolve each node's root, joining the parent mappings in reverse to keep most joins small."""
    *earlier_maps, roots = parent_maps
    for parents in reversed(earlier_maps):
        roots = salted_join(
            parents, roots.toDF("parent", "root"), "parent", "left"
        ).select("node", coalesce("root", "parent").alias("parent"))
    return roots


def _assign_final_groups(nodes: DataFrame, parent_maps: list[DataFrame]) -> DataFrame:
    roots = materialize(
        _resolve_roots([nodes.withColumn("parent", col("node")), *parent_maps])
    )
    groups = roots.groupBy("parent").agg(
        F.min("node").alias("group"), count("*").alias("size")
    )
    return salted_join(roots, groups, "parent").drop("parent")
