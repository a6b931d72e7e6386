"""Weighted PageRank with a guaranteed relative error bound."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from chartroom.operators.frames import union_all
from chartroom.operators.graph.links import Hyperedges, to_directed_edges, find_hubs
from chartroom.operators.joins import HotKeys, salted_join
from chartroom.runtime import computed_once, materialize, materialize_with_metrics

CHECKPOINT_INTERVAL = 5


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    hyperedges: Hyperedges = None,
    damping: float = 0.85,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Compute each node's PageRank ``score`` to within a relative ``tolerance`` of the fixed point.

    Scores sum to 1. Redistributing the rank of isolated nodes uniformly only rescales the scores,
    so the iteration solves ``x = (1 - damping) + damping * received(x)`` on non-isolated nodes
    only. It stops once the residual is at most ``tolerance * (1 - damping)`` at every node, which
    bounds each relative error by ``tolerance``.

    An undirected graph has a real spectrum, which allows a fixed over-relaxation factor
    (second-order Richardson iteration). This takes under a third as many steps as power iteration.
    """
    reset_prob = 1 - damping
    relaxation_factor = 2 / (1 + math.sqrt(1 - damping**2))
    edges = computed_once(edges)
    hubs = find_hubs(edges)
    transitions = materialize(_build_transitions(edges, hyperedges, hubs))
    state = transitions.filter("own").selectExpr(
        "source as node", "1d as value", "1d as previous"
    )

    def run_iteration(state: DataFrame) -> DataFrame:
        source_ranks = state.withColumnRenamed("node", "source")
        contributions = salted_join(
            transitions, source_ranks, "source", hot=hubs
        ).selectExpr("*", "share * value as amount")
        return (
            (
                contributions
                if hyperedges is None
                else _propagate_through_hyperedges(contributions, hyperedges)
            )
            .groupBy("target")
            .agg(
                expr(f"{reset_prob}d + {damping}d * sum(amount) as aim"),
                expr("max(if(own, value, null)) as value"),
                expr("max(if(own, previous, null)) as previous"),
            )
            .selectExpr(
                "target as node",
                f"previous + {relaxation_factor}d * (aim - previous) as value",
                "value as previous",
                "aim",
            )
        )

    residual = math.inf
    while residual > tolerance * reset_prob:
        # With hyperedges, an iteration reads its state twice, so chaining would double the plan.
        for _ in range(CHECKPOINT_INTERVAL if hyperedges is None else 1):
            state = run_iteration(state)
        state, metrics = materialize_with_metrics(
            state, miss=expr("max(abs(aim - previous))"), linked=count("*")
        )
        residual = metrics["miss"]

    # Every iteration keeps the mean rank of non-isolated nodes at exactly 1.
    total_rank = metrics["linked"] + reset_prob * (nodes.count() - metrics["linked"])
    score = coalesce("aim", lit(reset_prob)) / total_rank
    return nodes.join(state, "node", "left").select("node", score.alias("score"))


def _build_transitions(
    edges: DataFrame, hyperedges: Hyperedges, hubs: HotKeys
) -> DataFrame:
    """Compute the ``share`` of rank each source sends to a target or to every hyperedge member.

    Each node also gets a self-loop, flagged ``own``. It carries the node's state forward so that
    an iteration needs only one join, and cancels the node's contribution to itself via hyperedges.
    """
    out_edges = to_directed_edges(edges).selectExpr(
        "*", "weight as volume", "0 as echo"
    )
    if hyperedges is not None:
        membership_edges = hyperedges.selectExpr(
            "member as source",
            "crowd",
            "1 as weight",
            "partners as volume",
            "1 as echo",
        )
        out_edges = union_all([out_edges, membership_edges])
    source_totals = out_edges.groupBy("source").agg(
        F.sum("volume").alias("whole"), F.sum("echo").alias("echoes")
    )
    self_loops = source_totals.selectExpr(
        "*", "source as target", "-echoes as weight", "true as own"
    )
    return (
        union_all(
            [salted_join(out_edges, source_totals, "source", hot=hubs), self_loops]
        )
        .withColumn("share", col("weight") / col("whole"))
        .drop("weight", "volume", "echo", "whole", "echoes")
    )


def _propagate_through_hyperedges(
    contributions: DataFrame, hyperedges: DataFrame
) -> DataFrame:
    """Replace the contributions to each hyperedge with their sum, sent to every member."""
    totals = (
        contributions.filter("crowd is not null")
        .groupBy("crowd")
        .agg(F.sum("amount").alias("amount"))
    )
    propagated = salted_join(hyperedges, totals, "crowd").selectExpr(
        "member as target", "amount"
    )
    return union_all([contributions.filter("crowd is null"), propagated])
