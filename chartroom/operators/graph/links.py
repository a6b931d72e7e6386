"""Edge construction from groups, and non-iterative graph metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    get,
    lit,
    min_by,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
)

from chartroom.functions.aggregates import total
from chartroom.operators.frames import union_all
from chartroom.operators.joins import HotKeys, find_hot_keys, salted_join
from chartroom.runtime import materialize, get_shuffle_partitions

TILE_SIZE = 64

# One row per hyperedge ID (``crowd``) and ``member``; ``partners`` counts the other members.
Hyperedges = DataFrame | None


def build_cooccurrence_edges(groups: DataFrame, members: Column) -> DataFrame:
    """Build an edge for each pair of group members, weighted by the number of shared groups.

    ``members`` must be distinct and sorted ascending. Every generated pair appears in the output,
    so none can be pruned. Long member lists are split into tiles first; shuffling the tile pairs
    deduplicates identical groups and distributes a very large group across many tasks.
    """
    tile_starts = sequence(lit(1), size("members"), lit(TILE_SIZE))
    remaining_tiles = F.slice("tiles", col("position") + 1, size("tiles"))
    return (
        groups.select(members.alias("members"))
        .filter(size("members") > 1)
        .select(
            transform(
                tile_starts, lambda start: F.slice("members", start, TILE_SIZE)
            ).alias("tiles")
        )
        .select("tiles", posexplode_outer("tiles").alias("position", "left"))
        .select("left", explode(remaining_tiles).alias("right"))
        .groupBy("left", "right")
        .count()
        .withColumn("a", explode("left"))
        .withColumn("b", explode("right"))
        .filter("a < b")
        .groupBy("a", "b")
        .agg(total("count").alias("weight"))
    )


def build_spanning_edges(groups: DataFrame, members: Column) -> DataFrame:
    """Connect each group's first member to the others, preserving connectivity at linear cost."""
    return (
        groups.select(members.alias("members"))
        .select(get("members", 0).alias("a"), explode_outer("members").alias("b"))
        .filter("a != b")
        .groupBy("a", "b")
        .agg(count("*").alias("weight"))
    )


def build_edges_and_hyperedges(
    groups: DataFrame, members: Column, id_col: str
) -> tuple[DataFrame, Hyperedges]:
    """Build pairwise edges for groups of up to ``TILE_SIZE`` members and hyperedges for the rest.

    Algorithms that can pass messages through a hyperedge avoid enumerating a large group's pairs.
    ``id_col`` must uniquely identify each group. The hyperedges are None if no group is large.
    """
    is_large_group = size(members) > TILE_SIZE
    hyperedges = groups.filter(is_large_group).select(
        col(id_col).alias("crowd"),
        (size(members) - 1).alias("partners"),
        explode(members).alias("member"),
    )
    edges = build_cooccurrence_edges(groups.filter(~is_large_group), members)
    return edges, None if hyperedges.isEmpty() else materialize(hyperedges)


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge into one directed edge per direction."""
    return edges.selectExpr("stack(2, a, b, b, a) as (source, target)", "weight")


def find_hubs(edges: DataFrame) -> HotKeys:
    """Find the high-degree nodes that need salting when used as join keys."""
    return find_hot_keys(to_directed_edges(edges), "source")


def summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return each non-isolated node's degree, weighted degree and top neighbour by edge weight."""
    return (
        to_directed_edges(edges)
        .groupBy(col("source").alias("node"))
        .agg(
            count("*").alias("degree"),
            F.sum("weight").alias("weighted_degree"),
            min_by("target", struct(-col("weight"), "target")).alias("top_partner"),
        )
    )


def count_triangles(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each node's ``degree`` and the number of ``triangles`` that contain it.

    Each edge is oriented towards its higher-degree endpoint, so every triangle is found once, as
    a common successor of an edge's endpoints. With m edges, no node has more than sqrt(2m)
    successors, and hubs have very few.
    """
    degrees = to_directed_edges(edges).groupBy("source").count().toDF("node", "degree")
    hubs = find_hubs(edges)
    oriented_edges = (
        salted_join(edges, degrees.toDF("a", "degree_a"), "a", hot=hubs)
        .transform(salted_join, degrees.toDF("b", "degree_b"), "b", hot=hubs)
        .selectExpr(
            "if(degree_a <= degree_b, a, b) as low",
            "if(degree_a <= degree_b, b, a) as high",
        )
    )
    successors = materialize(
        oriented_edges.groupBy("low").agg(collect_list("high").alias("above"))
    )
    # Dense subgraphs are small but compute-heavy, so data size must not set the partition count.
    common_successors = (
        successors.repartition(get_shuffle_partitions(edges), "low")
        .withColumn("high", explode("above"))
        .transform(salted_join, successors.toDF("high", "above_high"), "high", hot=hubs)
        .select("low", "high", array_intersect("above", "above_high").alias("apexes"))
    )
    partial_counts = common_successors.selectExpr(
        "size(apexes) as closed",
        "posexplode(concat(array(low, high), apexes)) as (position, node)",
    ).selectExpr("node", "if(position < 2, closed, 1) as triangles")
    return (
        union_all([nodes, degrees, partial_counts])
        .groupBy("node")
        .agg(total("degree").alias("degree"), total("triangles").alias("triangles"))
    )
