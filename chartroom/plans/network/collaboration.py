"""The artist collaboration graph and its metrics.

Nodes are all artists credited on a track, including those missing from the artist table. An edge
connects two artists credited on the same track, weighted by the number of tracks they share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, inline, lit

from chartroom.functions.credits import credited_ids
from chartroom.operators.frames import union_all
from chartroom.operators.graph.distances import shortest_paths_from
from chartroom.operators.graph.grouping import detect_communities, connected_components
from chartroom.operators.graph.links import (
    build_edges_and_hyperedges,
    summarize_neighbourhoods,
    build_cooccurrence_edges,
    build_spanning_edges,
    count_triangles,
)
from chartroom.operators.graph.pagerank import pagerank
from chartroom.runtime import materialize
from chartroom.sources.lake import read_tables


def explode_track_artists(track_data: DataFrame) -> DataFrame:
    """Return one ``node`` row per track and distinct credited artist."""
    return track_data.select(explode(credited_ids()).alias("node"))


def build_artist_nodes(track_data: DataFrame) -> DataFrame:
    """Return one node per distinct credited artist."""
    return explode_track_artists(track_data).distinct()


def build_artist_edges(track_data: DataFrame) -> DataFrame:
    """Return one edge per pair of collaborating artists, weighted by shared track count."""
    return build_cooccurrence_edges(track_data, credited_ids())


def compute_artist_node_metrics(track_data: DataFrame) -> DataFrame:
    """Return each artist's name, track count, degree, weighted degree and top collaborator."""
    names = (
        track_data.select(inline("artists"))
        .filter("id is not null")
        .toDF("node", "name")
    )
    return (
        union_all(
            [names, explode_track_artists(track_data).withColumn("track", lit(1))]
        )
        .groupBy("node")
        .agg(F.min("name").alias("artist_name"), count("track").alias("tracks"))
        .join(summarize_neighbourhoods(build_artist_edges(track_data)), "node", "left")
        .fillna(0, ["degree", "weighted_degree"])
        .withColumnRenamed("node", "artist_id")
    )


def compute_clustering_coefficients(track_data: DataFrame) -> DataFrame:
    """Return each artist's degree, triangle count and local clustering coefficient."""
    triangle_counts = count_triangles(
        build_artist_nodes(track_data), materialize(build_artist_edges(track_data))
    )
    return triangle_counts.selectExpr(
        "node as artist_id",
        "degree",
        "triangles",
        "if(degree < 2, 0, 2 * triangles / (degree * (degree - 1))) as clustering",
    )


def get_most_followed_artist(nodes: DataFrame, artist_data: DataFrame) -> DataFrame:
    """Return the node with the most followers in any snapshot, breaking ties by lowest ID.

    The result is empty if no node has a follower count.
    """
    return (
        artist_data.filter("followers_total is not null")
        .groupBy(col("id").alias("node"))
        .agg(F.max("followers_total").alias("followers"))
        .join(nodes, "node", "left_semi")
        .orderBy(desc("followers"), "node")
        .limit(1)
        .select("node")
    )


def collab_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weighted edges of the collaboration graph."""
    (tracks,) = read_tables(spark, data_dir, "track_data")
    return build_artist_edges(tracks).toDF("artist_a", "artist_b", "tracks")


def collab_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's track count, degree and top collaborator."""
    return compute_artist_node_metrics(*read_tables(spark, data_dir, "track_data"))


def collab_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's triangle count and local clustering coefficient."""
    return compute_clustering_coefficients(*read_tables(spark, data_dir, "track_data"))


def collab_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's connected component."""
    (tracks,) = read_tables(spark, data_dir, "track_data")
    components = connected_components(
        build_artist_nodes(tracks), build_spanning_edges(tracks, credited_ids())
    )
    return components.toDF("artist_id", "component_id", "component_size")


def collab_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each artist to a densely connected community of collaborators."""
    (tracks,) = read_tables(spark, data_dir, "track_data")
    communities = detect_communities(
        build_artist_nodes(tracks), build_artist_edges(tracks)
    )
    return communities.toDF("artist_id", "community_id", "community_size")


def collab_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each artist's influence with weighted PageRank."""
    (tracks,) = read_tables(spark, data_dir, "track_data")
    edges, hyperedges = build_edges_and_hyperedges(tracks, credited_ids(), "id")
    return pagerank(build_artist_nodes(tracks), edges, hyperedges).toDF(
        "artist_id", "score"
    )


def collab_hops_from_top_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's shortest-path distance, in hops, from the most followed artist."""
    tracks, artists = read_tables(spark, data_dir, "track_data", "artist_data")
    nodes = build_artist_nodes(tracks)
    edges, hyperedges = build_edges_and_hyperedges(tracks, credited_ids(), "id")
    distances = shortest_paths_from(
        get_most_followed_artist(nodes, artists), nodes, edges, hyperedges
    )
    return distances.withColumnRenamed("node", "artist_id")
