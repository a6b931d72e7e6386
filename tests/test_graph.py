"""Test graph algorithms against brute-force results on hubs, chains, rings and cliques."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from chartroom.operators.graph.distances import shortest_paths_from
from chartroom.operators.graph.grouping import detect_communities, connected_components
from chartroom.operators.graph.links import (
    build_edges_and_hyperedges,
    build_cooccurrence_edges,
    count_triangles,
)
from chartroom.operators.graph.pagerank import pagerank
from tests.support import make_df, collect_tuples


class Graph:
    """A small weighted graph with pure-Python reference algorithms, convertible to DataFrames."""

    def __init__(self, pairs, loners=("alone",)):
        self.weights = Counter(tuple(sorted(map(str, pair))) for pair in pairs)
        self.partners = {node: {} for node in loners}
        for (a, b), weight in self.weights.items():
            self.partners.setdefault(a, {})[b] = self.partners.setdefault(b, {})[a] = (
                weight
            )

    def frames(self, spark):
        edges = [(*pair, weight) for pair, weight in self.weights.items()]
        return (
            make_df(spark, "node string", [(node,) for node in self.partners]),
            make_df(spark, "a string, b string, weight bigint", edges),
        )

    def distances(self, start):
        hops, queue = {start: 0}, [start]
        for node in queue:
            for neighbour in self.partners[node].keys() - hops.keys():
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
        return hops

    def hops(self, start):
        hops = self.distances(start) if start else {}

        def get_predecessor(node):
            predecessors = [
                other for other in self.partners[node] if hops[other] == hops[node] - 1
            ]
            return min(predecessors, default=None)

        return [
            (
                (node, hops[node], get_predecessor(node))
                if node in hops
                else (node, None, None)
            )
            for node in sorted(self.partners)
        ]

    def pagerank(self):
        nodes = list(self.partners)
        adjacency = np.array(
            [[self.partners[a].get(b, 0) for a in nodes] for b in nodes], float
        )
        adjacency[:, ~adjacency.any(axis=0)] = 1
        system = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
        scores = np.linalg.solve(system, np.full(len(nodes), 0.15 / len(nodes)))
        return dict(zip(nodes, scores, strict=True))

    def modularity(self, get_community):
        total_weight = sum(self.weights.values())
        volumes = Counter()
        for node, neighbours in self.partners.items():
            volumes[get_community(node)] += sum(neighbours.values())
        internal_weight = sum(
            w
            for (a, b), w in self.weights.items()
            if get_community(a) == get_community(b)
        )
        return internal_weight / total_weight - sum(
            (volume / 2 / total_weight) ** 2 for volume in volumes.values()
        )


def make_shuffled_chain(prefix, length):
    return [f"{prefix}{i}" for i in Random(0).sample(range(length), length)]


@pytest.fixture(scope="module")
def tangle():
    """Build a graph with a hub, long tail, alternative paths, cycle, and separate ring and pair."""
    rng = Random(1)
    ring = make_shuffled_chain("ring", 9)
    return Graph(
        [
            *(rng.sample(range(60), 2) for _ in range(90)),
            *(("hub", rng.randrange(60)) for _ in range(70)),
            *(("hub", f"leaf{i}") for i in range(200)),
            *pairwise([5, *make_shuffled_chain("tail", 300)]),
            *pairwise([6, *make_shuffled_chain("long", 12), "meeting", "beyond"]),
            *pairwise([7, *make_shuffled_chain("short", 3), "meeting"]),
            *pairwise([8, *make_shuffled_chain("loop", 7), 8]),
            *pairwise([*ring, ring[0]]),
            ("left", "right"),
        ]
    )


def test_cooccurrence_edges_handle_groups_larger_than_tile_size(spark):
    groups = [list(range(150)), list(range(140, 205)), [1, 2], [1, 2], [3], [], None]
    expected = Counter(
        pair for group in groups for pair in combinations(group or [], 2)
    )
    df = make_df(spark, "members array<int>", [(group,) for group in groups])
    actual = collect_tuples(build_cooccurrence_edges(df, col("members")))
    assert actual == sorted((*pair, weight) for pair, weight in expected.items())


def test_count_triangles(spark, tangle):
    expected = [
        (
            node,
            len(neighbours),
            sum(b in tangle.partners[a] for a, b in combinations(neighbours, 2)),
        )
        for node, neighbours in tangle.partners.items()
    ]
    assert collect_tuples(count_triangles(*tangle.frames(spark))) == sorted(expected)


@pytest.mark.parametrize("links_per_task", [500_000, 40])
def test_connected_components(spark, tangle, monkeypatch, links_per_task):
    monkeypatch.setattr(
        "chartroom.operators.graph.grouping.LINKS_PER_TASK", links_per_task
    )
    reachable = {node: tangle.distances(node) for node in tangle.partners}
    expected = [
        (node, min(component), len(component)) for node, component in reachable.items()
    ]
    assert collect_tuples(connected_components(*tangle.frames(spark))) == sorted(
        expected
    )


@pytest.mark.parametrize("start", ["hub", "long3", "ring0", "alone", None])
def test_shortest_paths(spark, tangle, start):
    start_df = make_df(spark, "node string", [(start,)] if start else [])
    assert collect_tuples(
        shortest_paths_from(start_df, *tangle.frames(spark))
    ) == tangle.hops(start)


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize("linked", [True, False])
def test_pagerank_matches_exact_solution_within_tolerance(spark, tangle, linked):
    graph = tangle if linked else Graph([], loners="abc")
    scores = dict(collect_tuples(pagerank(*graph.frames(spark))))
    assert scores == pytest.approx(graph.pagerank(), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-9)


def test_hyperedges_match_pairwise_results_without_clique_expansion(spark):
    cliques = [
        range(100),
        range(90, 170),
        range(200, 270),
        (0, 300),
        (0, 1),
        (169, 301, 302),
    ]
    graph = Graph(
        (pair for clique in cliques for pair in combinations(clique, 2)), loners=()
    )
    groups = [(i, sorted(map(str, clique))) for i, clique in enumerate(cliques)]
    edges_df, hyperedges_df = build_edges_and_hyperedges(
        make_df(spark, "id int, members array<string>", groups), col("members"), "id"
    )
    nodes_df = graph.frames(spark)[0]
    start_df = make_df(spark, "node string", [("300",)])

    assert edges_df.count() == 5
    assert collect_tuples(
        shortest_paths_from(start_df, nodes_df, edges_df, hyperedges_df)
    ) == graph.hops("300")
    assert dict(
        collect_tuples(pagerank(nodes_df, edges_df, hyperedges_df))
    ) == pytest.approx(graph.pagerank(), rel=1e-3)


def planted_circles():
    rng = Random(2)
    communities = [[f"{community}-{i}" for i in range(12)] for community in range(15)]
    internal_edges = [
        rng.sample(community, 2) for community in communities for _ in range(40)
    ]
    nodes = [node for community in communities for node in community]
    noise_edges = [rng.sample(nodes, 2) for _ in range(60)]
    return Graph(
        [*internal_edges, *noise_edges, *(("0-0", node) for node in nodes[1:])]
    )


def duos_around_a_hub():
    triangles = [("hub", f"{i}-a", f"{i}-b") for i in range(60)]
    return Graph(pair for triangle in triangles for pair in combinations(triangle, 2))


def chain_of_rising_weights():
    nodes = [f"{i // 10}-{i}" for i in range(100)]
    return Graph(
        pair for weight, pair in enumerate(pairwise(nodes), 1) for _ in range(weight)
    )


@pytest.mark.parametrize(
    "make", [planted_circles, duos_around_a_hub, chain_of_rising_weights]
)
def test_community_modularity_is_comparable_to_ground_truth(spark, make):
    graph = make()
    actual = collect_tuples(detect_communities(*graph.frames(spark)))

    members = defaultdict(set)
    for node, community, _ in actual:
        members[community].add(node)
    assert [node for node, *_ in actual] == sorted(graph.partners)
    for _, community, size in actual:
        assert (community, size) == (min(members[community]), len(members[community]))
    assert all(
        nodes <= graph.distances(community).keys()
        for community, nodes in members.items()
    )
    reference_modularity = graph.modularity(lambda node: node.split("-")[0])
    assert (
        graph.modularity({node: community for node, community, _ in actual}.get)
        >= reference_modularity - 0.1
    )


def test_communities_are_independent_of_partitioning_and_salting(spark, request):
    nodes_df, edges_df = duos_around_a_hub().frames(spark)
    baseline = collect_tuples(detect_communities(nodes_df, edges_df))
    request.getfixturevalue("without_broadcasts")
    assert (
        collect_tuples(
            detect_communities(nodes_df.repartition(5), edges_df.repartition(3))
        )
        == baseline
    )
