import math
import random
from statistics import NormalDist

import numpy as np
import pytest

from edgewise import NegativeCycleError, SchemaError
from edgewise.operators import paths
from edgewise.operators.neighbors import neighbor_ids
from edgewise.operators.pagerank import pagerank
from edgewise.operators.triangles import triangle_count
from edgewise.plans.loops import EdgeLoop
from edgewise.plans.settings import session_settings
from edgewise.sources.random_graph import lognormal_graph
from tests import brute_force
from tests.helpers import (
    FORK,
    INF,
    NAN,
    as_dict,
    make_graph,
    random_pairs,
    rows,
    table,
    make_weighted_graph,
)

WEIGHTED_EDGES = [
    (1, 2, 5),
    (1, 2, 2),
    (2, 3, 1),
    (1, 3, 9),
    (3, 3, 4),
    (3, 4, 0),
    (5, 1, 1),
]


@pytest.fixture
def at_most_60_rounds(monkeypatch):
    """Fail after 60 rounds, so negative cycle detection cannot take one round per vertex."""
    original_advance = EdgeLoop.advance
    round_counts = []

    def advance_with_limit(loop, state, step, rounds, **metrics):
        round_counts.append(rounds)
        assert sum(round_counts) <= 60
        return original_advance(loop, state, step, rounds, **metrics)

    monkeypatch.setattr(EdgeLoop, "advance", advance_with_limit)


def test_shortest_paths_use_min_weight_of_parallel_edges(spark):
    distances_df = paths.shortest_paths(
        make_weighted_graph(spark, WEIGHTED_EDGES, isolated=[6]), 1
    )
    assert as_dict(distances_df) == {1: 0, 2: 2, 3: 3, 4: 3, 5: INF, 6: INF}


def test_unknown_source_returns_infinite_distances(spark):
    assert set(
        as_dict(
            paths.shortest_paths(make_weighted_graph(spark, WEIGHTED_EDGES), 99)
        ).values()
    ) == {INF}


def test_shortest_paths_ignore_null_and_non_finite_weights(spark):
    edges = [(1, 2, NAN), (1, 3, INF), (1, 4, -INF), (1, 5, None), (1, 6, -2)]
    graph = make_weighted_graph(spark, edges)
    assert as_dict(paths.shortest_paths(graph, 1)) == {
        1: 0,
        2: INF,
        3: INF,
        4: INF,
        5: INF,
        6: -2,
    }


def test_missing_weight_column_raises_schema_error(spark):
    with pytest.raises(SchemaError, match="weight is missing"):
        paths.shortest_paths(make_graph(spark, FORK), 0)


@pytest.mark.parametrize("closing_edge", [(4, 2, -2), (4, 4, -0.25), (4, 1, -4)])
def test_reachable_negative_cycle_fails_fast(spark, at_most_60_rounds, closing_edge):
    graph = make_weighted_graph(
        spark, [*WEIGHTED_EDGES, closing_edge], isolated=range(100, 5000)
    )
    with pytest.raises(NegativeCycleError):
        paths.shortest_paths(graph, 1)


def test_routes_and_landmark_distances_raise_on_negative_cycle(spark):
    graph = make_weighted_graph(spark, [*WEIGHTED_EDGES, (4, 2, -2), (7, 8, 1)])
    with pytest.raises(NegativeCycleError):
        paths.shortest_path_routes(graph, 1)
    with pytest.raises(NegativeCycleError):
        paths.landmark_distances(graph, table(spark, [(7,), (5,)], "id bigint"))


def test_routes_break_ties_by_hop_count_then_predecessor_id(spark):
    edges = [
        (1, 9, 1),
        (1, 8, 1),
        (9, 5, 1),
        (8, 5, 1),
        (1, 2, 0),
        (2, 3, 0),
        (3, 5, 2),
        (3, 1, 0),
    ]
    routes_df = paths.shortest_path_routes(make_weighted_graph(spark, edges), 1)
    assert rows(routes_df.filter("id IN (1, 5)")) == [
        (1, 0, 0, None, [1]),
        (5, 2, 2, 8, [1, 8, 5]),
    ]


def reachable_from_negative_cycles(edges):
    distances = brute_force.shortest_distances(
        edges, set(brute_force.vertices_of(edges))
    )
    return [(vertex,) for vertex, distance in distances.items() if distance == -INF]


def test_negative_cycle_vertices_match_brute_force(spark, salted, at_most_60_rounds):
    rng = random.Random(3)
    edges = [
        (
            100 * subgraph_id + src,
            100 * subgraph_id + dst,
            rng.choice([-2, -1, 0, 1, 1, 2, 3]),
        )
        for subgraph_id in range(60)
        for src, dst in random_pairs(subgraph_id, vertices=8, edges=11)
    ]
    expected = reachable_from_negative_cycles(edges)
    assert 0 < len(expected) < len(brute_force.vertices_of(edges))
    assert (
        rows(paths.negative_cycle_vertices(make_weighted_graph(spark, edges)))
        == expected
    )


def test_zero_weight_cycle_is_not_negative(spark):
    graph = make_weighted_graph(spark, [(1, 2, -3), (2, 3, 1), (3, 1, 2)])
    assert rows(paths.negative_cycle_vertices(graph)) == []


def make_zero_weight_cycle_edges(entry_weight, cycle_weight):
    """Build paths of 1 to 8 edges from vertex 1, each ending in a zero-weight cycle."""
    edges = []
    for depth in range(1, 9):
        *path, cycle_start, cycle_end = [
            1,
            *range(100 * depth, 100 * depth + depth + 1),
        ]
        edges += [(src, dst, 0) for src, dst in zip(path, path[1:])]
        edges += [(path[-1], cycle_start, entry_weight)]
        edges += [
            (cycle_start, cycle_end, cycle_weight),
            (cycle_end, cycle_start, -cycle_weight),
        ]
    return edges


def test_rounding_error_does_not_make_zero_weight_cycle_negative(spark):
    graph = make_weighted_graph(spark, make_zero_weight_cycle_edges(0.1, 0.4))
    distances = as_dict(paths.shortest_paths(graph, 1))
    assert [distances[v] for v in (1, 806, 807, 808)] == [0, 0, 0.1, 0.5]
    assert set(distances.values()) == {0, 0.1, 0.5}
    routes_df = paths.shortest_path_routes(graph, 1)
    landmark_distances_df = paths.landmark_distances(
        graph, table(spark, [(1,)], "id bigint")
    )
    for result_df in (routes_df, landmark_distances_df):
        assert as_dict(result_df.select("id", "distance")) == distances
    negative_weight_graph = make_weighted_graph(
        spark, make_zero_weight_cycle_edges(-0.1, -0.2)
    )
    assert rows(paths.negative_cycle_vertices(negative_weight_graph)) == []


def test_slightly_negative_cycle_is_detected_far_from_source(spark):
    graph = make_weighted_graph(spark, [(1, 2, 1e9), (2, 3, 0.4), (3, 2, -0.4 - 1e-9)])
    with pytest.raises(NegativeCycleError):
        paths.shortest_paths(graph, 1)


def test_pagerank_redistributes_dangling_vertex_scores(spark):
    scores = as_dict(pagerank(make_graph(spark, FORK), rounds=1, damping=0.5))
    assert scores == pytest.approx({0: 5 / 18, 1: 13 / 36, 2: 13 / 36})


@pytest.mark.parametrize("size", [100, 3000])
def test_random_graph_has_lognormal_degrees_and_uniform_destinations(spark, size):
    edges = lognormal_graph(spark, size).edges.toArrow()
    degrees = np.bincount(edges["src"], minlength=size)
    normal = NormalDist(4, 1.3)
    expected_cdf = np.array(
        [normal.cdf(math.log(d + 1)) for d in range(size)]
    ) / normal.cdf(math.log(size))
    assert degrees.max() < size
    degree_cdf = np.bincount(degrees, minlength=size).cumsum() / size
    assert np.abs(degree_cdf - expected_cdf).max() < 2 / size**0.5
    dst_cdf = np.bincount(edges["dst"], minlength=size).cumsum() / len(edges)
    assert np.abs(dst_cdf - np.arange(1, size + 1) / size).max() < 2 / len(edges) ** 0.5


def test_random_graph_is_reproducible_and_supports_triangle_count(spark):
    graph = lognormal_graph(spark, 12, seed=1)
    edges = rows(graph.edges)
    assert edges == rows(lognormal_graph(spark, 12, seed=1).edges)
    assert edges != rows(lognormal_graph(spark, 12, seed=2).edges)
    expected = sum(brute_force.triangles_at([edge[:2] for edge in edges]).values()) // 3
    assert rows(triangle_count(graph)) == [(expected,)]


def test_single_vertex_random_graph_has_no_edges(spark):
    assert lognormal_graph(spark, 1).edges.isEmpty()


def test_random_graph_neighbor_lists_are_not_broadcast(spark, capsys):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        neighbor_ids(lognormal_graph(spark, 5000)).explain()
    assert "Broadcast" not in capsys.readouterr().out
