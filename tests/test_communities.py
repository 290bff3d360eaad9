import random

import pytest

from edgewise import Graph
from edgewise.operators.components import connected_components
from edgewise.operators.cores import k_core, k_truss
from edgewise.plans.settings import session_settings
from edgewise.plans.skew import HOT_KEY_ROWS
from tests import brute_force
from tests.helpers import as_dict, make_graph, random_pairs, rows


def test_long_chains_are_single_components(spark):
    shuffled_ids = random.Random(1).sample(range(10_000, 14_000), 4000)
    pairs = [(i, i + 1) for i in range(8000)] + list(
        zip(shuffled_ids, shuffled_ids[1:])
    )
    result = connected_components(make_graph(spark, pairs, isolated=[-1]))
    assert rows(result.groupBy("component", "size").count()) == [
        (-1, 1, 1),
        (0, 8001, 8001),
        (10_000, 4000, 4000),
    ]


def test_components_match_brute_force_with_string_ids(spark, salted):
    pairs = [(f"v{a}", f"v{b}") for a, b in random_pairs(3, 300, 200, hub_share=0.1)]
    adjacency = brute_force.neighbor_sets(pairs)
    components = {
        v: brute_force.vertices_within_radius(adjacency, v, 300)
        for v in brute_force.vertices_of(pairs)
    }
    result = connected_components(Graph.from_pairs(spark, pairs))
    assert rows(result) == [
        (v, min(members), len(members)) for v, members in components.items()
    ]


@pytest.mark.parametrize("k", [3, 50])
def test_k_core_matches_brute_force(spark, k):
    pairs = random_pairs(6, vertices=120, edges=260)
    assert as_dict(k_core(make_graph(spark, pairs), k)) == brute_force.core(pairs, k)


@pytest.mark.parametrize("min_support", [1, 3, 50])
def test_k_truss_matches_brute_force(spark, min_support):
    pairs = random_pairs(7, vertices=22, edges=150)
    actual = as_dict(k_truss(make_graph(spark, pairs), min_support))
    assert actual == brute_force.truss(pairs, min_support)


def test_k_truss_does_not_replicate_hub_edges_to_every_shard(spark, shuffle_bytes):
    closing_edges = [(v, v + 1) for v in range(4, 3000, 2)]
    pairs = [*((0, v) for v in range(1, 3000)), *closing_edges, (1, 2), (1, 3), (2, 3)]
    with session_settings(spark, {HOT_KEY_ROWS: "30"}):
        actual = as_dict(k_truss(make_graph(spark, pairs), 2))
    assert actual == {(a, b): 2 for b in range(4) for a in range(b)}
    assert shuffle_bytes() < 2_000_000
