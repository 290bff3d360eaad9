"""Test that graph traversals shuffle only the active frontier, not all accumulated state."""

from edgewise import Graph
from edgewise.operators import messages
from edgewise.operators.paths import landmark_distances
from edgewise.operators.strong_components import strongly_connected_components
from tests.helpers import (
    as_dict,
    make_graph,
    random_pairs,
    rows,
    table,
    make_weighted_graph,
)


def assert_broom_graph_distances(spark, bristles, handle):
    edges = [(0, -v, v) for v in range(1, bristles)] + [
        (v, v + 1, 1) for v in range(handle)
    ]
    edges += [(1, 0, 1), (handle, -50, 1), (handle, -2, 1), (-50, -60, 1)]
    landmarks_df = table(spark, [(0,), (1,)], "id bigint")
    result = landmark_distances(make_weighted_graph(spark, edges), landmarks_df).drop(
        "nearest"
    )
    expected = {
        (m, v): abs(v - m) for m in (0, 1) for v in range(1 - bristles, handle + 1)
    }
    expected |= {
        (m, v): handle - m + offset
        for m in (0, 1)
        for v, offset in ((-50, 1), (-60, 2))
    }
    assert as_dict(result) == expected


def test_inactive_distances_are_not_shuffled_until_improved(spark, all_shuffle_bytes):
    assert_broom_graph_distances(spark, bristles=10_000, handle=20)
    assert all_shuffle_bytes() < 6_000_000


def test_inactive_distances_are_correct_with_salted_joins(spark, salted, monkeypatch):
    monkeypatch.setattr(messages, "_MIN_RESTING_ROWS", 1)
    assert_broom_graph_distances(spark, bristles=70, handle=11)


def test_scc_shuffle_size_is_bounded_for_giant_component(spark, all_shuffle_bytes):
    pairs = random_pairs(1, 10_000, 40_000) + [
        (v, (v + 1) % 10_000) for v in range(10_000)
    ]
    result = strongly_connected_components(make_graph(spark, pairs))
    assert rows(result) == [(v, 0, 10_000) for v in range(10_000)]
    assert all_shuffle_bytes() < 1_500_000


def test_scc_includes_vertices_outside_largest_component(spark):
    pairs = ["ab", "ba", "bc", "ca", "ac", "ia", "co", "ll", "cx", "xy", "xy", "yx"]
    graph = Graph.from_edges(
        table(spark, map(tuple, pairs), "src string, dst string"),
        table(spark, [("a",), ("z",)], "id string"),
    )
    components = ["abc", "i", "l", "o", "xy", "z"]
    expected = [
        (v, members[0], len(members)) for members in components for v in members
    ]
    assert rows(strongly_connected_components(graph)) == expected
