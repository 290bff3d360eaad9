from collections import defaultdict
from dataclasses import replace

import pytest
from edgewise.operators.messages import PropagationRule, aggregate_messages, propagate
from edgewise.operators.neighbors import neighbor_ids, neighbor_pages
from edgewise.plans.settings import session_settings
from edgewise.plans.skew import HOT_KEY_ROWS
from tests import brute_force
from tests.helpers import (
    BARBELL,
    CYCLE,
    FORK,
    as_dict,
    make_graph,
    random_pairs,
    rows,
    table,
)

MIN_VALUE_RULE = PropagationRule(
    send={"offer": "value"},
    combine={"least": "min(offer)"},
    accept="value IS NULL OR least < value",
    update={"value": "least"},
)


@pytest.mark.parametrize(
    "direction, expected",
    [
        ("out", {0: [0, 0, 1, 1], 1: [], 9: []}),
        ("in", {0: [0, 0], 1: [0, 0], 9: []}),
        ("either", {0: [0, 0, 0, 0, 1, 1], 1: [0, 0], 9: []}),
    ],
)
def test_neighbor_lists_preserve_duplicates(spark, direction, expected):
    graph = make_graph(spark, [(0, 1), (0, 0)], isolated=[9])
    assert as_dict(neighbor_ids(graph, direction)) == expected


def test_pages_have_bounded_size_and_list_each_neighbor_once(spark, salted):
    pairs = random_pairs(1, vertices=400, edges=900, hub_share=0.5)
    adjacency = brute_force.neighbor_sets(pairs)
    actual = defaultdict(list)
    for row in neighbor_pages(make_graph(spark, pairs), page_size=20).collect():
        assert 0 <= row.page < row.pages == -(-len(adjacency[row.id]) // 20)
        assert len(row.neighbors) <= 40
        actual[row.id] += row.neighbors
    assert {v: sorted(ids) for v, ids in actual.items()} == {
        v: sorted(adjacency[v]) for v in adjacency
    }


def test_aggregate_messages_omits_vertices_without_messages(spark):
    graph = make_graph(spark, FORK).merge_edges().map_vertices(size="10 * id")
    totals_df = aggregate_messages(
        graph, {"total": "sum(message)"}, to_src="dst_attr.size"
    )
    assert as_dict(totals_df) == {0: 30}


def test_value_propagates_along_chain_until_convergence(spark):
    chain = make_graph(spark, [(i, i + 1) for i in range(20)])
    result = propagate(
        chain.vertices.selectExpr("id", "id AS value"), chain.edges, MIN_VALUE_RULE
    )
    assert rows(result) == [(i, 0, i) for i in range(21)]


@pytest.mark.parametrize("limit", [0, 2])
def test_propagate_respects_max_rounds_and_adds_reached_vertices(spark, limit):
    chain = make_graph(spark, [(i, i + 1) for i in range(5)])
    initial_df = table(spark, [(0, 7)], "id bigint, value int")
    result = propagate(initial_df, chain.edges, MIN_VALUE_RULE, max_rounds=limit)
    assert rows(result) == [(i, 7, i) for i in range(limit + 1)]


def test_propagate_rejects_vertex_and_edge_column_name_collision(spark):
    graph = make_graph(spark, CYCLE).map_vertices(value="id").map_edges(value="1")
    with pytest.raises(ValueError, match="share a name"):
        propagate(graph.vertices, graph.edges, MIN_VALUE_RULE)


def test_rule_reads_both_endpoints_and_sends_in_both_directions(spark, salted):
    graph = make_graph(spark, BARBELL)
    vote_rule = PropagationRule(
        send={"vote": "if(receiver.name <> name, label, NULL)"},
        combine={"winner": "mode(vote, true)"},
        accept="winner IS NOT NULL",
        update={"label": "winner"},
        to="both",
        sees_receiver=True,
    )
    initial_df = graph.vertices.selectExpr("id", "string(id) AS name", "id AS label")
    with_self_loops_df = graph.distinct_edges.union(graph.vertices.select("id", "id"))
    labels_df = propagate(
        initial_df, with_self_loops_df, vote_rule, max_rounds=3
    ).select("id", "label")
    assert as_dict(labels_df) == brute_force.propagated_labels(BARBELL, 3)


def test_rule_propagates_in_reverse_edge_direction(spark):
    initial_df = table(spark, [(3, 7)], "id bigint, value bigint")
    result = propagate(
        initial_df, make_graph(spark, BARBELL).edges, replace(MIN_VALUE_RULE, to="src")
    )
    assert as_dict(result.select("id", "round")) == {3: 0, 2: 1, 5: 1, 1: 2, 4: 2, 0: 3}


def test_chunked_sort_returns_complete_hub_neighbor_list(spark, rows_stored):
    pairs = [(0, v * 7919 % 3000) for v in range(3000)] + [(1, 5), (1, 4)]
    settings = {HOT_KEY_ROWS: "500", "spark.sql.adaptive.enabled": "false"}
    with session_settings(spark, settings):
        actual = as_dict(neighbor_ids(make_graph(spark, pairs)))
    assert (actual[0], actual[1], actual[2]) == (
        sorted([*range(3000)] * 2),
        [4, 4, 5, 5],
        [],
    )
    assert rows_stored == [8]
