"""Tests comparing components, backbones, centrality and reports with brute-force results."""

import logging
import math
from collections import Counter

import pytest

from edgewise.jobs import communities, reports
from edgewise.jobs.text import ADJACENCY_SCAN_SQL
from edgewise.operators.strong_components import strongly_connected_components
from tests import brute_force
from tests.helpers import (
    as_dict,
    make_graph,
    read_edge_pairs,
    query,
    random_pairs,
    rows,
    table,
)


def test_strongly_connected_components_match_mutual_reachability(spark, salted):
    pairs = random_pairs(6, vertices=60, edges=90)
    for start in range(100, 120, 2):
        pairs += [(start, start + 1), (start + 1, start), (start + 1, start + 2)]
    reachable = brute_force.all_pairs_hop_counts(pairs)
    components = {
        v: [u for u in reachable[v] if v in reachable[u]] for v in reachable
    } | {-1: [-1]}
    result_df = strongly_connected_components(make_graph(spark, pairs, isolated=[-1]))
    assert rows(result_df) == sorted(
        (v, min(members), len(members)) for v, members in components.items()
    )


def test_communities_are_connected_and_close_to_louvain_modularity(
    spark, sample_dir, caplog
):
    caplog.set_level(logging.INFO, "edgewise")
    pairs = read_edge_pairs(sample_dir)
    labels = as_dict(communities.modularity_communities(spark, sample_dir))
    modularity = brute_force.modularity(pairs, labels)
    assert modularity > brute_force.modularity(pairs, brute_force.louvain(pairs)) - 0.02
    assert caplog.records[-1].args == (pytest.approx(modularity),)
    internal_edges = [
        edge for a, b in pairs if labels[a] == labels[b] for edge in ((a, b), (b, a))
    ]
    reachable = brute_force.all_pairs_hop_counts(internal_edges)
    assert labels == {vertex: min(reachable.get(vertex, [vertex])) for vertex in labels}


def test_edge_list_report_matches_brute_force(spark, odd_dir):
    graphs = {
        "adjacency_lines": set(query(odd_dir, ADJACENCY_SCAN_SQL)),
        "graph_edges": set(read_edge_pairs(odd_dir)),
        "site_links": set(
            query(odd_dir, "SELECT src, dst FROM site_links WHERE dst NOTNULL")
        ),
    }
    assert rows(reports.edge_list_report(spark, odd_dir)) == [
        (
            name,
            len(brute_force.vertices_of(pairs)),
            len(pairs),
            max(Counter(src for src, _ in pairs).values()),
            sum(brute_force.triangles_at(pairs).values()) // 3,
            len(set(brute_force.propagated_labels(pairs, 10).values())),
        )
        for name, pairs in graphs.items()
    ]


@pytest.mark.parametrize("steps", [(1, 2, 3), None])
def test_baseline_reports_metrics_for_input_and_saved_random_graph(
    spark, tmp_path, steps
):
    ring_edges = steps and [(v, (v + step) % 50) for v in range(50) for step in steps]
    pairs = ring_edges or [
        (a, b) for a, b in random_pairs(1, vertices=50, edges=400) if a != b
    ]
    input_df = table(spark, [*pairs, (99, 99)], "src bigint, dst bigint")
    input_df.write.parquet(f"{tmp_path}/graph_edges.parquet")
    result = rows(
        reports.random_graph_baseline(spark, tmp_path, output=f"{tmp_path}/random")
    )
    random_edges = rows(
        spark.read.parquet(f"{tmp_path}/random/edges").select("src", "dst")
    )

    assert len(random_edges) == pytest.approx(len(pairs), rel=0 if ring_edges else 0.25)
    for row, name, edges in zip(
        result, ("given", "random"), (pairs, random_edges), strict=True
    ):
        degrees = [
            len(neighbors) for neighbors in brute_force.neighbor_sets(edges).values()
        ]
        wedges = sum(math.comb(degree, 2) for degree in degrees)
        closed_wedges = sum(brute_force.triangles_at(edges).values())
        assert row == (
            name,
            50,
            sum(degrees) // 2,
            wedges,
            closed_wedges // 3,
            closed_wedges / wedges,
        )
