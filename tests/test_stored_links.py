"""Tests that graph metrics reuse the deduplicated links and shuffle only the data they need."""

from edgewise import Graph
from edgewise.operators.clustering import local_clustering
from edgewise.operators.communities import community_graph
from edgewise.operators.profile import transitivity_metrics, graph_metrics
from tests.helpers import make_graph, random_pairs, rows

PAIRS = random_pairs(3, vertices=300, edges=20_000)


def test_distinct_edges_reuse_stored_links(spark, shuffle_bytes):
    graph = make_graph(spark, PAIRS)
    assert graph.links.count < len(PAIRS)
    dedup_shuffle_bytes = shuffle_bytes()
    assert rows(graph.distinct_edges) == PAIRS
    assert shuffle_bytes() < dedup_shuffle_bytes / 10
    labels_df = spark.range(300).selectExpr("id", "0 AS label")
    assert rows(community_graph(graph, labels_df)) == [(0, 0, len(PAIRS))]


def test_drop_self_loops_reuses_stored_links(spark):
    graph = make_graph(spark, PAIRS)
    links = graph.links
    filtered_graph = graph.drop_self_loops()
    assert filtered_graph.links is links
    assert rows(filtered_graph.distinct_edges) == [(a, b) for a, b in PAIRS if a != b]


def test_graph_metrics_deduplicate_edges_once(spark, shuffle_bytes):
    graph = make_graph(spark, [(a, b) for a in range(150) for b in range(150, 300)])
    metrics_df = graph_metrics(graph, rounds=1)
    shuffle_bytes()
    assert rows(metrics_df) == [(300, 22_500, 150, 0, 2)]
    assert shuffle_bytes() < 720_000


def test_local_clustering_does_not_rescan_links_for_degrees(spark):
    graph = Graph.from_pairs(spark, PAIRS[:200])
    assert not set(local_clustering(graph).inputFiles()) & set(
        graph.links.rows.inputFiles()
    )


def test_transitivity_metrics_prune_sides_column(spark, capsys):
    transitivity_metrics(make_graph(spark, PAIRS[:200])).explain("formatted")
    assert "sides" not in capsys.readouterr().out
