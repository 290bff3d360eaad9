from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from edgewise import Graph
from edgewise.jobs import triangles as jobs
from edgewise.operators import clustering, triangles
from edgewise.plans.settings import session_settings
from edgewise.plans.skew import HOT_KEY_ROWS
from edgewise.streaming.triangles import TriangleCounts
from tests import brute_force
from tests.helpers import (
    BARBELL,
    CYCLE,
    MUTUAL_TRIANGLE,
    as_dict,
    make_graph,
    read_edge_pairs,
    query,
    random_pairs,
    rows,
    table,
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(st.integers(-3, 4), st.integers(-3, 4)), min_size=12, max_size=40
    )
)
def test_triangles_match_brute_force(spark, pairs):
    counts = as_dict(triangles.triangles_per_vertex(make_graph(spark, pairs)))
    assert counts == brute_force.triangles_at(pairs)


def test_triangle_list_supports_string_ids(spark):
    graph = Graph.from_pairs(spark, [("b", "a"), ("a", "b"), ("c", "b"), ("a", "c")])
    assert rows(triangles.triangle_list(graph)) == [("a", "b", "c", 1)]


@pytest.mark.parametrize(
    "pairs, coefficient, directed",
    [
        (CYCLE, [0.5, 0.5, 0.5], [0.5, 0.5, 0.5]),
        (MUTUAL_TRIANGLE, [2, 2, 2], [1, 1, 1]),
        (CYCLE + [(1, 0)], [1, 1, 0.5], [0.5, 0.5, 1]),
        (CYCLE + [(0, 0)], [1.5, 0.5, 0.5], [0.5, 0.5, 0.5]),
    ],
)
def test_local_clustering_coefficients_for_single_triangle(
    spark, pairs, coefficient, directed
):
    metrics_df = clustering.local_clustering(make_graph(spark, pairs))
    assert rows(metrics_df) == [
        (v, 2, 1, coefficient[v], directed[v], 1) for v in range(3)
    ]


def test_bridge_edge_lowers_clustering_coefficient(spark):
    actual = as_dict(
        clustering.clustering_coefficient(make_graph(spark, BARBELL, isolated=[9]))
    )
    assert actual == {0: 1 / 2, 1: 1 / 2, 2: 1 / 6, 3: 1 / 6, 4: 1 / 2, 5: 1 / 2, 9: 0}


def test_hub_neighbor_pair_count_avoids_int32_overflow(spark):
    hub_degree = 70_000
    edges_df = spark.range(1, hub_degree + 1).selectExpr("id AS src", "0L AS dst")
    graph = Graph.from_edges(edges_df.union(spark.sql("SELECT 1L, 2L")))
    hub_row = clustering.clustering_coefficient(graph).filter("id = 0").first()
    assert hub_row.coefficient == 1 / (hub_degree * (hub_degree - 1))


@pytest.mark.parametrize("p", [0, -0.1, 1.5, float("nan")])
def test_invalid_sampling_rate_raises_value_error(spark, p):
    graph = Graph.from_pairs(spark, CYCLE)
    with pytest.raises(ValueError, match="0 < p <= 1"):
        triangles.triangle_estimate(graph, p)
    with pytest.raises(ValueError, match="0 < p <= 1"):
        triangles.triangle_estimate_undirected(graph, [0.5, p])


def test_triangle_estimate_is_exact_at_full_sampling_rate(spark):
    assert rows(triangles.triangle_estimate(make_graph(spark, BARBELL), 1.0)) == [
        (2, 2.0)
    ]


def test_only_directed_estimate_overcounts_mutual_triangles(spark):
    num_triangles = 4000
    pairs = [
        (3 * n + a, 3 * n + b) for n in range(num_triangles) for a, b in MUTUAL_TRIANGLE
    ]
    graph = make_graph(spark, pairs)
    directed_row = triangles.triangle_estimate(graph, 0.5).first()
    assert directed_row.estimate == directed_row.sampled_triangles * 8
    assert directed_row.estimate == pytest.approx(1.5**3 * num_triangles, rel=0.08)
    half_sample_row, full_sample_row = rows(
        triangles.triangle_estimate_undirected(graph, [0.5, 1])
    )
    assert half_sample_row == (
        0.5,
        half_sample_row[2] / 8,
        pytest.approx(num_triangles, rel=0.15),
    )
    assert full_sample_row == (1, num_triangles, num_triangles)


def test_undirected_estimate_ignores_direction_and_duplicates(spark, sample_dir):
    reversed_graph = make_graph(
        spark, [(dst, src) for src, dst in read_edge_pairs(sample_dir)]
    )
    reversed_estimates_df = triangles.triangle_estimate_undirected(
        reversed_graph, [0.1, 0.25, 0.5]
    )
    job_rows = rows(jobs.triangle_estimate_undirected(spark, sample_dir))
    assert job_rows == [
        (round(100 * rate), *rest) for rate, *rest in rows(reversed_estimates_df)
    ]


def test_approx_clustering_is_within_tolerance_on_sample_tables(spark, sample_dir):
    pairs = read_edge_pairs(sample_dir)
    exact = brute_force.undirected_clustering(pairs)
    neighbors = brute_force.neighbor_sets(pairs)
    result = jobs.approx_clustering(spark, sample_dir).collect()
    vertex_ids = {
        vertex for (vertex,) in query(sample_dir, "SELECT id FROM graph_vertices")
    }
    assert sorted(row.id for row in result) == sorted(vertex_ids | exact.keys())
    for row in result:
        assert row.neighbors == len(neighbors[row.id])
        assert row.estimate == pytest.approx(exact.get(row.id, 0), abs=0.05)


def test_approx_clustering_is_within_tolerance_when_sampling(spark, salted):
    pairs = random_pairs(4, vertices=160, edges=14000) + list(
        combinations(range(200, 230), 2)
    )
    pairs += [(300, 0), (300, 1), (0, 1)]
    exact = brute_force.undirected_clustering(pairs)
    result_df = clustering.approx_clustering(make_graph(spark, pairs))
    errors = [abs(row.estimate - exact[row.id]) for row in result_df.collect()]
    assert len(errors) == len(exact)
    assert 0 < max(errors) < 0.05


def test_approx_clustering_is_within_tolerance_when_degree_exceeds_sample_pool(spark):
    pairs = [(-1, v) for v in range(400)] + list(combinations(range(280), 2))
    assert clustering.SampleSizes.for_tolerance(0.4).pool < 400
    hub_row = (
        clustering.approx_clustering(make_graph(spark, pairs), 0.4)
        .filter("id = -1")
        .first()
    )
    assert hub_row.neighbors == 400
    assert hub_row.estimate == pytest.approx(280 * 279 / (400 * 399), abs=0.4)


def test_batch_update_does_not_replicate_hub_links_to_all_shards(
    spark, tmp_path, shuffle_bytes
):
    pairs = [
        *((0, v) for v in range(1, 3001)),
        *((v, v + 1) for v in range(1, 3001, 2)),
    ]
    view = TriangleCounts(spark, str(tmp_path))
    with session_settings(spark, {HOT_KEY_ROWS: "30"}):
        view.update(1, table(spark, pairs, "a bigint, b bigint"))
    assert shuffle_bytes() < 2_000_000
    assert as_dict(view.result()) == {0: 1500, **dict.fromkeys(range(1, 3001), 1)}
