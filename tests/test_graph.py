import math

import pytest
from pyspark.sql import functions as F

from edgewise import Graph, SchemaError
from edgewise.graph import union_edges
from edgewise.jobs import graphs as jobs
from edgewise.jobs.triangles import triangle_count, triangles_per_vertex
from edgewise.operators.degrees import degree_assortativity, degree_distribution
from edgewise.sources.graph_files import ingest_edges, read_graph, write_graph
from edgewise.sources.random_graph import lognormal_graph
from edgewise.sources.tables import GRAPH_EDGES
from tests import brute_force
from tests.helpers import (
    BARBELL,
    CYCLE,
    FORK,
    as_dict,
    make_graph,
    read_edge_pairs,
    query,
    rows,
    table,
)


@pytest.mark.parametrize(
    "schema",
    ["src bigint", "src bigint, dst string", "src double, dst double", "a int, b int"],
)
def test_rejects_edges_with_invalid_schema(spark, schema):
    with pytest.raises(SchemaError):
        Graph.from_edges(spark.createDataFrame([], schema))


def test_vertex_id_type_must_match_endpoint_type(spark):
    edges_df = spark.createDataFrame([], "src bigint, dst bigint")
    with pytest.raises(SchemaError, match="id is string"):
        Graph.from_edges(edges_df, spark.createDataFrame([], "id string"))


def test_rejects_stored_table_with_invalid_schema(spark, tmp_path):
    invalid_df = spark.range(1).selectExpr("id AS src", "id AS dst", "id AS strength")
    invalid_df.write.parquet(f"{tmp_path}/graph_edges.parquet")
    with pytest.raises(
        SchemaError, match="strength is bigint, not int; column seen_at is missing"
    ):
        GRAPH_EDGES.read(spark, tmp_path, "seen_at")


def test_jobs_read_plain_edge_lists_and_stored_graphs(spark, tmp_path):
    table(spark, BARBELL, "src bigint, dst bigint").write.parquet(
        f"{tmp_path}/graph_edges.parquet"
    )
    jobs.graph_from_edges(spark, tmp_path, f"{tmp_path}/merged")
    string_id_graph = Graph.from_pairs(spark, [(f"v{a}", f"v{b}") for a, b in BARBELL])
    write_graph(string_id_graph, f"{tmp_path}/named")
    for data_dir in (tmp_path, tmp_path / "merged", tmp_path / "named"):
        assert rows(triangle_count(spark, data_dir)) == [(2,)]
        assert set(as_dict(triangles_per_vertex(spark, data_dir)).values()) == {1}

    random_graph = lognormal_graph(spark, 12)
    write_graph(random_graph, f"{tmp_path}/random")
    expected = (
        sum(brute_force.triangles_at(rows(random_graph.distinct_edges)).values()) // 3
    )
    assert rows(triangle_count(spark, f"{tmp_path}/random")) == [(expected,)]
    with pytest.raises(SchemaError, match="strength is missing"):
        jobs.map_edges(spark, tmp_path)


def test_endpoints_missing_from_vertex_table_get_default_attributes(spark):
    edges_df = table(spark, [(1, 2), (3, None)], "src bigint, dst bigint")
    vertices_df = table(spark, [(1, None), (9, "x")], "id bigint, kind string")
    graph = Graph.from_edges(edges_df, vertices_df, defaults={"kind": "new"})
    assert as_dict(graph.vertices) == {1: None, 2: "new", 9: "x"}
    assert rows(graph.triplets().select("src_attr.kind", "dst_attr.kind")) == [
        (None, "new")
    ]
    assert rows(graph.vertex_count()) == [(3,)]
    assert rows(graph.isolated_vertices()) == [(9,)]


def test_from_pairs_accepts_string_ids(spark):
    assert rows(Graph.from_pairs(spark, [("a", "b")]).vertices) == [("a",), ("b",)]


def test_union_edges_accepts_dataframes_and_pair_lists(spark):
    stored_df = table(
        spark, [(1, 2, 0.5), (None, 2, 1.0)], "src bigint, dst bigint, weight double"
    )
    combined_df = union_edges(spark, {"stored": stored_df, "typed": [(1, 2), (1, 2)]})
    assert rows(combined_df) == [(1, 2, "stored"), (1, 2, "typed"), (1, 2, "typed")]
    with pytest.raises(SchemaError):
        union_edges(spark, {"stored": stored_df, "typed": [("a", "b")]})


def test_id_columns_cannot_be_overwritten(spark):
    graph = make_graph(spark, CYCLE)
    with pytest.raises(ValueError, match="id identifies"):
        graph.map_vertices(id="id + 1")
    with pytest.raises(ValueError, match="dst identifies"):
        graph.map_edges(dst="src")


def test_join_vertices_falls_back_to_existing_value_then_default(spark):
    graph = make_graph(spark, CYCLE).map_vertices(size=F.when(F.col("id") < 2, 10))
    joined = graph.join_vertices(
        table(spark, [(0, 5), (7, 6)], "id bigint, size int"), size=-1
    )
    assert as_dict(joined.vertices) == {0: 5, 1: 10, 2: -1}


def test_subgraph_preserves_all_vertices(spark):
    graph = make_graph(spark, BARBELL).map_vertices(left="id < 3")
    bridge = graph.merge_edges().subgraph("src_attr.left AND NOT dst_attr.left")
    assert rows(bridge.edges) == [(2, 3)]
    assert bridge.vertices.count() == 6


def test_merge_edges_keeps_one_input_row_per_pair_regardless_of_order(spark, odd_dir):
    raw_df = GRAPH_EDGES.read(spark, odd_dir)
    merged_df = jobs.merge_edges(spark, odd_dir)
    merged_rows = rows(merged_df)
    assert [row[:2] for row in merged_rows] == sorted(read_edge_pairs(odd_dir))
    assert set(merged_rows) <= set(query(odd_dir, "FROM graph_edges"))
    assert rows(Graph.from_edges(merged_df).merge_edges().edges) == merged_rows
    assert (
        rows(Graph.from_edges(raw_df.repartition(5)).merge_edges().edges) == merged_rows
    )


def test_edge_sampling_is_unbiased_and_independent_between_directions(
    spark, medium_dir
):
    edges = set(read_edge_pairs(medium_dir))
    sampled = set(rows(jobs.sample_edges(spark, medium_dir)))
    ((hub,),) = query(medium_dir, "SELECT mode(dst) FROM graph_edges")
    assert sampled <= edges
    for population in (edges, {edge for edge in edges if edge[1] == hub}):
        assert abs(len(sampled & population) - len(population) / 2) < 2 * math.sqrt(
            len(population)
        )
    reciprocal_pairs = [(a, b) for a, b in edges if a < b and (b, a) in edges]
    num_both_sampled = sum(
        (a, b) in sampled and (b, a) in sampled for a, b in reciprocal_pairs
    )
    assert abs(num_both_sampled - len(reciprocal_pairs) / 4) < 2 * math.sqrt(
        len(reciprocal_pairs)
    )


def test_edge_sampling_depends_only_on_edges_and_seed(spark, odd_dir):
    raw_df = GRAPH_EDGES.read(spark, odd_dir)
    shuffled = Graph.from_edges(raw_df.union(raw_df).repartition(7))
    sample = rows(jobs.sample_edges(spark, odd_dir, 0.3, seed=1))
    assert rows(shuffled.sample_edges(0.3, seed=1).distinct_edges) == sample
    assert rows(shuffled.sample_edges(0.3, seed=2).distinct_edges) != sample


def test_ingest_writes_edges_vertices_and_rejected_rows(spark, tmp_path):
    raw_df = table(spark, [(1, 2), (1, 2), (3, 3), (4, None)], "src bigint, dst bigint")
    graph = ingest_edges(raw_df, f"{tmp_path}/graph", {"attr": True})
    assert rows(graph.edges) == [(1, 2, 2), (3, 3, 1)]
    assert as_dict(graph.vertices) == {1: True, 2: True, 3: True}
    assert rows(spark.read.parquet(f"{tmp_path}/graph/rejected")) == [(4, None)]
    with pytest.raises(FileExistsError):
        ingest_edges(raw_df, f"{tmp_path}/graph")


def test_graph_write_read_round_trip(spark, tmp_path):
    graph = make_graph(spark, CYCLE, isolated=[9])
    write_graph(graph, f"{tmp_path}/graph")
    loaded = read_graph(spark, f"{tmp_path}/graph")
    assert (rows(loaded.vertices), rows(loaded.edges)) == (
        rows(graph.vertices),
        rows(graph.edges),
    )


def test_degree_distribution_is_sorted_by_degree(spark):
    result = degree_distribution(make_graph(spark, BARBELL)).collect()
    assert result == [(1, 5, 5 / 6), (2, 1, 1 / 6)]


def test_zero_out_degree_vertices_count_only_in_denominator(spark):
    assert rows(degree_distribution(make_graph(spark, FORK, isolated=[9]))) == [
        (2, 1, 1 / 4)
    ]


def test_assortativity_is_null_for_constant_degrees(spark):
    assert set(as_dict(degree_assortativity(make_graph(spark, CYCLE))).values()) == {
        None
    }
