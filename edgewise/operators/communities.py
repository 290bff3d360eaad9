"""Metrics for a graph's community assignment, given as one ``(id, label)`` row per vertex."""

from pyspark.sql import DataFrame

from edgewise.functions.expressions import aliased_columns, stack
from edgewise.graph import Graph
from edgewise.plans.scratch import store


def community_graph(graph: Graph, labels: DataFrame) -> DataFrame:
    """Count distinct edges within and between communities as ``(src_label, dst_label, edges)``."""
    edges = graph.distinct_edges
    for endpoint in ("src", "dst"):
        edges = graph.hubs.join(
            edges,
            labels.selectExpr(f"id {endpoint}", f"label {endpoint}_label"),
            endpoint,
        )
    return edges.groupBy("src_label", "dst_label").agg(
        *aliased_columns(edges="count(1)")
    )


def community_summary(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return ``(label, members, internal_edges, boundary_edges, conductance, modularity)``.

    Self-loops are ignored. A community's volume is the number of edge endpoints it contains.
    Conductance is its boundary edge count divided by the smaller of its volume and its
    complement's. Modularity is its contribution to Newman's modularity. Division by zero
    yields null.
    """
    endpoints = community_graph(graph.drop_self_loops(), labels).select(
        stack({"label": "src_label"}, {"label": "dst_label"}),
        *aliased_columns(
            members="0", volume="edges", boundary="if(src_label = dst_label, 0, edges)"
        ),
    )
    members = labels.selectExpr("label", "1 AS members", "0 AS volume", "0 AS boundary")
    aggs = aliased_columns(
        members="sum(members)", volume="sum(volume)", boundary="sum(boundary)"
    )
    communities = store(
        endpoints.union(members).groupBy("label").agg(*aggs), volume="sum(volume)"
    )
    total_volume = f"{communities.metrics['volume'] or 0}L"
    internal_fraction = f"try_divide(volume - boundary, {total_volume})"
    return communities.rows.selectExpr(
        "label",
        "members",
        "(volume - boundary) DIV 2 AS internal_edges",
        "boundary AS boundary_edges",
        f"try_divide(boundary, least(volume, {total_volume} - volume)) AS conductance",
        f"{internal_fraction} - pow(try_divide(volume, {total_volume}), 2) AS modularity",
    )
