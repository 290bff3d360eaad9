"""Summary metrics at the vertex and graph level."""

from pyspark.sql import DataFrame

from edgewise.functions.expressions import aliased_columns
from edgewise.graph import Graph
from edgewise.operators.clustering import local_clustering
from edgewise.operators.degrees import count_degrees, out_degrees
from edgewise.operators.labels import DEFAULT_ROUNDS, label_propagation
from edgewise.operators.triangles import triangle_count
from edgewise.plans.relational import union_by_name


def vertex_profile(graph: Graph, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Return ``(id, out_degree, in_degree, triangles, coefficient, community)`` per vertex."""
    communities = label_propagation(graph, rounds).withColumnRenamed(
        "label", "community"
    )
    return (
        local_clustering(graph)
        .join(count_degrees(graph.distinct_edges), "id", "left")
        .join(communities, "id")
        .fillna(0, ["out_degree", "in_degree"])
        .select(
            "id", "out_degree", "in_degree", "triangles", "coefficient", "community"
        )
    )


def graph_metrics(graph: Graph, rounds: int = DEFAULT_ROUNDS) -> DataFrame:
    """Return one row ``(vertices, edges, max_out_degree, triangles, communities)``.

    Metrics with no input rows default to 0.
    """
    # Compute degrees last so they reuse the links materialized by the other operators.
    results = (
        triangle_count(graph),
        label_propagation(graph, rounds),
        out_degrees(graph),
    )
    aggregates = aliased_columns(
        vertices="count(label)",
        edges="sum(degree)",
        max_out_degree="max(degree)",
        triangles="sum(triangles)",
        communities="count(DISTINCT label)",
    )
    return union_by_name(*results).agg(*aggregates).fillna(0)


def transitivity_metrics(graph: Graph) -> DataFrame:
    """Return one row ``(vertices, links, wedges, triangles, transitivity)``, ignoring direction."""
    aggregates = aliased_columns(
        vertices="count(1)",
        links="sum(neighbors) DIV 2",
        wedges="sum(neighbors * (neighbors - 1) DIV 2)",
        triangles="sum(triangles) DIV 3",
    )
    totals = local_clustering(graph).agg(*aggregates)
    return totals.selectExpr(
        "*", "try_divide(3 * triangles, wedges) AS transitivity"
    ).fillna(0)
