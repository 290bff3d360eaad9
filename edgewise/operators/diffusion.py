"""Diffusion of vertex values along edges, using Metropolis weights (Xiao and Boyd, 2004)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.expressions import is_finite, aliased_columns
from edgewise.graph import Graph, edge_endpoints
from edgewise.operators.messages import PropagationRule, propagate
from edgewise.plans.scratch import store
from edgewise.schema import NUMBER_TYPES, require_columns

_DIFFUSION_RULE = PropagationRule(
    send={"flow": "(value - receiver.value) / (1 + greatest(degree, receiver.degree))"},
    combine={"inflow": "sum(flow)"},
    accept="true",
    update={"value": "value + inflow"},
    to="both",
    sees_receiver=True,
)


def diffuse(graph: Graph, attribute: str, rounds: int = 10) -> DataFrame:
    """Diffuse `attribute` among vertices where it is finite and return ``(id, value)``.

    In each round, every distinct edge between two such vertices transfers value from the higher
    to the lower: their difference divided by one plus the larger of their degrees. The total
    is conserved and all values stay within the initial range.
    """
    require_columns(graph.register, "vertices", **{attribute: NUMBER_TYPES})
    vertex_values = graph.register.select(
        "id", F.col(attribute).cast("double").alias("value")
    )
    vertex_values = vertex_values.filter(is_finite("value"))
    # Deduplicating parallel edges and the first join share a single shuffle on ``src``.
    pairs = graph.drop_self_loops().edges.select("src", "dst")
    edges = graph.hubs.aggregate(pairs, "src", lambda df: df.distinct())
    for endpoint in ("src", "dst"):
        edges = graph.hubs.join(
            edges, vertex_values.selectExpr(f"id AS {endpoint}"), endpoint, "semi"
        )
    subgraph_edges = store(edges.select("src", "dst"))
    degrees = (
        edge_endpoints(subgraph_edges.rows)
        .groupBy("id")
        .agg(*aliased_columns(degree="count(1)"))
    )
    diffused = propagate(
        vertex_values.join(degrees, "id", "left"),
        subgraph_edges,
        _DIFFUSION_RULE,
        max_rounds=rounds,
    )
    subgraph_edges.discard()
    return diffused.select("id", "value")
