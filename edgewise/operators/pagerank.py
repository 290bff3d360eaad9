"""PageRank (Page et al., 1999)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns
from edgewise.graph import Graph
from edgewise.operators.degrees import out_degrees
from edgewise.plans.loops import check_rounds, edge_loop
from edgewise.plans.scratch import store


def pagerank(graph: Graph, rounds: int = 10, damping: float = 0.85) -> DataFrame:
    """Return ``(id, score)`` for every vertex after `rounds` iterations from uniform scores.

    Each vertex distributes the fraction `damping` of its score over its distinct outgoing
    edges, including self-loops. The remainder, or the entire score of a dangling vertex, is
    distributed uniformly over all vertices. The scores sum to 1.
    """
    check_rounds(rounds)
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, got {damping}")
    vertices = store(graph.vertex_ids)
    degrees = out_degrees(graph).toDF("src", "degree")
    weighted_edges = graph.hubs.join(graph.distinct_edges, degrees, "src").select(
        "src", "dst", *aliased_columns(share=damping / F.col("degree"))
    )
    # Zero-weight self-loops keep vertices with no incoming edges in the result.
    placeholders = vertices.rows.selectExpr("id AS src", "id AS dst", "0D AS share")

    def compute_scores(inflows: DataFrame, total_inflow: float) -> DataFrame:
        teleport_score = (1 - total_inflow) / max(vertices.count, 1)
        return inflows.selectExpr("id", f"inflow + {teleport_score!r}D AS score")

    with edge_loop(weighted_edges.union(placeholders)) as loop:

        def compute_inflows(scores: DataFrame) -> DataFrame:
            grouped_by_dst = loop.out_edges(scores).groupBy(*aliased_columns(id="dst"))
            return grouped_by_dst.agg(*aliased_columns(inflow="sum(score * share)"))

        scores = compute_scores(vertices.rows.withColumn("inflow", F.lit(0.0)), 0.0)
        for _ in range(rounds):
            inflows = loop.advance(
                scores, compute_inflows, 1, total="coalesce(sum(inflow), 0)"
            )
            scores = compute_scores(inflows.rows, inflows.metrics["total"])
    return scores
