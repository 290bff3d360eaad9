"""Clustering coefficients, which measure how densely a vertex's neighbours are connected."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.draws import DEFAULT_SEED, uniform, uniform_index
from edgewise.functions.expressions import aliased_columns
from edgewise.graph import Graph
from edgewise.links import Links, symmetrize
from edgewise.operators.triangles import explode_corners, find_triangles
from edgewise.plans.relational import sum_by_id
from edgewise.plans.scratch import store


def _per_ordered_pair(total_sql: str) -> str:
    return (
        f"if(neighbors < 2, 0D, ({total_sql}) / (double(neighbors) * (neighbors - 1)))"
    )


def local_clustering(graph: Graph) -> DataFrame:
    """``(id, neighbors, triangles, coefficient, directed, undirected)`` for every vertex.

    Each measure is a total over the k(k - 1) ordered pairs of the vertex's k neighbours,
    or 0 if k < 2. The total is:

    - ``coefficient``: per triangle, the product of the number of edges, 1 or 2, on the
      two sides at the vertex. A self-loop adds the edges to all neighbours. A one-way
      3-cycle scores 0.5, and a triangle linked both ways scores 2.
    - ``directed``: the edges among the neighbours, as in the textbook.
    - ``undirected``: twice the links among the neighbours, as in the textbook.
    """
    links = graph.links
    by_endpoint = links.rows.selectExpr("explode(array(a, b)) AS id", "ways").groupBy(
        "id"
    )
    degrees = store(
        by_endpoint.agg(*aliased_columns(neighbors="count(1)", edges="sum(ways)"))
    ).rows
    triangles = find_triangles(links, "ways", counts=degrees.drop("edges"))
    # Keep the side columns out of the explode so that Spark can prune them if no metric is read.
    vertex_triangles = triangles.selectExpr(
        "*", "posexplode(array(u, v, w)) AS (corner, id)"
    ).selectExpr(
        "id",
        "1 AS triangles",
        "array(uv * uw, uv * vw, uw * vw)[corner] AS edge_products",
        "array(vw, uw, uv)[corner] AS opposite_edges",
    )
    totals = sum_by_id(
        vertex_triangles,
        degrees,
        graph.edges.filter("src = dst").selectExpr("src AS id", "1 AS loops"),
        graph.register.select("id"),
    )
    metrics = aliased_columns(
        coefficient=_per_ordered_pair("edge_products + if(loops > 0, edges, 0)"),
        directed=_per_ordered_pair("opposite_edges"),
        undirected=_per_ordered_pair("2 * triangles"),
    )
    return totals.select("id", "neighbors", "triangles", *metrics)


def clustering_coefficient(graph: Graph) -> DataFrame:
    """Return ``(id, coefficient)`` for every vertex, as defined in `local_clustering`."""
    return local_clustering(graph).select("id", "coefficient")


def clustering_by_degree(graph: Graph) -> DataFrame:
    """Return ``(neighbors, vertices, mean_coefficient, max_coefficient)`` for each degree."""
    aggs = aliased_columns(
        vertices="count(1)",
        mean_coefficient="avg(coefficient)",
        max_coefficient="max(coefficient)",
    )
    return local_clustering(graph).groupBy("neighbors").agg(*aggs)


def global_clustering(graph: Graph) -> DataFrame:
    """Return a single row of ``(wedges, triangles, transitivity, mean_clustering)``.

    A wedge is a vertex with two of its neighbours. ``transitivity`` is the fraction of all
    wedges that are closed, and ``mean_clustering`` is the mean of the per-vertex fractions.
    """
    aggs = aliased_columns(
        wedges="coalesce(sum(neighbors * (neighbors - 1) DIV 2), 0)",
        closed="coalesce(sum(triangles), 0)",
        mean_clustering="coalesce(avg(undirected), 0)",
    )
    return (
        local_clustering(graph)
        .agg(*aggs)
        .selectExpr(
            "wedges",
            "closed DIV 3 AS triangles",
            "coalesce(try_divide(closed, wedges), 0) AS transitivity",
            "mean_clustering",
        )
    )


@dataclass(frozen=True)
class SampleSizes:
    """The sample sizes that `approx_clustering` uses for a given tolerance.

    Attributes:
        pairs: Number of random neighbour pairs tested per vertex.
        pool: Expected size of the neighbour sample that higher-degree vertices draw pairs from.
        exact_up_to: Maximum degree at which exact counting costs no more than sampling.
    """

    pairs: int
    pool: int
    exact_up_to: int

    @classmethod
    def for_tolerance(cls, tolerance: float) -> SampleSizes:
        """Return sample sizes that keep the standard error within a third of `tolerance`.

        The variance is at most ``1 / (4 * pairs) + 1 / pool``, with 80% allotted to the first term.
        """
        if not 0 < tolerance < 1:
            raise ValueError(f"the tolerance must lie between 0 and 1, got {tolerance}")
        variance = (tolerance / 3) ** 2
        num_pairs = math.ceil(5 / (16 * variance))
        return cls(
            num_pairs,
            pool=math.ceil(5 / variance),
            exact_up_to=math.isqrt(8 * num_pairs),
        )


def approx_clustering(
    graph: Graph, tolerance: float = 0.05, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate undirected coefficients as ``(id, neighbors, estimate)``, in time linear in edges.

    Uses wedge sampling (Schank and Wagner, 2005), with enough samples that `tolerance` is
    three standard errors at any degree. Low-degree vertices are computed exactly, which is
    cheaper. Triangles among high-degree vertices, which make exact counting expensive,
    are never enumerated.
    """
    sizes = SampleSizes.for_tolerance(tolerance)
    max_exact_degree = sizes.exact_up_to
    links = graph.links
    degrees = links.neighbor_counts()
    exact = explode_corners(find_triangles(links, max_neighbors=max_exact_degree))
    sampled = _estimate_closed_wedge_fraction(
        links, degrees.filter(f"neighbors > {max_exact_degree}"), sizes, seed
    )
    estimate = f"if(neighbors > {max_exact_degree}, share, {_per_ordered_pair('2 * triangles')})"
    totals = sum_by_id(degrees, exact, sampled, graph.ids_beside_links)
    return totals.select("id", "neighbors", *aliased_columns(estimate=estimate))


def _estimate_closed_wedge_fraction(
    links: Links, centers: DataFrame, sizes: SampleSizes, seed: int
) -> DataFrame:
    """Return ``(id, share)``, the closed fraction of sampled wedges, per ``(id, neighbors)`` row.

    Pairs are drawn from a random sample of the neighbours to keep hub rows small.
    """
    neighbor_samples = (
        links.hubs.join(symmetrize(links.rows), centers.toDF("src", "neighbors"), "src")
        .filter(uniform(seed, "src", "dst") * F.col("neighbors") < sizes.pool)
        .groupBy(*aliased_columns(id="src"))
        .agg(*aliased_columns(pool="sort_array(collect_list(dst))"))
        .filter("size(pool) > 1")
    )
    pool_size = F.size("pool")
    first = uniform_index(pool_size, seed, F.lit("first"), "id", "trial")
    second = (
        first + 1 + uniform_index(pool_size - 1, seed, F.lit("second"), "id", "trial")
    ) % pool_size
    endpoints = [F.get("pool", index.cast("int")) for index in (first, second)]
    pairs = neighbor_samples.withColumn(
        "trial", F.expr(f"explode(sequence(1, {sizes.pairs}))")
    ).select(*aliased_columns(id="id", a=F.least(*endpoints), b=F.greatest(*endpoints)))
    closing_links = links.rows.selectExpr("a", "b", "true AS linked")
    flagged_pairs = pairs.join(closing_links, ["a", "b"], "left")
    return flagged_pairs.groupBy("id").agg(
        *aliased_columns(share="count(linked) / count(1)")
    )
