"""Triangle listing and counting. A triangle is three pairwise linked vertices, in any direction."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.draws import DEFAULT_SEED, validate_sampling_rate, uniform
from edgewise.functions.expressions import aliased_columns, stack
from edgewise.graph import Graph
from edgewise.links import Links
from edgewise.plans.relational import sum_by_id, union_by_name
from edgewise.plans.scratch import store


def find_triangles(
    links: Links,
    side_expr: str = "0",
    max_neighbors: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """List each triangle once, as vertices ``u, v, w`` and sides ``uv, uw, vw``.

    Each side holds the value of `side_expr`, a SQL expression over the columns of its link.
    `max_neighbors` restricts the result to triangles with a vertex of at most that degree.
    `counts` optionally supplies precomputed `Links.neighbor_counts`.

    Each link is oriented from its lower-degree to its higher-degree endpoint (Suri and
    Vassilvitskii, 2011). With m links, this bounds every out-degree by sqrt(2m), so each
    adjacency list fits in a row. The triangles on a link u -> v are found by intersecting
    v's adjacency list with the entries after v in u's list.
    """
    counts = links.neighbor_counts() if counts is None else counts
    adjacency = store(_build_oriented_adjacency(links, counts, side_expr)).rows
    u_adjacency = (
        adjacency
        if max_neighbors is None
        else adjacency.filter(f"neighbors <= {max_neighbors}")
    )
    candidate_links = (
        u_adjacency.selectExpr("*", "posexplode(ids) AS (position, v)")
        .filter("position + 1 < size(ids)")
        .selectExpr(
            "id AS u",
            "v",
            "sides[position] AS uv",
            "slice(ids, position + 2, size(ids)) AS u_ids",
            "slice(sides, position + 2, size(ids)) AS u_sides",
        )
    )
    v_adjacency = adjacency.selectExpr("id AS v", "ids AS v_ids", "sides AS v_sides")
    # explode_outer prevents Spark from inferring a filter that would run array_intersect twice.
    return (
        links.hubs.join(candidate_links, v_adjacency, "v", by=["u"])
        .selectExpr("*", "explode_outer(array_intersect(u_ids, v_ids)) AS w")
        .filter("w IS NOT NULL")
        .selectExpr(
            "u",
            "v",
            "w",
            "uv",
            "u_sides[array_position(u_ids, w) - 1] AS uw",
            "v_sides[array_position(v_ids, w) - 1] AS vw",
        )
    )


def _build_oriented_adjacency(
    links: Links, counts: DataFrame, side_expr: str
) -> DataFrame:
    """Return each vertex's neighbors with a higher (degree, id) as ``ids``, sorted by that key."""
    df = links.rows.selectExpr("a", "b", f"{side_expr} AS side")
    for endpoint in ("a", "b"):
        df = links.hubs.join(
            df, counts.toDF(endpoint, f"{endpoint}_count"), endpoint, by=["a", "b"]
        )
    return (
        df.selectExpr(
            "if(a_count <= b_count, a, b) AS id",
            "least(a_count, b_count) AS neighbors",
            "greatest(a_count, b_count) AS other_count",
            "if(a_count <= b_count, b, a) AS other",
            "side",
        )
        .repartition("id")
        .groupBy("id", "neighbors")
        .agg(
            *aliased_columns(
                above="sort_array(collect_list(struct(other_count, other, side)))"
            )
        )
        .selectExpr("id", "neighbors", "above.other AS ids", "above.side AS sides")
    )


def explode_corners(triangles: DataFrame) -> DataFrame:
    """Explode each `find_triangles` row into three ``(id, triangles)`` rows with a count of 1."""
    return triangles.selectExpr("explode(array(u, v, w)) AS id", "1L AS triangles")


def triangle_list(graph: Graph) -> DataFrame:
    """Return ``(a, b, c, two_way_sides)`` per triangle, with ``a < b < c``."""
    return find_triangles(graph.links, "ways").selectExpr(
        "least(u, v, w) AS a",
        "greatest(least(u, v), least(greatest(u, v), w)) AS b",
        "greatest(u, v, w) AS c",
        "uv + uw + vw - 3 AS two_way_sides",
    )


def triangle_count(graph: Graph) -> DataFrame:
    """Return the total triangle count as one row ``(triangles)``."""
    return find_triangles(graph.links).agg(*aliased_columns(triangles="count(1)"))


def triangles_per_vertex(graph: Graph) -> DataFrame:
    """Return the triangle count of every vertex as ``(id, triangles)``."""
    links = graph.links
    return sum_by_id(
        explode_corners(find_triangles(links)), links.ends(), graph.ids_beside_links
    )


def triangle_estimate(graph: Graph, p: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Return one row ``(sampled_triangles, estimate)`` from a sample of the directed edges.

    The sampled count is divided by p^3 (Tsourakakis et al., 2009). A reciprocal link has
    two chances of being sampled, so the estimate is biased upward on graphs with such links;
    `triangle_estimate_undirected` has no such bias.
    """
    return triangle_count(graph.sample_edges(p, seed)).select(
        *aliased_columns(
            sampled_triangles="triangles", estimate=F.col("triangles") / p**3
        )
    )


def triangle_estimate_undirected(
    graph: Graph, rates: Sequence[float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return ``(rate, sampled_triangles, estimate)`` per rate, using one random draw per link.

    The samples are nested, so triangles are enumerated only once, at the highest rate.
    """
    for rate in rates:
        validate_sampling_rate(rate)
    sample = (
        graph.edges.filter("src <> dst")
        .selectExpr("least(src, dst) AS a", "greatest(src, dst) AS b")
        .withColumn("draw", uniform(seed, "a", "b"))
        .filter(F.col("draw") < max(rates))
        .distinct()
    )
    rate_structs = []
    for rate in rates:
        sampled_count = F.count_if(F.greatest("uv", "uw", "vw") < rate)
        fields = aliased_columns(
            rate=F.lit(float(rate)),
            sampled_triangles=sampled_count,
            estimate=sampled_count / rate**3,
        )
        rate_structs.append(F.struct(*fields))
    triangles = find_triangles(Links.store(sample), "draw")
    return triangles.agg(F.array(*rate_structs).alias("rates")).select(
        F.inline("rates")
    )


def common_neighbors(graph: Graph) -> DataFrame:
    """Return ``(src, dst, common, src_weight, dst_weight)`` per edge, excluding self-loops.

    ``common`` is the number of neighbors shared by both endpoints. Each weight is the number
    of edges, in either direction, between that endpoint and the shared neighbors.
    """

    def build_side_columns(
        x: str, y: str, x_to_apex: str, y_to_apex: str
    ) -> dict[str, str]:
        return {
            "a": f"least({x}, {y})",
            "b": f"greatest({x}, {y})",
            "a_weight": f"if({x} < {y}, {x_to_apex}, {y_to_apex})",
            "b_weight": f"if({x} < {y}, {y_to_apex}, {x_to_apex})",
        }

    def build_edge_columns(src: str, dst: str) -> dict[str, str]:
        return {
            "src": src,
            "dst": dst,
            "common": "common",
            "src_weight": f"{src}_weight",
            "dst_weight": f"{dst}_weight",
            "is_edge": f"{src}_to_{dst}",
        }

    sides = find_triangles(graph.links, "ways").select(
        stack(
            build_side_columns("u", "v", "uw", "vw"),
            build_side_columns("u", "w", "uv", "vw"),
            build_side_columns("v", "w", "uv", "uw"),
        )
    )
    return (
        union_by_name(sides, graph.links.rows)
        .groupBy("a", "b")
        .agg(
            *aliased_columns(
                common="count(a_weight)",
                a_weight="coalesce(sum(a_weight), 0)",
                b_weight="coalesce(sum(b_weight), 0)",
                a_to_b="any(a_to_b)",
                b_to_a="any(b_to_a)",
            )
        )
        .select(stack(build_edge_columns("a", "b"), build_edge_columns("b", "a")))
        .filter("is_edge")
        .drop("is_edge")
    )
