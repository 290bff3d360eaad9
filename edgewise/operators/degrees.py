"""Vertex degrees and degree statistics.

Parallel edges count once. A self-loop counts once in each direction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns, stack
from edgewise.graph import NON_NULL_ENDPOINTS, Graph, edge_endpoints
from edgewise.plans.relational import union_by_name

DIRECTIONS = ("out", "in")


def out_degrees(graph: Graph) -> DataFrame:
    """Return ``(id, degree)`` for vertices with at least one outgoing edge."""
    return graph.distinct_edges.groupBy(*aliased_columns(id="src")).agg(
        *aliased_columns(degree="count(1)")
    )


def in_degrees(graph: Graph) -> DataFrame:
    """Return ``(id, degree)`` for vertices with at least one incoming edge."""
    return graph.distinct_edges.groupBy(*aliased_columns(id="dst")).agg(
        *aliased_columns(degree="count(1)")
    )


def count_degrees(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``(*group_cols, id, out_degree, in_degree)`` without deduplicating the edges."""
    degree_aggs = aliased_columns(
        out_degree="count_if(leaves)", in_degree="count_if(NOT leaves)"
    )
    return (
        _explode_endpoints(edges, *group_cols)
        .groupBy(*group_cols, "id")
        .agg(*degree_aggs)
    )


def _explode_endpoints(edges: DataFrame, *columns: str) -> DataFrame:
    """Return ``(*columns, id, leaves)`` per edge endpoint; ``leaves`` is true for the source."""
    endpoints = stack({"id": "src", "leaves": "true"}, {"id": "dst", "leaves": "false"})
    return edges.select(*columns, endpoints)


def vertex_degrees(graph: Graph) -> DataFrame:
    """Return ``(id, direction, degree)`` for each direction in which a vertex has an edge."""
    rows = (
        {"direction": F.lit(direction), "degree": f"{direction}_degree"}
        for direction in DIRECTIONS
    )
    return (
        count_degrees(graph.distinct_edges)
        .select("id", stack(*rows))
        .filter("degree > 0")
    )


def degree_distribution(graph: Graph) -> DataFrame:
    """Return ``(degree, vertices, fraction)`` for each positive out-degree, in ascending order.

    Vertices without an outgoing edge count only toward the denominator of ``fraction``.
    """
    vertex_rows = union_by_name(
        _explode_endpoints(graph.distinct_edges), graph.register.select("id")
    )
    degrees = vertex_rows.groupBy("id").agg(*aliased_columns(degree="count_if(leaves)"))
    return normalize_degree_histogram(
        degrees.groupBy("degree").agg(*aliased_columns(vertices="count(1)"))
    )


def normalize_degree_histogram(histogram: DataFrame) -> DataFrame:
    """Compute `degree_distribution` from a ``(degree, vertices)`` histogram including degree 0."""
    total_vertices = histogram.agg(F.sum("vertices")).scalar()
    positive_degrees = histogram.filter("degree > 0")
    return positive_degrees.withColumn(
        "fraction", F.col("vertices") / total_vertices
    ).orderBy("degree")


def degree_assortativity(graph: Graph) -> DataFrame:
    """Return ``(src_degree, dst_degree, correlation)`` for the four 'out'/'in' combinations.

    ``correlation`` is the Pearson correlation between source and destination degrees over
    all edges. It is null if there are no edges or either side is constant.
    """
    edges = graph.distinct_edges
    degrees = count_degrees(edges)
    for endpoint in ("src", "dst"):
        edges = graph.hubs.join(
            edges, degrees.toDF(endpoint, f"{endpoint}_out", f"{endpoint}_in"), endpoint
        )
    direction_pairs = [
        (src_dir, dst_dir) for src_dir in DIRECTIONS for dst_dir in DIRECTIONS
    ]
    correlations = {
        f"{x}_{y}": _safe_correlation_sql(f"src_{x}", f"dst_{y}")
        for x, y in direction_pairs
    }
    rows = (
        {"src_degree": F.lit(x), "dst_degree": F.lit(y), "correlation": f"{x}_{y}"}
        for x, y in direction_pairs
    )
    return edges.agg(*aliased_columns(**correlations)).select(stack(*rows))


def _safe_correlation_sql(x: str, y: str) -> str:
    """Build correlation SQL that is null for a constant column (``corr`` raises in ANSI mode)."""
    return f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"


def degree_lognormal_fit(graph: Graph) -> DataFrame:
    """Fit a log-normal distribution to the degrees and return ``(direction, vertices, mu, sigma)``.

    Each fit includes only vertices with an edge in that direction.
    """
    fits = {}
    for direction in DIRECTIONS:
        log_degree = F.log(F.expr(f"nullif({direction}_degree, 0)"))
        fits[direction] = F.struct(
            F.lit(direction).alias("direction"),
            F.count(log_degree).alias("vertices"),
            F.avg(log_degree).alias("mu"),
            F.stddev_pop(log_degree).alias("sigma"),
        )
    return (
        count_degrees(graph.distinct_edges)
        .agg(*aliased_columns(**fits))
        .select(F.inline(F.array(*fits)))
    )


def graph_summary(raw_edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return one row of summary counts for a raw edge table and a vertex table.

    The columns are ``vertices``, ``edges`` (distinct), ``input_rows``, ``rejected_rows`` (null
    endpoint), ``self_loops``, ``reciprocal_pairs`` (linked in both directions), ``isolated``
    (vertices without edges) and ``unlisted`` (endpoints missing from the vertex table).
    """
    edges = Graph.from_edges(raw_edges, vertices).edges
    row_counts = raw_edges.agg(
        *aliased_columns(
            input_rows="count(1)", rejected_rows=f"count_if(NOT ({NON_NULL_ENDPOINTS}))"
        )
    )
    edge_counts = (
        edges.groupBy(*aliased_columns(a="least(src, dst)", b="greatest(src, dst)"))
        .agg(*aliased_columns(ways="int(any(src <= dst)) + int(any(src > dst))"))
        .agg(
            *aliased_columns(
                edges="sum(ways)",
                self_loops="count_if(a = b)",
                reciprocal_pairs="count_if(ways = 2)",
            )
        )
    )
    vertex_counts = (
        edge_endpoints(edges)
        .selectExpr("id", "true AS is_end")
        .union(vertices.filter("id IS NOT NULL").selectExpr("id", "false AS is_end"))
        .groupBy("id")
        .agg(*aliased_columns(has_edge="any(is_end)", is_listed="any(NOT is_end)"))
        .agg(
            *aliased_columns(
                vertices="count(1)",
                isolated="count_if(NOT has_edge)",
                unlisted="count_if(NOT is_listed)",
            )
        )
    )
    counts = union_by_name(row_counts, edge_counts, vertex_counts)
    output_cols = (
        "vertices",
        "edges",
        "input_rows",
        "rejected_rows",
        "self_loops",
        "reciprocal_pairs",
        "isolated",
        "unlisted",
    )
    return counts.agg(
        *aliased_columns(**{name: f"coalesce(sum({name}), 0)" for name in output_cols})
    )
