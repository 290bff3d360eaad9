"""Shortest paths along directed edges, using frontier-based Bellman-Ford relaxation.

Only edges with finite weights are traversed, and parallel edges use their minimum weight.
Zero and negative weights are valid.

Path lengths use compensated summation: ``distance`` is the nearest double and ``remainder`` is
the rounding error. With plain doubles (0.1 + 0.4) - 0.4 < 0.1, so a zero-weight cycle would appear
negative. The pair is exact as long as no distance exceeds about 1e15 times the smallest weight.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.errors import NegativeCycleError
from edgewise.functions.expressions import INFINITY, is_finite, aliased_columns
from edgewise.graph import Graph, VertexId
from edgewise.operators.messages import PropagationRule, propagate
from edgewise.plans.scratch import store
from edgewise.schema import NUMBER_TYPES, require_columns

# Distance assigned to vertices reachable from a negative cycle, which have no lower bound.
_UNBOUNDED = "double('-inf')"
_IS_UNBOUNDED = f"distance = {_UNBOUNDED}"

_MIN_HOPS_RULE = PropagationRule(
    send={"offer": "hops + 1"},
    combine={"best": "min(offer)"},
    accept="hops IS NULL",
    update={"hops": "best"},
)


def _compensated_distance_sql() -> str:
    """Build SQL struct fields for a path length plus ``weight``, using Knuth's TwoSum."""
    rounded_sum = "(distance + weight)"
    effective_weight = f"({rounded_sum} - distance)"
    error = f"((distance - ({rounded_sum} - {effective_weight})) + (weight - {effective_weight}) + remainder)"
    distance = f"nanvl({rounded_sum} + {error}, {rounded_sum})"
    remainder = f"nanvl({error} - (({rounded_sum} + {error}) - {rounded_sum}), 0D)"
    return f"{distance} AS distance, {remainder} AS remainder"


COMPENSATED_DISTANCE_SQL = _compensated_distance_sql()

_IS_SHORTER = """distance IS NULL OR best.distance < distance
    OR best.distance = distance AND best.remainder < remainder"""

_ZERO_DISTANCE_COLUMNS = ("0D AS distance", "0D AS remainder")

# Candidate paths in a round all have the same hop count, and later rounds accept only strictly
# shorter distances. Ties are therefore broken by fewest hops, then by smallest predecessor.
_BEST_ROUTE_RULE = PropagationRule(
    send={"offer": f"struct({COMPENSATED_DISTANCE_SQL}, id AS previous, route)"},
    combine={"best": "min(offer)"},
    accept=_IS_SHORTER,
    update={
        "distance": f"if(array_contains(best.route, id), {_UNBOUNDED}, best.distance)",
        "remainder": "if(array_contains(best.route, id), 0D, best.remainder)",
        "route": "array_append(best.route, id)",
    },
)


def _build_min_distance_rule(vertex_count: int) -> PropagationRule:
    """Build a relaxation rule that can detect negative cycles well before `vertex_count` rounds.

    Each path tracks one visited vertex, its anchor, and resets it whenever the round is a power
    of two, as in Brent's cycle detection. A path that lowers the distance of its own anchor
    contains a negative cycle.
    """
    has_negative_cycle = f"best.anchor = id OR round >= {vertex_count}"
    return PropagationRule(
        send={"offer": f"struct({COMPENSATED_DISTANCE_SQL}, anchor)"},
        combine={"best": "min(offer)"},
        accept=_IS_SHORTER,
        update={
            "distance": f"if({has_negative_cycle}, {_UNBOUNDED}, best.distance)",
            "remainder": f"if({has_negative_cycle}, 0D, best.remainder)",
            "anchor": "if(bit_count(round) = 1, id, best.anchor)",
        },
        senders="anchor IS NOT NULL",
    )


def travelable_edges(edges: DataFrame, weight: str = "weight") -> DataFrame:
    """Return ``(src, dst, weight)`` with the minimum finite weight of each directed pair."""
    require_columns(edges, "edges", **{weight: NUMBER_TYPES})
    cost = F.col(weight).cast("double")
    return (
        edges.filter(is_finite(cost))
        .groupBy("src", "dst")
        .agg(F.min(cost).alias("weight"))
    )


def relax(
    initial_distances: DataFrame,
    edges: DataFrame,
    vertex_count: int,
    per: Sequence[str] = (),
    expected_rows: int = 0,
    frontier: str = "true",
) -> DataFrame:
    """Relax `travelable_edges` until the ``(id, *per, distance, remainder)`` rows converge.

    The search starts from rows matching the `frontier` condition; the other rows must not be
    able to improve any distance. The result includes newly reached vertices and the ``round``
    in which each distance last decreased (0 if never). Raises `NegativeCycleError`.
    """
    anchor_sql = f"if({frontier}, id, NULL) AS anchor"
    initial_state = initial_distances.selectExpr(
        "id", *per, "distance", "remainder", anchor_sql
    )
    distances = _run_search(
        initial_state, edges, _build_min_distance_rule(vertex_count), per, expected_rows
    )
    return distances.drop("anchor")


def shortest_paths(graph: Graph, source: VertexId, weight: str = "weight") -> DataFrame:
    """Return ``(id, distance)`` from `source` for every vertex, with +Infinity if unreachable.

    Raises `NegativeCycleError` if a negative cycle is reachable from the source.
    """
    edges = travelable_edges(graph.edges, weight)
    vertices = store(graph.vertex_ids)
    initial_state = _filter_to_source(vertices.rows, source).selectExpr(
        "id", *_ZERO_DISTANCE_COLUMNS
    )
    distances = relax(initial_state, edges, vertices.count).select("id", "distance")
    return vertices.rows.join(distances, "id", "left").fillna({"distance": INFINITY})


def shortest_path_routes(
    graph: Graph, source: VertexId, weight: str = "weight"
) -> DataFrame:
    """Return ``(id, distance, hops, previous, route)`` for vertices reachable from `source`.

    Ties between shortest paths are broken by fewest hops, then by the smallest
    ``previous`` vertex. Raises `NegativeCycleError`.
    """
    initial_state = _filter_to_source(graph.vertex_ids, source).selectExpr(
        "id", *_ZERO_DISTANCE_COLUMNS, "array(id) AS route"
    )
    return _run_search(
        initial_state, travelable_edges(graph.edges, weight), _BEST_ROUTE_RULE
    ).selectExpr(
        "id",
        "distance",
        "round AS hops",
        "try_element_at(route, -2) AS previous",
        "route",
    )


def landmark_distances(
    graph: Graph, landmarks: DataFrame, weight: str = "weight"
) -> DataFrame:
    """Return ``(landmark, id, distance, nearest)`` for vertices reachable from each landmark.

    One search runs per ``id`` in `landmarks`, and all searches share the same edge scans.
    ``nearest`` flags each vertex's closest landmark, breaking ties by smallest id.
    Raises `NegativeCycleError`.
    """
    edges = travelable_edges(graph.edges, weight)
    landmark_ids = landmarks.selectExpr("id", "id AS landmark").distinct()
    vertices = store(
        graph.vertex_ids.join(landmark_ids, "id", "left"), sources="count(landmark)"
    )
    initial_state = vertices.rows.filter("landmark IS NOT NULL").selectExpr(
        "*", *_ZERO_DISTANCE_COLUMNS
    )
    expected_rows = vertices.count * vertices.metrics["sources"]
    distances = relax(initial_state, edges, vertices.count, ["landmark"], expected_rows)
    is_nearest = "row_number() OVER (PARTITION BY id ORDER BY distance, landmark) = 1"
    return distances.selectExpr(
        "landmark", "id", "distance", f"{is_nearest} AS nearest"
    )


def negative_cycle_vertices(graph: Graph, weight: str = "weight") -> DataFrame:
    """Return ``(id)`` for vertices on or reachable from a negative cycle."""
    edges = travelable_edges(graph.edges, weight)
    vertices = store(graph.vertex_ids)
    initial_state = vertices.rows.selectExpr(
        "id", *_ZERO_DISTANCE_COLUMNS, "id AS anchor"
    )
    distances = propagate(
        initial_state, edges, _build_min_distance_rule(vertices.count)
    )
    return distances.filter(_IS_UNBOUNDED).select("id")


def hop_counts(graph: Graph, source: VertexId) -> DataFrame:
    """Return ``(id, hops)`` with the minimum hop count from `source` to each reachable vertex."""
    initial_state = _filter_to_source(graph.vertex_ids, source).withColumn(
        "hops", F.lit(0)
    )
    return propagate(initial_state, graph.distinct_edges, _MIN_HOPS_RULE).drop("round")


def hop_distribution(graph: Graph, source: VertexId) -> DataFrame:
    """Return ``(hops, vertices, fraction)`` over all vertices, with -1 hops if unreachable."""
    return (
        graph.vertex_ids.join(hop_counts(graph, source), "id", "left")
        .groupBy(*aliased_columns(hops="coalesce(hops, -1)"))
        .agg(*aliased_columns(vertices="count(1)"))
        .withColumn("fraction", F.col("vertices") / graph.vertex_count().scalar())
    )


def _filter_to_source(vertex_ids: DataFrame, source: VertexId) -> DataFrame:
    return vertex_ids.filter(F.col("id") == source)


def _run_search(
    initial_state: DataFrame,
    edges: DataFrame,
    rule: PropagationRule,
    per: Sequence[str] = (),
    expected_rows: int = 0,
) -> DataFrame:
    distances = propagate(
        initial_state,
        edges,
        rule,
        stop_when=_IS_UNBOUNDED,
        per=per,
        expected_rows=expected_rows,
    )
    if unbounded_vertex := distances.filter(_IS_UNBOUNDED).select("id").first():
        raise NegativeCycleError(
            f"a negative cycle lies on the way to vertex {unbounded_vertex.id}"
        )
    return distances
