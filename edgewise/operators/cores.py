"""Dense subgraphs (k-core and k-truss), computed by iterative peeling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns, stack
from edgewise.graph import Graph
from edgewise.links import symmetrize
from edgewise.operators.messages import PropagationRule, propagate
from edgewise.operators.triangles import triangle_list
from edgewise.plans.scratch import StoredTable, store, store_result

_TRIANGLE_SIDES = (("a", "b"), ("a", "c"), ("b", "c"))
_LINK_KEYS = ["x", "y"]
_MAX_WEAK_FRACTION = 0.2

# Maximum number of links to broadcast per pass to avoid shuffling all triangles.
_MAX_BROADCAST_LINKS = 1_000_000


def k_core(graph: Graph, k: int) -> DataFrame:
    """Return ``(id, core_neighbors)`` for the maximal subgraph with all degrees at least `k`."""
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    # A vertex whose degree drops below k notifies its neighbours once and ignores later messages.
    peel_rule = PropagationRule(
        send={"leaving": "1"},
        combine={"lost": "sum(leaving)"},
        accept=f"neighbors >= {k}",
        update={"neighbors": "neighbors - lost"},
        senders=f"neighbors < {k}",
    )
    final_degrees = propagate(
        graph.links.neighbor_counts(), symmetrize(graph.links.rows), peel_rule
    )
    return final_degrees.filter(f"neighbors >= {k}").selectExpr(
        "id", "neighbors AS core_neighbors"
    )


def k_truss(graph: Graph, min_support: int) -> DataFrame:
    """Return ``(a, b, support)`` for the maximal subgraph whose links all meet `min_support`.

    A link's support is the number of triangles containing it. Triangles are enumerated once.
    Each pass subtracts those with a weak link (one below `min_support`) from the support of
    their other links, so only the removed triangles are shuffled. Once too many links are
    weak, the triangle list is compacted to the remaining triangles.
    """
    if min_support < 1:
        raise ValueError(f"min_support must be at least 1, got {min_support}")
    triangles = triangle_list(graph).select("a", "b", "c")
    return store_result(lambda: _peel_links(store(triangles), min_support)).rows


def _peel_links(triangles: StoredTable, min_support: int) -> DataFrame:
    hubs = triangles.hot_keys("a", "b", "c")
    is_weak = f"support < {min_support}"
    # A weak link is in fewer than `min_support` triangles, each of which has two other links.
    max_weak_links = _MAX_BROADCAST_LINKS // (2 * min_support - 1)
    while True:
        links = updated = store(
            _count_support(triangles.rows), weak=f"count_if({is_weak})"
        )
        while (weak_count := updated.metrics["weak"]) <= min(
            max_weak_links, _MAX_WEAK_FRACTION * links.count
        ):
            weak_links = F.broadcast(updated.rows.filter(is_weak))
            removed_triangles = _explode_sides(triangles.rows).join(
                weak_links, _LINK_KEYS, "semi"
            )
            previous = updated
            updated = store(
                _decrement_support(links.rows, removed_triangles),
                weak=f"count_if({is_weak})",
            )
            if previous is not links:
                previous.discard()
            if updated.metrics["weak"] == weak_count:
                unchanged = links.rows.join(
                    F.broadcast(updated.rows), _LINK_KEYS, "anti"
                )
                final_support = unchanged.union(updated.rows)
                return final_support.filter(f"NOT {is_weak}").toDF("a", "b", "support")
        remaining_triangles = triangles.rows
        weak_links = updated.rows.filter(is_weak).select(_LINK_KEYS)
        for side in _TRIANGLE_SIDES:
            remaining_triangles = hubs.join_pairs(
                remaining_triangles, weak_links.toDF(*side), side, "anti"
            )
        stale_tables = (triangles, links, updated)
        triangles = store(remaining_triangles)
        for table in stale_tables:
            table.discard()


def _decrement_support(links: DataFrame, removed_triangles: DataFrame) -> DataFrame:
    """Return the remaining support of each link that belongs to a removed triangle."""
    decrements = _count_support(
        removed_triangles.select("a", "b", "c").distinct()
    ).toDF(*_LINK_KEYS, "lost")
    return links.join(F.broadcast(decrements), _LINK_KEYS).selectExpr(
        *_LINK_KEYS, "support - lost AS support"
    )


def _explode_sides(triangles: DataFrame) -> DataFrame:
    """Explode each triangle ``a < b < c`` into three rows, one per side ``x < y``."""
    return triangles.select(
        "a", "b", "c", stack(*({"x": x, "y": y} for x, y in _TRIANGLE_SIDES))
    )


def _count_support(triangles: DataFrame) -> DataFrame:
    return (
        _explode_sides(triangles)
        .groupBy(_LINK_KEYS)
        .agg(*aliased_columns(support="count(1)"))
    )
