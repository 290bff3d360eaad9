"""Strongly connected components (SCCs) using forward and backward propagation of random ranks.

Each vertex computes the minimum rank among its ancestors and among its descendants. If the two
match, it belongs to the same SCC as the vertex with that rank. Unresolved vertices go to the next
iteration. Edges whose endpoints have different rank pairs are dropped, as they cannot be on a cycle.

A rank is resent along an edge every time it improves. To reduce this cost, the SCC of a high-degree
pivot, which often contains most edges, is removed first by propagating two reachability flags
(Slota et al., 2014). This phase shuffles the edges once and sends messages only for newly set flags.
"""

from dataclasses import replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.functions.draws import random_bits
from edgewise.functions.expressions import aliased_columns
from edgewise.graph import Graph
from edgewise.operators.components import label_components
from edgewise.operators.degrees import count_degrees
from edgewise.operators.messages import PropagationRule, propagate
from edgewise.plans.batches import Columns
from edgewise.plans.parts import EdgePartition, PartitionedLoop, part_loop
from edgewise.plans.scratch import StoredTable, store, store_result

_BIDIRECTIONAL_MIN_RANK_RULE = PropagationRule(
    send={
        "downstream": "if(to_dst, above, NULL)",
        "upstream": "if(to_dst, NULL, below)",
    },
    combine={"from_above": "min(downstream)", "from_below": "min(upstream)"},
    accept="from_above < above OR from_below < below",
    update={"above": "least(above, from_above)", "below": "least(below, from_below)"},
    to="both",
)

# "above": the vertex is reachable from the pivot. "below": the vertex can reach the pivot.
_REACHABILITY_AGGREGATES = {"above": "any(above)", "below": "any(below)"}


def strongly_connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, size)`` per vertex, labeling each SCC with its smallest id."""
    edges = graph.drop_self_loops().edges.select("src", "dst")
    roots = store_result(partial(_find_scc_roots, edges))
    ids = roots.rows.select("id").union(graph.ids_beside_links).distinct()
    return label_components(Graph(ids, edges), replace(roots, rows=roots.rows.dropna()))


def _find_scc_roots(all_edges: DataFrame) -> DataFrame:
    """Return ``(id, root)`` for at least the vertices on cycles, where ``root`` is the SCC's rank.

    Additional rows with a null ``root`` ensure that every edge endpoint is included.
    """
    stored_edges = store(all_edges)
    with part_loop(
        stored_edges.rows, stored_edges.count, stored_edges.hot_keys("dst")
    ) as loop:
        reachability = _compute_pivot_reachability(loop)
        non_pivot_edges = loop.compute(
            loop.deliver(reachability),
            _exclude_pivot_component,
            stored_edges.rows.schema.toDDL(),
        )
        remaining = store(non_pivot_edges, edges="count_if(src <> dst)").seen_from(
            all_edges.sparkSession
        )
    stored_edges.discard()
    non_pivot_vertices = store(
        remaining.rows.filter("src = dst").selectExpr(
            "src AS id", "bigint(NULL) AS root"
        )
    )
    edges = replace(
        remaining,
        rows=remaining.rows.filter("src <> dst"),
        count=remaining.metrics["edges"],
    )
    root_dfs = [reachability.filter("above AND below").selectExpr("id", "0L AS root")]
    while edges.count:
        rank = random_bits(len(root_dfs), "id")
        initial_state = _find_cycle_candidates(edges).select(
            "id", *aliased_columns(above=rank, below=rank)
        )
        min_ranks = propagate(initial_state, edges, _BIDIRECTIONAL_MIN_RANK_RULE)
        root_dfs.append(
            min_ranks.filter("above = below").selectExpr("id", "above AS root")
        )
        previous_edges = edges
        edges = _filter_intra_class_edges(edges, min_ranks.filter("above <> below"))
        previous_edges.discard()
    return reduce(DataFrame.union, root_dfs, non_pivot_vertices.rows)


def _find_cycle_candidates(edges: StoredTable) -> DataFrame:
    return count_degrees(edges.rows).filter("out_degree > 0 AND in_degree > 0")


def _compute_pivot_reachability(loop: PartitionedLoop) -> DataFrame:
    """Return ``(id, above, below)`` for vertices that reach or are reachable from the pivot."""
    empty_state = loop.session.range(0).selectExpr(
        f"cast(id AS {loop.id_type}) AS id", "true AS above"
    )
    candidates = loop.compute(
        loop.deliver(empty_state),
        _select_pivot_candidate,
        f"id {loop.id_type}, ways bigint",
    )
    pivot = candidates.orderBy(F.desc("ways"), "id").limit(1)
    schema = f"id {loop.id_type}, above boolean, below boolean"

    def step(state: DataFrame) -> DataFrame:
        merged, delivered = loop.merge_and_deliver(state, **_REACHABILITY_AGGREGATES)
        newly_reached = loop.compute(delivered, _find_newly_reached, schema)
        return merged.selectExpr("*", "false AS new").union(
            newly_reached.selectExpr("*", "true")
        )

    reachability = store(
        pivot.selectExpr("id", "true AS above", "true AS below"), new="count(1)"
    )
    while reachability.metrics["new"]:
        reachability = loop.advance(reachability.rows, step, 1, new="count_if(new)")
    return reachability.rows.select("id", *_REACHABILITY_AGGREGATES)


def _select_pivot_candidate(part: EdgePartition) -> Columns:
    """Return the vertex with the highest product of in- and out-degree within this partition."""
    out_degree, in_degree = (
        np.bincount(indices, minlength=len(part.vertices))
        for indices in _distinct_edge_endpoints(part)
    )
    degree_product = out_degree * in_degree
    best_index = [degree_product.argmax()]
    return {
        "id": part.vertices["id"].take(best_index),
        "ways": degree_product[best_index],
    }


def _find_newly_reached(part: EdgePartition) -> Columns:
    """Propagate reachability within this partition and return the vertices whose flags changed."""
    forward, backward = _get_reachability_flags(part)
    new_forward = _propagate_reachability(forward, part.src, part.dst)
    new_backward = _propagate_reachability(backward, part.dst, part.src)
    changed = np.flatnonzero((new_forward != forward) | (new_backward != backward))
    ids = part.vertices["id"].take(changed)
    return {"id": ids, "above": new_forward[changed], "below": new_backward[changed]}


def _propagate_reachability(
    visited: np.ndarray, senders: np.ndarray, receivers: np.ndarray
) -> np.ndarray:
    visited = visited.copy()
    while len(frontier := receivers[visited[senders] & ~visited[receivers]]):
        visited[frontier] = True
    return visited


def _exclude_pivot_component(part: EdgePartition) -> Columns:
    """Return the distinct edges outside the pivot's SCC, plus a self-loop per vertex outside it."""
    is_outside = ~np.logical_and(*_get_reachability_flags(part))
    ids = part.vertices["id"]
    src, dst = (
        np.append(indices, np.arange(len(ids)))
        for indices in _distinct_edge_endpoints(part)
    )
    edge_mask = is_outside[src] & is_outside[dst]
    return {"src": ids.take(src[edge_mask]), "dst": ids.take(dst[edge_mask])}


def _get_reachability_flags(part: EdgePartition) -> list[np.ndarray]:
    return [
        part.vertices[name].fill_null(False).to_numpy()
        for name in _REACHABILITY_AGGREGATES
    ]


def _distinct_edge_endpoints(part: EdgePartition) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoints of the deduplicated edges. Duplicates always share a partition."""
    unique_indices, _ = arrays.distinct(part.dst.astype(np.int64) << 32 | part.src)
    return part.src[unique_indices], part.dst[unique_indices]


def _filter_intra_class_edges(edges: StoredTable, min_ranks: DataFrame) -> StoredTable:
    df = edges.rows
    hubs = edges.hot_keys("src", "dst")
    for endpoint in ("src", "dst"):
        df = hubs.join(
            df,
            min_ranks.selectExpr(f"id {endpoint}", f"(above, below) {endpoint}_class"),
            endpoint,
        )
    return store(df.filter("src_class = dst_class").select("src", "dst"))
