"""Modularity-based community detection using a parallel Louvain method (Blondel et al., 2008).

At each level, vertices move to the neighbouring community with the largest modularity gain, and
the communities are then contracted into the vertices of the next level. All vertices move
simultaneously. To prevent two vertices from swapping communities, each round allows moves in only
one direction along a random ordering of the communities.
"""

from dataclasses import replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from edgewise.functions import arrays
from edgewise.functions.expressions import aliased_columns
from edgewise.functions.forest import union_links
from edgewise.graph import Graph
from edgewise.links import Links
from edgewise.operators.components import connected_components
from edgewise.plans.batches import Columns
from edgewise.plans.parts import EdgePartition, PartitionedLoop, part_loop
from edgewise.plans.scratch import StoredTable, store, store_result
from edgewise.plans.skew import HotKeys


def modularity_communities(
    graph: Graph, rounds: int = 6, min_gain: float = 0.002
) -> DataFrame:
    """Detect communities and return ``(id, community)`` for every vertex.

    Each community is connected and labelled with its smallest vertex id. Edge direction and
    self-loops are ignored, and a reciprocal link counts twice. Each level runs `rounds` rounds.
    The algorithm stops after the first level that improves modularity by less than `min_gain`.
    """
    if rounds < 2 or min_gain <= 0:
        raise ValueError(
            "a level needs at least two rounds, and min_gain must be positive"
        )
    links = graph.links
    internal_links = store_result(
        lambda: _find_intra_community_links(links, rounds, min_gain)
    )
    vertex_ids = links.ends().union(graph.ids_beside_links).distinct()
    components = connected_components(Graph(vertex_ids, internal_links.rows))
    return components.selectExpr("id", "component AS community")


def _find_intra_community_links(
    links: Links, rounds: int, min_gain: float
) -> StoredTable:
    """Run Louvain and return ``(src, dst)`` pairs that preserve intra-community connectivity."""
    total_volume = links.rows.selectExpr("coalesce(2 * sum(ways), 1)").first()[0]
    level_links = links
    memberships = None
    assignments = None
    modularity = 0.0
    while True:
        with part_loop(
            _symmetrize_links(level_links), 2 * level_links.count, level_links.hubs
        ) as loop:
            vertices = _init_singleton_communities(loop, total_volume)
            gain = float(vertices.metrics["modularity"]) - modularity
            if memberships is None:
                memberships, modularity = vertices, gain
            elif gain > 0:
                memberships, modularity = (
                    _update_memberships(memberships, assignments),
                    modularity + gain,
                )
            if assignments is not None and gain < min_gain:
                break
            assignments = _move_vertices(loop, vertices, total_volume, rounds)
            level_links = _contract_communities(loop, assignments)
    communities = memberships.rows.select("id", "community")
    with part_loop(
        links.rows.selectExpr("a src", "b dst"), links.count, links.hubs
    ) as loop:
        schema = f"src {loop.id_type}, dst {loop.id_type}"
        return store(
            loop.compute(
                loop.deliver(communities), _build_intra_community_forest, schema
            )
        )


def _build_intra_community_forest(part: EdgePartition) -> Columns:
    """Link non-root vertices to their union-find roots over a partition's intra-community edges."""
    ids = part.vertices["id"]
    indices = np.arange(len(part.vertices))
    _, codes = arrays.distinct(part.vertices["community"].combine_chunks())
    same_community = codes[part.src] == codes[part.dst]
    roots = union_links(indices, part.src[same_community], part.dst[same_community])
    non_roots = np.flatnonzero(roots != indices)
    return {"src": ids.take(non_roots), "dst": ids.take(roots[non_roots])}


def _symmetrize_links(links: Links) -> DataFrame:
    """Return ``(src, dst, weight)`` in both directions.

    Self-loops appear once because their weight already includes both directions.
    """
    forward_edges = links.rows.selectExpr(
        "a AS src", "b AS dst", "bigint(ways) AS weight"
    )
    return forward_edges.union(
        forward_edges.filter("src <> dst").select("dst", "src", "weight")
    )


def _init_singleton_communities(loop: PartitionedLoop, whole: int) -> StoredTable:
    """Return singleton communities as ``(id, volume, community)``, with a ``modularity`` metric.

    `whole` is the total volume of the graph (the sum of its weighted degrees).
    """
    term_sql = (
        f"sum(if(src = dst, weight, 0)) / {whole} - pow(sum(weight) / {whole}, 2)"
    )
    vertex_aggs = aliased_columns(
        volume="sum(weight)", term=f"CAST({term_sql} AS decimal(18, 17))"
    )
    modularity_terms = (
        loop.edges().groupBy(*aliased_columns(id="dst")).agg(*vertex_aggs)
    )
    vertices = store(modularity_terms, modularity="coalesce(sum(term), 0)")
    return replace(
        vertices, rows=vertices.rows.selectExpr("id", "volume", "id AS community")
    )


def _update_memberships(
    memberships: StoredTable, assignments: DataFrame
) -> StoredTable:
    community_mapping = assignments.toDF("community", "merged")
    joined = memberships.hot_keys("community").join(
        memberships.rows, community_mapping, "community"
    )
    return store(joined.selectExpr("id", "merged AS community"))


def _contract_communities(loop: PartitionedLoop, assignments: DataFrame) -> Links:
    """Aggregate links between and within communities, which become the next level's vertices."""
    community_edges = loop.triplets(assignments).selectExpr(
        "src_attr.community a", "dst_attr.community b", "weight"
    )
    return Links.store(
        community_edges.filter("a <= b")
        .groupBy("a", "b")
        .agg(*aliased_columns(ways="sum(weight)"))
    )


def _move_vertices(
    loop: PartitionedLoop, state: StoredTable, total_volume: int, rounds: int
) -> DataFrame:
    """Run local moves starting from `_init_singleton_communities`; return ``(id, community)``."""
    for round_index in range(rounds):
        step = partial(
            _run_move_round,
            loop,
            state.hot_keys("community"),
            total_volume,
            round_index % 2 == 0,
        )
        state = loop.advance(state.rows, step, 1)
    return state.rows.select("id", "community")


def _run_move_round(
    loop: PartitionedLoop, large: HotKeys, whole: int, upwards: bool, state: DataFrame
) -> DataFrame:
    if large:
        totals = state.groupBy("community").agg(*aliased_columns(total="sum(volume)"))
        with_totals = large.join(state, totals, "community")
    else:
        with_totals = state.selectExpr(
            "*", "sum(volume) OVER (PARTITION BY community) AS total"
        )
    partitioned_state = loop.deliver(with_totals)
    id_type = loop.id_type
    vertex_schema = f"id {id_type}, volume bigint, own {id_type}"
    schema = f"{vertex_schema}, tied array<{id_type}>"
    top_candidates = loop.compute(
        partitioned_state, partial(_find_best_communities, whole), schema, to_hubs=False
    )
    best_sql = "array_max(transform(tied, c -> (c = own, xxhash64(c), c AS community))).community"
    proposed_moves = top_candidates.selectExpr(
        "id", "volume", "own", f"{best_sql} AS best"
    )
    if loop.hubs:
        schema = f"{vertex_schema}, community {id_type}, total bigint, weight bigint"
        hub_candidates = loop.compute(
            partitioned_state, _list_candidate_communities, schema, to_hubs=True
        )
        proposed_moves = proposed_moves.union(
            _choose_hub_communities(hub_candidates, whole)
        )
    return proposed_moves.selectExpr(
        "id",
        "volume",
        f"if((xxhash64(best) > xxhash64(own)) = {upwards}, best, own) community",
    )


def _choose_hub_communities(candidates: DataFrame, whole: int) -> DataFrame:
    candidate_weights = candidates.groupBy(candidates.drop("weight").columns).agg(
        *aliased_columns(weight="sum(weight)")
    )
    score_sql = (
        f"weight - volume * ((total - if(community = own, volume, 0)) / {whole})"
    )
    best_sql = f"max_by(community, ({score_sql}, community = own, xxhash64(community)))"
    return candidate_weights.groupBy("id", "volume", "own").agg(
        *aliased_columns(best=best_sql)
    )


def _compute_candidate_weights(
    part: EdgePartition,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the edge weight between each vertex and its candidate communities.

    Returns parallel arrays: the index of a community member, the vertex index and the weight.
    A zero-weight entry is appended so that a vertex's current community is always a candidate.
    """
    member_idx, vertex_idx, weights = part.sums_by(
        "community", "weight", where=part.src != part.dst
    )
    dst_idx = np.unique(part.dst)
    zero_weights = np.zeros(len(dst_idx))
    return (
        np.append(member_idx, dst_idx),
        np.append(vertex_idx, dst_idx),
        np.append(weights, zero_weights),
    )


def _list_candidate_communities(part: EdgePartition) -> Columns:
    member_idx, vertex_idx, weights = _compute_candidate_weights(part)
    vertices = part.vertices.take(vertex_idx)
    candidates = part.vertices.take(member_idx)
    return {
        **{name: vertices[name] for name in ("id", "volume")},
        **{name: candidates[name] for name in ("community", "total")},
        "own": vertices["community"],
        "weight": weights.astype(np.int64),
    }


def _find_best_communities(whole: int, part: EdgePartition) -> Columns:
    """For each vertex, return the communities ``tied`` for the largest modularity gain."""
    member_idx, vertex_idx, weights = _compute_candidate_weights(part)
    communities = part.vertices["community"].combine_chunks()
    volumes, totals = arrays.numpy_columns(part.vertices, "volume", "total")
    _, codes = arrays.distinct(communities)
    totals_excl_vertex = totals[member_idx] - np.where(
        codes[member_idx] == codes[vertex_idx], volumes[vertex_idx], 0
    )
    best_idx = np.flatnonzero(
        part.is_largest(
            vertex_idx, weights - volumes[vertex_idx] * (totals_excl_vertex / whole)
        )
    )
    best_idx = best_idx[np.argsort(vertex_idx[best_idx])]
    run_starts, run_lengths = arrays.find_runs(vertex_idx[best_idx])
    vertices = part.vertices.take(vertex_idx[best_idx][run_starts])
    tied = arrays.to_lists(run_lengths, communities.take(member_idx[best_idx]))
    return {
        "id": vertices["id"],
        "volume": vertices["volume"],
        "own": vertices["community"],
        "tied": tied,
    }
