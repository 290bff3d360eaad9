"""Weakly connected components using randomised contraction.

Each pass partitions the links by vertex and finds the local components within each partition.
Every vertex is then merged into the member of its local component with the lowest random
rank. This removes at least a quarter of the vertices on average (Boegeholz, Brand and
Todor, 2020), so even a long path takes a logarithmic number of progressively smaller passes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from edgewise.functions.draws import random_bits
from edgewise.functions.expressions import aliased_columns
from edgewise.functions.forest import union_links
from edgewise.graph import Graph
from edgewise.links import Links, symmetrize
from edgewise.plans.loops import choose_partition_count
from edgewise.plans.scratch import StoredTable, store, store_result
from edgewise.plans.shipping import ship_package


def connected_components(graph: Graph) -> DataFrame:
    """Return ``(id, component, size)`` per vertex, labelling each component by its smallest id."""
    return label_components(graph, find_component_roots(graph.links))


def label_components(graph: Graph, roots: StoredTable) -> DataFrame:
    """Convert ``(id, root)`` to ``(id, component, size)``; vertices with no root are singletons."""
    components = roots.rows.groupBy("root").agg(
        *aliased_columns(component="min(id)", size="count(1)")
    )
    assignments = roots.hot_keys("root").join(roots.rows, components, "root")
    return graph.vertex_ids.join(assignments, "id", "left").selectExpr(
        "id", "coalesce(component, id) AS component", "coalesce(size, 1) AS size"
    )


def find_component_roots(links: Links) -> StoredTable:
    """Return ``(id, root)`` per link endpoint, where ``root`` is its component's representative."""
    return store_result(lambda: _contract_to_roots(links))


def _contract_to_roots(links: Links) -> StoredTable:
    spark = links.rows.sparkSession
    ship_package(spark)
    levels: list[StoredTable] = []
    while links.count or not levels:
        num_partitions = choose_partition_count(
            spark, 2 * links.count, at_least=1 if levels else 2
        )
        levels.append(store(_find_local_roots(links, num_partitions, seed=len(levels))))
        if num_partitions == 1:
            break
        links = _contract_links(links, levels[-1].rows)

    roots = levels.pop()
    for level in reversed(levels):
        final_roots = roots.rows.toDF("root", "top")
        joined = level.hot_keys("root").join(level.rows, final_roots, "root", "left")
        roots = store(joined.selectExpr("id", "coalesce(top, root) AS root"))
    return roots


def _contract_links(links: Links, local_roots: DataFrame) -> Links:
    links_df = links.rows.select("a", "b")
    for endpoint in ("a", "b"):
        links_df = links.hubs.join(
            links_df, local_roots.toDF(endpoint, f"{endpoint}_root"), endpoint
        )
    crossing_links = links_df.filter("a_root <> b_root")
    return Links.store(
        crossing_links.selectExpr(
            "least(a_root, b_root) a", "greatest(a_root, b_root) b"
        ).distinct()
    )


def _find_local_roots(links: Links, num_partitions: int, seed: int) -> DataFrame:
    """Return ``(id, root)``, rooting each partition-local component at its lowest random rank."""

    def find_partition_roots(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        edges = pa.Table.from_batches(batches)
        encoded = pa.concat_arrays(
            edges["src"].chunks + edges["dst"].chunks
        ).dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        random_keys = np.empty(len(encoded.dictionary), np.int64)
        random_keys[endpoints] = np.concatenate([edges["src_draw"], edges["dst_draw"]])
        order = np.argsort(random_keys)
        src, dst = np.split(np.argsort(order)[endpoints], 2)
        roots = union_links(np.arange(len(order)), src, dst)
        ids = encoded.dictionary.take(order)
        src_indices = np.flatnonzero(np.bincount(src))
        yield pa.record_batch(
            {"id": ids.take(src_indices), "root": ids.take(roots[src_indices])}
        )

    hubs = links.hubs
    id_type = dict(links.rows.dtypes)["a"]
    random_columns = aliased_columns(
        src_draw=random_bits(seed, "src"), dst_draw=random_bits(seed, "dst")
    )
    partition_keys = ["src", *hubs.shard_columns] if num_partitions > 1 else []
    local_roots = (
        hubs.spread(symmetrize(links.rows), "src")
        .repartition(num_partitions, *partition_keys)
        .select("src", "dst", *random_columns)
        .mapInArrow(find_partition_roots, f"id {id_type}, root {id_type}")
    )
    # A hub's links span multiple partitions, and the root from any of them is valid.
    return (
        local_roots.groupBy("id").agg(*aliased_columns(root="min(root)"))
        if hubs
        else local_roots
    )
