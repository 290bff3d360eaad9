"""Neighbourhood queries. Neighbours are other vertices linked to a vertex in either direction."""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns, stack
from edgewise.graph import Graph
from edgewise.links import symmetrize, to_undirected_links
from edgewise.plans.relational import union_by_name
from edgewise.plans.scratch import store

Direction = Literal["out", "in", "either"]

_OUT_COLUMNS = {"id": "src", "neighbor": "dst"}
_IN_COLUMNS = {"id": "dst", "neighbor": "src"}
_COLUMNS_BY_DIRECTION = {
    "out": [_OUT_COLUMNS],
    "in": [_IN_COLUMNS],
    "either": [_OUT_COLUMNS, _IN_COLUMNS],
}


def _incident_edges(graph: Graph, direction: Direction) -> DataFrame:
    """Return ``(id, neighbor)`` for each edge row in each requested direction."""
    if direction not in _COLUMNS_BY_DIRECTION:
        raise ValueError(
            f"direction must be one of {list(_COLUMNS_BY_DIRECTION)}, got {direction!r}"
        )
    return graph.edges.select(stack(*_COLUMNS_BY_DIRECTION[direction]))


def adjacency_lists(graph: Graph, direction: Direction = "out") -> DataFrame:
    """Return the same rows as `neighbor_ids`, excluding empty lists.

    A hub's neighbours are range-partitioned by id, sorted in parallel and then concatenated.
    """
    incident_edges = _incident_edges(graph, direction)
    is_hub = graph.hubs.holds("id")
    sorted_neighbors = aliased_columns(neighbors="sort_array(collect_list(neighbor))")
    non_hub_lists = incident_edges.filter(~is_hub).groupBy("id").agg(*sorted_neighbors)
    if not graph.hubs:
        return non_hub_lists
    hub_edges = incident_edges.filter(is_hub).repartitionByRange("id", "neighbor")
    with_chunk_id = hub_edges.withColumn("chunk", F.spark_partition_id())
    chunks = store(with_chunk_id.groupBy("id", "chunk").agg(*sorted_neighbors)).rows
    concat_chunks_sql = (
        "flatten(sort_array(collect_list(struct(chunk, neighbors))).neighbors)"
    )
    return non_hub_lists.union(
        chunks.groupBy("id").agg(*aliased_columns(neighbors=concat_chunks_sql))
    )


def neighbor_ids(graph: Graph, direction: Direction = "out") -> DataFrame:
    """Return ``(id, neighbors)`` for every vertex, with adjacent ids in ascending order.

    Parallel edges produce duplicate ids, and a self-loop lists the vertex itself. Each list is
    one row, which Spark limits to 2 GB; use `neighbor_pages` for graphs with larger hubs.
    """
    adjacency = graph.vertex_ids.join(adjacency_lists(graph, direction), "id", "left")
    return adjacency.selectExpr("id", "coalesce(neighbors, array()) AS neighbors")


def neighbor_pages(graph: Graph, page_size: int = 1000) -> DataFrame:
    """Paginate each vertex's distinct neighbours as ``(id, page, pages, neighbors)``.

    A vertex with k neighbours gets ``ceil(k / page_size)`` pages, numbered from 0. Neighbours
    are assigned to pages by hash, so `page_size` is only an approximate upper bound.
    """
    if page_size < 1:
        raise ValueError(f"page_size must be at least 1, got {page_size}")
    links = graph.links
    page_counts = links.neighbor_counts().selectExpr(
        "id AS src", f"ceil(neighbors / {page_size}) pages"
    )
    return (
        links.hubs.join(symmetrize(links.rows), page_counts, "src")
        .selectExpr("src AS id", "pmod(xxhash64(dst), pages) AS page", "pages", "dst")
        .repartition("id", "page")
        .groupBy("id", "page", "pages")
        .agg(*aliased_columns(neighbors="sort_array(collect_list(dst))"))
    )


def neighbor_multiplicity(graph: Graph) -> DataFrame:
    """Return ``(id, neighbor, edges)``, where ``edges`` is 2 for a reciprocal link, otherwise 1."""
    symmetric_edges = symmetrize(to_undirected_links(graph.edges), "ways")
    return symmetric_edges.selectExpr(
        "src AS id", "dst AS neighbor", "bigint(ways) AS edges"
    )


def neighbor_counts(graph: Graph) -> DataFrame:
    """Return ``(id, neighbors)`` with the distinct neighbour count of every vertex."""
    neighbor_rows = union_by_name(neighbor_multiplicity(graph), graph.ids_beside_links)
    return neighbor_rows.groupBy("id").agg(
        *aliased_columns(neighbors="count(neighbor)")
    )


def ego_networks(graph: Graph, centers: DataFrame) -> DataFrame:
    """Return ``(center, src, dst)`` for edges among each ``id`` in `centers` and its neighbours."""
    ego_members = (
        graph.hubs.join(
            _incident_edges(graph, "either"),
            centers.select("id"),
            "id",
            "semi",
            by=["neighbor", F.spark_partition_id()],
        )
        .selectExpr("id AS center", "explode(array(id, neighbor)) AS member")
        .distinct()
    )
    outgoing_edges = graph.hubs.join(
        graph.distinct_edges, ego_members.toDF("center", "src"), "src"
    )
    ego_edges = graph.hubs.join(
        outgoing_edges, ego_members.toDF("center", "dst"), ["dst", "center"]
    )
    return ego_edges.select("center", "src", "dst")
