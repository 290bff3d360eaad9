"""Vertex-pair tables that define pairwise similarity, computed for many small graphs.

The input is ``(group, src, dst)`` rows, one graph per value of the group column. Each
result is inherently quadratic in the size of a graph. These tables are intended for
inspecting small graphs; the SimRank operators never materialize them.
"""

from pyspark.sql import DataFrame

from edgewise.functions.expressions import aliased_columns
from edgewise.graph import NON_NULL_ENDPOINTS
from edgewise.plans.loops import choose_partition_count
from edgewise.plans.scratch import store

_BLOCK_ROWS = 128


def vertex_pairs(edges: DataFrame, group: str) -> DataFrame:
    """Return each graph's initial similarity matrix (the identity) as ``(group, a, b, score)``."""
    vertices = _deduplicate_edges(edges, group).selectExpr(
        group, "explode(array(src, dst)) AS id"
    )
    return _cross_join_within_groups(vertices.distinct(), group).selectExpr(
        group, "x.id AS a", "y.id AS b", "double(x.id = y.id) AS score"
    )


def degree_products(edges: DataFrame, group: str) -> DataFrame:
    """Return in-degree products as ``(group, a, b, product)`` for vertices with incoming edges."""
    degrees = (
        _deduplicate_edges(edges, group)
        .groupBy(group, "dst")
        .agg(*aliased_columns(degree="count(1)"))
    )
    return _cross_join_within_groups(degrees, group).selectExpr(
        group, "x.dst AS a", "y.dst AS b", "x.degree * y.degree AS product"
    )


def pair_graph(edges: DataFrame, group: str) -> DataFrame:
    """Return ``(group, i, j, a, b)``: an edge from pair (i, j) to (a, b) if i -> a and j -> b."""
    return _cross_join_within_groups(
        _deduplicate_edges(edges, group), group
    ).selectExpr(group, "x.src AS i", "y.src AS j", "x.dst AS a", "y.dst AS b")


def _deduplicate_edges(edges: DataFrame, group: str) -> DataFrame:
    return edges.filter(NON_NULL_ENDPOINTS).select(group, "src", "dst").distinct()


def _cross_join_within_groups(df: DataFrame, group: str) -> DataFrame:
    """Return ``(group, x, y)`` for all ordered pairs of each group's distinct rows.

    Each group is hashed into blocks of about `_BLOCK_ROWS` rows. Each pair of blocks forms a
    tile that can be exploded independently, which distributes a large group across tasks.
    """
    fields = ", ".join(column for column in df.columns if column != group)
    stored = store(df)
    group_counts = stored.rows.groupBy(group).agg(*aliased_columns(size="count(1)"))
    group_sizes = store(group_counts, pairs="coalesce(sum(double(size) * size), 0)")
    block_counts = group_sizes.rows.selectExpr(
        group, f"ceil(size / {_BLOCK_ROWS}) AS blocks"
    )
    blocks = (
        stored.hot_keys(group)
        .join(stored.rows, block_counts, group)
        .groupBy(
            group, "blocks", *aliased_columns(block=f"pmod(xxhash64({fields}), blocks)")
        )
        .agg(*aliased_columns(items=f"collect_list(struct({fields}))"))
        .selectExpr(
            group, "block", "explode(sequence(0, blocks - 1)) AS partner", "items"
        )
    )
    join_keys = [group, "tile_x", "tile_y"]
    num_partitions = choose_partition_count(
        df.sparkSession, int(group_sizes.metrics["pairs"])
    )
    left_blocks = blocks.toDF(group, "tile_x", "tile_y", "xs").repartition(
        num_partitions, *join_keys
    )
    right_blocks = blocks.toDF(group, "tile_y", "tile_x", "ys").repartition(
        num_partitions, *join_keys
    )
    return (
        left_blocks.join(right_blocks.hint("merge"), join_keys)
        .selectExpr(group, "explode(xs) AS x", "ys")
        .selectExpr(group, "x", "explode(ys) AS y")
    )
