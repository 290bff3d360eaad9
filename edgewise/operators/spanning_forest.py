"""Minimum spanning forest using Boruvka's algorithm.

Each iteration selects every tree's minimum-weight link to another tree and merges the connected
trees. This at least halves the tree count. Only the minimum-weight link between each pair of trees
is retained for the next iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame

from edgewise.functions.expressions import aliased_columns
from edgewise.graph import Graph
from edgewise.links import Links
from edgewise.operators.components import find_component_roots
from edgewise.operators.paths import travelable_edges
from edgewise.plans.scratch import store_result


def minimum_spanning_forest(graph: Graph, weight: str = "weight") -> DataFrame:
    """Return the links of the minimum spanning forest as ``(a, b, weight)`` with ``a < b``.

    Direction is ignored, and a link's weight is the minimum finite weight of its edges. Ties are
    broken by the smaller endpoint ids.
    """
    edges = travelable_edges(graph.edges, weight)
    link_expr = "struct(weight, least(src, dst) AS a, greatest(src, dst) AS b) AS link"
    return store_result(
        lambda: _build_forest(edges.selectExpr("src", "dst", link_expr))
    ).rows


def _build_forest(edges: DataFrame) -> DataFrame:
    links = _min_links_between_trees(edges)
    forest = []
    while links.count or not forest:
        incident_links = links.rows.selectExpr(
            "explode(array(a, b)) AS tree", "struct(link, a, b) AS way"
        )
        min_links = incident_links.groupBy("tree").agg(*aliased_columns(way="min(way)"))
        selected_links = Links.store(min_links.select("way.*").distinct())
        forest.append(selected_links.rows.select("link.a", "link.b", "link.weight"))

        contracted = links.rows
        roots = find_component_roots(selected_links).rows
        for endpoint, root_column in (("a", "src"), ("b", "dst")):
            contracted = links.hubs.join(
                contracted, roots.toDF(endpoint, root_column), endpoint
            )
        links = _min_links_between_trees(contracted)
    return reduce(DataFrame.union, forest)


def _min_links_between_trees(edges: DataFrame) -> Links:
    """Return ``(a, b, link)`` with the minimum ``link`` per pair of trees ``src`` and ``dst``."""
    tree_pair = aliased_columns(a="least(src, dst)", b="greatest(src, dst)")
    return Links.store(
        edges.filter("src <> dst")
        .groupBy(*tree_pair)
        .agg(*aliased_columns(link="min(link)"))
    )
