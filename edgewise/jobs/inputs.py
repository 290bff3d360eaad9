"""Loaders for the jobs' input graphs, with equivalent SQL CTEs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from edgewise.graph import Graph
from edgewise.operators.labels import known_labels
from edgewise.sources import tables

SOURCE_VERTEX = 1


def load_link_graph(spark: SparkSession, data_dir: str, *attributes: str) -> Graph:
    """Load the account links with the given edge `attributes`. Only endpoints become vertices."""
    return Graph.from_edges(tables.GRAPH_EDGES.read(spark, data_dir, *attributes))


def load_account_graph(
    spark: SparkSession, data_dir: str, *attributes: str, of_links: Sequence[str] = ()
) -> Graph:
    """Load the link graph, including all registered accounts and their given `attributes`.

    The vertex table is optional when no vertex attributes are requested.
    """
    edges = tables.GRAPH_EDGES.read(spark, data_dir, *of_links)
    if not attributes and not tables.GRAPH_VERTICES.folder(spark, data_dir).exists():
        return Graph.from_edges(edges)
    vertices = tables.GRAPH_VERTICES.read(spark, data_dir, *attributes)
    return Graph.from_edges(edges, vertices.select("id", *attributes))


def load_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one ``(id, label)`` row for each account with a known topic."""
    return known_labels(tables.VERTEX_LABELS.read(spark, data_dir))


WITH_ACCOUNTS = """
WITH RECURSIVE
edge_rows AS (SELECT * FROM graph_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
edges AS (SELECT DISTINCT src, dst FROM edge_rows),
ends AS (SELECT DISTINCT unnest([src, dst]) AS id FROM edges),
vertices AS (SELECT DISTINCT id FROM (SELECT id FROM ends UNION ALL SELECT id FROM graph_vertices)),
neighbors AS (
    SELECT id, neighbor, count(*) AS ways
    FROM (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS neighbor FROM edges)
    WHERE id <> neighbor GROUP BY ALL),
topics AS (SELECT id, min(label) AS label FROM vertex_labels WHERE label IS NOT NULL GROUP BY id)"""


def load_route_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the routing network, with a ``weight`` on each edge."""
    return Graph.from_edges(tables.WEIGHTED_EDGES.read(spark, data_dir))


WITH_ROUTES = """
WITH RECURSIVE
edge_rows AS (SELECT * FROM weighted_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
edges AS (
    SELECT src, dst, min(weight) AS weight FROM edge_rows WHERE isfinite(weight) GROUP BY ALL),
vertices AS (SELECT DISTINCT unnest([src, dst]) AS id FROM edge_rows)"""


def load_page_graph(spark: SparkSession, data_dir: str) -> Graph:
    """Load the page links of all sites as a single graph."""
    return Graph.from_edges(tables.SITE_LINKS.read(spark, data_dir))


WITH_PAGES = """
WITH RECURSIVE
site_edges AS (SELECT DISTINCT site_id, src, dst FROM site_links WHERE dst IS NOT NULL),
edges AS (SELECT DISTINCT src, dst FROM site_edges),
vertices AS (SELECT DISTINCT unnest([src, dst]) AS id FROM edges)"""
