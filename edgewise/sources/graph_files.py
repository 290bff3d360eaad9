"""Graphs stored as Parquet: ``vertices``, ``edges`` and ``rejected`` under one folder."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from edgewise.graph import NON_NULL_ENDPOINTS, Graph
from edgewise.sources.folders import Folder


def ingest_edges(
    df: DataFrame, path: str, defaults: Mapping[str, Any] | None = None
) -> Graph:
    """Write raw ``(src, dst)`` rows as a graph in a new folder, then load and return it.

    Parallel edges are merged, with their count as ``multiplicity``. Every endpoint becomes
    a vertex with the attributes in `defaults`. Rows with a null endpoint go to ``rejected``.
    """
    spark = df.sparkSession
    merged = Graph.from_edges(df).merge_edges(multiplicity="count(1)").edges
    Folder(spark, path).require_absent()
    df.filter(f"NOT ({NON_NULL_ENDPOINTS})").write.parquet(f"{path}/rejected")
    merged.write.parquet(f"{path}/edges")
    edges = spark.read.schema(merged.schema).parquet(f"{path}/edges")
    Graph.from_edges(edges, defaults=defaults).vertices.write.parquet(
        f"{path}/vertices"
    )
    return read_graph(spark, path)


def write_graph(graph: Graph, path: str) -> None:
    """Write a graph's edges and vertices unchanged to a new folder."""
    Folder(graph.edges.sparkSession, path).require_absent()
    graph.edges.write.parquet(f"{path}/edges")
    graph.vertices.write.parquet(f"{path}/vertices")


def read_graph(spark: SparkSession, path: str) -> Graph:
    """Load a graph written by `ingest_edges` or `write_graph`."""
    return Graph(
        spark.read.parquet(f"{path}/vertices"), spark.read.parquet(f"{path}/edges")
    )
