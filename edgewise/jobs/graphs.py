"""Jobs that build, transform and write graphs."""

from pyspark.sql import DataFrame, SparkSession

from edgewise import graph as graphs
from edgewise.functions.draws import DEFAULT_SEED
from edgewise.jobs.inputs import (
    SOURCE_VERTEX,
    WITH_ACCOUNTS,
    load_account_graph,
    load_link_graph,
    load_topics,
)
from edgewise.operators.changes import EdgeTable
from edgewise.plans.scratch import new_scratch_path
from edgewise.sources.graph_files import ingest_edges
from edgewise.sources.tables import EDGE_CHANGES, GRAPH_EDGES, WEIGHTED_EDGES


def graph_from_edges(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the raw edge log as a graph, quarantining invalid rows, and return its vertices."""
    raw_edges = GRAPH_EDGES.read(spark, data_dir)
    return ingest_edges(
        raw_edges, output or new_scratch_path(spark, "graph"), {"attr": True}
    ).vertices


GRAPH_FROM_EDGES_SQL = f"{WITH_ACCOUNTS} SELECT id, true AS attr FROM ends"


def union_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ``graph_edges`` and ``weighted_edges`` into one multigraph, keeping duplicates."""
    sources = {
        table.name: table.read(spark, data_dir)
        for table in (GRAPH_EDGES, WEIGHTED_EDGES)
    }
    return graphs.union_edges(spark, sources)


UNION_EDGES_SQL = """
SELECT * FROM (
    SELECT src, dst, 'graph_edges' AS origin FROM graph_edges
    UNION ALL SELECT src, dst, 'weighted_edges' FROM weighted_edges)
WHERE src IS NOT NULL AND dst IS NOT NULL"""


def merge_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parallel edges, keeping the attributes of one edge per ``(src, dst)`` pair."""
    return load_link_graph(spark, data_dir).merge_edges().edges


def edge_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge parallel edges, recording their count as ``multiplicity``."""
    return load_link_graph(spark, data_dir).merge_edges(multiplicity="count(1)").edges


EDGE_MULTIPLICITY_SQL = f"""{WITH_ACCOUNTS}
SELECT src, dst, count(*) AS multiplicity FROM edge_rows GROUP BY ALL"""


def apply_edge_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, batch: int = 1
) -> DataFrame:
    """Load the edges into a table, merge the change feed into it, and return the result.

    Rerunning on the same directory is idempotent, even after an interrupted run. To merge
    a later feed into the table, pass the next `batch` number.
    """
    table = EdgeTable(spark, output or new_scratch_path(spark, "edges"))
    table.load(GRAPH_EDGES.read(spark, data_dir, "strength"))
    table.apply(batch, EDGE_CHANGES.read(spark, data_dir))
    return table.edges()


LAST_CHANGES = """
SELECT src, dst, op = 'put' AS present, if(op = 'put', strength, NULL) AS strength,
       changed_at, change_id
FROM edge_changes
WHERE src IS NOT NULL AND dst IS NOT NULL AND changed_at IS NOT NULL AND op IN ('put', 'delete')
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1"""

APPLY_EDGE_CHANGES_SQL = f"""{WITH_ACCOUNTS}, last_changes AS ({LAST_CHANGES})
SELECT src, dst, strength, changed_at FROM last_changes WHERE present
UNION ALL
SELECT src, dst, max(strength), NULL
FROM edge_rows ANTI JOIN last_changes USING (src, dst) GROUP BY src, dst"""


def map_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize each account's label and distance for the iterative jobs."""
    initial_distance = f"if(id = {SOURCE_VERTEX}, 0D, double('inf'))"
    graph = load_account_graph(spark, data_dir, "kind")
    return graph.map_vertices(label="id", distance=initial_distance).vertices


MAP_VERTICES_SQL = f"""{WITH_ACCOUNTS}
SELECT id, kind, id AS label, if(id = {SOURCE_VERTEX}, 0, 'inf'::DOUBLE) AS distance
FROM vertices LEFT JOIN graph_vertices USING (id)"""


def map_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each edge's integer strength to a floating-point weight."""
    weighted_graph = load_link_graph(spark, data_dir, "strength").map_edges(
        weight="double(strength)"
    )
    return weighted_graph.edges.select("src", "dst", "weight")


MAP_EDGES_SQL = (
    f"{WITH_ACCOUNTS} SELECT src, dst, strength::DOUBLE AS weight FROM edge_rows"
)


def subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep edges with ``strength >= 2`` between accounts of the same kind.

    Each account left isolated is returned as a single row with a null ``dst``.
    """
    graph = load_account_graph(spark, data_dir, "kind", of_links=["strength"])
    filtered_graph = graph.subgraph("strength >= 2 AND src_attr.kind = dst_attr.kind")
    edges = filtered_graph.edges.select("src", "dst", "strength")
    return edges.unionByName(
        filtered_graph.isolated_vertices().toDF("src"), allowMissingColumns=True
    )


SUBGRAPH_SQL = f"""{WITH_ACCOUNTS},
kept AS (
    SELECT src, dst, strength
    FROM edge_rows JOIN graph_vertices s ON s.id = src JOIN graph_vertices d ON d.id = dst
    WHERE strength >= 2 AND s.kind = d.kind)
SELECT * FROM kept
UNION ALL
SELECT id, NULL, NULL FROM vertices WHERE id NOT IN (SELECT unnest([src, dst]) FROM kept)"""


def sample_edges(
    spark: SparkSession, data_dir: str, p: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of the distinct edges."""
    return load_link_graph(spark, data_dir).sample_edges(p, seed).distinct_edges


def drop_self_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove edges from an account to itself."""
    return load_link_graph(spark, data_dir).drop_self_loops().edges


DROP_SELF_LOOPS_SQL = (
    "SELECT src, dst, strength, seen_at FROM graph_edges WHERE src <> dst"
)


def join_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each account with its topic label, defaulting to 'unknown'."""
    graph = load_account_graph(spark, data_dir, "kind")
    return graph.join_vertices(load_topics(spark, data_dir), label="unknown").vertices


JOIN_VERTICES_SQL = f"""{WITH_ACCOUNTS}
SELECT id, kind, coalesce(label, 'unknown') AS label
FROM vertices LEFT JOIN graph_vertices USING (id) LEFT JOIN topics USING (id)"""


def triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with the name and kind of its source and destination accounts."""
    attributes = ("name", "kind")
    attribute_exprs = [
        f"{endpoint}_attr.{name} AS {endpoint}_{name}"
        for endpoint in ("src", "dst")
        for name in attributes
    ]
    graph = load_account_graph(spark, data_dir, *attributes, of_links=["strength"])
    return graph.triplets().selectExpr("src", "dst", "strength", *attribute_exprs)


TRIPLETS_SQL = f"""{WITH_ACCOUNTS}
SELECT src, dst, strength,
       s.name AS src_name, s.kind AS src_kind, d.name AS dst_name, d.kind AS dst_kind
FROM edge_rows LEFT JOIN graph_vertices s ON s.id = src LEFT JOIN graph_vertices d ON d.id = dst"""
