"""Community detection and connectivity jobs for the account graph."""

import logging

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.inputs import (
    WITH_ACCOUNTS,
    load_account_graph,
    load_link_graph,
    load_topics,
)
from edgewise.jobs.triangles import CLUSTERING_TABLES
from edgewise.operators import (
    communities,
    components,
    cores,
    labels,
    modularity,
    profile,
    strong_components,
)
from edgewise.operators.labels import DEFAULT_ROUNDS
from edgewise.plans.scratch import new_scratch_path, store

log = logging.getLogger(__name__)

WITH_COMMUNITIES = f"""{WITH_ACCOUNTS},
ballots AS (SELECT * FROM neighbors UNION ALL SELECT id, id, 0 FROM vertices),
history(round, id, label) AS (
    SELECT 0, id, id FROM vertices
    UNION ALL
    SELECT round + 1, id, first(label ORDER BY votes DESC, label) FROM (
        SELECT round, b.id, label, sum(ways) AS votes
        FROM ballots b JOIN history h ON h.id = b.neighbor WHERE round < 10 GROUP BY ALL)
    GROUP BY ALL),
communities AS (SELECT id, label FROM history WHERE round = 10),
labelled_edges AS (
    SELECT src, dst, s.label AS src_label, d.label AS dst_label
    FROM edges JOIN communities s ON s.id = src JOIN communities d ON d.id = dst)"""


def label_propagation(
    spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Detect communities by repeatedly assigning each account its neighbours' most common label."""
    return labels.label_propagation(load_account_graph(spark, data_dir), rounds)


LABEL_PROPAGATION_SQL = f"{WITH_COMMUNITIES} SELECT * FROM communities"


def label_propagation_rounds(
    spark: SparkSession,
    data_dir: str,
    rounds: int = DEFAULT_ROUNDS,
    output: str | None = None,
) -> DataFrame:
    """Run label propagation, checkpointing each round so that an interrupted run can resume."""
    path = output or new_scratch_path(spark, "labels")
    return labels.label_propagation_rounds(
        load_account_graph(spark, data_dir), path, rounds
    )


LABEL_PROPAGATION_ROUNDS_SQL = (
    f"{WITH_COMMUNITIES} SELECT * FROM history WHERE round > 0"
)


def community_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's size, conductance and modularity contribution."""
    graph = load_account_graph(spark, data_dir)
    return communities.community_summary(graph, labels.label_propagation(graph))


COMMUNITY_SUMMARY_SQL = f"""{WITH_COMMUNITIES},
edge_ends AS (
    SELECT unnest([src_label, dst_label]) AS label, src_label = dst_label AS inside
    FROM labelled_edges WHERE src <> dst),
totals AS (
    SELECT label, members, count(inside) AS volume, (SELECT count(*) FROM edge_ends) AS whole,
           count(*) FILTER (inside) // 2 AS internal_edges,
           count(*) FILTER (NOT inside) AS boundary_edges
    FROM (SELECT label, count(*) AS members FROM communities GROUP BY label)
    LEFT JOIN edge_ends USING (label) GROUP BY label, members)
SELECT label, members, internal_edges, boundary_edges,
       boundary_edges / nullif(least(volume, whole - volume), 0) AS conductance,
       2 * internal_edges / nullif(whole, 0) - pow(volume / nullif(whole, 0), 2) AS modularity
FROM totals"""


def community_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract each community to a single vertex and count the edges per pair of communities."""
    graph = load_link_graph(spark, data_dir)
    return communities.community_graph(graph, labels.label_propagation(graph))


COMMUNITY_GRAPH_SQL = f"""{WITH_COMMUNITIES}
SELECT src_label, dst_label, count(*) AS edges FROM labelled_edges GROUP BY ALL"""


def vertex_profile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each account's degrees, triangle count, clustering coefficient and community."""
    path = output or new_scratch_path(spark, "profile")
    profile.vertex_profile(load_account_graph(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


VERTEX_PROFILE_SQL = f"""{WITH_COMMUNITIES}, {CLUSTERING_TABLES}
SELECT id, (SELECT count(*) FROM edges WHERE src = id) AS out_degree,
       (SELECT count(*) FROM edges WHERE dst = id) AS in_degree,
       triangles, coefficient, label AS community
FROM clustering JOIN communities USING (id)"""


def known_label_propagation(
    spark: SparkSession, data_dir: str, rounds: int = DEFAULT_ROUNDS
) -> DataFrame:
    """Propagate topic labels from labelled seed accounts to the rest of the graph."""
    graph = load_account_graph(spark, data_dir)
    return labels.spread_known_labels(graph, load_topics(spark, data_dir), rounds)


KNOWN_LABEL_PROPAGATION_SQL = f"""{WITH_ACCOUNTS},
history(round, id, label, known) AS (
    SELECT 0, id, label, label IS NOT NULL FROM vertices LEFT JOIN topics USING (id)
    UNION ALL
    SELECT round + 1, id, if(known, label, coalesce(winner, label)), known
    FROM history LEFT JOIN (
        SELECT id, first(label ORDER BY votes DESC, label) AS winner FROM (
            SELECT n.id, label, sum(ways) AS votes
            FROM neighbors n JOIN history h ON h.id = n.neighbor
            WHERE label IS NOT NULL GROUP BY ALL)
        GROUP BY id) USING (id)
    WHERE round < 10)
SELECT id, label, known FROM history WHERE round = 10"""


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components, ignoring edge direction."""
    return components.connected_components(load_account_graph(spark, data_dir))


CONNECTED_COMPONENTS_SQL = f"""{WITH_ACCOUNTS},
smallest(id, component) USING KEY (id) AS (
    SELECT id, id FROM vertices
    UNION ALL
    SELECT n.neighbor, min(s.component)
    FROM smallest s JOIN neighbors n USING (id) JOIN recurring.smallest old ON old.id = n.neighbor
    WHERE s.component < old.component GROUP BY n.neighbor)
SELECT id, component, count(*) OVER (PARTITION BY component) AS size FROM smallest"""


def strongly_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components: groups of mutually reachable accounts."""
    return strong_components.strongly_connected_components(
        load_account_graph(spark, data_dir)
    )


def modularity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect connected communities by optimizing modularity, and log the final score."""
    graph = load_account_graph(spark, data_dir)
    assignments = store(modularity.modularity_communities(graph)).rows
    summary = communities.community_summary(graph, assignments.toDF("id", "label"))
    log.info("modularity: %s", summary.groupBy().sum("modularity").first()[0])
    return assignments


def k_core(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the k-core: the maximal subgraph in which every account has at least `k` neighbours."""
    return cores.k_core(load_link_graph(spark, data_dir), k)


K_CORE_SQL = f"""{WITH_ACCOUNTS},
peeled(pass, id, neighbor) AS (
    SELECT 0, id, neighbor FROM neighbors
    UNION ALL
    SELECT pass + 1, if(weakest < 5, NULL, id), neighbor FROM (
        SELECT *, least(count(*) OVER (PARTITION BY id),
                        count(*) OVER (PARTITION BY neighbor)) AS weakest
        FROM peeled WHERE id IS NOT NULL)
    QUALIFY min(weakest) OVER () < 5)
SELECT id, count(*) AS core_neighbors
FROM peeled WHERE id IS NOT NULL AND pass = (SELECT max(pass) FROM peeled) GROUP BY id"""


def k_truss(spark: SparkSession, data_dir: str, min_support: int = 2) -> DataFrame:
    """Find the k-truss: the maximal subgraph with each edge in at least `min_support` triangles."""
    return cores.k_truss(load_link_graph(spark, data_dir), min_support)


K_TRUSS_SQL = f"""{WITH_ACCOUNTS}, {CLUSTERING_TABLES},
peeled(pass, triangle, a, b) AS (
    SELECT 0, list_sort([id, x, y]), least(x, y), greatest(x, y) FROM corners
    UNION ALL
    SELECT pass + 1, if(min(support) OVER (PARTITION BY triangle) < 2, NULL, triangle), a, b FROM (
        SELECT *, count(*) OVER (PARTITION BY a, b) AS support
        FROM peeled WHERE triangle IS NOT NULL)
    QUALIFY min(support) OVER () < 2)
SELECT a, b, count(*) AS support
FROM peeled WHERE triangle IS NOT NULL AND pass = (SELECT max(pass) FROM peeled) GROUP BY a, b"""
