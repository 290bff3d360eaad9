"""Jobs that analyze each account's one- and two-hop neighborhood."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.expressions import is_finite
from edgewise.jobs.inputs import (
    WITH_ACCOUNTS,
    load_account_graph,
    load_link_graph,
    load_topics,
)
from edgewise.operators import labels, messages, neighbors, suggestions
from edgewise.sources.tables import LANDMARKS


def neighbor_ids(
    spark: SparkSession, data_dir: str, direction: str = "out"
) -> DataFrame:
    """List each account's neighbor ids, including duplicates."""
    return neighbors.neighbor_ids(load_account_graph(spark, data_dir), direction)


NEIGHBOR_IDS_SQL = f"""{WITH_ACCOUNTS}
SELECT id, coalesce(list(dst ORDER BY dst) FILTER (dst IS NOT NULL), []) AS neighbors
FROM vertices LEFT JOIN edge_rows ON id = src GROUP BY id"""


def neighbor_pages(
    spark: SparkSession, data_dir: str, page_size: int = 1000
) -> DataFrame:
    """Paginate each account's distinct neighbors to bound the row size for hubs."""
    return neighbors.neighbor_pages(load_link_graph(spark, data_dir), page_size)


def neighbor_multiplicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct directed edges (one or two) between each account and each neighbor."""
    return neighbors.neighbor_multiplicity(load_link_graph(spark, data_dir))


NEIGHBOR_MULTIPLICITY_SQL = (
    f"{WITH_ACCOUNTS} SELECT id, neighbor, ways AS edges FROM neighbors"
)


def neighbor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's distinct neighbors, ignoring direction."""
    return neighbors.neighbor_counts(load_account_graph(spark, data_dir))


NEIGHBOR_COUNTS_SQL = f"""{WITH_ACCOUNTS}
SELECT id, count(neighbor) AS neighbors FROM vertices LEFT JOIN neighbors USING (id) GROUP BY id"""


def aggregate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the score gaps between each account and its higher-scoring neighbors."""
    src = F.col("src_attr.score")
    dst = F.col("dst_attr.score")
    both_finite = is_finite(src) & is_finite(dst)
    return messages.aggregate_messages(
        load_account_graph(spark, data_dir, "score").merge_edges(),
        to_src=F.when(both_finite & (dst > src), dst - src),
        to_dst=F.when(both_finite & (src > dst), src - dst),
        combine={
            "messages": "count(1)",
            "total_gap": "sum(message)",
            "max_gap": "max(message)",
        },
    )


AGGREGATE_MESSAGES_SQL = f"""{WITH_ACCOUNTS}
SELECT if(s.score < d.score, src, dst) AS id, count(*) AS messages,
       sum(abs(s.score - d.score)) AS total_gap, max(abs(s.score - d.score)) AS max_gap
FROM edges JOIN graph_vertices s ON s.id = src JOIN graph_vertices d ON d.id = dst
WHERE isfinite(s.score) AND isfinite(d.score) AND s.score <> d.score GROUP BY 1"""


def neighbor_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram of neighbor topics for each account."""
    return labels.neighbor_label_counts(
        load_link_graph(spark, data_dir), load_topics(spark, data_dir)
    )


NEIGHBOR_LABEL_COUNTS_SQL = f"""{WITH_ACCOUNTS}
SELECT n.id, label, sum(ways)::BIGINT AS votes
FROM neighbors n JOIN topics t ON t.id = n.neighbor GROUP BY ALL"""


def neighbor_label_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent topic among each account's neighbors."""
    return labels.neighbor_label_mode(
        load_link_graph(spark, data_dir), load_topics(spark, data_dir)
    )


NEIGHBOR_LABEL_MODE_SQL = f"""
SELECT id, first(label ORDER BY votes DESC, label) AS label,
       max(votes) AS votes, sum(votes)::BIGINT AS total_votes
FROM ({NEIGHBOR_LABEL_COUNTS_SQL}) GROUP BY id"""


def ego_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subgraph induced by each landmark and its neighbors."""
    networks = neighbors.ego_networks(
        load_link_graph(spark, data_dir), LANDMARKS.read(spark, data_dir)
    )
    return networks.withColumnRenamed("center", "landmark")


EGO_NETWORKS_SQL = f"""{WITH_ACCOUNTS},
circles AS (
    SELECT DISTINCT id AS landmark, unnest([id, neighbor]) AS member
    FROM landmarks LEFT JOIN neighbors USING (id))
SELECT s.landmark, src, dst
FROM edges JOIN circles s ON s.member = src
SEMI JOIN circles d ON d.member = dst AND d.landmark = s.landmark"""


def link_candidates(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Suggest new links for each account, ranked by the number of two-hop paths."""
    return suggestions.link_candidates(load_link_graph(spark, data_dir), k)


LINK_CANDIDATES_SQL = f"""{WITH_ACCOUNTS},
two_steps AS (
    SELECT x.src, y.dst, count(*) AS paths
    FROM edges x JOIN edges y ON x.dst = y.src WHERE x.src <> y.dst GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY src ORDER BY paths DESC, dst)::INT AS rank
FROM two_steps ANTI JOIN edges USING (src, dst) QUALIFY rank <= 10"""
