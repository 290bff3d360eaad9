"""Jobs that compute triangle counts and clustering coefficients on the account graph."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.draws import DEFAULT_SEED
from edgewise.jobs.inputs import WITH_ACCOUNTS, load_account_graph, load_link_graph
from edgewise.operators import clustering, triangles

CLUSTERING_TABLES = """
sizes AS (
    SELECT id, count(neighbor) AS k, nullif(k * (k - 1), 0) AS pairs,
           if(id IN (SELECT src FROM edges WHERE src = dst), sum(ways), 0) AS from_loop
    FROM vertices LEFT JOIN neighbors USING (id) GROUP BY id),
uphill AS (
    SELECT n.* FROM neighbors n JOIN sizes x ON x.id = n.id JOIN sizes y ON y.id = n.neighbor
    WHERE (x.k, x.id) < (y.k, y.id)),
triangles AS (
    SELECT x.id AS u, y.id AS v, y.neighbor AS w, x.ways AS uv, z.ways AS uw, y.ways AS vw
    FROM uphill x JOIN uphill y ON y.id = x.neighbor
    JOIN uphill z ON z.id = x.id AND z.neighbor = y.neighbor),
corners AS (
    SELECT unnest([u, v, w]) AS id, unnest([v, u, u]) AS x, unnest([w, w, v]) AS y,
           unnest([uv, uv, uw]) AS to_x, unnest([uw, vw, vw]) AS to_y,
           unnest([vw, uw, uv]) AS opposite
    FROM triangles),
clustering AS (
    SELECT id, k, pairs, count(x) AS triangles,
           coalesce((coalesce(sum(to_x * to_y), 0) + from_loop) / pairs, 0) AS coefficient,
           coalesce(sum(opposite) / pairs, 0) AS directed,
           coalesce(2 * count(x) / pairs, 0) AS undirected
    FROM sizes LEFT JOIN corners USING (id) GROUP BY id, k, pairs, from_loop)"""

WITH_CLUSTERING = f"{WITH_ACCOUNTS}, {CLUSTERING_TABLES}"


def triangle_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles exactly, ignoring direction."""
    return triangles.triangle_count(load_link_graph(spark, data_dir))


TRIANGLE_COUNT_SQL = f"{WITH_CLUSTERING} SELECT count(*) AS triangles FROM triangles"


def triangles_per_vertex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the triangles that each account belongs to."""
    return triangles.triangles_per_vertex(load_account_graph(spark, data_dir))


TRIANGLES_PER_VERTEX_SQL = f"{WITH_CLUSTERING} SELECT id, triangles FROM clustering"


def triangle_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every triangle with its number of reciprocal links."""
    return triangles.triangle_list(load_link_graph(spark, data_dir))


TRIANGLE_LIST_SQL = f"""{WITH_CLUSTERING}
SELECT least(u, v, w) AS a, list_sort([u, v, w])[2] AS b, greatest(u, v, w) AS c,
       (uv = 2)::INT + (uw = 2)::INT + (vw = 2)::INT AS two_way_sides
FROM triangles"""


def triangle_estimate(
    spark: SparkSession, data_dir: str, p: float = 0.5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate the number of triangles from a sample of the directed edges."""
    return triangles.triangle_estimate(load_link_graph(spark, data_dir), p, seed)


def triangle_estimate_undirected(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute unbiased triangle count estimates at three sampling rates."""
    graph = load_link_graph(spark, data_dir)
    return triangles.triangle_estimate_undirected(
        graph, [0.1, 0.25, 0.5], seed
    ).selectExpr(
        "int(round(100 * rate)) AS rate_percent", "sampled_triangles", "estimate"
    )


def common_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the common neighbors of each edge's endpoints."""
    return triangles.common_neighbors(load_link_graph(spark, data_dir))


COMMON_NEIGHBORS_SQL = f"""{WITH_CLUSTERING},
shared AS (
    SELECT id, unnest([x, y]) AS src, unnest([y, x]) AS dst,
           unnest([to_x, to_y]) AS to_src, unnest([to_y, to_x]) AS to_dst
    FROM corners)
SELECT src, dst, count(id) AS common, coalesce(sum(to_src), 0)::BIGINT AS src_weight,
       coalesce(sum(to_dst), 0)::BIGINT AS dst_weight
FROM edges LEFT JOIN shared USING (src, dst) WHERE src <> dst GROUP BY ALL"""


def clustering_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's clustering coefficient, counting reciprocal links twice."""
    return clustering.clustering_coefficient(load_account_graph(spark, data_dir))


CLUSTERING_COEFFICIENT_SQL = f"{WITH_CLUSTERING} SELECT id, coefficient FROM clustering"


def clustering_textbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standard local clustering coefficients, for comparison with published results."""
    coefficients = clustering.local_clustering(load_account_graph(spark, data_dir))
    return coefficients.select("id", "directed", "undirected")


CLUSTERING_TEXTBOOK_SQL = (
    f"{WITH_CLUSTERING} SELECT id, directed, undirected FROM clustering"
)


def clustering_by_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the clustering coefficients by neighbor count."""
    return clustering.clustering_by_degree(load_account_graph(spark, data_dir))


CLUSTERING_BY_DEGREE_SQL = f"""{WITH_CLUSTERING}
SELECT k AS neighbors, count(*) AS vertices,
       avg(coefficient) AS mean_coefficient, max(coefficient) AS max_coefficient
FROM clustering GROUP BY k"""


def global_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clustering metrics for the whole graph."""
    return clustering.global_clustering(load_account_graph(spark, data_dir))


GLOBAL_CLUSTERING_SQL = f"""{WITH_CLUSTERING}
SELECT coalesce(sum(pairs) // 2, 0)::BIGINT AS wedges,
       (SELECT count(*) FROM triangles) AS triangles,
       coalesce(2 * sum(clustering.triangles) / sum(pairs), 0) AS transitivity,
       coalesce(avg(undirected), 0) AS mean_clustering
FROM clustering"""


def approx_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every account's undirected coefficient without listing all triangles."""
    return clustering.approx_clustering(load_account_graph(spark, data_dir))
