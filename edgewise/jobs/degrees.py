"""Jobs that compute vertex counts, edge counts and degree statistics."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.jobs.inputs import WITH_ACCOUNTS, load_account_graph, load_link_graph
from edgewise.operators import degrees
from edgewise.sources.tables import GRAPH_EDGES, GRAPH_VERTICES

WITH_DEGREES = f"""{WITH_ACCOUNTS},
directions AS (SELECT unnest(['out', 'in']) AS direction),
degrees AS (
    SELECT id, direction, count(*) AS degree
    FROM (SELECT unnest([src, dst]) AS id, unnest(['out', 'in']) AS direction FROM edges)
    GROUP BY ALL)"""


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of accounts with each out-degree, sorted by ascending degree."""
    return degrees.degree_distribution(load_account_graph(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""{WITH_DEGREES}
SELECT degree, count(*) AS vertices, count(*) / (SELECT count(*) FROM vertices) AS fraction
FROM degrees WHERE direction = 'out' GROUP BY degree ORDER BY degree"""


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's out-degree and in-degree."""
    return degrees.vertex_degrees(load_link_graph(spark, data_dir))


VERTEX_DEGREES_SQL = f"{WITH_DEGREES} SELECT * FROM degrees"


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's distinct outgoing edges."""
    return degrees.out_degrees(load_link_graph(spark, data_dir))


OUT_DEGREES_SQL = (
    f"{WITH_DEGREES} SELECT id, degree FROM degrees WHERE direction = 'out'"
)


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's distinct incoming edges."""
    return degrees.in_degrees(load_link_graph(spark, data_dir))


IN_DEGREES_SQL = f"{WITH_DEGREES} SELECT id, degree FROM degrees WHERE direction = 'in'"


def vertex_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts that appear in the vertex table or as an edge endpoint."""
    return load_account_graph(spark, data_dir).vertex_count()


VERTEX_COUNT_SQL = f"{WITH_ACCOUNTS} SELECT count(*) AS vertices FROM vertices"


def degree_assortativity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree assortativity: the correlation between source and destination degrees."""
    return degrees.degree_assortativity(load_link_graph(spark, data_dir))


DEGREE_ASSORTATIVITY_SQL = f"""{WITH_DEGREES}
SELECT x.direction AS src_degree, y.direction AS dst_degree, (
    SELECT nullif(corr(coalesce(s.degree, 0), coalesce(d.degree, 0)), 'nan'::DOUBLE)
    FROM edges
    LEFT JOIN (SELECT * FROM degrees WHERE direction = x.direction) s ON s.id = src
    LEFT JOIN (SELECT * FROM degrees WHERE direction = y.direction) d ON d.id = dst) AS correlation
FROM directions x, directions y"""


def degree_lognormal_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-normal distribution to the degrees, for comparison with the random graph."""
    return degrees.degree_lognormal_fit(load_link_graph(spark, data_dir))


DEGREE_LOGNORMAL_FIT_SQL = f"""{WITH_DEGREES}
SELECT direction, count(id) AS vertices, avg(ln(degree)) AS mu, stddev_pop(ln(degree)) AS sigma
FROM directions LEFT JOIN degrees USING (direction) GROUP BY direction"""


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report vertex and edge counts along with data quality metrics."""
    vertices = GRAPH_VERTICES.read(spark, data_dir)
    return degrees.graph_summary(GRAPH_EDGES.read(spark, data_dir), vertices)


GRAPH_SUMMARY_SQL = f"""{WITH_ACCOUNTS}
SELECT (SELECT count(*) FROM vertices) AS vertices,
       (SELECT count(*) FROM edges) AS edges,
       (SELECT count(*) FROM graph_edges) AS input_rows,
       (SELECT count(*) FROM graph_edges WHERE src IS NULL OR dst IS NULL) AS rejected_rows,
       (SELECT count(*) FROM edges WHERE src = dst) AS self_loops,
       (SELECT count(*) FROM neighbors WHERE ways = 2 AND id < neighbor) AS reciprocal_pairs,
       (SELECT count(*) FROM vertices ANTI JOIN ends USING (id)) AS isolated,
       (SELECT count(*) FROM vertices ANTI JOIN graph_vertices USING (id)) AS unlisted"""
