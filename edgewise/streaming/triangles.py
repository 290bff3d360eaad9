"""Incremental triangle counting over a stream of edges."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.expressions import aliased_columns
from edgewise.graph import NON_NULL_ENDPOINTS
from edgewise.links import Links, symmetrize
from edgewise.operators.triangles import explode_corners
from edgewise.plans.relational import sum_by_id
from edgewise.plans.scratch import StoredTable, store
from edgewise.plans.skew import HotKeys, join_both_skewed
from edgewise.schema import require_columns
from edgewise.sources.batch_tables import KeyedTable, summed_by
from edgewise.streaming.view import StreamView


class TriangleCounts(StreamView):
    """Maintain ``(id, triangles)`` for every edge endpoint seen.

    A triangle is counted in the batch that adds its last link. Each new link forms wedges with
    the links of its lower-degree endpoint, and the closing link is then looked up. The cost of a
    new link at a hub therefore depends only on the degree of its other endpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._links = KeyedTable(
            spark, f"{path}/links", "a bigint, b bigint", lambda df: df
        )
        schema = "id bigint, neighbors bigint, triangles bigint"
        self._counts = KeyedTable(spark, f"{path}/counts", schema, summed_by("id"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        require_columns(stream, "edges", src="bigint", dst="bigint")
        pairs = stream.filter(NON_NULL_ENDPOINTS).selectExpr(
            "least(src, dst) a", "greatest(src, dst) b"
        )
        return pairs.dropDuplicates()

    def update(self, batch_id: int, rows: DataFrame) -> None:
        new_links = Links.store(rows.filter("a <> b"))
        endpoints = rows.selectExpr(
            "explode(array(a, b)) id", "bigint(a <> b) neighbors"
        )
        deltas = store(sum_by_id(endpoints)).rows
        old_degrees = self._counts.lookup(deltas.select("id"), before=batch_id).drop(
            "triangles"
        )
        old_links = self._links.read(before=batch_id).selectExpr("*", "false AS is_new")
        links = old_links.union(new_links.rows.selectExpr("*", "true"))
        triangles = _find_new_triangles(
            _orient_by_degree(new_links, sum_by_id(deltas, old_degrees)), links
        )
        self._counts.upsert(batch_id, sum_by_id(deltas, explode_corners(triangles)))
        self._links.upsert(batch_id, new_links.rows)

    def result(self) -> DataFrame:
        return self._counts.read().drop("neighbors")


def _orient_by_degree(links: Links, degrees: DataFrame) -> StoredTable:
    """Orient each link as ``(u, v)``, where the degree of ``u`` is at most that of ``v``."""
    df = links.rows
    for endpoint in ("a", "b"):
        df = links.hubs.join(df, degrees.toDF(endpoint, f"{endpoint}_count"), endpoint)
    endpoints = aliased_columns(
        u="if(a_count <= b_count, a, b)", v="if(a_count <= b_count, b, a)"
    )
    return store(df.select(*endpoints))


def _find_new_triangles(new_links: StoredTable, links: DataFrame) -> DataFrame:
    """Return one ``(u, v, w)`` row per triangle of ``(a, b, is_new)`` links that has a new link.

    To avoid duplicates, only the new link whose opposite vertex has the largest id emits it.
    """
    hot_keys = HotKeys.find(links, "a", "b")
    adjacency = symmetrize(links, "is_new").toDF("u", "w", "uw_is_new")
    wedges = (
        join_both_skewed(
            adjacency, hot_keys, new_links.rows, new_links.hot_keys("u"), "u"
        )
        .filter("w <> v AND (w > v OR NOT uw_is_new)")
        .selectExpr("u", "v", "w", "least(v, w) AS a", "greatest(v, w) AS b")
    )
    return hot_keys.join_pairs(wedges, links, ["a", "b"]).filter("w > u OR NOT is_new")
