"""Incremental single-source shortest paths over a stream of weighted edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.expressions import INFINITY, is_finite, aliased_columns
from edgewise.graph import NON_NULL_ENDPOINTS, edge_endpoints
from edgewise.operators.paths import COMPENSATED_DISTANCE_SQL, relax, travelable_edges
from edgewise.plans.scratch import StoredTable, store
from edgewise.schema import NUMBER_TYPES, require_columns
from edgewise.sources.batch_tables import KeyedTable
from edgewise.streaming.view import StreamView

# If distances still change after this many lookup steps, iterating over all edges is worth it.
_LOOKUP_STEPS = 3

# The same applies once the frontier reaches this many vertices in a single step.
_LARGE_FRONTIER_VERTICES = 100_000


class ShortestPaths(StreamView):
    """Maintain ``(id, distance)`` from `source` for every vertex seen; +Infinity if unreachable.

    Edges are append-only, so distances only decrease. Each batch relaxes its own edges, propagates
    improvements by looking up outgoing edges, and upserts the changed rows. A batch that makes a
    negative cycle reachable raises `NegativeCycleError` and leaves the distances unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, source: int):
        super().__init__(spark, path)
        self._source = source
        self._edges = KeyedTable(
            spark,
            f"{path}/edges",
            "src bigint, dst bigint, weight double",
            travelable_edges,
        )
        schema = "id bigint, distance double, remainder double"
        self._distances = KeyedTable(
            spark, f"{path}/distances", schema, _min_row_per_id
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        require_columns(
            stream, "edges", src="bigint", dst="bigint", weight=NUMBER_TYPES
        )
        return stream.filter(NON_NULL_ENDPOINTS).select("src", "dst", "weight")

    def update(self, batch_id: int, rows: DataFrame) -> None:
        self._edges.upsert(batch_id, rows)
        initial_distance = F.when(F.col("id") == self._source, 0.0).otherwise(INFINITY)
        # Spark skips the shuffle after a union of aggregates by id, then fails if AQE repartitions
        # one of them. Materializing the endpoints clears their output partitioning.
        endpoints = store(edge_endpoints(rows).distinct()).rows
        updates = endpoints.select(
            "id", *aliased_columns(distance=initial_distance, remainder="0D")
        )
        frontier = self._try_edges(travelable_edges(rows), updates, batch_id)
        for _ in range(_LOOKUP_STEPS):
            if not frontier.count or frontier.count >= _LARGE_FRONTIER_VERTICES:
                break
            updates = updates.union(frontier.rows)
            src_ids = frontier.rows.selectExpr("id AS src")
            out_edges = self._edges.lookup(src_ids, hot=self._edges.hot_keys("src"))
            frontier = self._try_edges(out_edges, updates, batch_id)
        if frontier.count:
            updates = updates.union(self._search_from(frontier.rows, updates, batch_id))
        self._distances.upsert(batch_id, updates)

    def result(self) -> DataFrame:
        return self._distances.read().drop("remainder")

    def _try_edges(
        self, edges: DataFrame, updates: DataFrame, batch_id: int
    ) -> StoredTable:
        """Relax `edges` once; return distances that improve on the stored ones and on `updates`."""
        stored_edges = store(edges)
        previous = self._distances.lookup(
            edge_endpoints(stored_edges.rows).distinct(), before=batch_id
        )
        current = _min_row_per_id(previous.union(updates))
        src_distances = current.filter(is_finite("distance")).withColumnRenamed(
            "id", "src"
        )
        candidates = stored_edges.hot_keys("src").join(
            stored_edges.rows, src_distances, "src"
        )
        candidates = candidates.selectExpr(
            "dst AS id", f"inline(array(struct({COMPENSATED_DISTANCE_SQL})))"
        )
        return store(
            _merge_min_with_change_flag(current, candidates).filter("fell").drop("fell")
        )

    def _search_from(
        self, frontier: DataFrame, updates: DataFrame, batch_id: int
    ) -> DataFrame:
        """Relax from `frontier` until convergence; return it along with all improved distances."""
        current = store(
            _merge_min_with_change_flag(
                self._distances.read(before=batch_id).union(updates), frontier
            )
        )
        reachable = current.rows.filter(is_finite("distance"))
        relaxed = relax(reachable, self._edges.read(), current.count, frontier="fell")
        return frontier.union(relaxed.filter("round > 0").drop("round"))


def _min_row_per_id(rows: DataFrame) -> DataFrame:
    """Return the minimum row per id, comparing the remaining columns in schema order."""
    min_row = F.min(F.struct(*rows.columns[1:])).alias("least")
    return rows.groupBy("id").agg(min_row).select("id", "least.*")


def _merge_min_with_change_flag(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the minimum row per id of both inputs; ``fell`` flags a strictly smaller candidate."""
    return _min_row_per_id(
        current.selectExpr("*", "false AS fell").union(
            candidates.selectExpr("*", "true")
        )
    )
