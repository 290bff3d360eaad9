"""Vertex degrees over a stream of edges, deduplicated using Spark's state store."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.functions.expressions import stack
from edgewise.graph import NON_NULL_ENDPOINTS
from edgewise.operators.degrees import count_degrees, normalize_degree_histogram
from edgewise.schema import require_columns
from edgewise.sources.batch_tables import KeyedTable, summed_by
from edgewise.streaming.view import StreamView


class DailyDegrees(StreamView):
    """Maintain ``(day, id, out_degree, in_degree)`` over the distinct edges of each calendar day.

    Rows are assigned to a day by event time (``seen_at``), regardless of how late they arrive.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "day date, id bigint, out_degree bigint, in_degree bigint"
        self._degrees = KeyedTable(
            spark, f"{path}/degrees", schema, summed_by("day", "id")
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        require_columns(
            stream, "edges", src="bigint", dst="bigint", seen_at="timestamp_ntz"
        )
        return (
            stream.selectExpr("date(seen_at) AS day", "src", "dst")
            .dropna()
            .dropDuplicates()
        )

    def update(self, batch_id: int, rows: DataFrame) -> None:
        self._degrees.upsert(batch_id, count_degrees(rows, "day"))

    def result(self) -> DataFrame:
        return self._degrees.read()


class DegreeDistribution(StreamView):
    """Maintain the out-degree histogram ``(degree, vertices, fraction)`` of all distinct edges."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._degrees = KeyedTable(
            spark, f"{path}/degrees", "id bigint, degree bigint", summed_by("id")
        )
        self._histogram = KeyedTable(
            spark,
            f"{path}/histogram",
            "degree bigint, vertices bigint",
            summed_by("degree"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        require_columns(stream, "edges", src="bigint", dst="bigint")
        return stream.filter(NON_NULL_ENDPOINTS).select("src", "dst").dropDuplicates()

    def update(self, batch_id: int, rows: DataFrame) -> None:
        """Update degrees and move each affected vertex from its old histogram bin to the new."""
        degree_deltas = count_degrees(rows).selectExpr("id", "out_degree AS gain")
        self._degrees.upsert(batch_id, degree_deltas.toDF("id", "degree"))
        previous_degrees = self._degrees.lookup(
            degree_deltas.select("id"), before=batch_id
        )
        histogram_deltas = degree_deltas.join(previous_degrees, "id", "left").select(
            stack(
                {"degree": "degree", "vertices": "-1L"},
                {"degree": "coalesce(degree, 0) + gain", "vertices": "1L"},
            )
        )
        self._histogram.upsert(batch_id, histogram_deltas.filter("degree IS NOT NULL"))

    def result(self) -> DataFrame:
        return normalize_degree_histogram(self._histogram.read().filter("vertices > 0"))
