"""Materialized views over a stream of text lines, such as ``spark.readStream.text(folder)``."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators.words import word_count
from edgewise.sources.adjacency import IS_MALFORMED, adjacency_edges, parse_lines
from edgewise.sources.batch_tables import BatchTable, KeyedTable, summed_by
from edgewise.streaming.view import StreamView


class WordCounts(StreamView):
    """Maintain running ``(word, count)`` totals over all lines processed."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "word string, count bigint"
        self._counts = KeyedTable(spark, f"{path}/counts", schema, summed_by("word"))

    def update(self, batch_id: int, rows: DataFrame) -> None:
        self._counts.upsert(batch_id, word_count(rows))

    def result(self) -> DataFrame:
        return self._counts.read()


class AdjacencyEdges(StreamView):
    """Maintain ``(src, dst, multiplicity)`` from adjacency lists, quarantining malformed lines."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "src string, dst string, multiplicity bigint"
        self._edges = KeyedTable(
            spark, f"{path}/edges", schema, summed_by("src", "dst")
        )
        self._rejected = BatchTable(
            spark, f"{path}/rejected", "value string, status string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_lines(stream)

    def update(self, batch_id: int, rows: DataFrame) -> None:
        self._rejected.append(batch_id, rows.filter(IS_MALFORMED))
        self._edges.upsert(
            batch_id, adjacency_edges(rows).selectExpr("*", "1L AS multiplicity")
        )

    def result(self) -> DataFrame:
        return self._edges.read()

    def rejected(self) -> DataFrame:
        """Return the malformed lines as ``(value, status)`` rows."""
        return self._rejected.read()
