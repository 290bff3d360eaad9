"""A materialized view over a stream of edge changes."""

from pyspark.sql import DataFrame, SparkSession

from edgewise.operators.changes import EdgeTable
from edgewise.streaming.view import StreamView


class EdgeStates(StreamView):
    """Maintain each edge's state as of its latest valid change, including late-arriving changes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = EdgeTable(spark, path)

    def update(self, batch_id: int, rows: DataFrame) -> None:
        self.table.apply(batch_id, rows)

    def result(self) -> DataFrame:
        return self.table.states()
