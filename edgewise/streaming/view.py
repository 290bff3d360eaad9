"""Base class for materialized views that are maintained from a stream."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from edgewise.plans.scratch import scratch_scope, store
from edgewise.plans.settings import session_settings

# Late rows are never dropped, so streaming state never expires. RocksDB keeps it on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamView(ABC):
    """A materialized view that is stored under `path` and updated after every micro-batch.

    Spark checkpoints the stream's offsets under the same path and, on restart, replays an
    uncommitted batch with the same batch ID. Table writes are idempotent per batch, so
    a new view on that path resumes without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._failure: Exception | None = None

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def update(self, batch_number: int, batch_df: DataFrame) -> None:
        """Update the tables with a prepared micro-batch. Batch numbers start at 1."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the view."""

    def start(
        self, stream_df: DataFrame, state_partitions: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query in the background, passing `trigger` to ``DataStreamWriter.trigger``.

        `state_partitions` is fixed on the first start and cannot be changed later. It defaults
        to the session's number of shuffle partitions.
        """
        settings = dict(_ROCKSDB_STATE_SETTINGS)
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        writer = self.prepare(stream_df).writeStream.foreachBatch(self._on_batch)
        if trigger:
            writer = writer.trigger(**trigger)
        with session_settings(stream_df.sparkSession, settings):
            return writer.option(
                "checkpointLocation", f"{self.path}/checkpoint"
            ).start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> None:
        """Process all currently available data, then stop."""
        self._failure = None
        try:
            self.start(
                stream_df, state_partitions, availableNow=True
            ).awaitTermination()
        except StreamingQueryException:
            if self._failure is None:
                raise
            raise self._failure from None

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch runs its stateful operators exactly once, even on a replay
        # that the tables ignore, and gives the planner accurate size statistics.
        try:
            with scratch_scope():
                self.update(batch_id + 1, store(batch_df).seen_from(self.spark).rows)
        except Exception as exc:
            self._failure = exc
            raise
