"""Cache for the inactive rows of a loop's state, so that only active rows are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.plans.scratch import StoredTable, store
from edgewise.plans.settings import bind_to_session
from edgewise.schema import other_columns


class CachedKeyedTable:
    """A table with unique, non-null `keys`, cached in a loop's `session`.

    Rows are partitioned by `partition_keys`, a subset of `keys`.
    """

    def __init__(
        self, session: SparkSession, keys: Sequence[str], partition_keys: Sequence[str]
    ):
        self._session = session
        self._keys = keys
        self._spread_by = partition_keys
        if len(partition_keys) < len(keys):
            session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
        self._stored: StoredTable | None = None
        self._cached: DataFrame | None = None

    @property
    def count(self) -> int:
        """The number of rows."""
        return self._stored.count if self._stored else 0

    def add(self, df: DataFrame) -> None:
        """Upsert the rows of `df` by key."""
        merged = store(self.overlaid_with(bind_to_session(df, self._session)))
        self.close()
        if self._stored:
            self._stored.discard()
        self._stored = merged
        partitioned = _prefix_columns(merged.rows).repartition(
            *map(_prefix_name, self._spread_by)
        )
        self._cached = partitioned.sortWithinPartitions(
            *map(_prefix_name, self._keys)
        ).persist()

    def fill_in(self, df: DataFrame, unless: str) -> DataFrame:
        """Replace each row's values with those cached for its key, or nulls if there is no match.

        Rows where the `unless` column is true keep their own values.
        """
        values = {
            name: F.when(F.col(unless), F.col(name)).otherwise(
                F.col(_prefix_name(name))
            )
            for name in other_columns(self._stored.rows, *self._keys)
        }
        joined = df.join(self._cached, self._same_keys(), "left")
        return joined.withColumns(values).select(*df.columns)

    def overlaid_with(self, df: DataFrame) -> DataFrame:
        """Return `df` plus the cached rows whose keys are not in `df`."""
        if not self._stored:
            return df
        existing = self._cached
        if df.sparkSession is not self._session:
            existing = _prefix_columns(self._stored.seen_from(df.sparkSession).rows)
        return df.union(existing.join(df, self._same_keys(), "anti"))

    def close(self) -> None:
        """Unpersist the cache without deleting the checkpointed rows."""
        if self._cached:
            self._cached.unpersist()

    def _same_keys(self) -> list[Column]:
        return [F.col(key) == F.col(_prefix_name(key)) for key in self._keys]


def _prefix_name(name: str) -> str:
    return f"_resting_{name}"


def _prefix_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*map(_prefix_name, df.columns))
