"""Salted joins for skewed data, where a few hot keys account for most rows.

Adaptive query execution splits a skewed join only when both sides come directly from a
shuffle. That excludes joins of edges to degrees, labels or other aggregates, so hot keys
are salted here: their rows are distributed over shards in proportion to their row count,
and the few matching lookup rows are replicated to each shard.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_ROWS = "spark.edgewise.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 250_000

SHARD = "_shard"
_OTHER_SHARD = "_other_shard"

# Any key ranked beyond this limit accounts for less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_HOT_KEY = 200

# A table smaller than this multiple of the hot key threshold fits in a single task.
_SMALL_TABLE_FACTOR = 4

# Shards are hash partitioned, so an even distribution requires many small shards.
_SHARDS_PER_HOT_KEY = 8
_MAX_SHARDS = 4**9


@dataclass(frozen=True)
class HotKeys:
    """Shard counts for hot keys, indexed by key hash.

    This affects only partitioning. Join results are the same regardless of the keys listed.
    """

    shards: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def find(
        cls, df: DataFrame, *columns: str, row_count: int | None = None
    ) -> HotKeys:
        """Sample `columns` to detect values that occur at least `HOT_KEY_ROWS` times."""
        threshold = int(
            df.sparkSession.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS))
        )
        if row_count is not None and row_count < _SMALL_TABLE_FACTOR * threshold:
            return cls()
        fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
        top_keys = (
            df.select(*columns)
            .sample(fraction, seed=0)
            .select(F.explode(F.array(*map(F.xxhash64, columns))).alias("hash"))
            .groupBy("hash")
            .agg(F.expr(f"count(1) / {threshold * fraction}D AS heat"))
            .filter("heat >= 1")
            .orderBy(F.desc("heat"))
            .take(_MAX_HOT_KEYS)
        )
        return cls({row.hash: _shard_count(row.heat) for row in top_keys})

    def __bool__(self) -> bool:
        return bool(self.shards)

    @property
    def shard_columns(self) -> list[str]:
        """The extra join keys that `spread` and `copy` add."""
        return [SHARD] if self else []

    def holds(self, key: str) -> Column:
        """Return a predicate that is true where column `key` contains a hot key."""
        return self._shards_of(key) > 1 if self else F.lit(False)

    def spread(
        self, df: DataFrame, key: str, by: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Salt hot key rows, assigning each a shard from the hash of `by` or of the whole row."""
        if not self:
            return df
        shard = F.pmod(F.xxhash64(*(by or df.columns)), self._shards_of(key))
        return df.withColumn(SHARD, shard.cast("int"))

    def copy(self, lookup: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key row to every shard of that key."""
        if not self:
            return lookup
        return lookup.withColumn(
            SHARD, F.explode(F.sequence(F.lit(0), self._shards_of(key) - 1))
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        on: str | Sequence[str],
        how: str = "inner",
        by: Sequence[Column | str] = (),
    ) -> DataFrame:
        """Run a salted ``df.join(lookup, on, how)``, where `df` is skewed on the first join key."""
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join would return the copied lookup rows")
        join_keys = [on] if isinstance(on, str) else list(on)
        if not self:
            return df.join(lookup, join_keys, how)
        salted = self.spread(df, join_keys[0], by)
        return salted.join(
            self.copy(lookup, join_keys[0]), [*join_keys, SHARD], how
        ).drop(SHARD)

    def join_pairs(
        self, df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run a salted ``df.join(lookup, on, how)``, where `on` names both endpoints of a link.

        Only links between two hot keys can be skewed, so only those are replicated. `join`
        would replicate every link of a hub to all its shards, which is quadratic in its degree.
        """
        if how not in ("inner", "left", "semi", "anti"):
            raise ValueError(f"a {how} join would return the copied lookup rows")
        if not self:
            return df.join(lookup, list(on), how)
        shard_count = F.least(*map(self._shards_of, on))
        salted = df.withColumn(
            SHARD, F.pmod(F.xxhash64(*df.columns), shard_count).cast("int")
        )
        replicated = lookup.withColumn(
            SHARD, F.explode(F.sequence(F.lit(0), shard_count - 1))
        )
        return salted.join(replicated, [*on, SHARD], how).drop(SHARD)

    def aggregate(
        self, df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform`, a series of aggregations or joins whose keys all include `key`.

        Regular keys share one shuffle by `key` across all steps. Hot keys are partially aggregated
        and shuffled at each step, so no task receives all their rows. This scans `df` twice.
        """
        is_hot = self.holds(key)
        regular_result = transform(df.filter(~is_hot).repartition(key))
        return (
            regular_result.union(transform(df.filter(is_hot)))
            if self
            else regular_result
        )

    def _shards_of(self, key: str) -> Column:
        hashes_by_shard_count = defaultdict(list)
        for key_hash, shard_count in self.shards.items():
            hashes_by_shard_count[shard_count].append(f"{key_hash}L")
        cases = (
            f"WHEN xxhash64(`{key}`) IN ({', '.join(hashes)}) THEN {shard_count}"
            for shard_count, hashes in hashes_by_shard_count.items()
        )
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")


def _shard_count(skew_ratio: float) -> int:
    """Return a power-of-four shard count, so a few set lookups resolve the count for any key."""
    return min(
        4 ** math.ceil(math.log(skew_ratio * _SHARDS_PER_HOT_KEY, 4)), _MAX_SHARDS
    )


def join_both_skewed(
    left: DataFrame,
    left_hot_keys: HotKeys,
    right: DataFrame,
    right_hot_keys: HotKeys,
    key: str,
) -> DataFrame:
    """Inner join two DataFrames on a key that may be skewed on either or both sides.

    The shards of a key form a grid. Each left record is replicated across one grid row and each
    right record across one grid column, so every pair matches exactly once.
    """
    join_keys = [key, _OTHER_SHARD] if right_hot_keys else [key]
    replicated = right_hot_keys.copy(left, key).withColumnRenamed(SHARD, _OTHER_SHARD)
    salted = right_hot_keys.spread(right, key).withColumnRenamed(SHARD, _OTHER_SHARD)
    return left_hot_keys.join(replicated, salted, join_keys, by=left.columns).drop(
        _OTHER_SHARD
    )
