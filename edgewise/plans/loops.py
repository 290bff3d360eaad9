"""Loops that iteratively join vertex state to a static edge table."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.expressions import Expression
from edgewise.plans.scratch import StoredTable, store
from edgewise.plans.settings import bind_to_session, create_isolated_session
from edgewise.plans.skew import SHARD, HotKeys

log = logging.getLogger(__name__)

Step = Callable[[DataFrame], DataFrame]

# Rounds that run as one Spark job between checkpoints. Lower values mean more writes;
# higher values mean longer planning and more recomputation after an executor is lost.
ROUNDS_PER_CHECKPOINT = 6

# Order-independent checksum for comparing tables of distinct rows.
FINGERPRINT = "bit_xor(xxhash64(*))"

ROWS_PER_TASK = "spark.edgewise.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000

_MIN_ROWS_PER_TASK = 20_000

# Every round should use the same plan: a sort-merge join that does not reshuffle the edges.
# AQE would coalesce the state and break its co-partitioning with the edges, and ids in
# codegen class names would force recompilation and JIT warm-up of the same code each round.
_STEADY_PLANS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.constraintPropagation.enabled": "false",
}

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark would otherwise retain every round's shuffle files until the next garbage collection,
# although they are never read again once a step is checkpointed.
_LITTLE_DISK = {
    _FREE_SHUFFLES: "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_EDGE_SHARD = "_edge_shard"


def choose_partition_count(spark: SparkSession, rows: int, at_least: int = 2) -> int:
    """Choose enough partitions to use all cores and fit tasks in memory, avoiding tiny ones."""
    useful_parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(rows / _MIN_ROWS_PER_TASK)
    )
    rows_per_task = int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))
    return max(at_least, useful_parallelism, math.ceil(rows / rows_per_task))


def check_rounds(rounds: int) -> None:
    """Raise ValueError if `rounds` is negative."""
    if rounds < 0:
        raise ValueError(f"the number of rounds must not be negative, got {rounds}")


def create_loop_session(
    spark: SparkSession, partitions: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create an isolated session tuned for iteration, with optional `settings` overrides."""
    partition_conf = {"spark.sql.shuffle.partitions": str(partitions)}
    return create_isolated_session(
        spark, {**_STEADY_PLANS, **_LITTLE_DISK, **partition_conf, **(settings or {})}
    )


class Loop:
    """Runs rounds in an isolated `session` and binds the results to the caller's `home` session."""

    def __init__(self, session: SparkSession, hubs: HotKeys, home: SparkSession):
        self.session = session
        self.hubs = hubs
        self._home = home
        self._latest: StoredTable | None = None
        self._rounds_run = 0

    def advance(
        self, state: DataFrame, step: Step, rounds: int, **metrics: Expression
    ) -> StoredTable:
        """Apply `step` `rounds` times, checkpoint the result and delete the previous checkpoint."""
        state = bind_to_session(state, self.session)
        for _ in range(rounds):
            state = step(state)
        previous, self._latest = self._latest, store(state, **metrics).seen_from(
            self._home
        )
        if previous:
            previous.discard()
        self._rounds_run += rounds
        log.info(
            "stored %d rows of state after round %d",
            self._latest.count,
            self._rounds_run,
        )
        return self._latest

    def repeat(
        self,
        state: DataFrame,
        step: Step,
        rounds: int,
        checkpoint_interval: int = ROUNDS_PER_CHECKPOINT,
    ) -> DataFrame:
        """Apply `step` `rounds` times, checkpointing every `checkpoint_interval` rounds.

        Once two consecutive checkpoints match, the remaining full intervals are skipped.
        """
        check_rounds(rounds)
        if rounds == 0:
            return store(state).seen_from(self._home).rows
        fingerprint = None
        while rounds > 0:
            batch_rounds = min(rounds, checkpoint_interval)
            stored = self.advance(state, step, batch_rounds, fingerprint=FINGERPRINT)
            rounds -= batch_rounds
            if stored.metrics["fingerprint"] == fingerprint:
                rounds %= batch_rounds
            state = stored.rows
            fingerprint = stored.metrics["fingerprint"]
        return state


class EdgeLoop(Loop):
    """A loop whose edges are shuffled and sorted once and reused across joins. See `edge_loop`."""

    def __init__(self, edges: DataFrame, hubs: HotKeys, home: SparkSession):
        super().__init__(edges.sparkSession, hubs, home)
        self._edges = edges.withColumnRenamed(SHARD, _EDGE_SHARD)

    def sources(self) -> DataFrame:
        """Return ``(id)`` for each vertex with an outgoing edge."""
        return self._edges.selectExpr("src AS id").distinct()

    def out_edges(
        self, state: DataFrame, how: str = "inner", where: str = "true"
    ) -> DataFrame:
        """Join state rows to their outgoing edges, with `where` as an extra join condition."""
        same_shard = f"{SHARD} = {_EDGE_SHARD}" if self.hubs else "true"
        condition = F.expr(f"id = src AND {same_shard} AND ({where})")
        state = bind_to_session(state, self._edges.sparkSession)
        return self.hubs.copy(state, "id").join(self._edges, condition, how)

    def look_up(
        self, rows: DataFrame, lookup_df: DataFrame, on: Sequence[str], by: str
    ) -> DataFrame:
        """Left-join on keys that start with a vertex id, salting hot keys with the `by` column."""
        return self.hubs.join(rows, lookup_df, on, "left", by=[by])


@contextmanager
def edge_loop(
    edges: DataFrame | StoredTable,
    state_rows: int = 0,
    settings: Mapping[str, str] | None = None,
) -> Iterator[EdgeLoop]:
    """Partition ``(src, dst, ...)`` rows by ``src`` and cache them for the duration of a loop.

    Hub edges are salted across partitions. A lost partition is recomputed from a copy in
    the shared checkpoint directory. `state_rows` is the expected row count of the state.

    Rounds are planned in an isolated session with optional `settings` overrides, so the
    caller's configuration is unchanged.
    """
    stored = edges if isinstance(edges, StoredTable) else store(edges)
    spark = stored.rows.sparkSession
    session = create_loop_session(
        spark, choose_partition_count(spark, stored.count + state_rows), settings
    )
    hubs = stored.hot_keys("src", "dst")
    partition_keys = ["src", *hubs.shard_columns]
    salted = hubs.spread(bind_to_session(stored.rows, session), "src", by=["dst"])
    cached = (
        salted.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .persist()
    )
    try:
        yield EdgeLoop(cached, hubs, home=spark)
    finally:
        _release_cache(cached)
        if stored is not edges:
            stored.discard()


def _release_cache(cached: DataFrame) -> None:
    """Unpersist a DataFrame and clean up its shuffle files, which checkpointing does not remove."""
    rdd = cached.rdd
    # Cleanup only follows resolved dependencies; getNumPartitions() forces their resolution.
    rdd.getNumPartitions()
    cached.unpersist()
    if cached.sparkSession.conf.get(_FREE_SHUFFLES) == "true":
        rdd.cleanShuffleDependencies(blocking=True)
