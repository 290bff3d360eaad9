"""Intermediate tables materialized in the cluster's shared checkpoint directory.

Writing a step to Parquet and reading it back truncates its lineage and tolerates
executor loss. It also gives the planner the table's actual size, whereas
``checkpoint()`` propagates an estimate that compounds with every join in a loop.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from edgewise.functions.expressions import Expression, aliased_columns
from edgewise.plans.skew import HotKeys
from edgewise.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_stored_in_scope: ContextVar[list[StoredTable] | None] = ContextVar(
    "stored_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    shared_folder = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        folder = Folder(spark, shared_folder) / f"edgewise-{uuid.uuid4().hex}"
        folder.file_system.mkdirs(folder.hadoop_path)
        folder.file_system.deleteOnExit(folder.hadoop_path)
        _run_folders[run_key] = folder.path
    return f"{_run_folders[run_key]}/{purpose}-{uuid.uuid4().hex}"


@dataclass(frozen=True, eq=False)
class StoredTable:
    """A table materialized by `store`, with the row count and metrics observed during the write."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    _path: str

    def seen_from(self, spark: SparkSession) -> StoredTable:
        """Return this table with `rows` bound to another session and its configuration."""
        return replace(
            self, rows=spark.read.schema(self.rows.schema).parquet(self._path)
        )

    def hot_keys(self, *columns: str) -> HotKeys:
        """Find the high-frequency values in any of the given columns."""
        return HotKeys.find(self.rows, *columns, row_count=self.count)

    def exists(self) -> bool:
        """Return whether the table's files still exist."""
        return Folder(self.rows.sparkSession, self._path).exists()

    def discard(self) -> None:
        """Delete the table's files now. No plan executed afterwards may read `rows`."""
        folder = Folder(self.rows.sparkSession, self._path)
        folder.file_system.delete(folder.hadoop_path, True)


def store(table: DataFrame, **metrics: Expression) -> StoredTable:
    """Eagerly materialize a table to Parquet, aggregating `metrics` in the same pass."""
    spark = table.sparkSession
    path = new_scratch_path(spark, "step")
    observation = Observation()
    table.observe(
        observation, *aliased_columns(_count="count(1)", **metrics)
    ).write.parquet(path)
    observed = dict(observation.get)
    count = observed.pop("_count")
    stored = StoredTable(
        spark.read.schema(table.schema).parquet(path), count, observed, path
    )
    _note_in_scope(stored)
    return stored


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables this thread stored in the block, freeing space in long sessions.

    Results and graphs created inside the block must not be used after it exits.
    """
    tables: list[StoredTable] = []
    token = _stored_in_scope.set(tables)
    try:
        yield
    finally:
        _stored_in_scope.reset(token)
        for table in tables:
            table.discard()


def store_result(build: Callable[[], DataFrame | StoredTable]) -> StoredTable:
    """Materialize the result of `build` and delete the intermediate tables it stored."""
    with scratch_scope():
        table = build()
        result = table if isinstance(table, StoredTable) else store(table)
        _stored_in_scope.get().remove(result)
    _note_in_scope(result)
    return result


def _note_in_scope(table: StoredTable) -> None:
    if (scope := _stored_in_scope.get()) is not None:
        scope.append(table)
