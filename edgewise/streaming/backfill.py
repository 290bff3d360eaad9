"""Backfill a view from an existing table, in order and in batches of bounded size.

A multi-file table is streamed in place. A single file, or a table that must be delivered as
text, is first staged as slices in one pass. The slices are then moved one at a time into the view's
``inbox`` under deterministic names, so an interrupted run can resume with the remaining slices.
"""

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.plans.loops import choose_partition_count
from edgewise.sources.folders import Folder
from edgewise.sources.tables import Table
from edgewise.sources.text import write_lines
from edgewise.streaming.view import StreamView

BATCH_BYTES = "spark.edgewise.batchBytes"
DEFAULT_BATCH_BYTES = 16 << 30

_MIN_BATCHES = 3
_COMPLETION_MARKER = "_COMPLETE"


def backfill_rows(view: StreamView, table: Table, data_dir: str) -> None:
    """Backfill the view from a table, choosing the state partition count from its row count."""
    df = table.read(view.spark, data_dir)
    source = table.folder(view.spark, data_dir)
    state_partitions = choose_partition_count(view.spark, df.count())
    reader = view.spark.readStream.schema(df.schema).option("recursiveFileLookup", True)
    if len(df.inputFiles()) > 1 and not _inbox(view).exists():
        throttled_reader = reader.option(
            "maxBytesPerTrigger", math.ceil(source.size() / _choose_batch_count(source))
        )
        view.catch_up(throttled_reader.parquet(source.path), state_partitions)
        return

    def process_inbox() -> None:
        view.catch_up(reader.parquet(_inbox(view).path), state_partitions)

    _publish_slices(
        view, _stage_slices(view, df, source), lambda folder: folder, process_inbox
    )


def backfill_lines(view: StreamView, table: Table, data_dir: str) -> None:
    """Backfill the view from the ``value`` column of a table, delivered as text files."""
    df = table.read(view.spark, data_dir)
    source = table.folder(view.spark, data_dir)

    def convert_to_text(slice_dir: Folder) -> Folder:
        text_dir = Folder(view.spark, f"{view.path}/staged/text-{uuid.uuid4().hex}")
        write_lines(
            view.spark.read.schema(df.schema).parquet(slice_dir.path), text_dir.path
        )
        return text_dir

    def process_inbox() -> None:
        view.catch_up(
            view.spark.readStream.text(_inbox(view).path, recursiveFileLookup=True)
        )

    _publish_slices(
        view, _stage_slices(view, df, source), convert_to_text, process_inbox
    )


def _inbox(view: StreamView) -> Folder:
    return Folder(view.spark, view.path) / "inbox"


def _choose_batch_count(source: Folder) -> int:
    batch_bytes = int(source.spark.conf.get(BATCH_BYTES, str(DEFAULT_BATCH_BYTES)))
    return max(_MIN_BATCHES, math.ceil(source.size() / batch_bytes))


def _stage_slices(view: StreamView, df: DataFrame, source: Folder) -> list[Folder]:
    """Stage slices once and return them in order. Slice n holds each file's n-th row range."""
    staging_dir = Folder(view.spark, view.path) / "staged"
    if not staging_dir.marked_children(_COMPLETION_MARKER):
        row_index = F.col("_metadata.row_index")
        max_file_rows = (
            df.select(row_index).agg(F.max("row_index")).first()[0] or 0
        ) + 1
        slice_id = F.format_string(
            "%09d", F.floor(row_index * _choose_batch_count(source) / max_file_rows)
        )
        attempt_dir = staging_dir / f"slices-{uuid.uuid4().hex}"
        df.withColumn("slice", slice_id).write.partitionBy("slice").parquet(
            attempt_dir.path
        )
        attempt_dir.mark(_COMPLETION_MARKER)
    return (
        staging_dir / staging_dir.marked_children(_COMPLETION_MARKER)[0]
    ).subfolders()


def _publish_slices(
    view: StreamView,
    slices: list[Folder],
    prepare: Callable[[Folder], Folder],
    process_inbox: Callable[[], None],
) -> None:
    inbox = _inbox(view)
    if inbox.exists():
        process_inbox()
    for slice_dir in slices:
        if not (inbox / slice_dir.name).exists():
            prepare(slice_dir).publish_as(inbox / slice_dir.name)
            process_inbox()
