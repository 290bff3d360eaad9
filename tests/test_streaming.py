from datetime import date, datetime
from functools import partial

import pytest

from edgewise import NegativeCycleError
from edgewise.plans.settings import session_settings
from edgewise.sources.folders import Folder
from edgewise.sources.tables import EDGE_CHANGES, WEIGHTED_EDGES
from edgewise.streaming.backfill import BATCH_BYTES, backfill_rows
from edgewise.streaming.changes import EdgeStates
from edgewise.streaming.degrees import DailyDegrees, DegreeDistribution
from edgewise.streaming.paths import ShortestPaths
from edgewise.streaming.text import AdjacencyEdges, WordCounts
from edgewise.streaming.triangles import TriangleCounts
from edgewise.streaming.view import StreamView
from tests import brute_force
from tests.helpers import (
    INF,
    as_dict,
    random_pairs,
    rows,
    table,
)

EDGE_SCHEMA = "src bigint, dst bigint"


def end_of_day(day):
    return datetime(2024, 4, day, 23, 59)


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the source directory, then reopen the view and process pending files."""

    def ingest(view_factory, schema, new_rows):
        source_dir = f"{tmp_path}/inbox"
        if new_rows:
            table(spark, new_rows, schema).coalesce(1).write.mode("append").parquet(
                source_dir
            )
        view = view_factory(spark, f"{tmp_path}/view")
        view.catch_up(spark.readStream.schema(schema).parquet(source_dir))
        return view

    return ingest


@pytest.fixture
def crash_once_in(monkeypatch):
    """Fail the next write to a table after its data files are written but before it commits."""
    original_mark = Folder.mark

    def inject_failure(table_name):
        def failing_mark(folder, marker):
            if f"/{table_name}/" in folder.path:
                monkeypatch.setattr(Folder, "mark", original_mark)
                raise InterruptedError
            original_mark(folder, marker)

        monkeypatch.setattr(Folder, "mark", failing_mark)

    return inject_failure


def test_running_view_updates_after_each_file(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    view = WordCounts(spark, f"{tmp_path}/view")
    query = view.start(spark.readStream.text(f"{tmp_path}/inbox"))
    try:
        for file_number in (1, 2):
            (tmp_path / "next.txt").write_text("a b a\n")
            (tmp_path / "next.txt").rename(tmp_path / "inbox" / f"{file_number}.txt")
            query.processAllAvailable()
            assert as_dict(view.result()) == {"a": 2 * file_number, "b": file_number}
    finally:
        query.stop()


def test_crash_between_table_writes_does_not_duplicate_lines(deliver, crash_once_in):
    deliver(AdjacencyEdges, "value string", [("a:b",), ("bad",)])
    crash_once_in("edges")
    with pytest.raises(InterruptedError):
        deliver(AdjacencyEdges, "value string", [("a:b,c",), ("worse:",)])
    view = deliver(AdjacencyEdges, "value string", [])
    assert as_dict(view.result()) == {("a", "b"): 2, ("a", "c"): 1}
    assert rows(view.rejected()) == [("bad", "no_colon"), ("worse:", "no_list")]


def test_late_put_does_not_restore_deleted_edge(deliver):
    deliver(EdgeStates, EDGE_CHANGES.ddl, [(1, 7, 8, "delete", 3, end_of_day(9))])
    late_changes = [
        (2, 7, 8, "put", 5, end_of_day(1)),
        (3, 7, 8, "PUT", 5, end_of_day(20)),
    ]
    view = deliver(EdgeStates, EDGE_CHANGES.ddl, late_changes)
    assert rows(view.result()) == [(7, 8, False, None, end_of_day(9), 1)]
    assert rows(view.table.rejected().select("change_id", "reason")) == [
        (3, "unknown_op")
    ]


def test_late_row_updates_degrees_for_its_event_date(deliver):
    schema = f"{EDGE_SCHEMA}, seen_at timestamp_ntz"
    deliver(DailyDegrees, schema, [(1, 2, end_of_day(1)), (1, 1, end_of_day(30))])
    view = deliver(
        DailyDegrees,
        schema,
        [(1, 2, end_of_day(1)), (2, 1, end_of_day(1)), (3, 4, None)],
    )
    assert rows(view.result()) == [
        (date(2024, 4, 1), 1, 1, 1),
        (date(2024, 4, 1), 2, 1, 1),
        (date(2024, 4, 30), 1, 1, 1),
    ]


def test_degree_distribution_recovers_from_crash_and_ignores_duplicates(
    deliver, crash_once_in
):
    assert rows(deliver(DegreeDistribution, EDGE_SCHEMA, [(1, 2)]).result()) == [
        (1, 1, 1 / 2)
    ]
    crash_once_in("histogram")
    with pytest.raises(InterruptedError):
        deliver(DegreeDistribution, EDGE_SCHEMA, [(1, 2), (1, 3)])
    view = deliver(DegreeDistribution, EDGE_SCHEMA, [(1, 3), (4, 4)])
    assert rows(view.result()) == [(1, 1, 1 / 4), (2, 1, 1 / 4)]


def test_triangle_counts_match_brute_force_after_each_batch_and_crash(
    deliver, crash_once_in
):
    pairs = random_pairs(3, vertices=14, edges=70)
    first_batch = pairs[::2]
    second_batch = pairs[1::2] + [(b, a) for a, b in pairs[::4]]
    view = deliver(TriangleCounts, EDGE_SCHEMA, first_batch)
    assert as_dict(view.result()) == brute_force.triangles_at(first_batch)
    crash_once_in("links")
    with pytest.raises(InterruptedError):
        deliver(TriangleCounts, EDGE_SCHEMA, second_batch)
    assert as_dict(
        deliver(TriangleCounts, EDGE_SCHEMA, []).result()
    ) == brute_force.triangles_at(pairs)


def test_distances_decrease_until_negative_cycle_fails_stream(spark, tmp_path, deliver):
    def view_factory(session, path):
        return ShortestPaths(session, path, source=1)

    view = deliver(view_factory, WEIGHTED_EDGES.ddl, [(2, 3, 1.0)])
    assert as_dict(view.result()) == {2: INF, 3: INF}
    deliver(view_factory, WEIGHTED_EDGES.ddl, [(1, 2, 4.0), (2, 3, 9.0)])
    assert as_dict(view.result()) == {1: 0, 2: 4, 3: 5}
    with pytest.raises(NegativeCycleError):
        deliver(view_factory, WEIGHTED_EDGES.ddl, [(3, 2, -2.0)])
    assert as_dict(view.result()) == {1: 0, 2: 4, 3: 5}


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_preserves_order_and_splits_batches_by_byte_size(
    spark, tmp_path, files
):
    class RecordingView(StreamView):
        batches = []

        def update(self, batch_id, batch_df):
            self.batches.append(sorted(row.src for row in batch_df.collect()))

        def result(self):
            raise NotImplementedError

    source = WEIGHTED_EDGES.folder(spark, tmp_path)
    for start in range(0, 60, 60 // files):
        ids_df = spark.range(start, start + 60 // files, numPartitions=1)
        ids_df.selectExpr("id src", "id dst", "1D weight").write.mode("append").parquet(
            source.path
        )
    with session_settings(spark, {BATCH_BYTES: str(source.size() // 6 + 1)}):
        for _ in range(2):
            backfill_rows(
                RecordingView(spark, f"{tmp_path}/view"), WEIGHTED_EDGES, tmp_path
            )
    assert RecordingView.batches == [
        list(range(start, start + 10)) for start in range(0, 60, 10)
    ]


def test_streamed_zero_weight_cycle_is_not_negative(deliver):
    view_factory = partial(ShortestPaths, source=1)
    edges = [
        (1, 2, 0.0),
        (2, 3, 0.0),
        (3, 4, 0.0),
        (4, 5, 0.1),
        (5, 6, 0.4),
        (6, 5, -0.4),
    ]
    deliver(view_factory, WEIGHTED_EDGES.ddl, [*edges, (5, 7, 0.4)])
    view = deliver(view_factory, WEIGHTED_EDGES.ddl, [(7, 5, -0.4)])
    assert as_dict(view.result()) == {1: 0, 2: 0, 3: 0, 4: 0, 5: 0.1, 6: 0.5, 7: 0.5}


@pytest.mark.parametrize(
    "open_view, expected",
    [
        (TriangleCounts, {0: 2, 2: 1, 9000: 1}),
        (partial(ShortestPaths, source=0), {2: 1, 9000: 1}),
    ],
)
def test_new_hub_edges_rewrite_few_rows(deliver, rows_stored, open_view, expected):
    deliver(open_view, WEIGHTED_EDGES.ddl, [(0, v, 1.0) for v in range(1, 5000)])
    rows_stored.clear()
    view = deliver(
        open_view, WEIGHTED_EDGES.ddl, [(0, 9000, 1.0), (7, 9000, 1.0), (1, 2, 1.0)]
    )
    assert as_dict(view.result()).items() >= expected.items()
    assert sum(rows_stored) < 50


def test_distances_are_correct_when_aqe_converts_lookup_to_broadcast_join(
    spark, deliver
):
    pairs = [
        (v, 2000 + (7 * v + offset) % 1000) for v in range(1000) for offset in range(8)
    ]
    broadcast_ids_only_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "40k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, broadcast_ids_only_conf):
        for weight in (2.0, 1.0):
            edges = [(*pair, weight) for pair in pairs]
            view = deliver(partial(ShortestPaths, source=1), WEIGHTED_EDGES.ddl, edges)
    finite_distances = {1: 0, **{dst: 1 for src, dst in pairs if src == 1}}
    assert as_dict(view.result()) == {
        v: finite_distances.get(v, INF) for pair in pairs for v in pair
    }
