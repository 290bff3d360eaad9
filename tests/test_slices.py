"""Tests that large approximate SimRank steps run in slices and clean up their shuffle files."""

from edgewise.plans.loops import edge_loop
from edgewise.plans.scratch import store
from edgewise.plans.settings import session_settings
from tests.helpers import random_pairs, rows, table

PAIRS = random_pairs(2, vertices=60, edges=200)


def override_slice_size(spark, rows_per_slice):
    rows_per_core = max(1, rows_per_slice // spark.sparkContext.defaultParallelism)
    return session_settings(
        spark, {"spark.edgewise.sliceRowsPerCore": str(rows_per_core)}
    )


def test_edge_loop_cleans_up_edge_partitioning_shuffle_files(spark, shuffle_bytes):
    with edge_loop(table(spark, PAIRS, "src bigint, dst bigint")) as loop:
        sources = store(loop.sources())
    assert shuffle_bytes() == 0
    assert {row.id for row in sources.rows.collect()} == {src for src, _ in PAIRS}
