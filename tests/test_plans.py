"""Tests for query plan properties that only matter at scale."""

from contextlib import ExitStack
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from edgewise.jobs import degrees, graphs, neighbors
from edgewise.plans.loops import edge_loop, choose_partition_count
from edgewise.plans.scratch import scratch_scope, get_shared_folder, store, store_result
from edgewise.plans.settings import session_settings
from edgewise.plans.skew import HOT_KEY_ROWS, HotKeys, join_both_skewed
from tests.helpers import CYCLE, make_graph, rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def like_a_cluster(spark):
    """Disable automatic broadcast joins and AQE, and set the hot key threshold to 1,000 rows."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        HOT_KEY_ROWS: "1000",
    }
    with session_settings(spark, settings):
        yield


def skewed_edges(spark, num_edges=90_000):
    return spark.range(num_edges).selectExpr(
        "if(id % 3 = 0, 0, id) AS src", "id AS dst"
    )


def partition_skew_ratio(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) * len(partition_sizes) / sum(partition_sizes)


def test_salted_join_spreads_hot_key_across_partitions(spark, like_a_cluster):
    edges_df = skewed_edges(spark)
    values_df = spark.range(90_000).selectExpr("id AS src", "id AS value")
    hot_keys = HotKeys.find(edges_df, "src", "dst")
    assert len(hot_keys.shards) == 1
    assert partition_skew_ratio(edges_df.join(values_df, "src")) > 3
    assert partition_skew_ratio(hot_keys.join(edges_df, values_df, "src")) < 1.5


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, salted, how):
    left = spark.range(60).selectExpr("if(id < 40, nullif(id % 4, 3), id) AS key", "id")
    right = spark.range(1, 100).selectExpr("(id + 1) DIV 2 AS key", "id AS value")
    hot_keys = HotKeys.find(left, "key")
    assert hot_keys
    assert rows(hot_keys.join(left, right, "key", how)) == rows(
        left.join(right, "key", how)
    )


def test_join_skewed_on_both_sides_emits_each_pair_once(spark, salted):
    left = spark.range(40).selectExpr("if(id < 30, 0, id) AS key", "id AS x")
    right = spark.range(50).selectExpr("if(id < 35, 0, id) AS key", "id AS y")
    left_hot_keys = HotKeys.find(left, "key")
    right_hot_keys = HotKeys.find(right, "key")
    joined_df = join_both_skewed(left, left_hot_keys, right, right_hot_keys, "key")
    assert rows(joined_df.select("key", "x", "y")) == rows(left.join(right, "key"))


def test_edge_loop_balances_hot_key_and_shuffles_only_state(
    spark, like_a_cluster, plan_of
):
    with edge_loop(skewed_edges(spark, 240_000)) as loop:
        joined_df = loop.out_edges(store(spark.range(240_000)).rows)
        assert partition_skew_ratio(joined_df) < 1.5
        plan_above_cache_scan = plan_of(joined_df).split("InMemoryTableScan")[0]
    assert plan_above_cache_scan.count("Exchange") == 1
    assert plan_above_cache_scan.count("Sort (") == 1


def test_edge_loop_inherits_session_config_without_modifying_it(spark):
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        original_conf = spark.conf.getAll
        with edge_loop(make_graph(spark, CYCLE).distinct_edges) as loop:

            def step(state):
                assert spark.conf.getAll == original_conf
                return loop.out_edges(state).selectExpr(
                    "dst AS id", "current_timezone() AS zone"
                )

            result_df = loop.repeat(spark.range(1), step, 1)
    assert rows(result_df) == [(1, "Asia/Tokyo")]
    assert result_df.sparkSession is spark


def test_edge_loop_restores_config_and_unpersists_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), edge_loop(
        make_graph(spark, CYCLE).edges
    ) as loop:
        loop.out_edges(spark.range(3)).count()
        raise InterruptedError
    assert spark.conf.getAll == original_conf
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_edge_loop_recomputes_edges_after_cache_loss(spark):
    with edge_loop(make_graph(spark, CYCLE).distinct_edges) as loop:

        def step(state):
            return loop.out_edges(state).selectExpr("dst AS id")

        intermediate_df = loop.repeat(spark.range(1), step, 2)
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        assert rows(loop.repeat(intermediate_df, step, 2)) == [(1,)]


def test_partition_count_scales_with_data_size(spark):
    assert choose_partition_count(spark, 0) == 2
    assert choose_partition_count(spark, 10**10) == 5000


def test_store_writes_to_shared_folder_and_discard_deletes_files(spark):
    stored = store(spark.range(10), top="max(id)")
    files = [Path(urlparse(file).path) for file in stored.rows.inputFiles()]
    assert (stored.count, stored.metrics) == (10, {"top": 9})
    assert files and all(
        f.is_relative_to(urlparse(get_shared_folder(spark)).path) for f in files
    )
    stored.discard()
    assert not any(file.exists() for file in files)


def test_scratch_scope_deletes_only_its_own_files(spark):
    stored_outside_scope = store(spark.range(3))
    with scratch_scope():
        files = [
            Path(urlparse(file).path)
            for file in store(spark.range(3)).rows.inputFiles()
        ]
    assert files and not any(file.exists() for file in files)
    assert stored_outside_scope.rows.count() == 3


def test_store_result_deletes_intermediate_files(spark):
    temp_files = []

    def build():
        temp_files.extend(
            Path(urlparse(file).path)
            for file in store(spark.range(3)).rows.inputFiles()
        )
        return spark.read.parquet(*map(str, temp_files)).filter("id > 0")

    assert rows(store_result(build).rows) == [(1,), (2,)]
    assert temp_files and not any(file.exists() for file in temp_files)


def test_overlapping_session_settings_can_exit_out_of_order(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    first_scope = ExitStack()
    second_scope = ExitStack()
    first_scope.enter_context(session_settings(spark, {key: "3"}))
    second_scope.enter_context(session_settings(spark, {key: "5"}))
    first_scope.close()
    assert spark.conf.get(key) == "5"
    second_scope.close()
    assert spark.conf.get(key) == original_value


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def fake_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(fake_session({"spark.checkpoint.dir": "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_session({}))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    plan = plan_of(degrees.degree_distribution(spark, sample_dir))
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan
    assert not any(
        column in plan for column in ("strength", "seen_at", "kind", "score")
    )
    plan = plan_of(graphs.subgraph(spark, sample_dir))
    assert "GreaterThanOrEqual(strength,2)" in plan
    assert "seen_at" not in plan


def test_top_k_limit_is_applied_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        neighbors.link_candidates(spark, sample_dir)
    )
