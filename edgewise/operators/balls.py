"""Expand a HyperLogLog sketch of each vertex's ball (k-hop neighbourhood) by one hop per round.

A sketch is as large as a hundred edges, so a round shuffles far more data than the graph holds.
Receivers are therefore processed in slices, and each slice's shuffle is released before the next.
Each vertex row stores its adjacency list, which avoids shuffling sketches to join them to edges.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns
from edgewise.plans.loops import EdgeLoop, edge_loop
from edgewise.plans.relational import union_by_name
from edgewise.plans.scratch import StoredTable, store, store_result
from edgewise.plans.settings import bind_to_session

SLICE_BYTES_PER_CORE = "spark.edgewise.sliceBytesPerCore"
DEFAULT_SLICE_BYTES_PER_CORE = 1536 << 20

# Every slice scans all senders, so the slice count is capped to keep a round's cost linear.
_MAX_SLICES = 8

# Vertices above this out-degree are joined to their edges instead of storing an adjacency list.
MAX_LISTED_TARGETS = 1024

# Rounds with few messages broadcast the receiver ids and store only the changed rows.
_SMALL_MESSAGE_COUNT = 1_000_000
_MAX_TABLES = 16

# Count each vertex as this many rows, so that a task can merge all of its sketches in memory.
_ROWS_PER_SKETCH = 50
_IN_MEMORY_AGG_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "50000"
}

# The estimate of an incrementally built sketch depends on insertion order. A self-union
# forces it to use only the registers, which are deterministic across runs.
_BALL_SIZE_SQL = "hll_sketch_estimate(hll_union(grown, grown))"


@dataclass(frozen=True)
class Summary:
    """SQL expressions that maintain the ``summary`` column for each vertex's ball.

    Attributes:
        start: The initial value, when the ball contains only the vertex itself.
        accept: Predicate for whether to accept and propagate a ball of the estimated ``size``.
        update: The new value if the ball is accepted. May also reference ``round``.
    """

    start: str
    accept: str
    update: str


def grow_balls(
    vertices: DataFrame,
    edges: DataFrame,
    precision: int,
    summary: Summary,
    max_rounds: float = math.inf,
) -> DataFrame:
    """Propagate sketches along ``(src, dst)`` edges until convergence or `max_rounds`.

    Returns ``(id, summary)``. `vertices` must include the ``id`` of every vertex without
    outgoing edges; duplicate ids are allowed.
    """
    return store_result(
        lambda: _run_rounds(vertices, store(edges), precision, summary, max_rounds)
    ).rows


def _run_rounds(
    vertices: DataFrame,
    edges: StoredTable,
    precision: int,
    summary: Summary,
    max_rounds: float,
) -> DataFrame:
    hubs = edges.hot_keys("src", "dst")
    out_degrees = edges.rows.groupBy("src").agg(*aliased_columns(fan_out="count(1)"))
    high_degree = store(out_degrees.filter(f"fan_out > {MAX_LISTED_TARGETS}"))
    low_degree_edges, high_degree_edges = (
        hubs.join(edges.rows, high_degree.rows, "src", how) for how in ("anti", "semi")
    )
    vertex_inputs = store(
        union_by_name(vertices.toDF("src"), low_degree_edges, high_degree.rows),
        ids="approx_count_distinct(src)",
    )
    initial_aggs = aliased_columns(
        ball=f"hll_sketch_agg(xxhash64(src), {precision})",
        targets="collect_list(dst)",
        fan_out="nvl(max(fan_out), count(dst))",
        summary=summary.start,
        round="0",
    )
    with edge_loop(
        high_degree_edges,
        vertex_inputs.metrics["ids"] * _ROWS_PER_SKETCH,
        _IN_MEMORY_AGG_CONF,
    ) as loop:
        by_vertex = bind_to_session(vertex_inputs.rows, loop.session).repartition("src")
        state_tables = latest_tables = [
            _store_round(
                by_vertex.groupBy(*aliased_columns(id="src")).agg(*initial_aggs), 0
            )
        ]
        vertex_inputs.discard()
        vertex_count, round_num = state_tables[0].count, 0
        while round_num < max_rounds and (
            message_count := _sum_metric(latest_tables, "messages")
        ):
            round_num += 1
            messages = _messages(
                latest_tables, round_num, loop if high_degree.count else None
            )
            state = union_by_name(*(table.rows for table in state_tables))
            has_few_messages = message_count <= min(
                _SMALL_MESSAGE_COUNT, vertex_count // 2
            )
            if is_incremental := has_few_messages and len(state_tables) < _MAX_TABLES:
                state = state.join(
                    F.broadcast(messages.select("id").distinct()), "id", "semi"
                )
            state_and_messages, is_hub = union_by_name(state, messages), hubs.holds(
                "id"
            )
            predicates = _slice_predicates(
                loop.session, _sum_metric(latest_tables, "bytes")
            )
            slice_dfs = [
                state_and_messages.filter(~is_hub & in_slice).repartition("id")
                for in_slice in predicates
            ]
            if hubs:
                # Aggregate hubs map-side so that no single task receives all of a hub's messages.
                slice_dfs.append(state_and_messages.filter(is_hub))
            latest_tables = []
            for slice_df in slice_dfs:
                merged = _merge_messages(
                    slice_df, summary, round_num, is_last=round_num == max_rounds
                )
                output_df = (
                    merged.filter(f"round = {round_num}") if is_incremental else merged
                )
                latest_tables.append(_store_round(output_df, round_num))
            if not is_incremental:
                for table in state_tables:
                    table.discard()
            state_tables = (
                [*state_tables, *latest_tables] if is_incremental else latest_tables
            )
    final_state = union_by_name(
        *(table.seen_from(edges.rows.sparkSession).rows for table in state_tables)
    )
    return final_state.groupBy("id").agg(
        *aliased_columns(summary="max_by(summary, round)")
    )


def _store_round(state: DataFrame, round_num: int) -> StoredTable:
    """Store vertex state with the count and size of the messages its changed vertices will send."""
    fan_out = f"if(round = {round_num}, fan_out, 0)"
    return store(
        state, messages=f"sum({fan_out})", bytes=f"sum({fan_out} * length(ball))"
    )


def _sum_metric(tables: list[StoredTable], metric: str) -> int:
    return sum(table.metrics[metric] or 0 for table in tables)


def _messages(
    latest_tables: list[StoredTable], round_num: int, high_degree_loop: EdgeLoop | None
) -> DataFrame:
    """Return ``(id, ball)`` for each outgoing edge of a vertex updated in the previous round."""
    senders = union_by_name(*(table.rows for table in latest_tables)).filter(
        f"round = {round_num - 1}"
    )
    messages = senders.selectExpr("explode(targets) AS id", "ball")
    if high_degree_loop is None:
        return messages
    high_degree = senders.filter(f"fan_out > {MAX_LISTED_TARGETS}").select("id", "ball")
    return messages.union(
        high_degree_loop.out_edges(store(high_degree).rows).select("dst", "ball")
    )


def _slice_predicates(spark: SparkSession, message_bytes: int) -> list[Column]:
    """Return predicates that hash-partition receivers by ``id``, sized by `message_bytes`."""
    bytes_per_core = int(
        spark.conf.get(SLICE_BYTES_PER_CORE, str(DEFAULT_SLICE_BYTES_PER_CORE))
    )
    target_slices = math.ceil(
        message_bytes / (bytes_per_core * spark.sparkContext.defaultParallelism)
    )
    num_slices = min(target_slices, _MAX_SLICES)
    return [
        F.expr(f"pmod(xxhash64(id), {num_slices}) = {index}")
        for index in range(num_slices)
    ]


def _merge_messages(
    state_and_messages: DataFrame, summary: Summary, round_num: int, is_last: bool
) -> DataFrame:
    """Merge each vertex's latest state with its messages (the rows with a null ``round``)."""
    merge_aggs = aliased_columns(
        own="max_by(struct(ball, targets, fan_out, summary, round AS since), round)",
        grown="hll_union_agg(ball)",
        has_mail="any(round IS NULL)",
    )
    updated_columns = aliased_columns(
        ball="binary(NULL)" if is_last else "if(accepts, grown, ball)",
        targets="targets",
        fan_out="fan_out",
        summary=f"if(accepts, {summary.update}, summary)",
        round="if(accepts, round, since)",
    )
    return (
        state_and_messages.groupBy("id")
        .agg(*merge_aggs)
        .selectExpr(
            "*",
            "own.*",
            f"if(has_mail, {_BALL_SIZE_SQL}, NULL) AS size",
            f"{round_num} AS round",
        )
        .withColumn("accepts", F.expr(f"has_mail AND ({summary.accept})"))
        .select("id", *updated_columns)
    )
