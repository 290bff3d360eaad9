"""Message passing along edges: single-pass aggregation and iterative propagation."""

from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, closing
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions.expressions import (
    Expression,
    as_column,
    as_columns,
    aliased_columns,
    stack,
)
from edgewise.graph import NON_NULL_ENDPOINTS, Graph
from edgewise.plans.loops import (
    ROUNDS_PER_CHECKPOINT,
    EdgeLoop,
    check_rounds,
    edge_loop,
)
from edgewise.plans.parts import PartitionedLoop, part_loop
from edgewise.plans.relational import union_by_name
from edgewise.plans.resting import CachedKeyedTable
from edgewise.plans.scratch import StoredTable, store
from edgewise.schema import other_columns

_TO_DST = {"src": "src", "dst": "dst", "to_dst": "true"}
_TO_SRC = {"src": "dst", "dst": "src", "to_dst": "false"}
_WAYS = {"dst": [_TO_DST], "src": [_TO_SRC], "both": [_TO_DST, _TO_SRC]}

# Below this many inactive rows, caching them separately is not worth an extra join per round.
_MIN_RESTING_ROWS = 10_000


def aggregate_messages(
    graph: Graph,
    combine: Mapping[str, Expression],
    to_src: Expression | None = None,
    to_dst: Expression | None = None,
) -> DataFrame:
    """Send messages to one or both endpoints of every edge and aggregate them per vertex.

    `to_src` and `to_dst` are evaluated against `Graph.triplets`; null messages are dropped.
    `combine` maps output names to aggregates over the ``message`` column. Vertices that
    receive no message are omitted.
    """
    message_specs = [
        {"id": endpoint, "message": message}
        for endpoint, message in (("src", to_src), ("dst", to_dst))
        if message is not None
    ]
    if not message_specs:
        raise ValueError("give a message for at least one end")
    messages = (
        graph.triplets().select(stack(*message_specs)).filter("message IS NOT NULL")
    )
    return messages.groupBy("id").agg(*aliased_columns(**combine))


@dataclass(frozen=True)
class PropagationRule:
    """Expressions that define how `propagate` sends messages and updates vertex attributes.

    Attributes:
        send: Message columns, computed from the sender and edge attributes.
        combine: Aggregates of those columns over the messages a vertex receives in a round.
            The input also includes all-null rows, so use ``count(x)``, not ``count(1)``.
        accept: Condition for updating a vertex, based on its attributes and the aggregates.
        update: New attribute values when `accept` holds. May also use the current ``round``.
        senders: Condition selecting which updated vertices send in the next round.
        to: The edge endpoint that receives messages. With "both", `send` may use the
            ``to_dst`` column to distinguish the two directions.
        sees_receiver: Whether `send` may read the receiver's attributes through the
            ``receiver`` struct. If true, every round scans all edges.
    """

    send: Mapping[str, Expression]
    combine: Mapping[str, Expression]
    accept: Expression
    update: Mapping[str, Expression]
    senders: Expression = "true"
    to: Literal["dst", "src", "both"] = "dst"
    sees_receiver: bool = False

    def __post_init__(self) -> None:
        if self.to not in _WAYS:
            raise ValueError(f"messages go to one of {list(_WAYS)}, got {self.to!r}")


def propagate(
    start: DataFrame,
    edges: DataFrame | StoredTable,
    rule: PropagationRule,
    *,
    max_rounds: int | None = None,
    stop_when: Expression = "false",
    per: Sequence[str] = (),
    expected_rows: int = 0,
) -> DataFrame:
    """Apply a propagation rule in synchronous rounds until no vertex changes.

    Args:
        start: Initial state, ``(id, *per, attributes...)``. All rows start marked as changed.
            A missing vertex has null attributes and is added when it first accepts a message.
        edges: ``(src, dst, attributes...)``.
        max_rounds: Maximum number of rounds to run.
        stop_when: Stop within a few rounds of any row satisfying this condition.
        per: Key columns that identify independent runs over the same edges.
        expected_rows: Expected final row count of the state, used to size partitions.

    Returns:
        The columns of `start`, plus the ``round`` in which each row last changed (0 if never).
    """
    if max_rounds is not None:
        check_rounds(max_rounds)
    attributes = other_columns(start, "id", *per)
    edges_df = edges.rows if isinstance(edges, StoredTable) else edges
    _check_column_conflicts(start, _orient_edges(edges_df, rule), rule, attributes)
    runner = _PropagationRunner(rule, per, attributes, stop_when, max_rounds)
    state = store(
        start.selectExpr("*", "0 AS _changed_in", "true AS _changed"), **runner.progress
    )
    stored = edges if isinstance(edges, StoredTable) else store(edges)
    oriented_edges = replace(
        stored,
        rows=_orient_edges(stored.rows, rule),
        count=stored.count * len(_WAYS[rule.to]),
    )
    try:
        if rule.sees_receiver and not per:
            final_state = runner.in_parts(state, oriented_edges)
        else:
            final_state = runner.by_mail(state, oriented_edges, expected_rows)
    finally:
        if stored is not edges:
            stored.discard()
    initialized = final_state.filter("_changed_in IS NOT NULL")
    return initialized.select(*start.columns, *aliased_columns(round="_changed_in"))


def _orient_edges(edges: DataFrame, rule: PropagationRule) -> DataFrame:
    """Orient the edges from sender to receiver for each direction the rule sends in."""
    if rule.to == "dst":
        return edges
    return edges.select(stack(*_WAYS[rule.to]), *other_columns(edges, "src", "dst"))


def _check_column_conflicts(
    start: DataFrame, edges: DataFrame, rule: PropagationRule, attributes: list[str]
) -> None:
    if unknown_cols := sorted(rule.update.keys() - set(attributes)):
        raise ValueError(
            f"the rule updates {unknown_cols}, which are not vertex attributes"
        )
    reserved_cols = {*edges.columns, *rule.send, *rule.combine, "round", "receiver"}
    if conflicts := sorted(reserved_cols.intersection(start.columns)):
        raise ValueError(
            f"the vertex columns {conflicts} share a name with an edge or message column"
        )


class _PropagationRunner:
    """Execute a single run of a propagation rule.

    State rows also track the round of their last update (``_changed_in``) and whether they
    were updated in the latest round (``_changed``).
    """

    def __init__(
        self,
        rule: PropagationRule,
        per: Sequence[str],
        attributes: list[str],
        stop_when: Expression,
        max_rounds: int | None,
    ):
        self._rule = rule
        self._per = per
        self._attributes = attributes
        self._keys = ["id", *per]
        self._kept = [*attributes, "_changed_in"]
        self._remaining = float("inf") if max_rounds is None else max_rounds
        self._active = F.col("_changed") & as_column(rule.senders)
        self._messages = as_columns({**rule.send, "round": "_changed_in + 1"})
        self.progress = {
            "running": F.count_if(self._active),
            "stopped": F.bool_or(as_column(stop_when)),
        }

        state_aggs = {name: F.first(name, ignorenulls=True) for name in self._kept}
        self._inbox = aliased_columns(**state_aggs, **rule.combine, round="max(round)")
        should_update = F.isnotnull("round") & as_column(rule.accept)
        values = {name: F.col(name) for name in self._kept}
        for name, new_value in as_columns(
            {**rule.update, "_changed_in": "round"}
        ).items():
            values[name] = F.when(should_update, new_value).otherwise(values[name])
        self._updated = [
            *self._keys,
            *aliased_columns(**values, _changed=should_update),
        ]

        is_state_row = F.expr("dst IS NULL")
        is_message = F.expr("dst IS NOT NULL")
        self._mail = aliased_columns(
            id="coalesce(dst, id)",
            **{key: key for key in per},
            **{name: F.when(is_state_row, F.col(name)) for name in self._kept},
            **{
                name: F.when(is_message, value)
                for name, value in self._messages.items()
            },
        )

    def by_mail(
        self, state: StoredTable, edges: StoredTable, expected_rows: int
    ) -> DataFrame:
        """Propagate by shuffling messages in each round and return the final state.

        Inactive rows are cached separately whenever that is cheaper than carrying them through
        the next rounds. A cached row is reactivated only when it accepts a message.
        """
        keys = self._keys
        keys_not_null = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
        with (
            edge_loop(edges, max(state.count, expected_rows)) as loop,
            closing(
                CachedKeyedTable(loop.session, keys, keys if loop.hubs else ["id"])
            ) as state_cache,
        ):
            step = partial(self._mail_once, loop, state_cache)
            checkpoint_interval = (
                1 if self._rule.sees_receiver else ROUNDS_PER_CHECKPOINT
            )
            while num_rounds := self._take_rounds(state, checkpoint_interval):
                working_set, inactive_count = (
                    state.rows,
                    state.count - state.metrics["running"],
                )
                if (
                    num_rounds > 1
                    and inactive_count >= _MIN_RESTING_ROWS
                    and inactive_count * num_rounds > state_cache.count
                ):
                    initialized = working_set.filter("_changed_in IS NOT NULL")
                    state_cache.add(initialized.filter(keys_not_null).drop("_changed"))
                    working_set = initialized.filter(self._active | ~keys_not_null)
                state = loop.advance(working_set, step, num_rounds, **self.progress)
            return state_cache.overlaid_with(state.rows.drop("_changed"))

    def in_parts(self, state: StoredTable, edges: StoredTable) -> DataFrame:
        """Propagate by computing messages in the receiver's partition; return the final state."""
        with _create_partitioned_loop(edges, state) as loop:
            step = partial(self._meet_once, loop)
            while num_rounds := self._take_rounds(state, ROUNDS_PER_CHECKPOINT):
                state = loop.advance(state.rows, step, num_rounds, **self.progress)
        return state.rows

    def _take_rounds(self, state: StoredTable, checkpoint_interval: int) -> int:
        """Return the number of rounds to run next (0 when done) and deduct it from the budget."""
        if not state.metrics["running"] or state.metrics["stopped"]:
            return 0
        num_rounds = min(self._remaining, checkpoint_interval)
        self._remaining -= num_rounds
        return num_rounds

    def _mail_once(
        self, loop: EdgeLoop, state_cache: CachedKeyedTable, state: DataFrame
    ) -> DataFrame:
        """Run one round with a single shuffle.

        Each vertex's state row is shuffled together with the messages. Joining the messages
        back to the state instead would double the query plan every round, which is why rules
        with `sees_receiver` checkpoint their state after each round.
        """
        sending_flags = F.when(self._active, F.expr("array(false, true)")).otherwise(
            F.expr("array(false)")
        )
        exploded_state = state.select("*", F.explode(sending_flags).alias("_sending"))
        outgoing = loop.out_edges(exploded_state, "left", where="_sending")
        if self._rule.sees_receiver:
            receiver_cols = aliased_columns(
                _to="id", receiver=F.struct(*self._attributes)
            )
            receivers = state.select(*receiver_cols, *self._per)
            with_receiver_id = outgoing.withColumn("_to", F.coalesce("dst", "id"))
            outgoing = loop.look_up(
                with_receiver_id, receivers, ["_to", *self._per], by="src"
            )
        messages = outgoing.select(self._mail)
        if self._per and not loop.hubs:
            # Co-partition all runs of a vertex with its edges to avoid a shuffle in the next round.
            messages = messages.repartition("id")
        aggregated = messages.groupBy(self._keys).agg(*self._inbox)
        if not state_cache.count:
            return aggregated.select(self._updated)
        aggregated = aggregated.withColumn("_moving", F.isnotnull("_changed_in"))
        updated = state_cache.fill_in(aggregated, unless="_moving").select(
            *self._updated, "_moving"
        )
        return updated.filter("_moving OR _changed").drop("_moving")

    def _meet_once(self, loop: PartitionedLoop, state: DataFrame) -> DataFrame:
        """Run one round in which each edge carries its receiver's state and an optional message."""
        triplets = loop.triplets(state)
        receiver = F.struct(
            *(F.col("dst_attr")[name].alias(name) for name in self._attributes)
        )
        outgoing = triplets.select(
            "*", "src_attr.*", *aliased_columns(id="src", receiver=receiver)
        )
        is_message = F.col("_is_edge") & self._active
        message_cols = aliased_columns(
            id="dst",
            **{name: F.col("dst_attr")[name] for name in self._kept},
            **{
                name: F.when(is_message, value)
                for name, value in self._messages.items()
            },
        )
        return (
            outgoing.select(message_cols)
            .groupBy("id")
            .agg(*self._inbox)
            .select(self._updated)
        )


def _create_partitioned_loop(
    edges: StoredTable, state: StoredTable
) -> AbstractContextManager[PartitionedLoop]:
    """Create a loop over the edges, with placeholder self-loops to retain all `state` vertices."""
    valid_edges = edges.rows.filter(NON_NULL_ENDPOINTS).withColumn(
        "_is_edge", F.lit(True)
    )
    placeholders = state.rows.selectExpr("id AS src", "id AS dst", "false AS _is_edge")
    return part_loop(
        union_by_name(valid_edges, placeholders),
        edges.count + state.count,
        edges.hot_keys("dst"),
    )
