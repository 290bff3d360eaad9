"""Corpus-wide aggregates per word, shingle or window, without materializing a row per key.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its keys
and sends one packed row per key range to that range's bucket. The bucket merges the partial
aggregates of all blocks and replies to each in request order. Even a hot key therefore reaches
its bucket only once per block, and the texts are shuffled only once.

At terabyte scale there are more buckets than keys in a block, so each sender is limited to
`FAN_OUT` receivers. Beyond that, keys are routed through relays. A relay merges one wide key
range for a group of blocks and forwards the request as if it were a block. One level of relays
handles about 200 TB, and the results do not depend on the number of hops.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.plans.batches import Columns, make_arrow_table_builder

BLOCK_BYTES = "spark.edgewise.llm.blockBytes"
DEFAULT_BLOCK_BYTES = 4 << 20

FAN_OUT = "spark.edgewise.llm.fanOut"
DEFAULT_FAN_OUT = 4096

_ROW_BYTES = 64
_MIN_BLOCK_BYTES = 256 << 10
_BLOCKS_PER_BUCKET = 3

# In both schemas, ``block`` is the destination block, relay or bucket.
_REQUEST_SCHEMA = "block bigint, sender bigint, keys binary, totals binary"
_REPLY_SCHEMA = "block bigint, sender bigint, totals binary"


class AggregateRequest(NamedTuple):
    """A block's request: uniformly distributed 64-bit `keys`, which may repeat, and their values.

    The `then` callback takes the corpus-wide aggregate for each key and returns the block's result.
    """

    keys: np.ndarray
    values: np.ndarray | int
    then: Callable[[np.ndarray], Columns]


@dataclass(frozen=True)
class Aggregate:
    """A per-key reduce function and the dtypes used to shuffle keys and values."""

    combine: np.ufunc
    key_type: type
    value_type: type

    def by_key(
        self, keys: np.ndarray, values: np.ndarray | int
    ) -> tuple[np.ndarray, ...]:
        """Return the sorted distinct keys, their aggregates and the input's inverse indices."""
        order = np.argsort(keys)
        keys = keys[order]
        starts, lengths = arrays.find_runs(keys)
        inverse = np.empty(len(keys), np.int64)
        inverse[order] = arrays.parent_indices(lengths)
        values = np.broadcast_to(values, len(keys))[order]
        totals = self.combine.reduceat(values, starts, dtype=np.int64)
        saturated = np.minimum(totals, np.iinfo(self.value_type).max).astype(
            self.value_type
        )
        return keys[starts], saturated, inverse


SUM = Aggregate(np.add, np.uint64, np.int64)
MINIMUM = Aggregate(np.minimum, np.uint64, np.int64)

# Half the shuffle size of SUM, for filters: about one key in 2,000 collides and is summed with
# another. All blocks still get the same total for a key.
SUM_UPPER_BOUND = Aggregate(np.add, np.uint32, np.int32)


@dataclass(frozen=True)
class Blocks:
    """A partitioning of a corpus into `count` blocks."""

    count: int

    @classmethod
    def for_texts(cls, df: DataFrame) -> Blocks:
        """Choose enough blocks to keep each near `BLOCK_BYTES` of ``text`` and to use all cores."""
        spark = df.sparkSession
        total_bytes = (
            df.agg(F.expr(f"sum(nvl(octet_length(text), 0L) + {_ROW_BYTES})")).first()[
                0
            ]
            or 0
        )
        block_bytes = int(spark.conf.get(BLOCK_BYTES, str(DEFAULT_BLOCK_BYTES)))
        min_blocks = min(
            4 * spark.sparkContext.defaultParallelism, total_bytes // _MIN_BLOCK_BYTES
        )
        return cls(max(1, min_blocks, math.ceil(total_bytes / block_bytes)))

    def assign(self, df: DataFrame, *key_columns: Column | str) -> DataFrame:
        """Add a ``block`` column by hashing `key_columns`."""
        return df.withColumn(
            "block", F.pmod(F.xxhash64(*key_columns), F.lit(self.count))
        )

    def consult(
        self,
        df: DataFrame,
        request_fn: Callable[[pa.Table], AggregateRequest],
        aggregate: Aggregate,
        schema: str,
    ) -> DataFrame:
        """Compute the aggregates requested by each ``block``, and return the blocks' results.

        `request_fn` is called twice per block. Its keys must not depend on row order.
        """
        fan_out = int(df.sparkSession.conf.get(FAN_OUT, str(DEFAULT_FAN_OUT)))
        return _exchange_aggregates(
            df, request_fn, aggregate, schema, ShuffleHop.first(self.count, fan_out)
        )


@dataclass(frozen=True)
class ShuffleHop:
    """One shuffle stage between blocks and buckets; each receiver covers `span` buckets."""

    blocks: int
    buckets: int
    fan_out: int
    span: int

    @classmethod
    def first(cls, blocks: int, max_fan_out: int) -> ShuffleHop:
        """Plan the fewest hops possible, all with the same fan-out, and return the first."""
        if max_fan_out < 2:
            raise ValueError(f"{FAN_OUT} must be at least 2, got {max_fan_out}")
        buckets = math.ceil(blocks / _BLOCKS_PER_BUCKET)
        hops = 1
        while max_fan_out**hops < buckets:
            hops += 1
        fan_out = min(max_fan_out, math.ceil(buckets ** (1 / hops)))
        return cls(blocks, buckets, fan_out, fan_out ** (hops - 1))

    @property
    def is_last(self) -> bool:
        """Whether the receivers are the buckets themselves."""
        return self.span == 1

    def onward(self) -> ShuffleHop:
        """Return the next hop, whose senders are this hop's relays."""
        return replace(self, span=self.span // self.fan_out)

    def receivers(self, sender: int, keys: np.ndarray) -> np.ndarray:
        """Return the receiver id for each key of a block or relay. Sorted keys give sorted ids.

        A relay id encodes its key range as the quotient and its sender group as the remainder.
        """
        bucket = ((keys >> 32) * self.buckets >> 32).view(np.int64)
        if self.is_last:
            return bucket
        return bucket // self.span * self.blocks + sender % self.blocks // self.fan_out


def _exchange_aggregates(
    df: DataFrame,
    request_fn: Callable[[pa.Table], AggregateRequest],
    aggregate: Aggregate,
    schema: str,
    hop: ShuffleHop,
) -> DataFrame:
    key_type = aggregate.key_type if hop.is_last else np.uint64
    make_request, make_reply, make_result = (
        make_arrow_table_builder(df.sparkSession, ddl)
        for ddl in (_REQUEST_SCHEMA, _REPLY_SCHEMA, schema)
    )

    def emit_requests(block: pa.Table) -> pa.Table:
        request = request_fn(block)
        sender = block["block"][0].as_py()
        keys, totals, _ = aggregate.by_key(request.keys, request.values)
        receivers = hop.receivers(sender, keys)
        starts, lengths = arrays.find_runs(receivers)
        return make_request(
            {
                "block": receivers[starts],
                "sender": np.full(len(starts), sender),
                "keys": arrays.to_binary(lengths, keys.astype(key_type)),
                "totals": arrays.to_binary(lengths, totals),
            }
        )

    def merge_requests(requests: pa.Table) -> AggregateRequest:
        lengths, keys = arrays.from_binary(requests["keys"], key_type)
        _, values = arrays.from_binary(requests["totals"], aggregate.value_type)

        def pack_replies(totals: np.ndarray) -> Columns:
            packed = arrays.to_binary(lengths, totals)
            return {
                "block": requests["sender"],
                "sender": requests["block"],
                "totals": packed,
            }

        return AggregateRequest(keys, values, pack_replies)

    def emit_replies(requests: pa.Table) -> pa.Table:
        request = merge_requests(requests)
        _, totals, inverse = aggregate.by_key(request.keys, request.values)
        return make_reply(request.then(totals[inverse]))

    def apply_replies(block: pa.Table, replies: pa.Table) -> pa.Table:
        request = request_fn(block)
        keys, inverse = np.unique(request.keys, return_inverse=True)
        _, totals = arrays.from_binary(
            replies.sort_by("sender")["totals"], aggregate.value_type
        )
        if len(totals) != len(keys):
            raise RuntimeError(
                "the documents changed between two reads; store them first"
            )
        return make_result(request.then(totals[inverse]))

    requests = df.groupBy("block").applyInArrow(emit_requests, _REQUEST_SCHEMA)
    if hop.is_last:
        replies = requests.groupBy("block").applyInArrow(emit_replies, _REPLY_SCHEMA)
    else:
        replies = _exchange_aggregates(
            requests, merge_requests, aggregate, _REPLY_SCHEMA, hop.onward()
        )
    return (
        df.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(apply_replies, schema)
    )
