"""Loops that give each edge its endpoint values without shuffling a row per edge.

Edges are partitioned once by ``dst``, and each partition lists the vertices it references. Each
round, it receives their values as compressed columns in that order, so no ids are sent and each
value is sent at most once per partition. Edges into a hub are partitioned by ``src`` instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from types import EllipsisType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from edgewise.functions import arrays
from edgewise.functions.expressions import Expression, aliased_columns
from edgewise.plans.batches import Columns, map_batches, make_arrow_table_builder
from edgewise.plans.loops import Loop, create_loop_session, choose_partition_count
from edgewise.plans.settings import bind_to_session
from edgewise.plans.skew import HotKeys

# Each partition has one row with its own ``ids`` and ``edges``, plus one routing row per
# ``reader``: a partition that needs the values of that row's ``ids``.
_LAYOUT_SCHEMA = "part int, reader int, ids binary, edges binary"
_VALUES_SCHEMA = "part int, home int, values binary"
_EDGE_BLOCK_SCHEMA = "part int, edges binary"

_EDGE_BUFFER_BYTES = 16 << 20


@dataclass(frozen=True)
class EdgePartition:
    """One partition's edges: their endpoints, as row indices into `vertices`, and attributes."""

    vertices: pa.Table
    src: np.ndarray
    dst: np.ndarray
    edges: pa.Table

    @classmethod
    def of(cls, vertices: pa.Table, indexed_edges: pa.Table) -> EdgePartition:
        """Build a partition from edges whose endpoints are row indices into `vertices`."""
        endpoints = (indexed_edges[endpoint].to_numpy() for endpoint in ("src", "dst"))
        return cls(
            vertices, *endpoints, indexed_edges.drop_columns(["src", "dst", "_to_hub"])
        )

    def edge_columns(self) -> Columns:
        """Return the edge columns with endpoint indices resolved to vertex ids."""
        ids = self.vertices["id"]
        attributes = zip(self.edges.column_names, self.edges.columns)
        return {
            "src": ids.take(self.src),
            "dst": ids.take(self.dst),
            **dict(attributes),
        }

    def sums_by(
        self,
        value_column: str,
        weight_column: str,
        where: np.ndarray | EllipsisType = ...,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum `weight_column`, grouped by ``dst`` and the source vertex's `value_column`.

        Return a representative source, the ``dst`` and the total weight for each group.
        """
        src, dst = self.src[where], self.dst[where]
        _, codes = arrays.distinct(self.vertices[value_column].combine_chunks())
        unique_indices, group_ids = arrays.distinct(
            dst.astype(np.int64) << 32 | codes[src]
        )
        sums = np.bincount(group_ids, self.edges[weight_column].to_numpy()[where])
        return src[unique_indices], dst[unique_indices], sums

    def is_largest(self, dst: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return a mask of the scores that equal the maximum for their ``dst``."""
        max_scores = np.full(len(self.vertices), -np.inf)
        np.maximum.at(max_scores, dst, scores)
        return scores == max_scores[dst]


class PartitionedLoop(Loop):
    """A loop whose edges are partitioned once and reused across rounds. See `part_loop`."""

    def __init__(
        self,
        layout: DataFrame,
        num_partitions: int,
        edges: StructType,
        hubs: HotKeys,
        home: SparkSession,
    ):
        super().__init__(layout.sparkSession, hubs, home)
        self._layout = layout
        self._parts = num_partitions
        self._edges = edges

    @property
    def id_type(self) -> str:
        """The SQL type of the vertex ids."""
        return self._edges["dst"].dataType.simpleString()

    def edges(self) -> DataFrame:
        """Return the edges by partition, so aggregations by ``dst`` combine them map-side."""

        def decode_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for ids, edges in zip(batch["ids"], batch["edges"]):
                    yield EdgePartition.of(
                        _deserialize_table(ids), _deserialize_table(edges)
                    ).edge_columns()

        edge_partitions = self._layout.filter("reader IS NULL")
        return map_batches(
            edge_partitions, decode_edges, self._edges.toNullable().toDDL()
        )

    def deliver(self, state: DataFrame) -> DataFrame:
        """Send each partition its vertex state. ``id`` must be unique; missing ids get nulls."""
        return self._send(self._at_home(state))

    def merge_and_deliver(
        self, rows: DataFrame, **aggregates: Expression
    ) -> tuple[DataFrame, DataFrame]:
        """Return `rows` aggregated by ``id`` and their `deliver` output, sharing one shuffle."""
        merged = (
            self._at_home(rows)
            .groupBy("_part", "id")
            .agg(*aliased_columns(**aggregates))
        )
        return merged.drop("_part"), self._send(merged)

    def _at_home(self, rows: DataFrame) -> DataFrame:
        with_owner = bind_to_session(rows, self.session).withColumn(
            "_part", _owner_partition("id", self._parts)
        )
        return with_owner.repartitionById(self._parts, "_part")

    def _send(self, partitioned_state: DataFrame) -> DataFrame:
        build_table = make_arrow_table_builder(self.session, _VALUES_SCHEMA)

        def route_values(local_state: pa.Table, routes: pa.Table) -> pa.Table:
            requested_ids = [
                _deserialize_table(ids)["id"].combine_chunks() for ids in routes["ids"]
            ]
            row_indices = pc.index_in(
                pa.chunked_array(requested_ids, local_state["id"].type),
                local_state["id"],
            )
            values = (
                local_state.drop_columns(["id", "_part"])
                .take(row_indices)
                .combine_chunks()
            )
            offsets = arrays.lengths_to_offsets(
                np.array([len(ids) for ids in requested_ids], np.int64)
            )
            serialized = [
                _serialize_table(values.slice(offset, len(ids)))
                for offset, ids in zip(offsets, requested_ids)
            ]
            return build_table(
                {"part": routes["reader"], "home": routes["part"], "values": serialized}
            )

        routes = self._layout.filter("reader IS NOT NULL").drop("edges").groupBy("part")
        values = (
            partitioned_state.groupBy("_part")
            .cogroup(routes)
            .applyInArrow(route_values, _VALUES_SCHEMA)
        )
        return values.repartitionById(self._parts, "part")

    def compute(
        self,
        delivered: DataFrame,
        func: Callable[[EdgePartition], Columns],
        schema: str,
        to_hubs: bool | None = None,
    ) -> DataFrame:
        """Apply `func` to each edge partition.

        Set `to_hubs` to True to process only edges into hubs, or to False to exclude them.
        All edges into a vertex are in the same partition, unless the vertex is a hub.
        """
        build_table = make_arrow_table_builder(self.session, schema)

        def process_partition(values: pa.Table, local_layout: pa.Table) -> pa.Table:
            vertices = pa.concat_tables(
                map(_deserialize_table, values.sort_by("home")["values"])
            )
            vertices = vertices.append_column(
                "id", _deserialize_table(local_layout["ids"][0])["id"]
            ).combine_chunks()
            edges = _deserialize_table(local_layout["edges"][0])
            if to_hubs is not None:
                edges = edges.filter(pc.equal(edges["_to_hub"], to_hubs))
            return build_table(func(EdgePartition.of(vertices, edges)))

        edge_partitions = self._layout.filter("reader IS NULL").groupBy("part")
        return (
            delivered.groupBy("part")
            .cogroup(edge_partitions)
            .applyInArrow(process_partition, schema)
        )

    def triplets(self, state: DataFrame) -> DataFrame:
        """Return `edges` with their endpoint state as the structs ``src_attr`` and ``dst_attr``."""
        attribute_schema = state.drop("id").schema.toNullable()
        attribute_fields = (
            StructField(name, attribute_schema) for name in ("src_attr", "dst_attr")
        )
        schema = StructType([*self._edges, *attribute_fields]).toNullable()

        def build_triplets(part: EdgePartition) -> Columns:
            values = part.vertices.drop_columns("id").to_struct_array()
            endpoint_attrs = {
                "src_attr": values.take(part.src),
                "dst_attr": values.take(part.dst),
            }
            return {**part.edge_columns(), **endpoint_attrs}

        return self.compute(self.deliver(state), build_triplets, schema.toDDL())


@contextmanager
def part_loop(edges: DataFrame, count: int, hubs: HotKeys) -> Iterator[PartitionedLoop]:
    """Partition about `count` ``(src, dst, ...)`` rows and cache them for the duration of a loop.

    Lost partitions are recomputed from `edges`, which must return the same rows until the loop ends.
    """
    num_partitions = choose_partition_count(edges.sparkSession, count)
    loop_edges = bind_to_session(
        edges, create_loop_session(edges.sparkSession, num_partitions)
    )
    layout = _build_partition_layout(loop_edges, num_partitions, hubs).repartitionById(
        num_partitions, "part"
    )
    cached = layout.sortWithinPartitions("part").persist()
    try:
        yield PartitionedLoop(
            cached, num_partitions, edges.schema, hubs, home=edges.sparkSession
        )
    finally:
        cached.unpersist()


def _build_partition_layout(
    edges: DataFrame, num_partitions: int, hubs: HotKeys
) -> DataFrame:
    build_table = make_arrow_table_builder(edges.sparkSession, _LAYOUT_SCHEMA)

    def index_endpoints(blocks: pa.Table) -> pa.Table:
        rows = pa.concat_tables(map(_deserialize_table, blocks["edges"]))
        endpoints = pa.concat_arrays(rows["src"].chunks + rows["dst"].chunks)
        encoded = endpoints.dictionary_encode(null_encoding="encode")
        codes = encoded.indices.to_numpy()
        owners = np.empty(len(encoded.dictionary), np.int32)
        owners[codes] = np.concatenate([rows["_src_home"], rows["_dst_home"]])
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        order = order[np.argsort(owners[order], kind="stable")]
        ids = pa.table({"id": encoded.dictionary.take(order)})

        indexed_edges = rows.drop_columns(
            ["src", "dst", "_part", "_src_home", "_dst_home"]
        )
        for endpoint, indices in zip(
            ("src", "dst"), np.split(np.argsort(order)[codes], 2)
        ):
            indexed_edges = indexed_edges.append_column(
                endpoint, pa.array(indices, pa.int32())
            )
        starts, lengths = arrays.find_runs(owners[order])
        partition_id = rows["_part"][0].as_py()
        return build_table(
            {
                "part": [partition_id, *owners[order[starts]].tolist()],
                "reader": [None, *[partition_id] * len(starts)],
                "ids": [
                    _serialize_table(ids),
                    *map(_serialize_table, map(ids.slice, starts, lengths)),
                ],
                "edges": [
                    _serialize_table(indexed_edges.sort_by("dst")),
                    *[None] * len(starts),
                ],
            }
        )

    dst_is_hub = hubs.holds("dst")
    partition_id = _owner_partition(
        F.when(dst_is_hub, F.col("src")).otherwise(F.col("dst")), num_partitions
    )
    owner_columns = {
        f"_{endpoint}_home": _owner_partition(endpoint, num_partitions)
        for endpoint in ("src", "dst")
    }
    assigned_edges = edges.withColumns(
        {"_part": partition_id, "_to_hub": dst_is_hub, **owner_columns}
    )
    edge_blocks = map_batches(
        assigned_edges, _serialize_edge_blocks, _EDGE_BLOCK_SCHEMA
    ).repartitionById(num_partitions, "part")
    return edge_blocks.groupBy("part").applyInArrow(index_endpoints, _LAYOUT_SCHEMA)


def _serialize_edge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Serialize edges into compressed columnar blocks by partition to reduce shuffle size."""
    for first_batch in batches:
        buffered = [first_batch]
        buffered_bytes = first_batch.nbytes
        while (
            buffered_bytes < _EDGE_BUFFER_BYTES
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
            buffered_bytes += batch.nbytes
        sort_keys = [(name, "ascending") for name in ("_part", "dst", "src")]
        rows = pa.Table.from_batches(buffered).combine_chunks().sort_by(sort_keys)
        partition_ids = rows["_part"].to_numpy()
        starts, lengths = arrays.find_runs(partition_ids)
        yield {
            "part": partition_ids[starts],
            "edges": list(map(_serialize_table, map(rows.slice, starts, lengths))),
        }


def _owner_partition(vertex: Column | str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(vertex), F.lit(num_partitions)).cast("int")


def _serialize_table(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def _deserialize_table(packed: pa.BinaryScalar) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(packed.as_py(), options=options).read_all()
