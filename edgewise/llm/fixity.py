"""Audit the fixity (data integrity) of replicated WARC files using Merkle trees.

The leaves of a file's tree are the SHA-256 digests of its records. Each node on the next level
covers the records that start in a fixed offset range, the two levels above that have a fan-out of
32, and the root covers the whole file. Nodes are keyed by byte offset rather than record index,
so an unreadable record changes only its own branch. Replicas are compared top-down, descending
only into subtrees that differ.
"""

from __future__ import annotations

import hashlib
import io
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns
from edgewise.llm.tasks import store_and_release_shuffles
from edgewise.llm.warc import Record, open_archive, iter_record_bytes, split_records
from edgewise.plans.batches import Columns, map_batches
from edgewise.schema import require_columns

# Bits to right-shift a node id by to get its parent's id, per level from the leaves up. A leaf's
# id is its 63-bit byte offset, and the shift to the root drops all remaining bits.
_LEVEL_BITS = (16, 5, 5, 37)

_LEAVES_PER_BATCH = 10_000

_LEAF_SCHEMA = "replica string, archive string, node bigint, length bigint, record_id string, digest string"


@dataclass(frozen=True)
class MerkleForest:
    """Per-file Merkle trees as ``(replica, archive, node, digest)`` levels, leaves first."""

    levels: list[DataFrame]

    @classmethod
    def build(cls, files: DataFrame) -> MerkleForest:
        """Build trees from rows of ``replica``, ``archive`` and binary ``content`` or a ``path``.

        Files given by path are streamed, so neither a file nor a record has to fit in memory.
        Rows with a null in any of the three columns are skipped. An empty file produces one
        zero-length leaf. Duplicate rows count once.
        """
        use_path = (
            "path" in files.columns and dict(files.dtypes).get("content") != "binary"
        )
        source_schema = {"path": "string"} if use_path else {"content": "binary"}
        require_columns(
            files, "files", replica="string", archive="string", **source_schema
        )
        valid_files = files.select("replica", "archive", *source_schema).dropna()
        hash_files = partial(
            _hash_files, open_file=open_archive if use_path else io.BytesIO
        )
        levels = [
            store_and_release_shuffles(
                map_batches(valid_files, hash_files, _LEAF_SCHEMA)
            ).rows
        ]
        levels.append(
            store_and_release_shuffles(
                _hash_parent_level(levels[0], _LEVEL_BITS[0])
            ).rows
        )
        for bits in _LEVEL_BITS[1:]:
            levels.append(_hash_parent_level(levels[-1], bits))
        return cls(levels)

    def roots(self) -> DataFrame:
        """Return ``(replica, archive, digest)``, where the root digest covers the entire file."""
        return self.levels[-1].drop("node")

    def disagreements(self, replicas: Sequence[str]) -> DataFrame:
        """Compare `replicas` top-down and return the leaves of the offset ranges that differ."""
        *lower_levels, nodes = (
            level.filter(F.col("replica").isin(*replicas)) for level in self.levels
        )
        for children, bits in zip(reversed(lower_levels), reversed(_LEVEL_BITS)):
            parents = _find_mismatched_nodes(nodes, replicas).withColumnRenamed(
                "node", "parent"
            )
            children = children.withColumn("parent", F.shiftright("node", bits))
            nodes = children.join(parents, ["archive", "parent"], "semi").drop("parent")
        return nodes


def audit_replicas(files: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Locate corruption in the files returned by `list_archives` or `read_archives`.

    Returns ``(archive, replica, offset, length, record_id, finding, digest, expected_digest)``.
    A strict majority of `replicas` determines the expected content at each offset. ``finding``
    is one of:

    - ``altered``: the replica has different bytes at this offset;
    - ``missing``: the replica has no record at this offset, or lacks the file;
    - ``unexpected``: the replica has a record or other bytes where the majority starts no record;
    - ``moved``: the record is intact, but at this offset instead of the expected one;
    - ``disputed``: there is no majority, so every replica is reported.

    Rows of other replicas are ignored. See `MerkleForest.build` for null and duplicate handling.
    """
    replicas = sorted(set(replicas))
    if len(replicas) < 2:
        raise ValueError("an audit needs at least two replicas")
    return _mark_moved_records(
        _compare_to_majority(
            MerkleForest.build(files).disagreements(replicas), replicas
        )
    )


def _hash_files(
    batches: Iterator[pa.RecordBatch], open_file: Callable[..., BinaryIO]
) -> Iterator[Columns]:
    for replica, archive, source in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        with open_file(source.as_py()) as file:
            for leaves in batched(_leaves(file), _LEAVES_PER_BATCH):
                offsets, lengths, record_ids, digests = map(list, zip(*leaves))
                yield {
                    "replica": pa.repeat(replica, len(leaves)),
                    "archive": pa.repeat(archive, len(leaves)),
                    "node": offsets,
                    "length": lengths,
                    "record_id": record_ids,
                    "digest": digests,
                }


def _leaves(file: BinaryIO) -> Iterator[tuple[int, int, str | None, str]]:
    """Yield the fields of each `Record` in a file, followed by its SHA-256 digest."""
    for record in split_records(file) if file.read(1) else [Record(0, 0, None)]:
        hasher = hashlib.sha256()
        for chunk in iter_record_bytes(file, record):
            hasher.update(chunk)
        yield *record, hasher.hexdigest()


def _hash_parent_level(nodes: DataFrame, bits: int) -> DataFrame:
    """Build the parent level by hashing each parent's sorted child ids and digests."""
    children = "array_sort(collect_set(struct(node, digest)))"
    serialized = f"array_join(transform({children}, child -> child.node || ':' || child.digest), ',')"
    return (
        nodes.groupBy("replica", "archive", F.shiftright("node", bits).alias("parent"))
        .agg(*aliased_columns(digest=f"sha2({serialized}, 256)"))
        .withColumnRenamed("parent", "node")
    )


def _find_mismatched_nodes(nodes: DataFrame, replicas: Sequence[str]) -> DataFrame:
    all_match = f"count(1) = {len(replicas)} AND min(digest) = max(digest)"
    compared = nodes.groupBy("archive", "node").agg(*aliased_columns(agreed=all_match))
    return compared.filter("NOT agreed").drop("agreed")


def _compare_to_majority(leaves: DataFrame, replicas: Sequence[str]) -> DataFrame:
    """Return a finding for each replica that does not match the majority at an offset."""
    quorum = len(replicas) // 2 + 1
    votes = "size(filter(held, other -> other.digest = one.digest))"
    finding_expr = f"""CASE
        WHEN expected IS NULL AND {len(replicas)} - size(held) < {quorum} THEN 'disputed'
        WHEN found.digest <=> expected.digest THEN NULL
        WHEN found IS NULL THEN 'missing'
        WHEN expected IS NULL THEN 'unexpected'
        ELSE 'altered' END"""
    return (
        leaves.groupBy("archive", F.col("node").alias("offset"))
        .agg(
            *aliased_columns(
                held="collect_set(struct(replica, length, record_id, digest))"
            )
        )
        .filter(
            f"size(held) < {len(replicas)} OR array_min(held.digest) <> array_max(held.digest)"
        )
        .withColumn(
            "expected", F.expr(f"get(filter(held, one -> {votes} >= {quorum}), 0)")
        )
        .withColumn("replica", F.explode(F.lit(list(replicas))))
        .withColumn(
            "found",
            F.explode_outer(F.expr("filter(held, one -> one.replica = replica)")),
        )
        .selectExpr(
            "archive",
            "replica",
            "offset",
            "nvl(expected.length, found.length) AS length",
            "nvl(expected.record_id, found.record_id) AS record_id",
            f"{finding_expr} AS finding",
            "found.digest AS digest",
            "expected.digest AS expected_digest",
        )
        .filter("finding IS NOT NULL")
    )


def _mark_moved_records(findings: DataFrame) -> DataFrame:
    """Pair missing and unexpected records by digest; keep only the latter, marked as moved."""
    partition_cols = ("archive", "replica", F.coalesce("digest", "expected_digest"))
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols, "finding").orderBy("offset")
    )
    candidate_count = F.count_if(F.col("finding").isin("missing", "unexpected"))
    return (
        findings.withColumn("turn", row_number)
        .withColumn(
            "paired",
            candidate_count.over(Window.partitionBy(*partition_cols, "turn")) == 2,
        )
        .filter("NOT (paired AND finding = 'missing')")
        .withColumn(
            "finding", F.expr("if(paired AND finding = 'unexpected', 'moved', finding)")
        )
        .drop("turn", "paired")
    )
