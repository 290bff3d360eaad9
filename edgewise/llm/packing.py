"""Pack documents into training sequences with first-fit decreasing bin packing.

A document is split only if it exceeds the sequence capacity. Pieces are hash-partitioned into
groups of a few thousand documents, and each group is packed independently: longest piece first,
into the first sequence that fits it. A tournament tree finds that sequence in logarithmic time.
"""

import math
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.functions.draws import DEFAULT_SEED, uniform_index
from edgewise.llm import documents
from edgewise.llm.tasks import map_texts
from edgewise.llm.tokenizing import ID_TYPE, encoder_for
from edgewise.plans.batches import Columns, map_batches, align_batches_by_key

CAPACITY = 4096
GROUP_DOCUMENTS = 4096

_MAX_OPEN_SEQUENCES = 1 << 14
_SEQUENCE_BITS = 36


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_id: int,
    capacity: int = CAPACITY,
    docs_per_group: int = GROUP_DOCUMENTS,
) -> DataFrame:
    """Split documents with `tokenize_and_split` and assign sequences with `place_pieces`."""
    pieces = tokenize_and_split(docs, tokenizer_path, eos_id, capacity)
    return place_pieces(pieces, group_count(docs, docs_per_group), capacity)


def group_count(docs: DataFrame, docs_per_group: int = GROUP_DOCUMENTS) -> int:
    """Return the number of packing groups needed. Each group wastes about half a sequence."""
    return max(1, math.ceil(docs.count() / docs_per_group))


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, eos_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize texts with a ``tokenizers`` file, append `eos_id`, and split every `capacity` ids.

    Each piece has its document's ``doc_id``, ``text_hash`` and token count (``doc_tokens``), its
    own ``start`` and ``length``, and its ``ids`` as little-endian unsigned 32-bit integers.
    A null or empty text yields one piece containing only `eos_id`. Duplicate rows are retained.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be positive, got {capacity}")
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        counts, ids = encoder_for(broadcast_tokenizer.value).encode(batch["text"])
        ids = np.insert(ids, np.cumsum(counts), eos_id)
        doc_tokens = counts + 1
        piece_counts = counts // capacity + 1
        doc_idx = arrays.parent_indices(piece_counts)
        start = capacity * arrays.concat_ranges(0, piece_counts)
        length = np.minimum(doc_tokens[doc_idx] - start, capacity)
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "text_hash": batch["text_hash"].take(doc_idx),
            "doc_tokens": doc_tokens[doc_idx],
            "start": start,
            "length": length,
            "ids": arrays.to_binary(length, ids),
        }

    schema = "doc_id long, text_hash long, doc_tokens long, start long, length long, ids binary"
    hashed_docs = documents.validate_documents(docs).withColumn(
        "text_hash", F.xxhash64("text")
    )
    return map_texts(hashed_docs, tokenize_batch, schema)


def place_pieces(
    pieces: DataFrame,
    num_groups: int,
    capacity: int = CAPACITY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, filling sequences contiguously from 0.

    Placement does not depend on ``ids``, so callers that only need the plan can drop it first.
    Ties in length are broken by id, which makes the result deterministic.
    """
    pieces = pieces.drop("sequence_id", "offset")
    key_cols = ("doc_id", "text_hash", "start")
    group_col = documents.unique_column_name(pieces, "group")
    sorted_pieces = (
        pieces.withColumn(group_col, uniform_index(F.lit(num_groups), seed, *key_cols))
        .repartition(group_col)
        .sortWithinPartitions(group_col, F.desc("length"), *key_cols)
    )
    schema = f"{pieces.schema.toNullable().toDDL()}, sequence_id bigint, offset bigint"
    return map_batches(
        sorted_pieces, partial(_first_fit, group=group_col, capacity=capacity), schema
    )


def assemble_sequences(
    placed_pieces: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Concatenate placed pieces into ``(sequence_id, input_ids, piece_lengths)`` rows.

    Requires ``ids``. A sequence is padded to `capacity` unless its length is a power of two.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in align_batches_by_key(batches, "sequence_id"):
            run_starts, piece_counts = arrays.find_runs(batch["sequence_id"].to_numpy())
            piece_lengths, ids = arrays.from_binary(batch["ids"], ID_TYPE)
            token_counts = arrays.segment_sum(piece_counts, piece_lengths)
            lengths = np.where(
                token_counts & (token_counts - 1), capacity, token_counts
            )
            padded_ids = np.insert(
                ids, np.repeat(np.cumsum(token_counts), lengths - token_counts), pad_id
            )
            yield {
                "sequence_id": batch["sequence_id"].take(run_starts),
                "input_ids": arrays.to_lists(lengths, padded_ids),
                "piece_lengths": arrays.to_lists(piece_counts, piece_lengths),
            }

    sorted_pieces = placed_pieces.repartition("sequence_id").sortWithinPartitions(
        "sequence_id", "offset"
    )
    schema = "sequence_id bigint, input_ids array<int>, piece_lengths array<int>"
    return map_batches(sorted_pieces.select("sequence_id", "ids"), assemble, schema)


class TournamentTree:
    """A binary tree with bins as leaves. Each node stores its subtree's maximum free space."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << (num_bins - 1).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)
        self._closed = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it and return ``(bin index, offset)``.

        If it fits in no bin, all bins are closed and replaced with empty ones to bound memory.
        """
        if size > self._capacity:
            raise ValueError(
                f"a piece of {size} tokens exceeds the capacity of {self._capacity}"
            )
        if self._room[1] < size:
            self._room = [self._capacity] * (2 * self._leaves)
            self._closed += self._leaves
        free_space, node = self._room, 1
        while node < self._leaves:
            node = 2 * node + (free_space[2 * node] < size)
        placement = (
            self._closed + node - self._leaves,
            self._capacity - free_space[node],
        )
        free_space[node] -= size
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
        return placement


def _first_fit(
    batches: Iterator[pa.RecordBatch], group: str, capacity: int
) -> Iterator[Columns]:
    current_group_id, tree = None, None
    for batch in batches:
        placements = []
        for group_id, length in zip(
            batch[group].to_pylist(), batch["length"].to_pylist()
        ):
            if group_id != current_group_id:
                current_group_id = group_id
                tree = TournamentTree(_MAX_OPEN_SEQUENCES, capacity)
            placements.append(tree.place(length))
        sequence_idx, offset = np.array(placements).T
        yield {
            **dict(zip(batch.schema.names, batch.columns)),
            "sequence_id": batch[group].to_numpy() << _SEQUENCE_BITS | sequence_idx,
            "offset": offset,
        }
