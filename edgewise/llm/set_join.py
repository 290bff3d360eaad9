"""An exact Jaccard self-join that exploits relations between sets (Wang et al., VLDB 2017).

*Prefix filtering.* Tokens are globally ordered, rarest first, so similar sets share a prefix token.

*Incremental overlap computation.* Sets likely to be similar are grouped into a *pack* of bounded
size, with each member delta-encoded against one *leader* set. A member's overlaps are computed by
adjusting the leader's overlaps for the few tokens that differ.

*Position-based skipping.* A token's posting list has one entry per pack, grouped into blocks by set
size and sorted within each block by token position. An entry's *reach* is the size of the largest
set that can still meet the threshold, and it decreases as the position increases. A probe skips the
rest of a block at the first entry whose reach is less than the probe's size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.functions.expressions import aliased_columns
from edgewise.links import symmetrize
from edgewise.llm.clusters import TALLY_SCHEMA, LinkTally, resolve_roots
from edgewise.llm.tasks import (
    store_and_release_shuffles,
    prepare_for_skew_join,
    assign_tiles,
)
from edgewise.plans.batches import Columns, map_batches, align_batches_by_key

ORDERED_SET_SCHEMA = "size bigint, family bigint, indexed boolean, tokens array<bigint>"

_PACK_FIELDS = ("ids", "sizes", "copies", "leader", "change_counts", "changes")
_ENTRY_FIELDS = ("token", "size", "reach")
_PACK_SCHEMA = ", ".join(
    f"{field} array<bigint>" for field in _PACK_FIELDS + _ENTRY_FIELDS
)

_NULL_PIECE = "bigint(NULL) AS piece"
_LARGE_FAMILY_PACKS = 16
_HASH_BITS = 58
_PACK_TOKENS = 1 << 18
_PAIRS_PER_BATCH = 1 << 20
_TOKENS_PER_BATCH = 1 << 12
_LOW_32_MASK = (1 << 32) - 1


@dataclass(frozen=True)
class Limits:
    """Maximum sets per pack and entries per posting list shard. Neither affects results."""

    pack_sets: int = 512
    shard_entries: int = 2048


def ordered_sets(
    sizes: np.ndarray, hashes: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> Columns:
    """Build the `ORDERED_SET_SCHEMA` columns from sets of hashes and each hash's frequency.

    A token is a hash with its log frequency in the high bits. Tokens unique to one set are dropped,
    and ``tokens`` is empty if too few remain to meet the threshold. Near duplicates tend to share a
    ``family``: the first token in the same frequency bucket as the last token of the prefix.
    """
    is_shared = frequencies > 1
    min_overlaps = _min_overlap(sizes, threshold)
    is_candidate = (arrays.segment_sum(sizes, is_shared) >= min_overlaps) & (sizes > 0)
    is_shared &= np.repeat(is_candidate, sizes)
    log_frequencies = np.frexp(frequencies[is_shared])[1].astype(np.int64)
    tokens = log_frequencies << _HASH_BITS | (
        hashes[is_shared] >> 64 - _HASH_BITS
    ).view(np.int64)
    counts, tokens = arrays.segment_unique(arrays.segment_sum(sizes, is_shared), tokens)

    bucket_starts, _ = arrays.find_runs(
        arrays.parent_indices(counts), tokens >> _HASH_BITS
    )
    prefix_ends = (np.cumsum(counts) - min_overlaps)[is_candidate]
    family = np.zeros(len(sizes), np.int64)
    family[is_candidate] = tokens[
        bucket_starts[np.searchsorted(bucket_starts, prefix_ends, "right") - 1]
    ]
    return {
        "size": sizes,
        "family": pa.array(family, mask=~is_candidate),
        "indexed": _reach(sizes, counts, threshold) >= sizes,
        "tokens": arrays.to_lists(counts, tokens),
    }


def link_sets(sets: DataFrame, threshold: Fraction, limits: Limits) -> DataFrame:
    """Return link tallies for all similar pairs of sets.

    `sets` must have the columns from `ordered_sets`, plus ``copies`` and a non-negative ``id``.
    """
    packs = _build_packs(sets.selectExpr("*", _NULL_PIECE), threshold, limits)
    return _link_units(packs, _index_entries(packs), threshold, limits)


def connect_sets(sets: DataFrame, threshold: Fraction, limits: Limits) -> DataFrame:
    """Like `link_sets`, but return only enough links to produce the same connected components.

    One representative pack per large family is first compared with the rest of its family and with
    its candidates from the index. Each large partial component (``piece``) found this way is then
    indexed as one unit, and its packs are not compared with each other. This makes the cost of a
    group of near duplicates linear in its size rather than quadratic.
    """
    packs = _build_packs(sets.selectExpr("*", _NULL_PIECE), threshold, limits)
    family_aggs = aliased_columns(
        members="sum(size(ids))", envoy="max_by(unit, (size(ids), unit))"
    )
    families = packs.filter("indexed").groupBy("family").agg(*family_aggs)
    large_families = store_and_release_shuffles(
        families.filter(f"members > {_LARGE_FAMILY_PACKS * limits.pack_sets}")
    )
    if not large_families.count:
        return _link_units(packs, _index_entries(packs), threshold, limits)

    unit_pairs = _representative_pairs(
        packs.join(large_families.rows, "family", "left"), large_families.rows, limits
    )
    initial_links = store_and_release_shuffles(
        _compare_packs(_pack_pairs(packs, unit_pairs), threshold)
    ).rows
    roots = resolve_roots(initial_links)
    large_pieces = roots.groupBy("root").count().filter(f"count > {limits.pack_sets}")
    piece_members = roots.join(
        prepare_for_skew_join(large_pieces), "root", "semi"
    ).selectExpr("id", "root AS piece")
    packs = _build_packs(sets.join(piece_members, "id", "left"), threshold, limits)
    entry_aggs = aliased_columns(size="min(size)", reach="max(reach)")
    entries = _index_entries(packs).groupBy("unit", "token").agg(*entry_aggs)
    return initial_links.union(_link_units(packs, entries, threshold, limits))


def _representative_pairs(
    packs: DataFrame, families: DataFrame, limits: Limits
) -> DataFrame:
    """Return unit pairs ``(a, b)`` where ``b`` is a given family's representative (``envoy``)."""
    candidates = _candidate_pairs(
        _index_entries(packs.filter("envoy IS NULL OR envoy = unit")), limits
    )
    cross_family = symmetrize(candidates).join(
        families.selectExpr("envoy AS dst"), "dst", "semi"
    )
    within_family = packs.filter("envoy IS NOT NULL").selectExpr(
        "unit AS a", "envoy AS b"
    )
    return within_family.union(cross_family.select("src", "dst"))


def _build_packs(sets: DataFrame, threshold: Fraction, limits: Limits) -> DataFrame:
    """Group sets into packs. A pack's ``unit`` is its ``piece``, or its first set's id if null."""
    sort_cols = ["piece", "family", "indexed", "size", "id"]
    candidates = sets.filter("family IS NOT NULL").select(
        *sort_cols, "copies", "tokens"
    )
    partitioned = candidates.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    form_packs = partial(_form_packs, threshold=threshold, pack_sets=limits.pack_sets)
    schema = (
        f"unit bigint, family bigint, indexed boolean, in_piece boolean, {_PACK_SCHEMA}"
    )
    return store_and_release_shuffles(map_batches(partitioned, form_packs, schema)).rows


def _index_entries(packs: DataFrame) -> DataFrame:
    return packs.select("unit", F.inline(F.arrays_zip(*_ENTRY_FIELDS)))


def _candidate_pairs(entries: DataFrame, limits: Limits) -> DataFrame:
    posting_lists = assign_tiles(entries, "token", "unit", limits.shard_entries)
    partitioned = posting_lists.repartition("tile").sortWithinPartitions("tile")
    return map_batches(partitioned, _probe_lists, "a bigint, b bigint").distinct()


def _link_units(
    packs: DataFrame, entries: DataFrame, threshold: Fraction, limits: Limits
) -> DataFrame:
    """Return tallies for all links between units and within packs not assigned to a piece."""
    candidates = _candidate_pairs(entries, limits)
    self_pair_cols = aliased_columns(
        one=F.struct(*_PACK_FIELDS), other=F.struct(*_PACK_FIELDS)
    )
    self_pairs = packs.filter("NOT in_piece AND size(ids) > 1").select(*self_pair_cols)
    return _compare_packs(
        _pack_pairs(packs, candidates).unionByName(self_pairs), threshold
    )


def _pack_pairs(packs: DataFrame, unit_pairs: DataFrame) -> DataFrame:
    """Expand each unit pair ``(a, b)`` into its pack pairs ``(one, other)``."""
    pack_structs = packs.select("unit", F.struct(*_PACK_FIELDS))
    with_left_pack = unit_pairs.join(pack_structs.toDF("a", "one"), "a")
    return with_left_pack.join(pack_structs.toDF("b", "other"), "b").select(
        "one", "other"
    )


def _compare_packs(pack_pairs: DataFrame, threshold: Fraction) -> DataFrame:
    return map_batches(
        pack_pairs, partial(_verify_candidates, threshold=threshold), TALLY_SCHEMA
    )


def _min_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _reach(sizes: np.ndarray, overlaps: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the largest set size that meets the threshold with `overlaps` shared tokens."""
    return (
        overlaps * (threshold.numerator + threshold.denominator) // threshold.numerator
        - sizes
    )


def _form_packs(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, pack_sets: int
) -> Iterator[Columns]:
    for batch in batches:
        ids, sizes, copies, sets = arrays.numpy_columns(
            batch, "id", "size", "copies", "tokens"
        )
        weights = np.maximum(sizes, _PACK_TOKENS // pack_sets)
        piece_ids, packs, pack_starts = batch["piece"].fill_null(-1).to_numpy(), [], []
        groups = arrays.find_runs(
            piece_ids, *arrays.numpy_columns(batch, "family", "indexed")
        )
        for start, length in zip(*groups):
            for chunk in arrays.slice_by_weight(
                weights[start : start + length], _PACK_TOKENS
            ):
                rows = slice(start + chunk.start, start + chunk.stop)
                members = {
                    "ids": ids[rows],
                    "sizes": sizes[rows],
                    "copies": copies[rows],
                }
                packs.append(
                    members | _encode_pack(list(sets[rows]), sizes[rows], threshold)
                )
                pack_starts.append(rows.start)
        yield {
            "unit": np.where(piece_ids < 0, ids, piece_ids)[pack_starts],
            "in_piece": piece_ids[pack_starts] >= 0,
            **{name: batch[name].take(pack_starts) for name in ("family", "indexed")},
            **{name: [pack[name] for pack in packs] for name in packs[0]},
        }


def _encode_pack(
    sets: list[np.ndarray], sizes: np.ndarray, threshold: Fraction
) -> dict[str, np.ndarray]:
    """Delta-encode the sets against the most typical one and build the pack's index entries.

    Each entry stores the minimum size and maximum reach of the members whose prefix contains its
    token, so it passes any filter that one of those members would pass.
    """
    counts = np.array([len(tokens) for tokens in sets])
    vocabulary, token_idx = np.unique(np.concatenate(sets), return_inverse=True)
    leader = sets[
        arrays.segment_sum(
            counts, 2 * np.bincount(token_idx)[token_idx] - len(sets)
        ).argmax()
    ]
    changes = [np.setxor1d(tokens, leader, assume_unique=True) for tokens in sets]

    size = np.repeat(sizes, counts)
    remaining = -arrays.concat_ranges(-counts, counts)
    in_prefix = remaining >= _min_overlap(size, threshold)
    min_size = np.full(len(vocabulary), _LOW_32_MASK)
    reach = np.zeros(len(vocabulary), np.int64)
    np.minimum.at(min_size, token_idx[in_prefix], size[in_prefix])
    np.maximum.at(
        reach,
        token_idx[in_prefix],
        _reach(size[in_prefix], remaining[in_prefix], threshold),
    )
    return {
        "leader": leader,
        "change_counts": np.array([len(tokens) for tokens in changes]),
        "changes": np.concatenate(changes),
        "token": vocabulary[reach > 0],
        "size": min_size[reach > 0],
        "reach": reach[reach > 0],
    }


def _probe_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield unit pairs ``a < b`` that pass the size and position filters in any posting list."""
    for batch in align_batches_by_key(batches, "tile"):
        tile, unit_ids, size, reach = arrays.numpy_columns(
            batch, "tile", "unit", "size", "reach"
        )
        unique_ids, unit_idx = np.unique(unit_ids, return_inverse=True)
        for probe, entry in skip_blocks(np.cumsum(arrays.changes(tile)), size, reach):
            low = np.minimum(unit_idx[probe], unit_idx[entry])
            high = np.maximum(unit_idx[probe], unit_idx[entry])
            pairs = np.unique((low << 32 | high)[low < high])
            yield {"a": unique_ids[pairs >> 32], "b": unique_ids[pairs & _LOW_32_MASK]}


def skip_blocks(
    list_ids: np.ndarray, size: np.ndarray, reach: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(probe, entry)`` row indices for the candidate pairs in each posting list.

    The entry must be no larger than the probe, and each size must be within the other's reach.
    """
    indexed = np.flatnonzero(reach >= size)
    indexed = indexed[np.lexsort((-reach[indexed], size[indexed], list_ids[indexed]))]
    block_starts, block_lengths = arrays.find_runs(list_ids[indexed], size[indexed])
    position_keys = (
        arrays.parent_indices(block_lengths) << 32 | _LOW_32_MASK - reach[indexed]
    )

    block_heads = indexed[block_starts]
    list_keys = list_ids << 32
    first_block = np.searchsorted(
        np.maximum.accumulate((list_keys | reach)[block_heads]), list_keys | size
    )
    end_block = np.searchsorted(
        (list_keys | size)[block_heads], list_keys | np.minimum(size, reach), "right"
    )
    block_counts = np.maximum(end_block - first_block, 0)
    for chunk in arrays.slice_by_weight(
        np.bincount(list_ids)[list_ids], _PAIRS_PER_BATCH
    ):
        probe = chunk.start + arrays.parent_indices(block_counts[chunk])
        block = arrays.concat_ranges(first_block[chunk], block_counts[chunk])
        scan_ends = np.searchsorted(
            position_keys, block << 32 | _LOW_32_MASK - size[probe], "right"
        )
        scan_lengths = scan_ends - block_starts[block]
        yield np.repeat(probe, scan_lengths), indexed[
            arrays.concat_ranges(block_starts[block], scan_lengths)
        ]


class _Pack:
    """A deserialised pack. Each of its `changes` adds (+1) or removes (-1) a token of the leader."""

    def __init__(self, row: pa.StructScalar):
        fields = (row[name].values.to_numpy() for name in _PACK_FIELDS)
        self.ids, self.sizes, self.copies, self.leader, change_counts, self.changes = (
            fields
        )
        self._member = arrays.parent_indices(change_counts)
        self._sign = np.where(_contains(self.leader, self.changes), -1, 1)

    def gains(self, tokens: np.ndarray) -> np.ndarray:
        """Return each member's overlap with the sorted `tokens`, minus the leader's overlap."""
        signs = self._sign * _contains(tokens, self.changes)
        return np.bincount(self._member, signs, len(self.ids)).astype(np.int64)

    def change_matrix(self, tokens: np.ndarray) -> np.ndarray:
        """Return a member-by-token matrix of changes (+1, -1 or 0) for the sorted `tokens`."""
        matrix = np.zeros((len(self.ids), len(tokens)), np.float32)
        in_tokens = _contains(tokens, self.changes)
        column = np.searchsorted(tokens, self.changes[in_tokens])
        matrix[self._member[in_tokens], column] = self._sign[in_tokens]
        return matrix


def _contains(sorted_tokens: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (
        sorted_tokens.take(np.searchsorted(sorted_tokens, values), mode="clip")
        == values
    )


def _overlap_matrix(left: _Pack, right: _Pack) -> np.ndarray:
    """Return the intersection size of each member of `left` with each member of `right`."""
    leader_overlaps = _contains(left.leader, right.leader).sum() + right.gains(
        left.leader
    )
    overlaps = leader_overlaps + left.gains(right.leader)[:, None]
    changed_in_both = np.intersect1d(left.changes, right.changes)
    for start in range(0, len(changed_in_both), _TOKENS_PER_BATCH):
        tokens = changed_in_both[start : start + _TOKENS_PER_BATCH]
        overlaps += (left.change_matrix(tokens) @ right.change_matrix(tokens).T).astype(
            np.int64
        )
    return overlaps


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[Columns]:
    for batch in batches:
        pairs = zip(map(_Pack, batch["one"]), map(_Pack, batch["other"]))
        tallies = [_tally_links(left, right, threshold) for left, right in pairs]
        yield {
            name: np.concatenate([tally[name] for tally in tallies])
            for name in tallies[0]
        }


def _tally_links(left: _Pack, right: _Pack, threshold: Fraction) -> Columns:
    a, b = np.nonzero(
        _reach(left.sizes[:, None], _overlap_matrix(left, right), threshold)
        >= right.sizes
    )
    if left.ids[0] == right.ids[0]:
        tally = LinkTally(left.ids, left.copies)
        tally.add(a[a < b], b[a < b])
    else:
        tally = LinkTally(
            np.append(left.ids, right.ids), np.append(left.copies, right.copies)
        )
        tally.add(a, len(left.ids) + b)
    return tally.columns()
