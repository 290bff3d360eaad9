"""Exact substring deduplication using a distributed sparse suffix array.

A *window* is a substring of `min_bytes` bytes. Its *anchor* (minimizer) is the position with the
smallest hash among its first `width` bytes, so identical windows have the same anchor offset.
Adjacent windows usually share an anchor and form a *strip*: the suffix starting at the anchor plus
the preceding bytes. Only these suffixes are sorted, and only if their *lead*, the prefix of the
suffix contained in every window of the strip, occurs more than once.

Suffixes are range-partitioned by their leading bytes using sampled splitters. Each bucket sorts its
suffixes and their reversed preceding bytes with multikey quicksort. A window is a duplicate if
another strip matches it far enough in both directions. A lead at a bucket boundary may continue
into the next bucket, or across thousands if the passage is common. Its strips are therefore split
into narrower ones with longer leads and processed again. At width 1 each strip is a single window,
and the remaining boundary windows are compared directly.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.functions.expressions import aliased_columns
from edgewise.llm import documents
from edgewise.llm.blocks import SUM_UPPER_BOUND, Blocks, AggregateRequest
from edgewise.llm.documents import ROW_KEY, ROW_KEY_SCHEMA
from edgewise.llm.multikey import SortedStrings
from edgewise.llm.tasks import store_and_release_shuffles, prepare_for_skew_join
from edgewise.llm.texts import GOLDEN_RATIO_64, Texts, sliding_uint64_view, hash_slices
from edgewise.plans.batches import Columns, map_batches
from edgewise.plans.scratch import StoredTable, store_result

SHORTEST_WINDOW = 24

_MAX_STRIP_WIDTH = 256
_NARROWING_FACTOR = 16
_STRIPS_PER_EXCERPT = 16
_SPLITTER_BYTES = 16
_MIN_STRIPS_PER_TASK = 30_000
_WINDOWS_PER_BATCH = 1 << 15
_POSITION_BITS = 20

# Returns three rows of byte offsets into the texts: each strip's start, anchor and end.
_StripBuilder = Callable[[pa.Table, Texts, int, int], np.ndarray]


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that occurs more than once.

    Adds ``kept``, the remaining UTF-8 bytes, and ``removed``, the maximal removed byte spans.
    ``kept`` is binary because a span may end inside a character. All occurrences are removed,
    including the first. They may overlap or be in the same document, but never span documents.

    Null or empty text yields no bytes and no spans. Duplicate rows count as separate occurrences.
    """
    if min_bytes < SHORTEST_WINDOW:
        raise ValueError(
            f"min_bytes must be at least {SHORTEST_WINDOW}, got {min_bytes}"
        )
    spans = store_result(
        lambda: _find_duplicate_spans(documents.select_keyed_text(docs), min_bytes)
    )
    return documents.remove_spans(
        documents.join_on_row_key(docs, spans.rows, "removed"), "kept"
    )


def _find_duplicate_spans(texts: DataFrame, window: int) -> StoredTable:
    width = min(_MAX_STRIP_WIDTH, 2 * window // 3)
    spans = []
    task_counts = []
    unresolved = texts.withColumn("origin", F.lit(0))
    build_strips = _anchored_strips
    while True:
        candidates = _candidate_excerpts(unresolved, build_strips, window, width)
        excerpts = store_and_release_shuffles(
            candidates, strips="coalesce(sum(size(strips)), 0)"
        )
        task_counts.append(_choose_task_count(excerpts))
        strips = excerpts.rows.select(*ROW_KEY, "origin", "excerpt", F.inline("strips"))
        periodic_span_cols = aliased_columns(
            start="origin + start", end="origin + start + periodic"
        )
        spans.append(
            strips.filter("periodic > 0").select(*ROW_KEY, *periodic_span_cols)
        )

        bucket_results = store_and_release_shuffles(
            _sort_in_buckets(strips, window, width).coalesce(task_counts[-1])
        ).rows
        spans.append(
            bucket_results.filter("start < end").select(*ROW_KEY, "start", "end")
        )
        unresolved = bucket_results.filter("suffix IS NOT NULL").selectExpr(
            *ROW_KEY,
            "anchor",
            "anchor - length(before) AS origin",
            "before || suffix AS text",
        )
        if width == 1:
            spans.append(_compare_across_boundaries(unresolved, window))
            spans_by_doc = documents.collect_spans(reduce(DataFrame.unionByName, spans))
            return store_and_release_shuffles(spans_by_doc.coalesce(max(task_counts)))
        width = max(1, width // _NARROWING_FACTOR)
        build_strips = _narrowed_strips


def _choose_task_count(excerpts: StoredTable) -> int:
    """Choose a task count that uses all cores without creating many writers and small files."""
    cores = excerpts.rows.sparkSession.sparkContext.defaultParallelism
    return max(cores, excerpts.metrics["strips"] // _MIN_STRIPS_PER_TASK)


def _candidate_excerpts(
    texts: DataFrame, cut: _StripBuilder, window: int, width: int
) -> DataFrame:
    """Return text excerpts containing ``strips`` whose lead may occur more than once."""
    schema = (
        f"{ROW_KEY_SCHEMA}, origin bigint, excerpt binary,"
        " strips array<struct<start: int, anchor: int, end: int, periodic: int>>"
    )
    blocks = Blocks.for_texts(texts)
    count_fn = partial(_count_leads, cut=cut, window=window, width=width)
    return blocks.consult(
        blocks.assign(texts, *ROW_KEY, "origin"), count_fn, SUM_UPPER_BOUND, schema
    )


def _count_leads(
    block: pa.Table, cut: _StripBuilder, window: int, width: int
) -> AggregateRequest:
    texts = Texts(block["text"])
    strips = cut(block, texts, window, width)
    lead_hashes = hash_slices(
        texts.data, strips[1], np.full(strips.shape[1], window - width + 1)
    )

    def build_candidates(counts: np.ndarray) -> Columns:
        candidates, periodic_lengths = _collapse_periodic_runs(
            texts, strips[:, counts > 1], lead_hashes[counts > 1]
        )
        return _build_excerpts(block, texts, candidates, periodic_lengths)

    return AggregateRequest(lead_hashes, 1, build_candidates)


def _anchored_strips(_: pa.Table, texts: Texts, window: int, width: int) -> np.ndarray:
    """Split documents into strips of consecutive windows that share an anchor."""
    ngrams = sliding_uint64_view(texts.data)
    position_mask = np.uint64((1 << _POSITION_BITS) - 1)
    batch_starts = [np.zeros(0, np.int64)]
    batch_anchors = [np.zeros(0, np.int64)]
    for offset in range(0, len(ngrams) - width + 1, _WINDOWS_PER_BATCH):
        ranks = (
            ngrams[offset : offset + _WINDOWS_PER_BATCH + width - 1] * GOLDEN_RATIO_64
        )
        ranks = ranks & ~position_mask | np.arange(len(ranks), dtype=np.uint64)
        minimizers = arrays.sliding_minimum(ranks, width)
        is_strip_start = arrays.changes(minimizers)
        texts_in_batch = slice(
            *np.searchsorted(texts.starts, [offset, offset + len(minimizers)])
        )
        is_strip_start[texts.starts[texts_in_batch] - offset] = True
        batch_starts.append(offset + np.flatnonzero(is_strip_start))
        batch_anchors.append(
            offset + (minimizers[is_strip_start] & position_mask).view(np.int64)
        )
    starts = np.concatenate(batch_starts)
    text_ends = (texts.starts + texts.lengths)[texts.owners(starts)]
    ends = np.minimum(np.append(starts, len(ngrams))[1:] + window - 1, text_ends)
    return np.stack([starts, np.concatenate(batch_anchors), ends])[
        :, ends - starts >= window
    ]


def _narrowed_strips(
    rows: pa.Table, texts: Texts, window: int, width: int
) -> np.ndarray:
    """Split strips into narrower ones anchored at fixed offsets before the original anchor."""
    old_anchor = rows["anchor"].to_numpy() - rows["origin"].to_numpy()
    counts = old_anchor // width - (old_anchor + window - texts.lengths) // width + 1
    text_idx = arrays.parent_indices(counts)
    anchor = (old_anchor % width)[text_idx] + width * arrays.concat_ranges(0, counts)
    start = np.maximum(anchor - width + 1, 0)
    end = np.minimum(anchor + window, texts.lengths[text_idx])
    return np.stack([start, anchor, end]) + texts.starts[text_idx]


def _collapse_periodic_runs(
    texts: Texts, strips: np.ndarray, lead_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first strip and byte length of each run of identical strips (0 for a singleton).

    Periodic text, such as a single repeated character, produces one strip per period.
    """
    starts, _, ends = strips
    text_idx = texts.owners(starts)
    matches_previous = ~arrays.changes(lead_hashes, text_idx)
    candidate_idx = np.flatnonzero(matches_previous | np.roll(matches_previous, -1))
    strip_hashes = np.zeros(len(lead_hashes), np.uint64)
    strip_hashes[candidate_idx] = hash_slices(
        texts.data, starts[candidate_idx], (ends - starts)[candidate_idx]
    )
    span_ids = np.cumsum(starts > np.roll(ends, 1))
    first_idx, counts = arrays.find_runs(lead_hashes, text_idx, strip_hashes, span_ids)
    return strips[:, first_idx], np.where(
        counts > 1, ends[first_idx + counts - 1] - starts[first_idx], 0
    )


def _build_excerpts(
    block: pa.Table, texts: Texts, strips: np.ndarray, periodic_lengths: np.ndarray
) -> Columns:
    """Build one row per small group of overlapping strips, which share a single ``excerpt``."""
    starts, _, ends = strips
    span_ids = np.cumsum(starts > np.roll(ends, 1))
    first_idx, counts = arrays.find_runs(
        span_ids, np.arange(len(starts)) // _STRIPS_PER_EXCERPT
    )
    text_idx = texts.owners(starts[first_idx])
    start, anchor, end = strips - np.repeat(starts[first_idx], counts)
    strip_structs = arrays.to_structs(
        start=start, anchor=anchor, end=end, periodic=periodic_lengths
    )
    return {
        **documents.take_row_keys(block, text_idx),
        "origin": starts[first_idx]
        + (block["origin"].to_numpy() - texts.starts)[text_idx],
        "excerpt": texts.slices(starts[first_idx], ends[first_idx + counts - 1]),
        "strips": arrays.to_lists(counts, strip_structs),
    }


def _sort_in_buckets(strips: DataFrame, window: int, width: int) -> DataFrame:
    """Return each strip's duplicate span, if any, and the bytes of strips at bucket boundaries.

    The range key keeps equal leads adjacent, but is short and lets them be split across partitions.
    Each Arrow batch of a partition is one bucket, so sampling error does not affect bucket size.
    """
    suffixes = strips.selectExpr(
        *ROW_KEY,
        "origin + anchor AS anchor",
        "substring(excerpt, start + 1, anchor - start) AS before",
        "substring(excerpt, anchor + 1, end - anchor) AS suffix",
    )
    range_key = aliased_columns(
        leading=f"substring(suffix, 1, {min(_SPLITTER_BYTES, window - width + 1)})",
        lead_hash=f"xxhash64(substring(suffix, 1, {window - width + 1}))",
        strip_hash="xxhash64(before, suffix)",
        place_hash="xxhash64(doc_key, anchor)",
    )
    sort_cols = ["leading", "lead_hash", "strip_hash", "place_hash"]
    partitioned = suffixes.select("*", *range_key).repartitionByRange(*sort_cols)

    def sort_buckets(buckets: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (_sort_bucket(bucket, window, width) for bucket in buckets)

    schema = f"{ROW_KEY_SCHEMA}, start bigint, end bigint, anchor bigint, before binary, suffix binary"
    return map_batches(
        partitioned.sortWithinPartitions(*sort_cols).drop(*sort_cols),
        sort_buckets,
        schema,
    )


def _sort_bucket(bucket: pa.RecordBatch, window: int, width: int) -> Columns:
    suffixes = SortedStrings.of(*arrays.from_binary(bucket["suffix"]))
    reversed_prefixes = SortedStrings.of(
        *arrays.from_binary(pc.binary_reverse(bucket["before"]))
    )
    left_extent, right_extent = _duplicate_extents(
        suffixes, reversed_prefixes, window, width
    )

    lead_ids = suffixes.classes(window - width + 1, np.arange(len(bucket)))
    matches_previous = [
        pc.equal(bucket[name][1:], bucket[name][:-1]) for name in ("before", "suffix")
    ]
    is_duplicate = np.concatenate(
        [[False], pc.and_(*matches_previous).to_numpy(zero_copy_only=False)]
    )
    at_boundary = np.isin(lead_ids, lead_ids[[0, -1]]) & ~is_duplicate

    output_idx = np.flatnonzero(at_boundary | (right_extent > 0))
    boundary_idx = pa.array(output_idx, mask=~at_boundary[output_idx])
    anchor = bucket["anchor"].to_numpy()[output_idx]
    return {
        **documents.take_row_keys(bucket, output_idx),
        "start": anchor - left_extent[output_idx],
        "end": anchor + right_extent[output_idx],
        "anchor": anchor,
        "before": bucket["before"].take(boundary_idx),
        "suffix": bucket["suffix"].take(boundary_idx),
    }


def _duplicate_extents(
    suffixes: SortedStrings, reversed_prefixes: SortedStrings, window: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far duplicate windows extend left and right of each strip's anchor (0 if none)."""
    max_right_match = suffixes.longest_match()
    max_left_match = reversed_prefixes.longest_match()
    left_extent, right_extent = np.zeros((2, len(max_right_match)), np.int64)
    for offset in range(width):
        candidate_idx = np.flatnonzero(
            (max_left_match >= offset) & (max_right_match >= window - offset)
        )
        window_keys = suffixes.classes(
            window - offset, candidate_idx
        ) << 32 | reversed_prefixes.classes(offset, candidate_idx)
        _, codes = arrays.distinct(window_keys)
        duplicate_idx = candidate_idx[np.bincount(codes)[codes] > 1]
        left_extent[duplicate_idx] = offset
        right_extent[duplicate_idx] = np.maximum(
            right_extent[duplicate_idx], window - offset
        )
    return left_extent, right_extent


def _compare_across_boundaries(windows: DataFrame, window: int) -> DataFrame:
    """Return the spans of each bucket's first and last windows that also occur in another bucket."""
    duplicates = windows.groupBy("text").count().filter("count > 1")
    return windows.join(prepare_for_skew_join(duplicates), "text", "semi").selectExpr(
        *ROW_KEY, "origin AS start", f"origin + {window} AS end"
    )
