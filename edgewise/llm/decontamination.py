"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash index. Every document window is
looked up in the index, and matches are verified against the actual words to rule out hash
collisions. The corpus is scanned once, without a shuffle. A benchmark that is too large for one
broadcast is split into parts.
"""

import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.functions.expressions import aliased_columns
from edgewise.llm import documents
from edgewise.llm.documents import INTEGER_TYPES, ROW_KEY, SPANS_TYPE
from edgewise.llm.tasks import store_and_release_shuffles, make_text_udf
from edgewise.llm.texts import ALPHANUMERIC, Texts, Words
from edgewise.plans.batches import Columns
from edgewise.plans.scratch import store_result
from edgewise.schema import require_columns

WINDOW_WORDS = 10

# Bytes of benchmark text per broadcast. The hash index is about 20x this size.
PART_BYTES = 4 << 20

_ITEM_BYTES = 16
_HITS_PER_BATCH = 1 << 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with a benchmark of ``(item_id, text)`` rows.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item, or the whole item if it is shorter. A document
    word is a hit if it falls within a matching window. Adds the columns ``n_words``, ``n_hit``,
    ``hit_spans`` (byte spans of consecutive hits) and ``item_ids`` (distinct ids of the matched
    items, as sorted strings).

    Documents and items whose text is null or has no words never match. Items with a null id
    produce hits but are omitted from ``item_ids``. Duplicate rows get identical results.
    """
    result_col = documents.unique_column_name(docs, "found")
    fields = ("n_words", "n_hit", "hit_spans", "item_ids")
    scanned = _with_contamination(docs, benchmark, window_words, part_bytes, result_col)
    return scanned.withColumns(
        {field: F.col(result_col)[field] for field in fields}
    ).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no hits, unchanged."""
    result_col = documents.unique_column_name(docs, "found")
    scanned = _with_contamination(docs, benchmark, window_words, part_bytes, result_col)
    return scanned.filter(F.col(result_col)["n_hit"] == 0).drop(result_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove `find_contamination` hits from ``text`` and list their spans in ``removed``."""
    scanned = _with_contamination(docs, benchmark, window_words, part_bytes, "removed")
    return documents.remove_word_spans(
        scanned.withColumn("removed", F.col("removed.hit_spans"))
    )


def _with_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    part_bytes: int,
    output_col: str,
) -> DataFrame:
    """Add the results as a struct column. The last part's scan merges in earlier parts' hits."""
    if window_words < 1:
        raise ValueError(f"a window needs at least one word, got {window_words}")
    texts = documents.select_keyed_text(docs)
    *previous_parts, last_part = _parts(benchmark, part_bytes)
    if not previous_parts:
        return docs.withColumn(
            output_col, _scan_benchmark_part(last_part, window_words)
        )

    def find_part_hits(part: DataFrame) -> DataFrame:
        scanned = texts.select(
            *ROW_KEY, F.inline(F.array(_scan_benchmark_part(part, window_words)))
        )
        return store_and_release_shuffles(scanned.filter("n_hit > 0")).rows

    def aggregate_previous_hits() -> DataFrame:
        hits = reduce(DataFrame.unionByName, map(find_part_hits, previous_parts))
        agg_exprs = {
            name: f"flatten(collect_set({name}))" for name in ("hit_spans", "item_ids")
        }
        return hits.groupBy(*ROW_KEY).agg(
            F.struct(*aliased_columns(**agg_exprs)).alias(output_col)
        )

    docs = documents.join_on_row_key(
        docs, store_result(aggregate_previous_hits).rows, output_col
    )
    return docs.withColumn(
        output_col, _scan_benchmark_part(last_part, window_words, docs[output_col])
    )


def _parts(benchmark: DataFrame, part_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into parts of about `part_bytes`."""
    require_columns(
        benchmark, "benchmark", item_id=(*INTEGER_TYPES, "string"), text="string"
    )
    items = benchmark.selectExpr("string(item_id) AS item_id", "text").dropna(
        subset="text"
    )
    items = items.distinct()
    total_bytes = items.agg(F.sum(F.octet_length("text") + _ITEM_BYTES)).first()[0] or 1
    num_parts = math.ceil(total_bytes / part_bytes)
    part_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_parts))
    return [items.filter(part_id == i) for i in range(num_parts)]


def _scan_benchmark_part(
    items: DataFrame, window_words: int, *previous_hit_cols: Column
) -> Column:
    spark = items.sparkSession
    broadcast_index = spark.sparkContext.broadcast(
        _WindowIndex(items.toArrow(), window_words)
    )

    def scan(texts: Texts, *previous_hits: pa.StructArray) -> Columns:
        words = Words(texts, ALPHANUMERIC)
        restored_hits = [_restore_hits(texts, words, hits) for hits in previous_hits]
        return _summarize_hits(
            texts, words, [*broadcast_index.value.hits(words), *restored_hits]
        )

    schema = (
        f"n_words bigint, n_hit bigint, hit_spans {SPANS_TYPE}, item_ids array<string>"
    )
    return make_text_udf(spark, scan, schema)("text", *previous_hit_cols)


class _Hits(NamedTuple):
    """Half-open ranges of matched words, and the matching (text index, item id) pairs."""

    firsts: np.ndarray
    ends: np.ndarray
    texts: np.ndarray
    item_ids: pa.Array


class _WindowIndex:
    """An inverted index from distinct word windows, sorted by hash, to their benchmark items."""

    def __init__(self, items: pa.Table, window_words: int):
        words = Words.of(items["text"], ALPHANUMERIC)
        counts, starts, sizes = words.shingles(window_words)
        window_texts = words.spell(starts, sizes)
        unique_idx, window_idx = arrays.distinct(window_texts)
        hashes = words.hash_runs(starts[unique_idx], sizes[unique_idx])
        order = np.argsort(hashes)
        self._sizes = np.unique(sizes).tolist()
        self._hashes = hashes[order]
        self._spelled = window_texts.take(unique_idx[order])

        postings = np.unique(
            np.argsort(order)[window_idx] << 32 | arrays.parent_indices(counts)
        )
        self._holder_offsets = arrays.lengths_to_offsets(np.bincount(postings >> 32))
        self._holders = postings.astype(np.uint32)
        self._item_ids = items["item_id"].combine_chunks().cast(pa.string())

        # A bitmap of hash prefixes cheaply filters out most non-matching lookups.
        self._shift = 64 - max(16, len(hashes).bit_length() + 4)
        self._taken = np.zeros(1 << 64 - self._shift, bool)
        self._taken[hashes >> self._shift] = True

    def hits(self, words: Words) -> Iterator[_Hits]:
        """Yield batches of verified matches of the indexed windows in `words`."""
        for size in self._sizes:
            _, starts = words.windows(size)
            hashes = words.hash_runs(starts, size)
            candidates = np.flatnonzero(
                self._taken[(hashes >> self._shift).view(np.int64)]
            )
            for offset in range(0, len(candidates), _HITS_PER_BATCH):
                batch = candidates[offset : offset + _HITS_PER_BATCH]
                yield self._verified(words, starts[batch], hashes[batch], size)

    def _verified(
        self, words: Words, starts: np.ndarray, hashes: np.ndarray, size: int
    ) -> _Hits:
        left = np.searchsorted(self._hashes, hashes)
        match_counts = np.searchsorted(self._hashes, hashes, "right") - left
        starts = np.repeat(starts, match_counts)
        window_idx = arrays.concat_ranges(left, match_counts)
        is_match = np.asarray(
            pc.equal(words.spell(starts, size), self._spelled.take(window_idx))
        )
        starts = starts[is_match]
        window_idx = window_idx[is_match]

        text_idx, window_idx = np.divmod(
            np.unique(words.owners(starts) << 32 | window_idx), 1 << 32
        )
        lo = self._holder_offsets[window_idx]
        hi = self._holder_offsets[window_idx + 1]
        postings = self._holders[arrays.concat_ranges(lo, hi - lo)]
        text_idx, item_idx = np.divmod(
            np.unique(np.repeat(text_idx, hi - lo) << 32 | postings), 1 << 32
        )
        return _Hits(starts, starts + size, text_idx, self._item_ids.take(item_idx))


def _restore_hits(texts: Texts, words: Words, previous_hits: pa.StructArray) -> _Hits:
    """Rebuild `_Hits` from the ``(hit_spans, item_ids)`` output of previous scans."""
    (span_counts, spans), (item_counts, item_ids) = map(
        arrays.from_lists, previous_hits.flatten()
    )
    offsets = np.repeat(texts.starts, span_counts)
    starts, ends = (
        np.searchsorted(words.starts, field.to_numpy() + offsets)
        for field in spans.flatten()
    )
    return _Hits(
        starts, ends, arrays.parent_indices(item_counts), item_ids.cast(pa.string())
    )


def _summarize_hits(texts: Texts, words: Words, hits: list[_Hits]) -> Columns:
    empty_hits = _Hits(*np.zeros((3, 0), np.int64), pa.array([], pa.string()))
    *index_arrays, item_ids = zip(empty_hits, *hits)
    starts, ends, matched_text_idx = map(np.concatenate, index_arrays)

    # Offset word indices by their text index so that spans of adjacent texts are not merged.
    text_idx = words.owners(starts)
    starts, ends = arrays.merge_spans(starts + text_idx, ends + text_idx)
    text_idx = (
        np.searchsorted(words.firsts + np.arange(len(texts)), starts, "right") - 1
    )
    starts, ends = starts - text_idx, ends - text_idx

    pairs = pa.table(
        {"text": matched_text_idx, "item_id": pa.concat_arrays(item_ids)}
    ).drop_null()
    pairs = pairs.group_by(pairs.column_names, use_threads=False).aggregate([])
    pairs = pairs.sort_by([("text", "ascending"), ("item_id", "ascending")])
    item_counts = np.bincount(pairs["text"].to_numpy(), minlength=len(texts))
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(text_idx, ends - starts, len(texts)).astype(np.int64),
        "hit_spans": texts.span_lists(words.starts[starts], words.ends[ends - 1]),
        "item_ids": arrays.to_lists(item_counts, pairs["item_id"].combine_chunks()),
    }
