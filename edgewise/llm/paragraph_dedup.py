"""Deduplicate paragraphs and passages across documents using MinHash LSH banding.

Paragraphs whose signatures collide in a band are joined and verified by exact Jaccard similarity.
Similar paragraphs form connected components, and each component is kept only in its earliest
document. Paragraphs of any length are considered, but duplicates are removed only when they total
at least `min_words` consecutive words. This removes a copied passage of short lines while
preserving an isolated common line.

Paragraph similarity misses a passage pasted into the middle of another paragraph, so every sliding
window of `min_words` words is also checked for exact duplicates. Exact matching needs only one
MinHash per window, and adjacent windows usually share it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.functions.expressions import aliased_columns
from edgewise.llm import documents
from edgewise.llm.blocks import MINIMUM, SUM_UPPER_BOUND, Blocks, AggregateRequest
from edgewise.llm.clusters import assign_components
from edgewise.llm.documents import ROW_KEY, ROW_KEY_SCHEMA
from edgewise.llm.jaccard_join import jaccard_components, parse_threshold
from edgewise.llm.minhash import Banding
from edgewise.llm.tasks import store_and_release_shuffles, prepare_for_skew_join
from edgewise.llm.texts import NON_SPACE, Texts, Words, chunks
from edgewise.plans.batches import Columns, map_batches
from edgewise.plans.scratch import StoredTable, store_result

_SPAN_SCHEMA = f"{ROW_KEY_SCHEMA}, start bigint, end bigint"

# A paragraph or passage with a signature collision. Passages have a null id and no bands.
# `n_words` is a paragraph's word count; `words_so_far` is the document's total up to its end.
_CANDIDATE_SCHEMA = (
    f"block bigint, {_SPAN_SCHEMA}, text binary, id bigint, bands array<bigint>, "
    "n_words bigint, words_so_far bigint"
)


@dataclass(frozen=True)
class Settings:
    """Duplicate criteria and LSH parameters.

    Paragraphs match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `threshold`. A shorter paragraph counts as one shingle. Banding is tuned so that matching
    pairs collide with probability at least `recall`, using at most `max_hashes` hash functions.
    A duplicate is removed if it has at least `min_words` words, across any number of paragraphs.

    Band buckets with more than `max_bucket` paragraphs skip pairwise comparison and use the exact
    set similarity join, which finds every pair with far fewer comparisons.
    """

    min_words: int = 50
    threshold: float = 0.75
    shingle_words: int = 5
    recall: float = 0.999
    max_hashes: int = 80
    max_bucket: int = 16

    @property
    def similarity(self) -> Fraction:
        """The threshold as an exact fraction."""
        return parse_threshold(self.threshold, self.shingle_words)


def remove_repeated_paragraphs(
    docs: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Remove ``text`` found in a document with a smaller id, listing the spans in ``removed``.

    A paragraph (a line) is a duplicate if its component includes a paragraph of such a document.
    Duplicate paragraphs separated only by whitespace are removed if they total at least `min_words`
    words. Any window of `min_words` words found in such a document is also removed, wherever it
    starts. Words are split on ASCII whitespace, with A-Z lowercased. Whitespace around a removed
    paragraph or window is preserved.

    Null and empty texts are unchanged. Rows tied on the smallest id, such as duplicate rows, all
    keep their text. Text repeated only within one document is also kept.
    """
    if settings.min_words < settings.shingle_words:
        raise ValueError("min_words must not be less than shingle_words")
    banding = Banding.tune(
        float(settings.similarity), settings.recall, settings.max_hashes
    )
    spans = store_result(
        lambda: _find_duplicate_spans(
            documents.select_keyed_text(docs), banding, settings
        )
    )
    return documents.remove_word_spans(
        documents.join_on_row_key(docs, spans.rows, "removed")
    )


def _find_duplicate_spans(
    texts: DataFrame, banding: Banding, settings: Settings
) -> StoredTable:
    blocks = Blocks.for_texts(texts)
    count_fn = partial(_count_signatures, banding=banding, settings=settings)
    colliding = blocks.consult(
        blocks.assign(texts, *ROW_KEY), count_fn, SUM_UPPER_BOUND, _CANDIDATE_SCHEMA
    )
    candidates = store_and_release_shuffles(colliding).rows

    occurrences = candidates.filter("id IS NOT NULL")
    dedup_aggs = aliased_columns(
        first_id="min(doc_key)", text="first(text)", bands="first(bands)"
    )
    paragraphs = store_and_release_shuffles(
        occurrences.groupBy("id").agg(*dedup_aggs)
    ).rows
    components = assign_components(
        paragraphs, _link_similar_paragraphs(paragraphs, settings)
    )
    duplicates = occurrences.join(prepare_for_skew_join(components), "id").filter(
        "doc_key > component_id"
    )
    paragraph_spans = _filter_by_run_length(duplicates, settings.min_words)

    passages = candidates.filter("id IS NULL").select(
        "block", *ROW_KEY, "start", "text"
    )
    find_first = partial(_find_first_occurrences, min_words=settings.min_words)
    passage_spans = blocks.consult(passages, find_first, MINIMUM, _SPAN_SCHEMA)
    return store_and_release_shuffles(
        documents.collect_spans(
            passage_spans.unionByName(paragraph_spans.select(*passage_spans.columns))
        )
    )


def _filter_by_run_length(paragraphs: DataFrame, min_words: int) -> DataFrame:
    """Keep runs of consecutive paragraphs that total at least `min_words` words."""
    # Duplicate rows share a row key, so deduplicate to avoid counting their words twice.
    spans = paragraphs.select(
        *ROW_KEY, "start", "end", "n_words", "words_so_far"
    ).distinct()
    # Gaps and islands: paragraphs in one run are preceded by equally many non-duplicate words.
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("words_so_far")
    other_words = F.col("words_so_far") - F.sum("n_words").over(doc_window)
    run_window = Window.partitionBy(*ROW_KEY, "other_words")
    return (
        spans.withColumn("other_words", other_words)
        .withColumn("stretch_words", F.sum("n_words").over(run_window))
        .filter(F.col("stretch_words") >= min_words)
    )


def _count_signatures(
    block: pa.Table, banding: Banding, settings: Settings
) -> AggregateRequest:
    """Request a count for each band and window key, so that only collisions produce rows."""
    texts = Texts(block["text"])
    words = Words(texts, NON_SPACE)
    first_words, word_counts = _split_paragraphs(texts, words)
    shingle_sizes = np.minimum(word_counts, settings.shingle_words)
    shingle_counts = word_counts - shingle_sizes + 1
    shingle_starts = arrays.concat_ranges(first_words, shingle_counts)
    shingles = words.hash_runs(shingle_starts, np.repeat(shingle_sizes, shingle_counts))
    bands = banding.keys(shingle_counts, shingles)
    run_starts, run_ends, run_keys = _run_signatures(words, settings.min_words)

    def build_candidates(counts: np.ndarray) -> Columns:
        shared_bands, shared_runs = np.split(counts > 1, [bands.size])
        shared_bands = shared_bands.reshape(bands.shape)
        candidate_idx = np.flatnonzero(shared_bands.any(axis=1))
        first_word = first_words[candidate_idx]
        n_words = word_counts[candidate_idx]
        passages = arrays.merge_spans(run_starts[shared_runs], run_ends[shared_runs])
        starts = np.append(words.starts[first_word], passages[0])
        ends = np.append(words.ends[first_word + n_words - 1], passages[1])
        passage_padding = (0, len(passages[0]))
        ids = np.pad(
            words.hash_runs(first_word, n_words).view(np.int64), passage_padding
        )
        band_counts = np.pad(shared_bands[candidate_idx].sum(axis=1), passage_padding)
        return {
            "block": pa.repeat(block["block"][0], len(starts)),
            **_to_document_spans(block, texts, starts, ends, origins=0),
            "text": texts.slices(starts, ends),
            "id": pa.array(ids, mask=band_counts == 0),
            "bands": arrays.to_lists(band_counts, bands[shared_bands].view(np.int64)),
            "n_words": np.pad(n_words, passage_padding),
            "words_so_far": np.pad(
                first_word + n_words - words.firsts[words.owners(first_word)],
                passage_padding,
            ),
        }

    return AggregateRequest(np.append(bands, run_keys), 1, build_candidates)


def _split_paragraphs(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the first word index and word count of each non-blank line."""
    line_ends = np.flatnonzero(np.frombuffer(texts.data, np.uint8) == ord("\n"))
    cumulative_words = np.searchsorted(words.starts, line_ends)
    word_counts = np.diff(cumulative_words, prepend=0)
    return (cumulative_words - word_counts)[word_counts > 0], word_counts[
        word_counts > 0
    ]


def _run_signatures(
    words: Words, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte span and key of each run of consecutive windows with the same MinHash.

    Long shingles keep common phrases from causing collisions between unrelated windows.
    """
    shingle_words = window_size // 3 + 1
    shingles = words.hash_runs(
        np.arange(len(words.starts) - shingle_words + 1), shingle_words
    )
    window_counts, window_starts = words.windows(window_size)
    minhashes = arrays.sliding_minimum(shingles, window_size - shingle_words + 1)[
        window_starts
    ]
    starts, lengths = arrays.find_runs(minhashes, arrays.parent_indices(window_counts))
    first_word = window_starts[starts]
    return (
        words.starts[first_word],
        words.ends[first_word + lengths + window_size - 2],
        arrays.mix64(minhashes[starts]),
    )


def _to_document_spans(
    rows: pa.Table,
    texts: Texts,
    starts: np.ndarray,
    ends: np.ndarray,
    origins: np.ndarray | int,
) -> Columns:
    """Convert batch-relative spans to document-relative ones, given text offsets `origins`."""
    text_idx = texts.owners(starts)
    shift = (origins - texts.starts)[text_idx]
    return {
        **documents.take_row_keys(rows, text_idx),
        "start": starts + shift,
        "end": ends + shift,
    }


def _find_first_occurrences(passages: pa.Table, min_words: int) -> AggregateRequest:
    """Request the minimum document key per window, then emit its spans in later documents."""
    texts = Texts(passages["text"])
    words = Words(texts, NON_SPACE)
    window_counts, window_starts = words.windows(min_words)
    doc_keys = np.repeat(passages["doc_key"].to_numpy(), window_counts)

    def build_duplicate_spans(min_doc_keys: np.ndarray) -> Columns:
        duplicate_starts = window_starts[doc_keys > min_doc_keys]
        spans = arrays.merge_spans(
            words.starts[duplicate_starts], words.ends[duplicate_starts + min_words - 1]
        )
        return _to_document_spans(passages, texts, *spans, passages["start"].to_numpy())

    return AggregateRequest(
        words.hash_runs(window_starts, min_words), doc_keys, build_duplicate_spans
    )


def _link_similar_paragraphs(paragraphs: DataFrame, settings: Settings) -> DataFrame:
    """Return link tallies connecting candidate paragraphs that meet the similarity threshold."""
    entries = paragraphs.select("id", F.explode("bands").alias("band"))
    bucket_sizes = entries.groupBy("band").count().filter("count > 1")
    bucket_flags = bucket_sizes.select(
        "band", (F.col("count") > settings.max_bucket).alias("crowded")
    )
    buckets = store_and_release_shuffles(
        entries.join(prepare_for_skew_join(bucket_flags), "band"),
        crowded="count_if(crowded)",
    )

    small_buckets = buckets.rows.filter("NOT crowded").select("band", "id")
    pairs = small_buckets.join(small_buckets.toDF("band", "root"), "band").filter(
        "id < root"
    )
    texts = paragraphs.select("id", "text")
    candidates = pairs.select("id", "root").distinct().join(texts, "id")
    candidates = candidates.join(texts.toDF("root", "other"), "root")
    links = map_batches(
        candidates,
        partial(_verify_candidates, settings=settings),
        "id bigint, root bigint",
    )

    if buckets.metrics["crowded"]:
        large_bucket_texts = texts.join(buckets.rows.filter("crowded"), "id", "semi")
        paragraph_docs = store_and_release_shuffles(
            large_bucket_texts.selectExpr("id AS doc_id", "string(text) AS text")
        ).rows
        components = jaccard_components(
            paragraph_docs, settings.threshold, settings.shingle_words
        )
        links = links.union(
            components.filter("doc_id <> component_id").select("doc_id", "component_id")
        )
    return links.withColumn("links", F.lit(1))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], settings: Settings
) -> Iterator[Columns]:
    threshold = settings.similarity
    for batch in batches:
        for pairs in (batch[chunk] for chunk in chunks(batch["text"])):
            texts = pa.concat_arrays([pairs["text"], pairs["other"]])
            interleaved = texts.take(np.arange(len(texts)).reshape(2, -1).T.ravel())
            sizes, hashes = Words.of(interleaved, NON_SPACE).shingle_sets(
                settings.shingle_words
            )
            total_sizes = sizes[0::2] + sizes[1::2]
            union_sizes, _ = arrays.segment_unique(total_sizes, hashes)
            is_similar = (
                total_sizes - union_sizes
            ) * threshold.denominator >= union_sizes * threshold.numerator
            yield {name: pairs[name].filter(is_similar) for name in ("id", "root")}
