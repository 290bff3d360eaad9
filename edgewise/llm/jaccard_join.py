"""Cluster near-duplicate documents using an exact Jaccard similarity join on word shingles.

Identical texts are deduplicated into one shingle set, shingles are ordered by global frequency
(rarest first), and `set_join` finds every similar pair. Shingles are compared by hash.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions.expressions import aliased_columns
from edgewise.llm import documents
from edgewise.llm.blocks import SUM_UPPER_BOUND, Blocks, AggregateRequest
from edgewise.llm.clusters import assign_components
from edgewise.llm.documents import ROW_KEY
from edgewise.llm.set_join import (
    ORDERED_SET_SCHEMA,
    Limits,
    connect_sets,
    link_sets,
    ordered_sets,
)
from edgewise.llm.tasks import store_and_release_shuffles
from edgewise.llm.texts import NON_SPACE, Words
from edgewise.plans.batches import Columns, map_batches
from edgewise.plans.scratch import StoredTable, store_result

_DIGEST = "unhex(sha2(coalesce(text, ''), 256))"

_Join = Callable[[DataFrame, Fraction], DataFrame]


def jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    limits: Limits = Limits(),
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, n_links)`` for each document.

    Text is split on ASCII whitespace, with A-Z lowercased. A document's shingles are its distinct
    sequences of `shingle_words` consecutive words; a shorter document is a single shingle. Two
    documents are linked if the Jaccard similarity of their shingle sets is at least `threshold`.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number
    of directly linked documents.

    Texts that are null or have no words are never linked. Duplicate rows are linked to each other.
    ``component_id`` is null only if every id in the component is null.
    """
    groups = _build_groups(
        docs, threshold, shingle_words, partial(link_sets, limits=limits)
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    limits: Limits = Limits(),
) -> DataFrame:
    """Compute `jaccard_groups` without ``n_links``, skipping most comparisons in large groups."""
    groups = _build_groups(
        docs, threshold, shingle_words, partial(connect_sets, limits=limits)
    )
    return groups.select("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep one row per `jaccard_components` component, preserving all columns.

    The row with the smallest id is kept, with ties broken by text hash. Documents with no words
    are all kept, except that duplicate rows are still deduplicated.
    """
    groups = _build_groups(
        docs, threshold, shingle_words, partial(connect_sets, limits=Limits())
    )
    singletons = groups.filter("n_links = 0").select(*ROW_KEY)
    min_key = F.min(F.struct(*ROW_KEY)).alias("first")
    representatives = (
        groups.filter("n_links > 0").groupBy("root").agg(min_key).select("first.*")
    )
    key_cols = {
        documents.unique_column_name(docs, name): expr
        for name, expr in documents.row_key(docs).items()
    }
    retained_keys = singletons.unionByName(representatives).toDF(*key_cols)
    distinct_rows = docs.withColumns(key_cols).dropDuplicates(list(key_cols))
    return distinct_rows.join(retained_keys, list(key_cols), "semi").drop(*key_cols)


def parse_threshold(threshold: float, shingle_words: int) -> Fraction:
    """Validate `threshold` and `shingle_words`, and return the threshold as a `Fraction`."""
    if not 0.01 <= threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be from 0.01 to 1, and shingle_words positive"
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def _build_groups(
    docs: DataFrame, threshold: float, shingle_words: int, join_fn: _Join
) -> DataFrame:
    min_similarity = parse_threshold(threshold, shingle_words)
    docs = documents.validate_documents(docs)

    def build() -> StoredTable:
        shingle_sets = store_and_release_shuffles(
            _distinct_sets(docs, min_similarity, shingle_words)
        ).rows
        components = assign_components(
            shingle_sets, join_fn(shingle_sets, min_similarity)
        )
        text_components = shingle_sets.select("id", "digest", "size", "copies").join(
            components, "id"
        )
        keyed_docs = docs.select(
            "doc_id", *aliased_columns(**documents.row_key(docs), digest=_DIGEST)
        )
        result_cols = aliased_columns(
            n_shingles="size",
            component_id="if(size = 0, doc_id, component_id)",
            n_links="if(size = 0, 0, links + copies - 1)",
        )
        return store_and_release_shuffles(
            keyed_docs.join(text_components, "digest").select(
                "doc_id", *ROW_KEY, "root", *result_cols
            )
        )

    return store_result(build).rows


def _distinct_sets(
    docs: DataFrame, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Build an ordered shingle set for each distinct text, with its ``copies`` and ``first_id``.

    Texts are deduplicated within each batch and again after the shuffle into blocks. A single
    ``groupBy`` would give the same result, but would shuffle the texts a second time.
    """
    blocks = Blocks.for_texts(docs)
    preaggregated = map_batches(
        docs.select("*", *aliased_columns(digest=_DIGEST)),
        _merge_exact_duplicates,
        "digest binary, text string, first_id bigint, copies bigint",
    )
    distinct_texts = (
        blocks.assign(preaggregated, "digest")
        .repartition("block")
        .groupBy("block", "digest")
        .agg(
            *aliased_columns(
                text="first(text)", first_id="min(first_id)", copies="sum(copies)"
            )
        )
    )
    build_request = partial(
        _count_shingles, threshold=threshold, shingle_words=shingle_words
    )
    schema = f"id bigint, digest binary, first_id bigint, copies bigint, {ORDERED_SET_SCHEMA}"
    return blocks.consult(distinct_texts, build_request, SUM_UPPER_BOUND, schema)


def _merge_exact_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        rows = pa.table(batch.drop_columns("text")).append_column(
            "row", [np.arange(len(batch))]
        )
        aggregates = [("row", "min"), ("row", "count"), ("doc_id", "min")]
        merged = rows.group_by("digest", use_threads=False).aggregate(aggregates)
        yield {
            "digest": merged["digest"],
            "text": batch["text"].take(merged["row_min"]),
            "first_id": merged["doc_id_min"],
            "copies": merged["row_count"],
        }


def _count_shingles(
    block: pa.Table, threshold: Fraction, shingle_words: int
) -> AggregateRequest:
    sizes, hashes = Words.of(block["text"], NON_SPACE).shingle_sets(shingle_words)

    def order_by_frequency(frequencies: np.ndarray) -> Columns:
        return {
            "id": block["block"].to_numpy() << 32 | np.arange(len(block)),
            **{name: block[name] for name in ("digest", "first_id", "copies")},
            **ordered_sets(sizes, hashes, frequencies, threshold),
        }

    return AggregateRequest(hashes, 1, order_by_frequency)
