"""Cluster near-duplicate vectors using multi-index hashing over learned binary codes.

Each vector's code is split into one key per hash table (Norouzi, Punjani and Fleet, 2012). The
high bits of a key select a cell, and the number of cells grows with the number of vectors. Within
a cell, a task probes keys at Hamming distance 0 or 1 and compares the full codes. Only rows with
a candidate match are joined back to their vectors and reranked by exact cosine similarity. A pair
is counted only in the first table that finds it, so links are counted without materializing them.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgewise.functions import arrays
from edgewise.functions.draws import DEFAULT_SEED, uniform
from edgewise.functions.expressions import is_finite, aliased_columns
from edgewise.llm.clusters import TALLY_SCHEMA, LinkTally, assign_components
from edgewise.llm.documents import INTEGER_TYPES
from edgewise.llm.quantization import (
    PROBED_BITS,
    Quantizer,
    hamming_distance,
    keys_collide,
    normalize_rows,
)
from edgewise.llm.tasks import store_and_release_shuffles, assign_tiles
from edgewise.plans.batches import Columns, map_batches, make_arrow_table_builder
from edgewise.plans.scratch import StoredTable, store_result
from edgewise.schema import require_columns

_VALUES_PER_BATCH = 1 << 21
_PROBE_MASKS = np.append(0, 1 << np.arange(PROBED_BITS))


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building the index.

    The quantizer is trained on at most `sample_rows` vectors, but all vectors are indexed. The
    number of tables is chosen to reach `recall` for pairs exactly at the threshold; recall is
    higher for closer pairs. `cell_rows` is the target cell size; larger cells are split into tiles.
    """

    recall: float = 0.995
    sample_rows: int = 10_000
    cell_rows: int = 2048
    seed: int = DEFAULT_SEED


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.93,
    within: str | None = None,
    index: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for each ``(vec_id, embedding)`` row.

    Candidate pairs from the index are linked if their cosine similarity is at least `threshold`;
    identical vectors are always linked. If `within` is set, only rows with the same non-null value
    in that column are compared. ``component_id`` is the smallest id in the connected component,
    and ``kept`` is true for rows with that id.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never
    linked, nor are vectors of different lengths. Duplicate rows are linked to each other.
    ``component_id`` is null only if every id in the component is null.
    """
    if not 0 < threshold <= 1 or not 0 < index.recall < 1 or index.sample_rows < 100:
        raise ValueError(
            "need 0 < threshold <= 1, 0 < recall < 1 and 100 sample rows or more"
        )
    require_columns(
        vectors,
        "vectors",
        vec_id=INTEGER_TYPES,
        embedding=("array<float>", "array<double>"),
    )
    scope = vectors[within] if within else F.lit(True)
    scoped = vectors.select(
        F.col("vec_id").cast("bigint"), "embedding", scope.alias("scope")
    )
    return store_result(
        lambda: store_and_release_shuffles(_build_groups(scoped, threshold, index))
    ).rows


def _build_groups(
    vectors: DataFrame, threshold: float, index: IndexSettings
) -> DataFrame:
    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda x: x != 0
    )
    distinct = store_and_release_shuffles(
        vectors.filter(is_valid & F.col("scope").isNotNull())
        .groupBy("scope", "embedding")
        .agg(*aliased_columns(first_id="min(vec_id)", copies="count(1)"))
        .withColumn("id", F.monotonically_increasing_id())
    )
    if distinct.count > 1:
        tallies = _link_similar_vectors(
            distinct.rows,
            _fit_quantizer(distinct, threshold, index),
            threshold,
            index.cell_rows,
        )
    else:
        tallies = vectors.sparkSession.createDataFrame([], TALLY_SCHEMA)
    vector_components = distinct.rows.join(
        assign_components(distinct.rows, tallies), "id"
    )
    result_cols = aliased_columns(
        n_links="nvl(links + copies - 1, 0)", component_id="nvl(component_id, vec_id)"
    )
    return (
        vectors.join(vector_components, ["scope", "embedding"], "left")
        .select("vec_id", *result_cols)
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def _fit_quantizer(
    vectors: StoredTable, threshold: float, index: IndexSettings
) -> Quantizer:
    max_scope_rows = (
        vectors.rows.groupBy("scope").count().agg(F.max("count")).first()[0]
    )
    cell_bits = max(0, math.ceil(math.log2(max_scope_rows / index.cell_rows)))
    sample = (
        vectors.rows.select(
            "embedding", uniform(index.seed, "scope", "embedding").alias("draw")
        )
        .filter(F.col("draw") < index.sample_rows / vectors.count)
        .orderBy("draw")
        .limit(index.sample_rows)
        .toArrow()["embedding"]
    )
    dimensions = int(np.median(arrays.from_lists(sample)[0]))
    unit_vectors = _to_unit_vectors(sample, dimensions)
    return Quantizer.fit(
        unit_vectors, cell_bits + PROBED_BITS, threshold, index.recall, index.seed
    )


def _to_unit_vectors(column: arrays.ArrowColumn, dimensions: int) -> np.ndarray:
    """Resize and normalize vectors. Short ones are zero-padded; long ones wrap around and sum."""
    lengths, values = arrays.from_lists(column)
    flat_idx = (
        arrays.parent_indices(lengths) * dimensions
        + arrays.concat_ranges(0, lengths) % dimensions
    )
    sums = np.bincount(flat_idx, values.to_numpy(), len(lengths) * dimensions)
    return normalize_rows(sums.reshape(-1, dimensions))


def _link_similar_vectors(
    vectors: DataFrame, quantizer: Quantizer, threshold: float, cell_rows: int
) -> DataFrame:
    blocking_key = F.xxhash64("scope", F.size("embedding")).alias("space")
    codes = map_batches(
        vectors.select("id", blocking_key, "embedding"),
        partial(_encode, quantizer=quantizer),
        "id bigint, space bigint, keys array<bigint>",
    )
    entries = (
        store_and_release_shuffles(codes)
        .rows.select("*", F.posexplode("keys").alias("table", "key"))
        .withColumn(
            "cell", F.xxhash64("space", "table", F.shiftright("key", PROBED_BITS))
        )
        .drop("space", "key")
    )
    tiles = assign_tiles(entries, "cell", "id", cell_rows)
    radius = quantizer.radius
    build_tally_table = make_arrow_table_builder(vectors.sparkSession, TALLY_SCHEMA)

    def filter_candidates(tile: pa.Table) -> pa.Table:
        has_candidate = np.zeros(len(tile), bool)
        for a, b in _candidate_pairs(tile, radius):
            has_candidate[a] = has_candidate[b] = True
        return tile.filter(has_candidate)

    def rerank(tile: pa.Table) -> pa.Table:
        return build_tally_table(_rerank(tile, radius, threshold))

    candidates = tiles.groupBy("tile").applyInArrow(
        filter_candidates, tiles.schema.toNullable()
    )
    with_vectors = candidates.join(vectors.select("id", "copies", "embedding"), "id")
    return with_vectors.groupBy("tile").applyInArrow(rerank, TALLY_SCHEMA)


def _encode(
    batches: Iterator[pa.RecordBatch], quantizer: Quantizer
) -> Iterator[Columns]:
    dimensions, bits = quantizer.planes.shape
    for batch in batches:
        for chunk in arrays.slice_by_weight(
            np.full(len(batch), dimensions + bits), _VALUES_PER_BATCH
        ):
            rows = batch[chunk]
            keys = quantizer.keys(_to_unit_vectors(rows["embedding"], dimensions))
            key_lists = arrays.to_lists(np.full(len(keys), keys.shape[1]), keys.ravel())
            yield {"id": rows["id"], "space": rows["space"], "keys": key_lists}


def _rerank(tile: pa.Table, radius: int, threshold: float) -> Columns:
    unit_vectors = normalize_rows(_to_matrix(tile["embedding"]))
    tally = LinkTally(*arrays.numpy_columns(tile, "id", "copies"))
    for a, b in _candidate_pairs(tile, radius, numbers_per_pair=unit_vectors.shape[1]):
        is_similar = (
            np.einsum("ij,ij->i", unit_vectors[a], unit_vectors[b]) >= threshold
        )
        tally.add(a[is_similar], b[is_similar])
    return tally.columns()


def _candidate_pairs(
    tile: pa.Table, radius: int, numbers_per_pair: int = 0
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row pairs within Hamming `radius` found by this tile's table and by no earlier one."""
    keys = _to_matrix(tile["keys"])
    table_idx = tile["table"][0].as_py()
    side = tile["side"].to_numpy()
    for a, b in _probe(
        keys[:, table_idx], _VALUES_PER_BATCH // (keys.shape[1] + numbers_per_pair)
    ):
        belongs_to_tile = (a < b) & (side[a] == -side[b])
        a, b = a[belongs_to_tile], b[belongs_to_tile]
        for previous_keys in keys.T[:table_idx]:
            is_new = ~keys_collide(previous_keys[a], previous_keys[b])
            a, b = a[is_new], b[is_new]
        within_radius = hamming_distance(keys[a], keys[b]) <= radius
        yield a[within_radius], b[within_radius]


def _to_matrix(column: arrays.ArrowColumn) -> np.ndarray:
    return arrays.from_lists(column)[1].to_numpy().reshape(len(column), -1)


def _probe(
    keys: np.ndarray, pairs_per_batch: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of keys that are equal or differ only in a single probed bit."""
    order = np.argsort(keys)
    probe_keys = (keys[:, None] ^ _PROBE_MASKS).ravel()
    starts = np.searchsorted(keys[order], probe_keys)
    match_counts = np.searchsorted(keys[order], probe_keys, "right") - starts
    for chunk in arrays.slice_by_weight(match_counts, pairs_per_batch):
        probe_idx = chunk.start + arrays.parent_indices(match_counts[chunk])
        yield probe_idx // len(_PROBE_MASKS), order[
            arrays.concat_ranges(starts[chunk], match_counts[chunk])
        ]
