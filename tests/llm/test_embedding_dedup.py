from collections import Counter

import numpy as np
import pytest

from edgewise.llm.embedding_dedup import IndexSettings, embedding_groups
from edgewise.llm.quantization import (
    Quantizer,
    hamming_distance,
    keys_collide,
    learn_rotation,
    normalize_rows,
)
from tests.helpers import INF, NAN, table
from tests.llm import brute_force
from tests.llm.corpora import collect_multiset

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_to_cosines(points, cosines, rng):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = rng.standard_normal(points.shape)
    orthogonal = normalize_rows(
        orthogonal - points * (orthogonal * points).sum(axis=1, keepdims=True)
    )
    return cosines[:, None] * points + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def actual_and_expected_components(spark, points, index_settings):
    vectors_df = table(
        spark, [(n, point, 0) for n, point in enumerate(points.tolist())], SCHEMA
    )
    result_df = embedding_groups(vectors_df, index=index_settings).orderBy("vec_id")
    edges = np.argwhere(np.triu(points @ points.T >= 0.93, 1)).tolist()
    expected = brute_force.assign_components(range(len(points)), edges)
    return np.array(result_df.select("component_id", "n_links").collect()), np.array(
        expected
    )


def test_rotation_is_orthogonal_and_reduces_quantization_error():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((2000, 64)) * np.linspace(0.1, 3, 64)
    rotation = learn_rotation(points, rng)
    random_rotation = np.linalg.qr(rng.standard_normal((64, 64))).Q
    assert rotation @ rotation.T == pytest.approx(np.eye(64), abs=1e-9)
    assert np.abs(points @ rotation).sum() > np.abs(points @ random_rotation).sum()


def test_bits_are_balanced_with_nonzero_mean():
    points = normalize_rows(np.random.default_rng(0).standard_normal((4000, 32)) + 0.5)
    keys = Quantizer.fit(points, 16, threshold=0.93, recall=0.9, seed=0).keys(points)
    bit_frequencies = (keys[:, :, None] >> np.arange(16) & 1).mean(axis=0)
    assert np.abs(bit_frequencies - 0.5).max() < 0.06


@pytest.mark.parametrize("dimensions, offset", [(64, 0), (200, 1)])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions, offset):
    rng = np.random.default_rng(dimensions)
    points = normalize_rows(rng.standard_normal((1500, dimensions)) + offset)
    points = np.vstack(
        [points, rotate_to_cosines(points, rng.uniform(0.92, 0.94, len(points)), rng)]
    )
    actual, expected = actual_and_expected_components(
        spark, points, IndexSettings(sample_rows=1000, cell_rows=1000)
    )
    assert (actual[:, 1] <= expected[:, 1]).all()
    assert actual[:, 1].sum() >= 0.97 * expected[:, 1].sum() > 1000


def test_tiling_skewed_group_counts_each_link_once(spark, in_small_pieces):
    rng = np.random.default_rng(1)
    base_points = normalize_rows(rng.standard_normal((300, 16)))
    neighbors = rotate_to_cosines(
        np.tile(base_points[0], (150, 1)), np.full(150, 0.998), rng
    )
    points = np.vstack([base_points, neighbors, neighbors[:40]])
    actual, expected = actual_and_expected_components(
        spark, points, IndexSettings(cell_rows=60)
    )
    assert actual.tolist() == expected.tolist()


def test_handles_edge_case_vectors(spark):
    duplicates = [(1, [1.0, 0.0], 0), (2, [5e300, 1e299], 0), (2, [5e300, 1e299], 0)]
    duplicates += [(None, [1e-300, 0.0], 0)]
    singletons = [([1.0, 0.0], 1), ([1.0, 0.0, 0.0], 0), ([-1.0, 0.0], 0)]
    for invalid_vector in (None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 0.0]):
        singletons += [(invalid_vector, 0)] * 2
    singletons += [([1.0, 0.0], None)] * 2
    singletons = [(10 + n, *row) for n, row in enumerate(singletons)]
    vectors_df = table(spark, duplicates + singletons, SCHEMA).selectExpr(
        "*", "1 scope", "2 id", "3 kept"
    )
    expected = [
        (1, 3, 1, True),
        (2, 3, 1, False),
        (2, 3, 1, False),
        (None, 3, 1, False),
    ]
    expected += [(vec_id, 0, vec_id, True) for vec_id, *_ in singletons]
    assert collect_multiset(embedding_groups(vectors_df, within="label")) == Counter(
        expected
    )


@pytest.mark.parametrize(
    "dimensions, count", [(2, 6), (3, 40), (8, 200), (64, 2), (64, 20)]
)
def test_quantizer_finds_neighbors_with_few_vectors_or_dimensions(dimensions, count):
    rng = np.random.default_rng(count)
    points = normalize_rows(rng.standard_normal((count, dimensions)))
    neighbors = rotate_to_cosines(points, np.full(count, 0.935), rng)
    quantizer = Quantizer.fit(
        rng.permutation([*points, *neighbors]), 16, 0.93, 0.995, seed=0
    )
    a = quantizer.keys(points)
    b = quantizer.keys(neighbors)
    is_candidate = keys_collide(a, b).any(axis=1) & (
        hamming_distance(a, b) <= quantizer.radius
    )
    assert is_candidate.mean() >= 0.95
