"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011), split into hash table keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

# A probe tolerates one mismatch among this many low bits of a key. All other bits must match.
PROBED_BITS = 16

_CODE_BITS = 64
_ITERATIONS = 30
_MAX_CODES = 512
_TRIAL_PAIRS = 4096

# Centring balances the bits but widens the angles between neighbours. This cap on the centre's
# norm limits the widening to about 2x in the worst case, e.g. when most vectors are near duplicates.
_MAX_CENTER_NORM = 0.5


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision without overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.where(max_abs > 0, max_abs, 1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def keys_collide(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return whether keys are equal or differ only in one of the low `PROBED_BITS` bits."""
    diff_bits = a ^ b
    return (diff_bits < 1 << PROBED_BITS) & (diff_bits & (diff_bits - 1) == 0)


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between full codes, each given as a row of keys."""
    return np.bitwise_count(a ^ b).sum(axis=1)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that minimises the error of quantising centred points to 64-bit codes."""
    rotation = _nearest_rotation(rng.standard_normal((points.shape[1], _CODE_BITS)))
    for _ in range(_ITERATIONS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        # The regularisation term preserves the initial directions outside the span of the data.
        rotation = _nearest_rotation(points.T @ codes + 1e-6 * rotation)
    return rotation


@dataclass(frozen=True)
class Quantizer:
    """Hashes vectors with hyperplanes through `center`, using `key_bits` planes per hash table.

    The Hamming distance between the full codes of neighbours very rarely exceeds `radius`.
    """

    center: np.ndarray
    planes: np.ndarray
    key_bits: int
    radius: int = 0

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        key_bits: int,
        threshold: float,
        recall: float,
        seed: int,
    ) -> Quantizer:
        """Train on half of a sample of unit vectors and tune the code length on the other half.

        Validation vectors are paired with synthetic neighbours at cosine similarity `threshold`.
        Rotations are learned from new random initialisations until the tables reach the target
        `recall` on these pairs.
        """
        rng = np.random.default_rng(seed)
        train, validation = sample[0::2], sample[1::2]
        center = train.mean(axis=0)
        center /= max(1, np.linalg.norm(center) / _MAX_CENTER_NORM)
        centered = train - center
        pca_axes = np.linalg.eigh(centered.T @ centered).eigenvectors[:, -_CODE_BITS:]
        pairs = _synthesize_neighbour_pairs(validation, train, threshold, rng)

        projections = []
        unused_planes = np.zeros((len(center), 0))
        found, n_tables = np.zeros(_TRIAL_PAIRS, bool), 0
        while found.mean() < recall:
            if unused_planes.shape[1] < key_bits:
                if len(projections) == _MAX_CODES:
                    raise ValueError(
                        f"no index reaches a recall of {recall} at {threshold}"
                    )
                projections.append(pca_axes @ learn_rotation(centered @ pca_axes, rng))
                unused_planes = np.hstack([unused_planes, projections[-1]])
            table = cls(center, unused_planes[:, :key_bits], key_bits)
            unused_planes = unused_planes[:, key_bits:]
            found |= keys_collide(*map(table.keys, pairs))[:, 0]
            n_tables += 1
        quantizer = cls(
            center, np.hstack(projections)[:, : n_tables * key_bits], key_bits
        )
        return replace(
            quantizer, radius=int(hamming_distance(*map(quantizer.keys, pairs)).max())
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the key of each unit vector in each hash table."""
        bits = (vectors - self.center) @ self.planes > 0
        return bits.reshape(len(vectors), -1, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


def _synthesize_neighbour_pairs(
    vectors: np.ndarray,
    direction_sample: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated to the given `cosine` along directions in the data."""
    vectors = rng.choice(vectors, _TRIAL_PAIRS)
    directions = rng.choice(direction_sample, _TRIAL_PAIRS) - rng.choice(
        direction_sample, _TRIAL_PAIRS
    )
    directions += 0.1 * normalize_rows(rng.standard_normal(vectors.shape))
    directions = normalize_rows(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return vectors, normalize_rows(
        cosine * vectors + np.sqrt(1 - cosine**2) * directions
    )
