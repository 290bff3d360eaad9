"""MinHash signatures (Broder, 1997) with banding for locality-sensitive hashing (LSH)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from edgewise.functions import arrays


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Two sets collide if all `rows` MinHash values match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def tune(cls, threshold: float, recall: float, max_hashes: int) -> Banding:
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the collision probability of two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Compute a 64-bit bucket key per band for each set of hashes. Sets must be non-empty."""
        starts = arrays.lengths_to_offsets(sizes)[:-1]
        hashes32 = hashes.astype(np.uint32)
        seeds = np.arange(1, self.bands * self.rows + 1, dtype=np.uint64)
        multipliers = (arrays.mix64(seeds).astype(np.uint32) | 1).reshape(
            self.bands, self.rows
        )
        keys = np.tile(arrays.mix64(seeds[: self.bands, None]), len(sizes))
        for row in multipliers.T:
            min_hashes = [
                np.minimum.reduceat(hashes32 * multiplier, starts) for multiplier in row
            ]
            keys = arrays.mix64(keys ^ np.array(min_hashes))
        return keys.T
