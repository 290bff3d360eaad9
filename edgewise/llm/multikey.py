"""Multikey quicksort for byte strings (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from edgewise.functions import arrays


def multikey_order(digits: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix lexicographically.

    Each partition is split three ways around a pivot digit at its current depth, and only rows
    equal to the pivot advance to the next digit. All active partitions are split in one step.
    """
    num_rows, width = digits.shape
    rng = np.random.default_rng(0)
    order = np.arange(num_rows)
    starts = np.array([0])
    sizes = np.array([num_rows])
    depths = np.array([0])
    while (is_active := (sizes > 1) & (depths < width)).any():
        starts = starts[is_active]
        sizes = sizes[is_active]
        depths = depths[is_active]
        positions = arrays.concat_ranges(starts, sizes)
        partition_idx = arrays.parent_indices(sizes)
        rows = order[positions]
        digit = digits[rows, depths[partition_idx]]
        pivot = digits[order[starts + rng.integers(sizes)], depths][partition_idx]
        bucket_idx = 3 * partition_idx + (digit >= pivot) + (digit > pivot)
        order[positions] = rows[np.argsort(bucket_idx, kind="stable")]
        bucket_sizes = np.bincount(bucket_idx, minlength=3 * len(starts)).reshape(-1, 3)
        starts = (starts[:, None] + bucket_sizes.cumsum(axis=1) - bucket_sizes).ravel()
        sizes = bucket_sizes.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


@dataclass(frozen=True)
class SortedStrings:
    """Each string's sort `rank`, with the longest common prefix (LCP) array.

    ``common[r]`` is the LCP length in bytes of the strings at ranks ``r - 1`` and ``r``.
    """

    rank: np.ndarray
    common: np.ndarray

    @classmethod
    def of(cls, lengths: np.ndarray, content: np.ndarray) -> SortedStrings:
        """Sort the strings concatenated in `content`, treating every eight bytes as one digit."""
        width = 8 * (int(lengths.max()) // 8 + 1)
        padded = np.zeros((len(lengths), width), np.uint8)
        padded[np.arange(width) < lengths[:, None]] = content
        order = multikey_order(
            np.column_stack([padded.view(">u8"), lengths.astype(np.uint64)])
        )
        padded, lengths = padded[order], lengths[order]
        mismatches = padded[1:] != padded[:-1]
        mismatches[:, -1] = True
        lcp = np.minimum(
            mismatches.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1])
        )
        return cls(np.argsort(order), np.concatenate([[-1], lcp]))

    def longest_match(self) -> np.ndarray:
        """Return each string's maximum LCP length with any other, or -1 if there are no others."""
        return np.maximum(self.common, np.roll(self.common, -1))[self.rank]

    def classes(self, prefix_length: int, indices: np.ndarray) -> np.ndarray:
        """Return group ids for the strings at `indices`, by their first `prefix_length` bytes."""
        return np.cumsum(self.common < prefix_length)[self.rank[indices]]
