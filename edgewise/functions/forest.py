"""Union-find on NumPy arrays, for edges local to a single task."""

import numpy as np


def union_links(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair ``(a[i], b[i])`` in a disjoint-set forest and return each node's new root.

    Start from ``np.arange(n)`` for a forest with no edges. A root is the smallest node in its tree.
    """
    roots = roots.copy()
    while (needs_union := roots[a] != roots[b]).any():
        a = roots[a[needs_union]]
        b = roots[b[needs_union]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots
