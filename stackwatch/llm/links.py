"""Links between the rows of one task."""

from __future__ import annotations

import numpy as np


def spanning_links(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect the same rows of 0 to ``n - 1`` as the links ``a``-``b`` do.

    Every row but the smallest of its group is linked to that smallest row.
    """
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    rows = np.flatnonzero(root != np.arange(n))
    return root[rows], rows
