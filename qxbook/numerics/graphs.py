"""Connected components of the edges within a single task."""

import numpy as np


def connected_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes - 1`` with the lowest node ID in its component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
