"""Task-local k-means steps: cluster assignment and centroid initialisation."""

import numpy as np

_MAX_ITERATIONS = 300


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each point's nearest centroid and the squared distance to it."""
    squared_distances = sum(
        np.subtract.outer(*coords) ** 2 for coords in zip(centroids.T, points.T)
    )
    return squared_distances.argmin(axis=0), squared_distances.min(axis=0)


def seed_centroids(
    points: np.ndarray, weights: np.ndarray, num_clusters: int
) -> np.ndarray:
    """Compute up to ``num_clusters`` initial centroids from weighted points, deterministically."""
    centroids = points[[weights.argmax()]]
    while len(centroids) < num_clusters:
        weighted_distances = weights * nearest_centroids(points, centroids)[1]
        if not weighted_distances.any():
            break
        centroids = np.vstack([centroids, points[weighted_distances.argmax()]])
    for _ in range(_MAX_ITERATIONS):
        labels = np.unique(
            nearest_centroids(points, centroids)[0], return_inverse=True
        )[1]
        weighted_sums = np.array(
            [np.bincount(labels, weights * coords) for coords in points.T]
        )
        previous = centroids
        centroids = (weighted_sums / np.bincount(labels, weights)).T
        if np.array_equal(previous, centroids):
            break
    return centroids
