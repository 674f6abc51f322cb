"""Weighted k-means on the small histogram built by `plans.day_shapes.cluster_days`."""

import numpy as np

_MAX_ITERATIONS = 100


def fit_kmeans(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, num_restarts: int = 24
) -> np.ndarray:
    """Run seeded k-means++ several times and return the sorted centroids with lowest inertia."""
    if len(points) <= num_clusters:
        return points
    rng = np.random.default_rng(0)
    initial_centroids = [
        _spread(points, weights, num_clusters, rng) for _ in range(num_restarts)
    ]
    runs = [
        _run_lloyd_iterations(points, weights, initial) for initial in initial_centroids
    ]
    best = min(
        runs,
        key=lambda centroids: weights
        @ _squared_distances(points, centroids).min(axis=0),
    )
    return best[np.lexsort(best.T)]


def _spread(
    points: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    centroids, sampling_weights = [], weights
    for _ in range(num_clusters):
        centroids.append(
            rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, np.array(centroids)
        ).min(axis=0)
    return np.array(centroids)


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    for _ in range(_MAX_ITERATIONS):
        labels = _squared_distances(points, centroids).argmin(axis=0)
        member_weights = (labels == np.arange(len(centroids))[:, None]) * weights
        totals = member_weights.sum(axis=1, keepdims=True)
        updated = np.divide(
            member_weights @ points, totals, out=centroids.copy(), where=totals > 0
        )
        if np.array_equal(updated, centroids):
            break
        centroids = updated
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (centroid_coords[:, None] - coords) ** 2
        for centroid_coords, coords in zip(centroids.T, points.T)
    )
