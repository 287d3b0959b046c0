"""Vector normalisation, angular distances and spherical k-means clustering."""

from collections.abc import Iterator

import numpy as np

BLOCK_ROWS = 1024
KMEANS_ITERATIONS = 8


def iter_row_blocks(num_rows: int) -> Iterator[slice]:
    """Yield row slices small enough to compare against thousands of centroids at once."""
    return (
        slice(start, start + BLOCK_ROWS) for start in range(0, num_rows, BLOCK_ROWS)
    )


def normalize_with_norms(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2-normalised rows and their original norms. Zero rows stay zero, orthogonal to every vector."""
    norms = np.linalg.norm(matrix, axis=1)
    return matrix / np.where(norms > 0, norms, 1)[:, None], norms


def compute_angles(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the angles between each row and a single centroid, or multiple centroids given as columns."""
    return np.arccos((unit_vectors @ centroids).clip(-1, 1))


def find_nearest_centroid(
    unit_vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centroid and the angle to it."""
    nearest = np.zeros(len(unit_vectors), np.int32)
    cosines = np.zeros(len(unit_vectors))
    for block in iter_row_blocks(len(unit_vectors)):
        similarities = unit_vectors[block] @ centroids.T
        nearest[block], cosines[block] = similarities.argmax(axis=1), similarities.max(
            axis=1
        )
    return nearest, np.arccos(cosines.clip(-1, 1))


def fit_spherical_kmeans(unit_vectors: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit between 1 and ``max_clusters`` centroids using spherical k-means with k-means++-style seeding."""
    unit_vectors, dimension = (
        unit_vectors[unit_vectors.any(axis=1)],
        unit_vectors.shape[1],
    )
    if not len(unit_vectors):
        return np.eye(1, dimension)
    rng = np.random.default_rng(0)
    seed_indices = [0]
    min_distances = np.full(len(unit_vectors), np.inf)
    while len(seed_indices) < max_clusters:
        min_distances = np.minimum(
            min_distances, (1 - unit_vectors @ unit_vectors[seed_indices[-1]]).round(9)
        )
        if not min_distances.any():
            break
        seed_indices.append(
            rng.choice(
                len(min_distances), p=min_distances**2 / (min_distances**2).sum()
            )
        )

    centroids = unit_vectors[seed_indices]
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_centroid(unit_vectors, centroids)[0], unit_vectors)
        updated_centroids, norms = normalize_with_norms(sums)
        centroids = np.where(norms[:, None] > 0, updated_centroids, centroids)
    return centroids
