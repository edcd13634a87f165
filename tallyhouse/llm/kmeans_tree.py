"""A hierarchical k-means tree with best-bin-first search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014). Nodes
are numbered in breadth-first order from the root (0), so a node's children have consecutive ids.
"""

from __future__ import annotations

import heapq
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_STEPS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree where node ``i`` has children ``child_bounds[i]:child_bounds[i + 1]``."""

    centres: np.ndarray
    reaches: np.ndarray
    """Expected maximum offset of a node's vectors from its centroid along a random direction."""
    child_bounds: list[int]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> KMeansTree:
        """Split the sample until each leaf has at most ``leaf_size`` vectors or only duplicates."""
        rng = np.random.default_rng(0)
        centroids, radii, child_bounds = [], [], [1]
        queue = deque([sample])
        while queue:
            vectors = queue.popleft()
            centroids.append(vectors.mean(axis=0))
            radii.append(np.sqrt(2 * np.log(len(vectors)) * vectors.var(axis=0).mean()))
            clusters = _fit_kmeans(
                vectors, min(branching, -(-len(vectors) // leaf_size)), rng
            )
            children = clusters if len(clusters) > 1 else []
            queue += children
            child_bounds.append(child_bounds[-1] + len(children))
        return cls(np.array(centroids), np.array(radii), child_bounds)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at every level."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            start, end = self.child_bounds[node : node + 2]
            leaves[rows] = node
            if start < end and len(rows):
                nearest = start + _find_nearest_centroids(
                    vectors[rows], self.centres[start:end]
                )
                stack += [
                    (child, rows[nearest == child]) for child in range(start, end)
                ]
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves best-first, by estimated maximum inner product with ``query``."""
        query_norm = np.linalg.norm(query)
        heap = [(0.0, 0)]
        while heap:
            _, node = heapq.heappop(heap)
            start, end = self.child_bounds[node : node + 2]
            if start == end:
                yield node
                continue
            scores = (
                self.centres[start:end] @ query + query_norm * self.reaches[start:end]
            )
            for child, score in enumerate(scores.tolist(), start):
                heapq.heappush(heap, (-score, child))


def _fit_kmeans(
    vectors: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to ``n_clusters`` clusters using Lloyd's algorithm with k-means++ seeding."""
    if n_clusters < 2:
        return [vectors]
    centroids = [vectors[rng.integers(len(vectors))]]
    distances = ((vectors - centroids[0]) ** 2).sum(axis=1)
    while len(centroids) < n_clusters and 0 < distances.sum() < np.inf:
        centroids.append(
            vectors[rng.choice(len(vectors), p=distances / distances.sum())]
        )
        distances = np.minimum(distances, ((vectors - centroids[-1]) ** 2).sum(axis=1))
    for _ in range(_LLOYD_STEPS):
        labels = _find_nearest_centroids(vectors, np.array(centroids))
        clusters = [vectors[labels == label] for label in np.unique(labels)]
        centroids = [cluster.mean(axis=0) for cluster in clusters]
    return clusters


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(axis=1) - 2 * (vectors @ centroids.T)).argmin(axis=1)
