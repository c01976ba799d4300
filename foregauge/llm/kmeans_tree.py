"""A hierarchical k-means tree with best-bin-first search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (PAMI 2014).
"""

import heapq
import math
from collections.abc import Iterator

import numpy as np

LLOYD_ITERATIONS = 10
# Expected margin of a node's best score over its centroid's score, in standard deviations.
OPTIMISM = 2.0


class KMeansTree:
    """Recursively splits a sample into up to ``branching`` clusters, down to ``leaf_size``.

    Leaves are numbered depth-first, so leaves with nearby ids are close in vector space.
    """

    def __init__(self, sample: np.ndarray, branching: int, leaf_size: int):
        self._children: list[list[int]] = []
        self._leaf_numbers: dict[int, int] = {}
        centroids, std_devs = [], []
        rng = np.random.default_rng(0)
        stack = [(sample, [])]
        while stack:
            vectors, siblings = stack.pop()
            siblings.append(node := len(centroids))
            centroids.append(vectors.mean(axis=0))
            std_devs.append(math.sqrt(vectors.var(axis=0).mean()))
            self._children.append([])
            k = min(branching, math.ceil(len(vectors) / leaf_size))
            clusters = _fit_clusters(vectors, k, rng) if k > 1 else []
            if len(clusters) > 1:
                stack += [(cluster, self._children[node]) for cluster in clusters]
            else:
                self._leaf_numbers[node] = len(self._leaf_numbers)
        self._centres = np.array(centroids)
        self._deviations = np.array(std_devs)
        self.leaf_count = len(self._leaf_numbers)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by descending to the nearest centroid at each level."""
        leaf_ids = np.empty(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if children := self._children[node]:
                assignments = _nearest_centroids(vectors[rows], self._centres[children])
                stack += [
                    (children[index], rows[assignments == index])
                    for index in np.unique(assignments)
                ]
            else:
                leaf_ids[rows] = self._leaf_numbers[node]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids best-first, by estimated maximum inner product with ``query``.

        Unexplored branches are kept in a priority queue, and the search resumes from the best one.
        """
        scores = (
            self._centres @ query + OPTIMISM * np.linalg.norm(query) * self._deviations
        )
        priorities = (-scores).tolist()
        queue = [(priorities[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            for child in self._children[node]:
                heapq.heappush(queue, (priorities[child], child))
            if node in self._leaf_numbers:
                yield self._leaf_numbers[node]


def _fit_clusters(
    vectors: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Run Lloyd's algorithm with k-means++ seeding. Duplicate vectors stay in the same cluster."""
    seeds = [vectors[rng.integers(len(vectors))]]
    distances = np.full(len(vectors), np.inf)
    while len(seeds) < k:
        distances = np.minimum(distances, np.square(vectors - seeds[-1]).sum(axis=1))
        if not 0 < distances.sum() < np.inf:
            break
        seeds.append(rng.choice(vectors, p=distances / distances.sum()))

    centroids = np.array(seeds)
    for _ in range(LLOYD_ITERATIONS):
        assignments = _nearest_centroids(vectors, centroids)
        clusters = [vectors[assignments == index] for index in np.unique(assignments)]
        centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    return clusters


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (vectors @ centroids.T - np.square(centroids).sum(axis=1) / 2).argmax(axis=1)
