"""The in-memory part of the vector index: balanced centroids and a graph to search them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tallyhouse.llm.batches import positions_in_runs

_SPLIT_PASSES = 6
_NEAREST_NEIGHBOUR_LINKS = 16
_ROWS_PER_BATCH = 256


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise squared Euclidean distances with a single matrix product.

    Results are accurate only to within the rounding error of the squared norms.
    """
    return (
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T
    )


def paired_distances(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the exact distance for each given pair of rows, in batches to limit memory use."""
    num_batches = 1 + len(left_indices) * left.shape[1] // 2**17
    batches = zip(
        np.array_split(left_indices, num_batches),
        np.array_split(right_indices, num_batches),
    )
    return np.concatenate(
        [np.linalg.norm(left[i] - right[j], axis=1) for i, j in batches]
    )


def build_balanced_clusters(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Build ``num_clusters`` equal-sized clusters by bisecting k-means with fixed split sizes."""
    if num_clusters <= 1:
        return [points]
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = np.subtract(*rng.choice(points, 2, replace=False))
    for _ in range(_SPLIT_PASSES):
        low, high = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = high.mean(axis=0) - low.mean(axis=0)
    halves = ((low, num_clusters // 2), (high, num_clusters - num_clusters // 2))
    return [
        cluster
        for half, num_subclusters in halves
        for cluster in build_balanced_clusters(half, num_subclusters, rng)
    ]


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbour graph of centroids, with skip links 1, 2, 4, ... positions ahead.

    Centroids are stored in split order, so the skip links reach increasingly distant regions
    and keep the graph connected. ``radius`` is the median cluster radius.
    """

    centroids: np.ndarray
    links: np.ndarray
    radius: float

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> CentroidGraph:
        clusters = build_balanced_clusters(
            sample, num_centroids, np.random.default_rng(seed)
        )
        centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
        radius = np.median([np.sqrt(cluster.var(axis=0).sum()) for cluster in clusters])
        neighbour_links = [
            squared_distances(batch, centroids)
            .argsort(axis=1)[:, : _NEAREST_NEIGHBOUR_LINKS + 1]
            .copy()
            for batch in np.array_split(centroids, -(-num_centroids // _ROWS_PER_BATCH))
        ]
        skip_links = (
            np.arange(num_centroids)[:, None]
            + 2 ** np.arange(num_centroids.bit_length())
        ) % num_centroids
        return cls(
            centroids,
            np.hstack([np.vstack(neighbour_links), skip_links]),
            float(radius) or 1.0,
        )

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find up to ``beam_width`` approximate nearest centroids for each point.

        Returns their indices and distances, nearest first. The beam search is vectorized over
        all points and expands the nodes newly added to each beam until no beam changes.
        """
        num_centroids = len(self.centroids)
        is_visited = np.zeros(len(points) * num_centroids, bool)
        beam = np.empty(0, np.int64)
        beam_distances = np.empty(0)
        frontier = np.arange(len(points)) * num_centroids
        while len(frontier):
            is_visited[frontier] = True
            distances = paired_distances(
                points,
                frontier // num_centroids,
                self.centroids,
                frontier % num_centroids,
            )
            candidates = np.concatenate([beam, frontier])
            candidate_distances = np.concatenate([beam_distances, distances])
            order = np.lexsort((candidate_distances, candidates // num_centroids))
            top_indices = order[
                positions_in_runs(candidates[order] // num_centroids) < beam_width
            ]
            point_ids, centroid_ids = np.divmod(
                candidates[top_indices[top_indices >= len(beam)]], num_centroids
            )
            beam = candidates[top_indices]
            beam_distances = candidate_distances[top_indices]
            neighbours = (
                point_ids[:, None] * num_centroids + self.links[centroid_ids]
            ).ravel()
            unvisited = np.sort(neighbours[~is_visited[neighbours]])
            frontier = unvisited[positions_in_runs(unvisited) == 0]
        shape = len(points), min(beam_width, num_centroids)
        return (beam % num_centroids).reshape(shape), beam_distances.reshape(shape)
