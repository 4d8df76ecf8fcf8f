"""A k-d tree with tight bounding boxes and batched best-first search (Friedman et al., 1977).

Higher scores are better: a score is either an inner product or a negated squared distance.
"""

import heapq
import io
from dataclasses import dataclass

import numpy as np

METRICS = ("inner_product", "euclidean")
LEAF_SIZE = 128
_QUERY_BATCH_SIZE = 256


def _compute_scores(queries: np.ndarray, points: np.ndarray, metric: str) -> np.ndarray:
    products = queries @ points.T
    if metric == "inner_product":
        return products
    return 2 * products - (queries**2).sum(axis=1)[:, None] - (points**2).sum(axis=1)


def _compute_score_upper_bounds(
    queries: np.ndarray, low: np.ndarray, high: np.ndarray, metric: str
) -> np.ndarray:
    """Return each query's highest possible score for any point in a bounding box."""
    if metric == "inner_product":
        return (queries @ (low + high) + np.abs(queries) @ (high - low)) / 2
    return -((queries - queries.clip(low, high)) ** 2).sum(axis=1)


def _split_by_median(
    points: np.ndarray, leaf_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point order and each node's span in it. Node i has children 2i + 1 and 2i + 2."""
    order = np.arange(len(points))
    spans = [(0, len(points))]
    for node in range(2 ** ((len(points) - 1) // leaf_size).bit_length() - 1):
        start, end = spans[node]
        node_points = points[order[start:end]]
        middle = (start + end) // 2
        split_dim = np.ptp(node_points, axis=0).argmax()
        order[start:end] = order[start:end][
            np.argsort(node_points[:, split_dim], kind="stable")
        ]
        spans += [(start, middle), (middle, end)]
    return order, np.array(spans)


class TopKNeighbours:
    """Running top-k scores and ids per query, initialised to k copies of the query's threshold."""

    def __init__(
        self, threshold_scores: np.ndarray, threshold_ids: np.ndarray, k: int
    ) -> None:
        self.scores = np.repeat(threshold_scores[:, None], k, axis=1)
        self.ids = np.repeat(threshold_ids[:, None], k, axis=1)
        self.n_scored = 0

    def beaten_by(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        """Flag queries with a candidate that outranks their kth best. The lower id breaks ties."""
        kth_scores = self.scores[query_indices, -1:]
        kth_ids = self.ids[query_indices, -1:]
        return ((scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))).any(
            axis=1
        )

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge one row of scores per query into the top k. NaN marks an excluded point."""
        self.n_scored += scores.size
        is_improved = self.beaten_by(query_indices, scores, ids)
        query_indices = query_indices[is_improved]
        ids = np.hstack(
            [self.ids[query_indices], np.tile(ids, (len(query_indices), 1))]
        )
        scores = np.hstack([self.scores[query_indices], scores[is_improved]])
        top_indices = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_indices, axis=1)


@dataclass(frozen=True)
class KDTree:
    """Points and ids in tree order, with each node's span, bounding box and minimum id."""

    points: np.ndarray
    ids: np.ndarray
    spans: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    least_ids: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, ids: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> "KDTree":
        """Build a tree by median splits along each node's widest dimension, to ``leaf_size``."""
        order, spans = _split_by_median(points, max(leaf_size, 2))
        points, ids = points[order], ids[order]
        node_slices = [slice(*span) for span in spans]
        boxes = [
            (points[rows].min(axis=0), points[rows].max(axis=0), ids[rows].min())
            for rows in node_slices
        ]
        return cls(points, ids, spans, *map(np.array, zip(*boxes)))

    def to_bytes(self) -> bytes:
        """Serialize the tree to a NumPy archive."""
        archive = io.BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> "KDTree":
        """Deserialize a tree written by ``to_bytes``."""
        return cls(**np.load(io.BytesIO(archive)))

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        top_k: TopKNeighbours,
        metric: str,
    ) -> None:
        """Update ``top_k`` in place with this tree's points, excluding each query's own id."""
        order, spans = _split_by_median(queries, _QUERY_BATCH_SIZE)
        for start, end in spans[len(spans) // 2 :]:
            heap = [(-np.inf, 0, order[start:end], np.full(end - start, np.inf))]
            while heap:
                _, node, batch, upper_bounds = heapq.heappop(heap)
                batch = batch[
                    top_k.beaten_by(batch, upper_bounds[:, None], self.least_ids[node])
                ]
                if not len(batch):
                    continue
                vectors = queries[batch]
                if node < len(self.spans) // 2:
                    for child in (2 * node + 1, 2 * node + 2):
                        upper_bounds = _compute_score_upper_bounds(
                            vectors, self.lows[child], self.highs[child], metric
                        )
                        heapq.heappush(
                            heap, (-upper_bounds.max(), child, batch, upper_bounds)
                        )
                else:
                    leaf = slice(*self.spans[node])
                    scores = _compute_scores(vectors, self.points[leaf], metric)
                    scores[query_ids[batch, None] == self.ids[leaf]] = np.nan
                    top_k.offer(batch, scores, self.ids[leaf])
