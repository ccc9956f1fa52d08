"""Cover trees over blocks of integer vectors, with dual-tree maximum inner product search.

Each node is a ball centred on one of its points. Its children cover it with balls of a smaller
scale, whose centres are separated by more than that scale. The upper bound on inner products
between two balls follows Curtin and Ram (2014).
"""

import io
from typing import NamedTuple

import numpy as np

SCALE_RATIO = 1.3
POINTS_PER_BATCH = 1024
# Relative tolerance added to bounds, so that rounding errors never prune a valid pair.
ROUNDING_TOLERANCE = 1e-5
NO_SCORE = -(2**63) + 1
# Scores that overflow 64 bits are clamped to plus or minus this value.
OVERFLOW = 2**63 - 2


def pairwise_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every point to every centre."""
    squared = np.vecdot(points, points)[:, None] - 2 * points @ centers.T
    return np.sqrt((squared + np.vecdot(centers, centers)).clip(0))


def greedy_net(
    points: np.ndarray, scale: float, max_centers: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Select centres by farthest-first traversal, starting from the first point.

    Stops at `max_centers`, or once every point is within `scale` of a centre. Returns the centre
    indices, each point's nearest centre and its distance to that centre.
    """
    sq_norms = np.vecdot(points, points)
    centers = []
    nearest = np.zeros(len(points), int)
    min_sq_dists = np.full(len(points), np.inf)
    while (
        len(centers) < max_centers
        and min_sq_dists[center := min_sq_dists.argmax()] > scale**2
    ):
        sq_dists = sq_norms - 2 * (points @ points[center]) + sq_norms[center]
        sq_dists[centers], sq_dists[center] = np.inf, -np.inf
        nearest[sq_dists < min_sq_dists] = len(centers)
        min_sq_dists = np.minimum(min_sq_dists, sq_dists)
        centers.append(center)
    return centers, nearest, np.sqrt(min_sq_dists.clip(0))


def score_bounds(
    centers: np.ndarray,
    radii: np.ndarray,
    other_centers: np.ndarray,
    other_radii: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the inner product between points for every pair of balls."""
    norms, other_norms = (
        np.linalg.norm(vectors, axis=1) for vectors in (centers, other_centers)
    )
    max_norm_products = np.outer(norms + radii, other_norms + other_radii) * (
        1 + ROUNDING_TOLERANCE
    )
    return centers @ other_centers.T + max_norm_products - np.outer(norms, other_norms)


class CoverTree(NamedTuple):
    """A cover tree in which each node is a contiguous span of points, starting with its centre.

    For query points, `floors` holds a lower bound on the kth best score.
    `children` holds the index range of each node's children, which is empty for a leaf.
    """

    ids: np.ndarray
    points: np.ndarray
    floors: np.ndarray
    spans: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls,
        ids: np.ndarray,
        points: np.ndarray,
        lower_bounds: np.ndarray,
        leaf_size: int,
    ) -> "CoverTree":
        """Build a tree whose leaves hold at most `leaf_size` points, or only identical points."""
        order = ids.argsort()
        coordinates = points.astype(float)
        spans, children = [(0, len(ids))], []
        radii = [pairwise_distances(coordinates, coordinates[order[:1]]).max()]
        while len(children) < len(spans):
            (start, stop), radius = spans[len(children)], radii[len(children)]
            first_child = len(spans)
            members = order[start:stop]
            if len(members) > leaf_size and radius > 0:
                net = greedy_net(
                    coordinates[members], radius / SCALE_RATIO, len(members)
                )
                centers, nearest, distances = net
                cluster_order = np.lexsort(
                    [~np.isin(np.arange(len(members)), centers), nearest]
                )
                order[start:stop] = members[cluster_order]
                offsets = nearest[cluster_order].searchsorted(
                    np.arange(len(centers) + 1)
                )
                spans += zip(start + offsets[:-1], start + offsets[1:])
                radii += np.maximum.reduceat(
                    distances[cluster_order], offsets[:-1]
                ).tolist()
            children.append((first_child, len(spans)))
        node_arrays = map(np.array, (spans, radii, children))
        return cls(ids[order], points[order], lower_bounds[order], *node_arrays)

    @classmethod
    def from_bytes(cls, payload: bytes) -> "CoverTree":
        """Deserialize a tree written by `to_bytes`."""
        stream = io.BytesIO(payload)
        return cls(*(np.load(stream) for _ in cls._fields))

    def to_bytes(self) -> bytes:
        """Serialize the tree so it can be stored in a binary column."""
        stream = io.BytesIO()
        for array in self:
            np.save(stream, array)
        return stream.getvalue()

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        """Return a mask of the `nodes` that have no children."""
        return self.children[nodes, 0] == self.children[nodes, 1]

    def balls(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the centres and covering radii of `nodes`."""
        return self.points[self.spans[nodes, 0]].astype(float), self.radii[nodes]

    def refined(self, nodes: np.ndarray, max_radius: float) -> np.ndarray:
        """Expand `nodes` into their descendants until each is a leaf or within `max_radius`."""
        while (
            should_expand := (self.radii[nodes] > max_radius) & ~self.is_leaf(nodes)
        ).any():
            nodes = np.concatenate(
                [
                    nodes[~should_expand],
                    _expand_spans(self.children[nodes[should_expand]]),
                ]
            )
        return nodes

    def may_gain(
        self, query_nodes: np.ndarray, centers: np.ndarray, radii: np.ndarray
    ) -> np.ndarray:
        """Check whether each ball's score upper bound meets each query node's minimum lower bound."""
        sizes = np.diff(self.spans[query_nodes]).ravel()
        lower_bounds = self.floors[_expand_spans(self.spans[query_nodes])]
        node_lower_bounds = np.minimum.reduceat(lower_bounds, sizes.cumsum() - sizes)
        return (
            score_bounds(*self.balls(query_nodes), centers, radii)
            >= node_lower_bounds[:, None]
        )


class DualTreeSearch:
    """Finds each query's top `k` data points by inner product, among those meeting its lower bound.

    `scores` and `ids` have one row per query, best first. Missing results have score `NO_SCORE`.
    """

    def __init__(self, queries: CoverTree, data: CoverTree, k: int, skip_own_id: bool):
        self._queries = queries._replace(floors=queries.floors.copy())
        self._data = data
        self._k = k
        self._skip_own_id = skip_own_id
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros_like(self.scores)
        self.n_products = 0
        max_abs_score = float(abs(queries.points).max()) * float(abs(data.points).max())
        max_abs_score *= data.points.shape[1]
        self._exact_type = (
            float
            if max_abs_score < 2**53
            else np.int64 if max_abs_score < 2**62 else object
        )
        self._visit(np.array([0]), np.array([0]))

    def _visit(self, query_nodes: np.ndarray, data_nodes: np.ndarray) -> None:
        """Traverse both trees recursively from `query_nodes` and the sibling `data_nodes`."""
        queries, data = self._queries, self._data
        query_nodes = queries.refined(query_nodes, data.radii[data_nodes].min())
        is_candidate = queries.may_gain(query_nodes, *data.balls(data_nodes))
        leaves = np.flatnonzero(is_candidate.any(0) & data.is_leaf(data_nodes))
        batch_ids = np.diff(data.spans[data_nodes[leaves]]).cumsum() // POINTS_PER_BATCH
        for batch_id in np.unique(batch_ids):
            batch_leaves = leaves[batch_ids == batch_id]
            query_idx = _expand_spans(
                queries.spans[query_nodes[is_candidate[:, batch_leaves].any(1)]]
            )
            self._compare(
                query_idx, _expand_spans(data.spans[data_nodes[batch_leaves]])
            )
        for i in np.flatnonzero(is_candidate.any(0) & ~data.is_leaf(data_nodes)):
            self._visit(
                query_nodes[is_candidate[:, i]],
                np.arange(*data.children[data_nodes[i]]),
            )

    def _compare(self, query_idx: np.ndarray, data_idx: np.ndarray) -> None:
        queries = self._queries
        data = self._data
        dtype = self._exact_type
        data_idx = data_idx[data.ids[data_idx].argsort()]
        ids = data.ids[data_idx]
        scores = (
            queries.points[query_idx].astype(dtype)
            @ data.points[data_idx].astype(dtype).T
        )
        scores = (
            scores.clip(-OVERFLOW, OVERFLOW) if dtype is object else scores
        ).astype(np.int64)
        self.n_products += scores.size
        if self._skip_own_id:
            scores[queries.ids[query_idx, None] == ids] = NO_SCORE

        can_improve = scores.max(1) >= queries.floors[query_idx]
        query_idx = query_idx[can_improve]
        scores = scores[can_improve]
        top_k = (-scores).argsort(axis=1, kind="stable")[:, : self._k]
        scores = np.hstack(
            [self.scores[query_idx], np.take_along_axis(scores, top_k, 1)]
        )
        ids = np.hstack([self.ids[query_idx], ids[top_k]])
        top_k = np.lexsort([ids, -scores])[:, : self._k]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, 1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k, 1)
        queries.floors[query_idx] = np.maximum(
            queries.floors[query_idx], self.scores[query_idx, -1]
        )


def _expand_spans(spans: np.ndarray) -> np.ndarray:
    """Expand [start, stop) spans into a flat array of indices."""
    sizes = spans[:, 1] - spans[:, 0]
    return np.arange(sizes.sum()) + (spans[:, 1] - sizes.cumsum()).repeat(sizes)
