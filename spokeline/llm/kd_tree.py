"""A k-d tree over vectors of small counts, built and searched one level at a time."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from spokeline.llm.arrays import sizes_to_offsets, sizes_to_segment_ids

_LEAF = -1
# Limit the coordinates tested per search batch so that its arrays stay in the CPU cache.
_COORDINATES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as flat arrays, root first, with bounding boxes in `lows` and `highs`.

    Points at or below a node's `cut` on its `axis` go to node `child`, the rest to `child + 1`.
    """

    lows: np.ndarray
    highs: np.ndarray
    axis: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: float = 1) -> "KdTree":
        """Build a tree by splitting each node at the mean of its highest-variance axis.

        A node becomes a leaf when it has at most `leaf_size` points or they are all identical.
        """
        levels, sizes, num_nodes = [], np.array([len(points)]), 1
        while len(sizes):
            starts, nodes = sizes_to_offsets(sizes)[:-1], sizes_to_segment_ids(sizes)
            lows, highs = (
                ufunc.reduceat(points, starts) for ufunc in (np.minimum, np.maximum)
            )
            shifted = (points - lows[nodes]).astype(np.float32)
            means = np.add.reduceat(shifted, starts) / np.float32(sizes)[:, None]
            axis = np.add.reduceat(np.square(shifted - means[nodes]), starts).argmax(
                axis=1
            )
            low, high, mean = (
                stat[np.arange(len(sizes)), axis] for stat in (lows, highs, means)
            )
            cut = np.minimum(low + mean.astype(low.dtype), high - 1)
            should_split = (sizes > leaf_size) & (low < high)
            child_offsets = 2 * (np.cumsum(should_split) - 1)
            levels.append(
                (
                    lows,
                    highs,
                    axis,
                    cut,
                    np.where(should_split, num_nodes + child_offsets, _LEAF),
                )
            )

            points, nodes = points[should_split[nodes]], nodes[should_split[nodes]]
            children = child_offsets[nodes] + (
                points[np.arange(len(points)), axis[nodes]] > cut[nodes]
            )
            points, sizes = points[np.argsort(children)], np.bincount(children)
            num_nodes += len(sizes)
        return cls(*map(np.concatenate, zip(*levels, strict=True)))

    def covering_all_space(self) -> "KdTree":
        """Return a copy whose boxes are bounded only by the splits, so it covers unseen points."""
        lows = np.zeros_like(self.lows)
        highs = np.full_like(self.highs, np.iinfo(self.highs.dtype).max)
        for node in np.flatnonzero(self.child != _LEAF):
            left = self.child[node]
            axis = self.axis[node]
            cut = self.cut[node]
            lows[left : left + 2], highs[left : left + 2] = lows[node], highs[node]
            highs[left, axis], lows[left + 1, axis] = cut, cut + 1
        return replace(self, lows=lows, highs=highs)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point is routed to."""
        nodes = np.zeros(len(points), np.int64)
        while len(active := np.flatnonzero(self.child[nodes] != _LEAF)):
            current = nodes[active]
            nodes[active] = self.child[current] + (
                points[active, self.axis[current]] > self.cut[current]
            )
        return nodes

    def search(
        self, queries: np.ndarray, max_removed: int, max_added: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query, leaf) index pairs for all leaves in range, in batches of bounded size.

        A box is in range if the query can reach it by removing at most `max_removed` units and
        adding at most `max_added`. This is the part of the L1 ball of radius
        `max_removed + max_added` that edits can reach.
        """
        batch_size = max(_COORDINATES_PER_BATCH // queries.shape[1], 1)
        stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
        while stack:
            query_ids, nodes = stack.pop()
            if len(query_ids) > batch_size:
                mid = len(query_ids) // 2
                stack += [
                    (query_ids[:mid], nodes[:mid]),
                    (query_ids[mid:], nodes[mid:]),
                ]
                continue
            points = queries.take(query_ids, axis=0)
            in_range = (
                _sum_excess(points, self.highs.take(nodes, axis=0)) <= max_removed
            )
            in_range &= _sum_excess(self.lows.take(nodes, axis=0), points) <= max_added
            query_ids = query_ids[in_range]
            nodes = nodes[in_range]
            children = self.child[nodes]
            if (is_leaf := children == _LEAF).any():
                yield query_ids[is_leaf], nodes[is_leaf]
            if len(children := children[~is_leaf]):
                next_nodes = np.column_stack([children, children + 1]).ravel()
                stack.append((np.repeat(query_ids[~is_leaf], 2), next_nodes))


def _sum_excess(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum, per row, the amounts by which `values` exceed `bounds`. Sums must fit their dtype."""
    return np.einsum("ij->i", np.maximum(values, bounds) - bounds)
