"""Cover trees and dual-tree maximum inner product search (MIPS).

The trees follow Beygelzimer, Kakade and Langford (2006); the bound follows Curtin and Ram (2014).
"""

from __future__ import annotations

import io
from typing import NamedTuple

import numpy as np

from touchline.llm.arrays import concat_ranges, find_runs

# Minimum factor by which the covering radius shrinks from a node to its children.
BASE = 1.3
NO_SCORE = np.iinfo(np.int64).min

# Radii and bounds are doubles. This relative tolerance widens bounds so rounding never prunes ties.
_TOLERANCE = 1e-9


class CoverTree(NamedTuple):
    """A cover tree over integer `vectors` and their `ids`, with nodes in breadth-first order.

    Each node has one vector as its `centre`, and all its descendants lie within `radius`. Its
    children are the `fanout` nodes starting at `first_child`; the first shares its centre. Each
    vector is the centre of exactly one leaf.
    """

    ids: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    fanout: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
        points = vectors.astype(np.float64)
        node_members, nodes = [np.arange(len(ids))], []
        for members in node_members:
            radius, children = (
                _split(points, members) if len(members) > 1 else (0.0, [])
            )
            nodes.append((members[0], radius, len(node_members), len(children)))
            node_members += children
        return cls(ids, vectors, *map(np.array, zip(*nodes)))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> CoverTree:
        return cls(**np.load(io.BytesIO(serialized)))

    def to_bytes(self) -> bytes:
        min_dtype = np.min_scalar_type(-int(np.abs(self.vectors).max(initial=0)) - 1)
        buffer = io.BytesIO()
        np.savez(
            buffer, **self._replace(vectors=self.vectors.astype(min_dtype))._asdict()
        )
        return buffer.getvalue()

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self.first_child[nodes], self.fanout[nodes])


def _split(points: np.ndarray, members: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Return a node's radius and each child's member indices, with the centre first.

    The children form a greedy net: their centres are further apart than any child's radius.
    """
    distances = np.linalg.norm(points[members] - points[members[0]], axis=1)
    radius, children = distances.max(), []
    if radius == 0:
        return radius, list(members[:, None])
    while True:
        is_covered = distances <= radius / BASE
        children.append(members[is_covered])
        members = members[~is_covered]
        if not len(members):
            return radius, children
        distances = np.linalg.norm(points[members] - points[members[0]], axis=1)


class DualTreeSearch:
    """Track the running top-`k` `scores` and `ids` for each query, highest score first.

    Each `search` call merges in results from another data tree, pruning with the current scores.
    """

    def __init__(self, queries: CoverTree, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), NO_SCORE)
        self.ids = np.zeros((len(queries.ids), k), np.int64)
        self.scored_pairs = 0
        self._inner_levels = []
        level = np.zeros(1, np.int64)
        while len(level := level[queries.fanout[level] > 0]):
            self._inner_levels.append(level)
            level = queries.children(level)

    def search(self, data: CoverTree) -> None:
        root = np.zeros(1, np.int64)
        stack = [(root, root)]
        while stack:
            stack += self._visit(data, *stack.pop())

    def _visit(
        self, data: CoverTree, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Compare query nodes with sibling data nodes; return the pairs to visit next, best last.

        A query node with a larger radius than the data node is expanded first.
        """
        queries = self.queries
        thresholds = self._worst_kth_scores()
        is_leaf = data.fanout[data_nodes] == 0
        is_active = np.ones((len(query_nodes), len(data_nodes)), bool)
        visited, descend_masks, priority = [], [], np.full(len(data_nodes), -np.inf)
        while len(query_nodes):
            bounds = self._bounds(data, query_nodes, data_nodes)
            is_active &= bounds >= thresholds[query_nodes, None]
            priority = np.maximum(priority, bounds.max(axis=0))
            is_wider = is_leaf | (
                queries.radius[query_nodes, None] > data.radius[data_nodes]
            )
            expand_mask = is_active & is_wider & (queries.fanout[query_nodes, None] > 0)
            is_active &= ~expand_mask
            self._score(data, query_nodes, data_nodes, is_active & is_leaf)
            visited.append(query_nodes)
            descend_masks.append(is_active & ~is_leaf)
            should_expand = expand_mask.any(axis=1)
            is_active = np.repeat(
                expand_mask[should_expand],
                queries.fanout[query_nodes[should_expand]],
                axis=0,
            )
            query_nodes = queries.children(query_nodes[should_expand])
        query_nodes, is_active = np.concatenate(visited), np.concatenate(descend_masks)
        descend_idx = np.flatnonzero(is_active.any(axis=0))
        return [
            (query_nodes[is_active[:, i]], data.children(data_nodes[i : i + 1]))
            for i in descend_idx[priority[descend_idx].argsort()]
        ]

    def _worst_kth_scores(self) -> np.ndarray:
        """Return the lowest k-th best score in each query node's subtree."""
        queries = self.queries
        min_scores = self.scores[queries.centre, -1]
        for level in reversed(self._inner_levels):
            starts = queries.first_child[level]
            end = starts[-1] + queries.fanout[level[-1]]
            min_scores[level] = np.minimum.reduceat(min_scores[:end], starts)
        return min_scores

    def _bounds(
        self, data: CoverTree, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the inner product for each pair of query and data subtrees."""
        query_centres = self.queries.vectors[self.queries.centre[query_nodes]].astype(
            np.float64
        )
        data_centres = data.vectors[data.centre[data_nodes]].astype(np.float64)
        norms = np.linalg.norm(query_centres, axis=1), np.linalg.norm(
            data_centres, axis=1
        )
        max_norms = (
            norms[0] + self.queries.radius[query_nodes],
            norms[1] + data.radius[data_nodes],
        )
        slack = np.outer(max_norms[0] * (1 + _TOLERANCE), max_norms[1]) - np.outer(
            *norms
        )
        return _inner_products(query_centres, data_centres) + slack

    def _score(
        self,
        data: CoverTree,
        query_nodes: np.ndarray,
        data_nodes: np.ndarray,
        leaf_mask: np.ndarray,
    ) -> None:
        """Score unpruned leaf pairs with integer arithmetic and update the top-k results."""
        row_mask = leaf_mask.any(axis=1)
        column_mask = leaf_mask.any(axis=0)
        if not row_mask.any():
            return
        query_idx = self.queries.centre[query_nodes[row_mask]]
        data_idx = data.centre[data_nodes[column_mask]]
        self.scored_pairs += len(query_idx) * len(data_idx)
        scores = _inner_products(
            self.queries.vectors[query_idx].astype(np.int64),
            data.vectors[data_idx].astype(np.int64),
        )
        is_candidate = leaf_mask[np.ix_(row_mask, column_mask)] & (
            self.queries.ids[query_idx, None] != data.ids[data_idx]
        )
        scores[~is_candidate] = NO_SCORE
        scores = np.hstack([self.scores[query_idx], scores])
        ids = np.hstack(
            [
                self.ids[query_idx],
                np.broadcast_to(data.ids[data_idx], is_candidate.shape),
            ]
        )

        row, column = np.nonzero(
            scores >= np.partition(scores, -self.k)[:, -self.k, None]
        )
        order = np.lexsort((ids[row, column], ~scores[row, column], row))
        top_k_idx = column[order][find_runs(row)[0][:, None] + np.arange(self.k)]
        self.scores[query_idx] = np.take_along_axis(scores, top_k_idx, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k_idx, axis=1)


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute all pairwise inner products, treating shorter vectors as zero-padded."""
    dim = min(left.shape[1], right.shape[1])
    return left[:, :dim] @ right[:, :dim].T
