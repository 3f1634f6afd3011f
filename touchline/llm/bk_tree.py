"""A Burkhard-Keller tree over 64-bit fingerprints, built and searched level by level."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from touchline.llm.arrays import run_start_mask, lengths_to_offsets, concat_ranges

_NUM_DISTANCES = 65


@dataclass(frozen=True)
class BKTree:
    """A BK-tree in breadth-first order, where `edges[i]` is 65 * parent + distance for node i + 1.

    This encoding keeps the edges sorted, so children within a distance range are contiguous.
    """

    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, fingerprints: np.ndarray) -> BKTree:
        """Build a tree from distinct fingerprints, equivalent to inserting them in order."""
        nodes = fingerprints[:1]
        edges = np.empty(0, np.int64)
        pending = fingerprints[1:]
        parent = np.zeros(len(pending), np.int64)
        while len(pending):
            edge = parent * _NUM_DISTANCES + np.bitwise_count(pending ^ nodes[parent])
            order = edge.argsort(kind="stable")
            pending, edge = pending[order], edge[order]
            is_new_node = run_start_mask(edge)
            parent = (len(nodes) - 1 + is_new_node.cumsum())[~is_new_node]
            nodes = np.append(nodes, pending[is_new_node])
            edges = np.append(edges, edge[is_new_node])
            pending = pending[~is_new_node]
        return cls(nodes, edges)

    def within(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, the indices of query-node pairs within Hamming distance `radius`.

        By the triangle inequality, a query at distance d from a node can only match in subtrees
        with edge distances from d - radius to d + radius, so all others are pruned.
        """
        child_offsets = lengths_to_offsets(
            np.bincount(self.edges, minlength=len(self.nodes) * _NUM_DISTANCES)
        )
        query_idx = np.arange(len(queries))
        node_idx = np.zeros(len(queries), np.int64)
        while len(query_idx):
            distance = np.bitwise_count(
                queries[query_idx] ^ self.nodes[node_idx]
            ).astype(np.int64)
            is_match = distance <= radius
            yield query_idx[is_match], node_idx[is_match]
            low = child_offsets[
                node_idx * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            ]
            high = child_offsets[
                node_idx * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES)
            ]
            query_idx = np.repeat(query_idx, high - low)
            node_idx = concat_ranges(low + 1, high - low)
