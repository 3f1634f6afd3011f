"""Connected components of an undirected graph."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.execution import materialize

# Number of Arrow batches a task processes at a time, which bounds its memory use.
BATCHES_AT_ONCE = 100

_ENDS = ("one", "other")


def find_connected_teams(matches: DataFrame) -> DataFrame:
    """Return each team with its connected component's smallest team name and size."""
    members = find_component_roots(matches.select("home_team", "away_team")).toDF(
        "team", "root"
    )
    components = members.groupBy("root").agg(
        F.min("team").alias("group_name"), F.count("*").alias("group_size")
    )
    return members.join(materialize(components), "root").drop("root")


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each `node` in an edge list without nulls to `root`, its component's representative.

    Uses randomized contraction. In each round, every node gets a random priority and merges into
    its `hub`: the node with the lowest priority value reachable within any one task's edges. That
    covers at least its neighbours, so each round removes a constant fraction of nodes on average
    (Boegeholz et al., 2020). Even a long chain takes few rounds, on progressively smaller tables.
    """
    edges, hub_mappings = edges.toDF(*_ENDS), []
    for seed in count():
        hub_mappings.append(materialize(_choose_hubs(edges, seed)))
        for endpoint in _ENDS:
            edges = edges.join(
                hub_mappings[-1].toDF(endpoint, f"{endpoint}_hub"), endpoint, "left"
            )
        cross_edges = edges.filter(F.col("one_hub") != F.col("other_hub"))
        contracted = cross_edges.select(
            F.least("one_hub", "other_hub"), F.greatest("one_hub", "other_hub")
        )
        edges = materialize(contracted.distinct().toDF(*_ENDS))
        if edges.isEmpty():
            break

    # Compose the mappings in reverse order; a fully contracted component has no later hub.
    roots = hub_mappings.pop()
    for mapping in reversed(hub_mappings):
        hub_roots = roots.toDF("hub", "root")
        roots = mapping.join(hub_roots, "hub", "left").select(
            "node", F.coalesce("root", "hub")
        )
    roots = roots.toDF("node", "root")
    return materialize(roots) if hub_mappings else roots


def _choose_hubs(edges: DataFrame, seed: int) -> DataFrame:
    def find_local_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
        parents = np.arange(num_nodes)
        while ((roots := parents[endpoints])[0] != roots[1]).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while ((grandparents := parents[parents]) != parents).any():
                parents = grandparents
        return parents

    def find_candidate_hubs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, BATCHES_AT_ONCE)):
            node_ids = pa.concat_arrays([batch[i] for i in (0, 1) for batch in chunk])
            priorities = np.concatenate([batch[i] for i in (2, 3) for batch in chunk])
            nodes = node_ids.dictionary_encode()
            endpoints = nodes.indices.to_numpy()
            node_priorities = np.empty(len(nodes.dictionary), np.int64)
            node_priorities[endpoints] = priorities
            order = node_priorities.argsort()
            hubs = order[
                find_local_roots(order.argsort()[endpoints].reshape(2, -1), len(order))
            ]
            candidates = [
                nodes.dictionary.take(order),
                nodes.dictionary.take(hubs),
                node_priorities[hubs],
            ]
            yield pa.record_batch(candidates, names=["node", "hub", "lot"])

    node_type = edges.dtypes[0][1]
    return (
        edges.withColumns(
            {f"{endpoint}_lot": F.xxhash64(endpoint, F.lit(seed)) for endpoint in _ENDS}
        )
        .mapInArrow(
            find_candidate_hubs, f"node {node_type}, hub {node_type}, lot bigint"
        )
        .groupBy("node")
        .agg(F.min_by("hub", "lot").alias("hub"))
    )
