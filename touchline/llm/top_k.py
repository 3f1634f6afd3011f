"""Exact top-k maximum inner product search, using cover trees over both queries and data.

Each side is hash-partitioned into shards of bounded size, and each shard is indexed once. A task
searches one query tree against a group of data trees, using earlier results to prune later trees,
and emits up to k rows per query. Spark then merges the results across groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import group_by_bucket, save, shuffle_partitions
from touchline.llm.cover_tree import NO_SCORE, CoverTree, DualTreeSearch
from touchline.operators.keyed import first_per_key, top_per_key

# Mean number of vectors per tree. Ids are unique and hashed, so there is little shard skew.
DATA_TREE_SIZE = 4096
QUERY_TREE_SIZE = 1024

_MAX_SQUARED_LENGTH = 9.2e18


def quantize(vector: Column, scale: float) -> Column:
    """Map each component x to floor(scale * x), or to null if non-finite or out of bigint range."""

    def quantize_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def top_inner_products(queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """Return each query's top `k` inner products as query_id, rank (1-based), vec_id and score.

    Both inputs need `vec_id` and `vector` (an integer array). A query never matches its own id,
    ties are broken by the smaller id, and a query with fewer than `k` candidates returns them all.
    Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Rows are dropped if the id, the vector or any component is null, or if the L2
    norm exceeds about 3 billion, since scores could then overflow a bigint. Other columns are
    ignored, and the result is empty if either input is empty.
    """
    query_trees, n_query_shards = _build_shard_trees(queries, QUERY_TREE_SIZE)
    data_trees, n_data_shards = _build_shard_trees(data, DATA_TREE_SIZE)
    n_partitions = shuffle_partitions(data)
    n_groups = min(n_data_shards, -(-n_partitions // n_query_shards))

    def assign_tasks(trees: DataFrame, tasks: Column, is_data: bool) -> DataFrame:
        return trees.select(
            F.explode(tasks).alias("task"), F.lit(is_data).alias("is_data"), "tree"
        )

    shard = F.col("shard")
    last_task = F.lit(n_query_shards * n_groups - 1)
    query_inputs = assign_tasks(
        query_trees, F.sequence(shard * n_groups, (shard + 1) * n_groups - 1), False
    )
    data_inputs = assign_tasks(
        data_trees, F.sequence(shard % n_groups, last_task, F.lit(n_groups)), True
    )
    task_inputs = query_inputs.union(data_inputs).repartitionById(n_partitions, "task")

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for _, trees in groupby(rows, lambda row: row[0].as_py()):
            _, is_data, query_tree = next(trees)
            if is_data.as_py():
                continue
            searcher = DualTreeSearch(CoverTree.from_bytes(query_tree.as_py()), k)
            for _, _, data_tree in trees:
                searcher.search(CoverTree.from_bytes(data_tree.as_py()))
            hits = np.nonzero(searcher.scores != NO_SCORE)
            columns = [
                searcher.queries.ids[hits[0]],
                searcher.ids[hits],
                searcher.scores[hits],
            ]
            yield pa.record_batch(columns, ["query_id", "vec_id", "score"])

    candidates = task_inputs.sortWithinPartitions("task", "is_data").mapInArrow(
        search_partition, "query_id bigint, vec_id bigint, score bigint"
    )
    top_matches = top_per_key(
        candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _build_shard_trees(rows: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Return one (`shard`, `tree`) row per non-empty shard, and the total shard count."""
    n_shards = rows.count() // size + 1
    typed = rows.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    valid = typed.filter(F.isnotnull("vec_id") & (squared_norm <= _MAX_SQUARED_LENGTH))
    sharded = first_per_key(valid, ["vec_id"], ["vector"]).withColumn(
        "shard", F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    )

    def build_tree(shard_rows: pa.Table) -> pa.Table:
        shard_rows = shard_rows.sort_by("vec_id")
        vectors = shard_rows["vector"].combine_chunks()
        lengths = vectors.value_lengths().to_numpy()
        padded = np.zeros((len(lengths), lengths.max()), np.int64)
        padded[np.arange(lengths.max()) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        tree = CoverTree.of(shard_rows["vec_id"].to_numpy(), padded)
        return pa.table({"shard": shard_rows["shard"][:1], "tree": [tree.to_bytes()]})

    trees = group_by_bucket(sharded, n_shards, "shard").applyInArrow(
        build_tree, "shard int, tree binary"
    )
    return save(trees), n_shards
