"""Group near duplicates using SimHash fingerprints (Charikar, 2002) indexed in BK-trees.

Exact duplicates share a fingerprint, so only distinct fingerprints are searched. Their bits are
split into blocks; fingerprints within Hamming radius r differ in at most r blocks. Each choice of
the remaining blocks is used as a shard key, so every near pair shares at least one shard. A shard
is stored as trees of bounded size, and each tree is joined to all the probes of its shard: with a
broadcast join if the stored trees fit Spark's broadcast threshold, and a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.bk_tree import BKTree
from touchline.llm.corpus import save, shuffle_partitions, utf8_texts, text_or_empty
from touchline.operators.components import find_component_roots
from touchline.operators.keyed import first_per_key
from touchline.operators.ordered import number_rows

# Maximum fingerprints per tree. Bounds task memory and the size of each broadcast or shuffled row.
TREE_SIZE = 2048

_SEED = 42
_SHINGLES_AT_ONCE = 65_535


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in over half of the XXH64 hashes of the text's shingles."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view("<i8")[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's doc_id, text_hash, `fingerprint` (64 bits in a bigint) and `component_id`.

    Fingerprints within Hamming distance `max_distance` are linked, and each connected component is
    identified by its smallest doc_id. ASCII letters are lower-cased first. A text shorter than a
    shingle is one shingle; a null or wordless text has fingerprint 0 and is linked like any other.
    Duplicate rows get equal results. Rows with a null doc_id add no edges and have no component.
    Long texts are hashed in full, other columns are not read, and empty input gives no rows.
    """

    def add_simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = (
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            )
            column = pa.array(fingerprints, pa.int64())
            yield batch.drop_columns("text").append_column("fingerprint", column)

    texts = utf8_texts(docs).withColumn("text_hash", F.xxhash64("text"))
    rows = save(
        texts.mapInArrow(
            add_simhash, "doc_id bigint, text_hash bigint, fingerprint bigint"
        )
    )
    rows_with_id = rows.filter(F.isnotnull("doc_id"))
    distinct = save(
        rows_with_id.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )

    roots = find_component_roots(
        save(_find_near_duplicate_edges(distinct, max_distance))
    ).toDF("fingerprint", "root")
    members = distinct.join(roots, "fingerprint", "left")
    linked = members.filter(F.isnotnull("root"))
    min_doc_ids = save(linked.groupBy("root").agg(F.min("first_id").alias("smallest")))
    components = members.withColumn("root", F.coalesce("root", "fingerprint"))
    components = components.join(min_doc_ids, "root", "left")
    component_id = F.when(F.isnotnull("doc_id"), F.coalesce("smallest", "first_id"))
    return rows.join(components, "fingerprint", "left").select(
        *rows.columns, component_id.alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep one row with the smallest doc_id per group, plus all rows with a null doc_id.

    All columns are preserved. Texts without words, including nulls, form one group.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical = groups.filter(F.col("doc_id") == F.col("component_id"))
    canonical_keys = save(
        canonical.select(F.struct("doc_id", "text_hash").alias("key"))
    )
    join_key = F.struct(F.col("doc_id").cast("bigint"), F.xxhash64(text_or_empty()))
    join_key = join_key.cast(canonical_keys.schema["key"].dataType).alias("key")
    rows = docs.filter(F.isnotnull("doc_id")).select(
        join_key, F.struct("*").alias("row")
    )
    deduped = first_per_key(rows, ["key"], ["key"]).join(
        canonical_keys, "key", "left_semi"
    )
    return deduped.select("row.*").union(docs.filter(F.isnull("doc_id")))


def _find_near_duplicate_edges(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return edges that give the same connected components as all pairs within `radius`."""
    trees = save(_build_shard_trees(fingerprints, radius))
    probes = trees.select(F.struct("*").alias("probe"))
    # Bits set in all of one tree and none of the other give a lower bound on Hamming distance.
    differing_bits = _clear_bits(F.col("in_all"), F.col("probe.in_any")).bitwiseOR(
        _clear_bits(F.col("probe.in_all"), F.col("in_any"))
    )
    replicated = trees.withColumn(
        "to", F.explode(F.sequence(F.lit(0).cast("bigint"), "part"))
    )
    join_condition = [
        F.col("shard") == F.col("probe.shard"),
        F.col("to") == F.col("probe.part"),
    ]
    pairs = replicated.join(probes, join_condition).filter(
        F.bit_count(differing_bits) <= radius
    )
    pairs = pairs.repartition(shuffle_partitions(trees), "shard", "part", "to")

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*batch.columns):
                nodes, edges, queries = (
                    np.frombuffer(value.as_py(), "<u8") for value in row
                )
                endpoints = _spanning_edges(
                    BKTree(nodes, edges.view(np.int64)), queries, radius
                )
                yield pa.record_batch(
                    [end.view(np.int64) for end in endpoints], ["one", "other"]
                )

    search_inputs = pairs.select("nodes", "edges", F.col("probe.nodes").alias("probes"))
    return search_inputs.mapInArrow(search_trees, "one bigint, other bigint")


def _build_shard_trees(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Return one row per BK-tree. Oversized shards are split into `part`s by fingerprint range."""
    num_shards = 2 * fingerprints.count() // TREE_SIZE + 1
    bits = F.col("fingerprint")
    shard_ids = (
        F.pmod(F.xxhash64(bits.bitwiseAND(mask)), F.lit(num_shards))
        + mask_index * num_shards
        for mask_index, mask in enumerate(_shard_masks(num_shards, radius))
    )
    sharded = fingerprints.select(bits, F.explode(F.array(*shard_ids)).alias("shard"))
    ranked = number_rows(sharded, ["shard"], ["fingerprint"], "place")
    parts = ranked.select(
        "shard", F.floor((F.col("place") - 1) / TREE_SIZE).alias("part"), bits
    )

    def build_tree(members: pa.Table) -> pa.Table:
        values = np.sort(members["fingerprint"].to_numpy())
        tree = BKTree.of(np.random.default_rng(0).permutation(values).view(np.uint64))
        row = {
            "shard": members["shard"][0].as_py(),
            "part": members["part"][0].as_py(),
            "in_all": np.bitwise_and.reduce(values),
            "in_any": np.bitwise_or.reduce(values),
            "nodes": tree.nodes.tobytes(),
            "edges": tree.edges.tobytes(),
        }
        return pa.Table.from_pylist([row])

    schema = "shard bigint, part bigint, in_all bigint, in_any bigint, nodes binary, edges binary"
    return parts.groupBy("shard", "part").applyInArrow(build_tree, schema)


def _shard_masks(num_shards: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within `radius` agree on at least one.

    More blocks leave more bits in a mask; use the fewest blocks that can address all shards.
    """
    if not 0 <= radius < 32:
        raise ValueError("The distance must be between 0 and 31 bits.")
    num_blocks = next(
        n for n in count(radius + 1) if 2 ** (64 * (n - radius) / n) >= num_shards
    )
    masks = (
        sum(1 << bit for bit in range(64) if bit % num_blocks not in excluded_blocks)
        for excluded_blocks in combinations(range(num_blocks), radius)
    )
    return [mask - (mask >> 63 << 64) for mask in masks]


def _spanning_edges(
    tree: BKTree, probes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Link each fingerprint to its union-find root, rather than emitting every near pair."""
    values = np.concatenate([tree.nodes, probes])
    parent = np.arange(len(values))
    for probe, node in tree.within(probes, radius):
        endpoints = np.stack([probe + len(tree.nodes), node])
        while ((roots := parent[endpoints])[0] != roots[1]).any():
            np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
            while ((grandparent := parent[parent]) != parent).any():
                parent = grandparent
    differs_from_root = values != values[parent]
    return values[differs_from_root], values[parent[differs_from_root]]


def _clear_bits(bits: Column, mask: Column) -> Column:
    return bits.bitwiseAND(F.bitwise_not(mask))
