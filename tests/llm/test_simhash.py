"""Test BK-tree search and near-duplicate grouping against brute-force pairwise comparison."""

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import (
    documents,
    generate_text,
    rows_with_duplicates,
    replace_words,
)
from tests.support import sort_rows, collect_sorted_rows
from touchline.llm import simhash
from touchline.llm.bk_tree import BKTree
from touchline.llm.simhash import drop_near_duplicates, near_duplicate_groups


@pytest.mark.parametrize("radius", [0, 1, 3, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    rng = np.random.default_rng(radius)
    sparse_hashes = np.bitwise_and.reduce(rng.integers(0, 2**64, (4, 400), np.uint64))
    tree = BKTree.of(np.unique(np.append(sparse_hashes[:300], ~sparse_hashes[:9])))
    probes = sparse_hashes[250:]
    actual = [pair for level in tree.within(probes, radius) for pair in zip(*level)]
    within_radius = np.bitwise_count(probes[:, None] ^ tree.nodes) <= radius
    assert sorted(actual) == list(zip(*np.nonzero(within_radius)))


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64(b" ".join(shingle), 42).intdigest() for shingle in shingles]
    return sum(
        1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes)
    )


def brute_force(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    rows_with_id = sorted(row for row in fingerprints if row[0] is not None)
    component_ids = {}
    for doc_id, start in rows_with_id:
        queue = [start]
        for fingerprint in queue:
            if fingerprint not in component_ids:
                component_ids[fingerprint] = doc_id
                queue += [
                    other
                    for _, other in rows_with_id
                    if (fingerprint ^ other).bit_count() <= 3
                ]
    return [
        (i, fingerprint, None if i is None else component_ids[fingerprint])
        for i, fingerprint in fingerprints
    ]


@pytest.mark.parametrize(
    "tree_size, broadcast_limit", [(2048, "10m"), (5, "10m"), (5, "-1")]
)
def test_groups_match_brute_force(
    spark, monkeypatch, settings, tree_size, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    monkeypatch.setattr(simhash, "TREE_SIZE", tree_size)
    chain = [
        (500 - i, replace_words(generate_text(7, 500), range(i))) for i in range(120)
    ]
    dense_cluster = [
        (1000 + i, replace_words(generate_text(8, 300), (i,))) for i in range(200)
    ]
    rows = [
        *rows_with_duplicates(),
        *chain,
        *dense_cluster,
        (2000, "Two  WORDS"),
        (2001, "two words"),
    ]
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sort_rows(actual) == sort_rows(brute_force(rows))


def test_shard_key_length_grows_with_shard_count():
    key_bits = [
        [(mask % 2**64).bit_count() for mask in simhash._shard_masks(n, 3)]
        for n in (9, 10**7)
    ]
    assert key_bits[0] == [16] * 4 and len(key_bits[1]) == 10 and min(key_bits[1]) >= 25


def test_keeps_one_row_per_duplicate_group(spark):
    text = generate_text(1, 3000)
    expected = [(1, text), (3, None), (5, generate_text(2, 50)), (None, text)]
    docs = documents(
        spark, [*expected, (1, text), (2, replace_words(text, (6,))), (4, "")]
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
