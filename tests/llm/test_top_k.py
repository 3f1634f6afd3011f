"""Test cover trees and dual-tree search against brute-force scoring of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents
from tests.support import collect_sorted_rows
from touchline.llm import top_k
from touchline.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from touchline.llm.top_k import quantize, top_inner_products

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (40, 8))
    return centres[rng.integers(0, 40, count)] + rng.integers(-20, 20, (count, 8))


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidates
            if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def test_nesting_covering_and_separation_invariants():
    tree = CoverTree.of(np.arange(300), generate_clustered_vectors(300))

    def check_subtree(node):
        children = tree.children(np.array([node]))
        points = [point for child in children for point in check_subtree(child)] or [
            tree.centre[node]
        ]
        assert points[0] == tree.centre[node]
        distances = np.linalg.norm(
            tree.vectors[points] - tree.vectors[points[0]], axis=1
        )
        assert distances.max() == pytest.approx(tree.radius[node])
        centres = tree.vectors[tree.centre[children]]
        pairwise_distances = np.linalg.norm(centres[:, None] - centres, axis=2)
        assert (
            pairwise_distances[np.triu_indices(len(children), 1)]
            > tree.radius[node] / BASE
        ).all()
        return points

    assert sorted(check_subtree(0)) == list(range(300))


def test_search_is_exact_and_prunes_most_pairs():
    ids = np.arange(2000)
    vectors = generate_clustered_vectors(2000)
    search = DualTreeSearch(CoverTree.of(ids[:100], vectors[:100]), 5)
    search.search(CoverTree.from_bytes(CoverTree.of(ids, vectors).to_bytes()))
    rows = list(enumerate(vectors.tolist()))
    assert search.ids.ravel().tolist() == [
        row[2] for row in brute_force(rows[:100], rows, 5)
    ]
    assert search.scored_pairs < 0.1 * 100 * 2000


@pytest.mark.parametrize("tree_size", [4096, 16])
def test_results_match_brute_force(spark, monkeypatch, tree_size):
    monkeypatch.setattr(top_k, "DATA_TREE_SIZE", tree_size)
    monkeypatch.setattr(top_k, "QUERY_TREE_SIZE", tree_size)
    tied_vectors = np.random.default_rng(1).integers(-2, 3, (300, 3)).tolist()
    edge_cases = [
        [],
        [7],
        [1, 1, 1, 9],
        [2**31 + 1, 1, 0],
        [2**31 + 1, 0, 1],
        [2**31 + 1, 1, 1],
    ]
    valid_rows = list(enumerate([*edge_cases, *tied_vectors, *[[2, 2, 2]] * 150]))
    invalid_rows = [
        (None, [9, 9]),
        (-1, None),
        (-2, [9, None]),
        (-3, [2**40]),
        valid_rows[7],
        (8, [99]),
    ]
    vectors_df = documents(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
    result_df = top_inner_products(vectors_df.filter(F.col("vec_id") < 50), vectors_df)
    assert collect_sorted_rows(result_df) == list(
        brute_force(valid_rows[:50], valid_rows, 5)
    )


def test_few_or_no_candidates(spark):
    pair_df = documents(spark, [(1, [1]), (2, [-3])], VECTOR_SCHEMA)
    empty_df = documents(spark, [], VECTOR_SCHEMA)
    assert collect_sorted_rows(top_inner_products(pair_df, pair_df)) == [
        (1, 1, 2, -3),
        (2, 1, 1, -3),
    ]
    assert (
        collect_sorted_rows(top_inner_products(pair_df, empty_df))
        == collect_sorted_rows(top_inner_products(empty_df, pair_df))
        == []
    )


def test_quantize_floors_and_returns_null_for_non_finite_or_out_of_range_values(spark):
    values = [0.5, -0.001, None, float("nan"), float("-inf"), 1e30]
    vectors_df = spark.createDataFrame([(values,)], "v array<float>")
    assert vectors_df.select(quantize(F.col("v"), 256)).first()[0] == [
        128,
        -1,
        *[None] * 4,
    ]
