"""Test the corpus queries on sample tables against SQL or Python reference implementations."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import test_decontamination, test_mixing, test_secret_scan, test_simhash
from tests.llm.test_token_store import tokenizer_file
from tests.support import assert_matches_sql, query_duckdb, collect_sorted_rows
from touchline.llm import queries, sql


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(sample) -> list[tuple[int, str]]:
    return query_duckdb(
        "SELECT doc_id, text FROM documents ORDER BY doc_id", sample
    ).fetchall()


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.suffix_array_dedup, sql.REPEATED_BYTES_REMOVED, id="bytes"
        ),
        pytest.param(
            queries.debruijn_span_dedup, sql.REPEATED_WORDS_REMOVED, id="words"
        ),
        pytest.param(queries.cover_tree_top_k, sql.BEST_INNER_PRODUCTS, id="vectors"),
    ],
)
def test_query_matches_reference_sql(spark, sample, query, statement):
    assert assert_matches_sql(query(spark, sample), statement, sample) > 0


def test_counts_and_base_scores_match_reference_sql(spark, sample):
    scores_df = queries.interpolated_lm_scores(spark, sample).drop("score")
    assert assert_matches_sql(scores_df, sql.UNIGRAM_SCORES, sample) > 0


def test_secret_scan_matches_brute_force(spark, sample, texts):
    expected = [test_secret_scan.brute_force(*row) for row in texts]
    actual = collect_sorted_rows(queries.markov_secret_scan(spark, sample))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert any(row[-1] for row in expected)


def test_fingerprints_and_groups_match_brute_force(spark, sample, texts):
    expected = [
        (i, f"{fingerprint:016x}", component_id)
        for i, fingerprint, component_id in test_simhash.brute_force(texts)
    ]
    assert collect_sorted_rows(queries.simhash_near_dedup(spark, sample)) == expected
    assert any(doc_id != component_id for doc_id, _, component_id in expected)


def test_decontamination_matches_brute_force(spark, data_root):
    sf_dir = str(data_root / "sf0.001")
    items = [
        item
        for (item,) in query_duckdb("SELECT text FROM benchmark", sf_dir).fetchall()
    ]
    expected = [
        (doc_id, sum(test_decontamination.has_overlap(text, item) for item in items))
        for doc_id, text in query_duckdb(
            "SELECT doc_id, text FROM documents", sf_dir
        ).fetchall()
    ]
    result_df = queries.spaced_seed_decontamination(spark, sf_dir)
    assert collect_sorted_rows(result_df, "doc_id", "n_items") == sorted(expected)
    assert any(count for _, count in expected)


def test_token_checksums(spark, sample, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in texts
    ]
    assert collect_sorted_rows(queries.wavelet_token_shards(spark, sample)) == [
        (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for (doc_id, _), start, token_ids in zip(
            texts, accumulate(map(len, encoded_docs), initial=0), encoded_docs
        )
    ]


def test_source_mix_is_within_tolerance_of_targets(spark, sample):
    per_source = (
        queries.systematic_source_mix(spark, sample).toPandas().groupby("source")
    )
    targets = test_mixing.expected_source_targets(per_source["size"].sum().to_dict())
    assert per_source["target"].first().to_dict() == pytest.approx(targets)
    abs_error = (per_source["taken"].sum() - per_source["target"].first()).abs()
    assert (abs_error <= per_source["size"].max()).all()
