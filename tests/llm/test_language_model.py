"""Test deleted interpolation against a reference built on in-memory n-gram counts."""

from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, rows_with_duplicates
from tests.support import assert_same_rows, collect_sorted_rows
from touchline.llm import language_model, queries
from touchline.llm.language_model import fit_weights, score_documents


def ngram_events(text):
    tokens = ["start", "start", *(text or "").encode().lower().split(), "end"]
    return [(((), (v,), (u, v)), w) for u, v, w in zip(tokens, tokens[1:], tokens[2:])]


def brute_force(rows, is_held_out, weights):
    ngram_counts = Counter()
    context_counts = Counter()
    for doc_id, text in rows:
        for histories, token in [] if is_held_out(doc_id) else ngram_events(text):
            ngram_counts.update((history, token) for history in histories)
            context_counts.update(histories)
    total = context_counts[()]
    vocab_size = sum(history == () for history, _ in ngram_counts)
    for doc_id, text in rows:
        num_known = base_score = score = 0
        for histories, token in ngram_events(text):
            seen = [history for history in histories if context_counts[history]]
            estimates = [
                1 / (vocab_size + 1),
                *(ngram_counts[h, token] / context_counts[h] for h in seen),
            ]
            bucket_weights = weights[
                len(seen) * 64 + context_counts[seen[-1]].bit_length()
            ][: len(estimates)]
            assert abs(bucket_weights.sum() - 1) < 1e-9
            num_known += ngram_counts[(), token] > 0
            base_score += log10(
                (ngram_counts[(), token] + 0.1) / (total + 0.1 * (vocab_size + 1))
            )
            score += log10(bucket_weights @ estimates)
        yield doc_id, is_held_out(doc_id), len(
            ngram_events(text)
        ), num_known, total, base_score, score


def test_scores_match_brute_force(spark, shard_sizes, monkeypatch):
    fitted_weights = []

    def fit_weights_spy(*args):
        fitted_weights.append(fit_weights(*args))
        return fitted_weights[0]

    monkeypatch.setattr(language_model, "fit_weights", fit_weights_spy)
    rows = [*rows_with_duplicates(), (101, "ÉA Éa éa"), (104, "Éa"), (105, "end start")]
    scores_df = score_documents(documents(spark, rows), F.col("doc_id") % 4 == 0)
    expected = brute_force(
        rows, lambda doc_id: doc_id is None or doc_id % 4 == 0, fitted_weights[0]
    )
    assert_same_rows(map(tuple, scores_df.collect()), expected)


def test_expectation_maximization_recovers_mixture_weights():
    components = np.random.default_rng(0).dirichlet(np.full(50, 0.3), 4)
    true_weights = np.array([0.1, 0.2, 0.3, 0.4])
    weights = fit_weights(
        np.full(50, 200), components, 1e6 * true_weights @ components, 1e-7
    )
    assert weights[200] == pytest.approx(true_weights, abs=1e-3)
    assert weights[64].tolist() == [0.5, 0.5, 0, 0]


def test_held_out_documents_do_not_affect_training(spark):
    rows = [row for row in rows_with_duplicates() if row[0] is not None]
    is_held_out = F.col("doc_id") == 999
    baseline_df = score_documents(documents(spark, rows), is_held_out)
    with_held_out_df = score_documents(
        documents(spark, [*rows, (999, "ka lo " * 500)]), is_held_out
    )
    assert_same_rows(
        collect_sorted_rows(with_held_out_df.filter(~is_held_out)),
        collect_sorted_rows(baseline_df),
    )


def test_model_beats_unigram_baseline_on_held_out_documents(spark, data_root):
    scores_df = queries.interpolated_lm_scores(spark, str(data_root / "sf0.01")).filter(
        "held_out"
    )
    score, base_score = scores_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.97 * base_score


def test_empty_training_set_and_empty_table(spark):
    scores_df = score_documents(documents(spark, [(1, "ka lo")]), F.lit(True))
    assert collect_sorted_rows(scores_df) == [(1, True, 3, 0, 0, 0.0, 0.0)]
    assert score_documents(documents(spark, []), F.lit(False)).collect() == []
