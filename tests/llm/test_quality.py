"""Test the label model on simulated votes and the quality classifier on held-out labels."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import documents, get_physical_plan, generate_text
from tests.support import collect_sorted_rows
from touchline.llm import queries
from touchline.llm.quality import drop_low_quality, score_quality, train_quality_model
from touchline.llm.weak_labels import ABSTAIN, GOOD, JUNK, LabelModel


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.8, 0.7, 0.55])
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 5)) < accuracies) == is_good, GOOD, JUNK)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.015)
    assert model.shares[1] == pytest.approx(0.7, abs=0.015)


@pytest.mark.parametrize("trained_on", ["sf0.001", "sf0.01"])
def test_held_out_accuracy(spark, data_root, trained_on):
    model = train_quality_model(queries.read(spark, str(data_root / trained_on)))
    eval_dir = str(data_root / "sf0.1")
    predictions_df = score_quality(queries.read(spark, eval_dir), model).drop("quality")
    labelled_df = predictions_df.join(queries.read(spark, eval_dir, "labels"), "doc_id")
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.995 and keep_rates[0] < 0.06


def test_quality_filter_handles_edge_cases(spark):
    # Simulate low-quality text by deliberately corrupting prose.
    low_quality_texts = [
        generate_text(i, 80).upper().replace(" ", "!! ") for i in range(8)
    ] + ["ka " * 90, "lo " * 70]
    good_rows = [
        *((i, generate_text(i, 80)) for i in range(60)),
        (0, generate_text(0, 80)),
        (None, generate_text(70, 50)),
    ]
    good_rows += [(61, "Ka lo mi."), (62, generate_text(62, 300_000))]
    docs = documents(
        spark, [*good_rows, *enumerate([None, "", " \n", *low_quality_texts], 100)]
    )
    model = train_quality_model(docs)
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        filtered_df
    )
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == collect_sorted_rows(
        documents(spark, good_rows), "doc_id", "text"
    )
    blank_scores_df = score_quality(docs, model).filter(
        F.col("doc_id").between(100, 102)
    )
    assert collect_sorted_rows(blank_scores_df) == [
        (doc_id, 0.0, False) for doc_id in (100, 101, 102)
    ]


def test_duplicate_texts_do_not_affect_training(spark, data_root):
    docs = queries.read(spark, str(data_root / "sf0.001")).select("text")
    baseline_model, model_with_duplicates = (
        train_quality_model(
            docs.union(spark.range(num_copies).select(F.lit("ka " * 90)))
        )
        for num_copies in (1, 5000)
    )
    assert (baseline_model.labels.rates == model_with_duplicates.labels.rates).all()
    assert (baseline_model.weights == model_with_duplicates.weights).all()


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_returns_no_rows(spark, rows):
    docs = documents(spark, rows)
    assert drop_low_quality(docs, train_quality_model(docs)).collect() == []
