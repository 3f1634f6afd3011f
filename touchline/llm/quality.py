"""A document quality classifier trained with weak supervision.

Heuristic labelling functions vote on every document, and `weak_labels` estimates the accuracy of
each from their agreement. Its posterior labels then train a logistic regression on hashed
features, which scores documents without the labelling functions and without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import mix64, iter_text_batches
from touchline.llm.corpus import text_or_empty
from touchline.llm.units import Words, window_start_mask
from touchline.llm.weak_labels import LABELLING_FUNCTIONS, LabelModel, votes_on

HASH_BITS = 16

_BATCH_BYTES = 2**20
_DOCS_PER_TRAINER = 1024
_STEPS, _RIDGE = 250, 1e-5
# Added to the word count when normalizing features, so a few unusual words cannot dominate.
_SMOOTHING_WORDS = 10


class QualityModel(NamedTuple):
    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self) -> Column:
        """Return the probability that `text` is high quality; 0 if it is null or has no words."""

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            batches = iter_text_batches(
                [pa.record_batch({"text": texts})], _BATCH_BYTES
            )
            return pa.array(
                np.hstack([[], *(self._scores(batch["text"]) for batch in batches)])
            )

        return quality(text_or_empty().cast("binary"))

    def _scores(self, texts: pa.Array) -> np.ndarray:
        row, features = _extract_features(texts)
        word_counts = np.bincount(row, minlength=len(texts))
        sums = np.bincount(row, self.weights[features].sum(axis=0), len(texts))
        return _sigmoid(self.bias + sums / (word_counts + _SMOOTHING_WORDS)) * (
            word_counts > 0
        )


def train_quality_model(docs: DataFrame, sample_docs: int = 8192) -> QualityModel:
    """Fit the label model on all texts in `docs`, and the scorer on at most `sample_docs` of them.

    Both use deduplicated texts, so heavily repeated low-quality text cannot dominate training.
    Only `text` is read, without truncation, and null is treated as empty. If `docs` is empty, the
    scorer returns 0.5 for every text that has words.
    """
    texts = docs.select(text_or_empty().cast("binary").alias("text"))
    patterns, counts = _count_vote_patterns(texts)
    label_model = LabelModel.fit(patterns, counts)
    params = _train_scorer(texts, label_model, int(counts.sum()), sample_docs)
    return QualityModel(label_model, params[:-1], float(params[-1]))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return each row's doc_id, `quality` score and `keep` flag (`quality >= threshold`).

    Rows are scored independently on their full text, so ids may be null or duplicated and equal
    texts get equal scores. Null, empty and wordless texts score 0. Other columns are not read, and
    empty input gives an empty result.
    """
    scored = docs.select("doc_id", model.score().alias("quality"))
    return scored.withColumn("keep", F.col("quality") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to the rows that `score_quality` keeps, leaving all columns unchanged."""
    return docs.filter(model.score() >= threshold)


def _count_vote_patterns(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the vote patterns (at most 3 ** labellers) and the distinct text count for each."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, _BATCH_BYTES):
            votes = list(map(votes_on, batch["text"].to_pylist()))
            yield pa.record_batch({"text_hash": batch["text_hash"], "votes": votes})

    hashed = texts.withColumn("text_hash", F.xxhash64("text"))
    text_votes = hashed.mapInArrow(
        compute_votes, "text_hash bigint, votes binary"
    ).distinct()
    pattern_counts = sorted(text_votes.groupBy("votes").count().collect())
    counts = np.array([count for _, count in pattern_counts], np.int64)
    return _vote_matrix([votes for votes, _ in pattern_counts]), counts


def _train_scorer(
    texts: DataFrame, model: LabelModel, total: int, sample_docs: int
) -> np.ndarray:
    """Sample the `total` texts, fit a scorer on each equal split, and average the parameters."""
    text_hash = F.xxhash64("text")
    pool = texts.filter(
        F.pmod(text_hash, F.lit(max(total, 1))) < 1.25 * sample_docs
    ).distinct()
    splits = max(math.ceil(min(total, sample_docs) / _DOCS_PER_TRAINER), 1)
    sample = (
        pool.orderBy(text_hash)
        .limit(sample_docs)
        .withColumn("part", F.crc32("text") % splits)
    )

    def fit_split(split: pa.Table) -> pa.Table:
        split_texts = split.sort_by("text")["text"].combine_chunks()
        targets = model.probability_good(
            _vote_matrix(list(map(votes_on, split_texts.to_pylist())))
        )
        return pa.table({"parameters": [_fit_scorer(split_texts, targets).tobytes()]})

    grouped = sample.repartition(splits, "part").groupBy("part")
    fitted = sorted(grouped.applyInArrow(fit_split, "parameters binary").collect())
    params = [np.frombuffer(row.parameters) for row in fitted] or [
        np.zeros(2**HASH_BITS + 1)
    ]
    return np.mean(params, axis=0)


def _vote_matrix(votes: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(votes), np.uint8).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's row index and three hashed features: identity, shape and repetition."""
    words = Words(texts)
    row = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    word_hashes = words.hashes(1)

    char_class = np.arange(256)
    char_class[48:58], char_class[65:91], char_class[97:123], char_class[128:] = b"0Aaa"
    shape = (
        char_class[words.data[words.starts]] * 256
        + char_class[words.data[words.ends - 1]]
    )

    trigram_starts = np.flatnonzero(window_start_mask(words.bounds, 3))
    trigram_keys = words.hashes(3)[trigram_starts] + mix64(
        row[trigram_starts].view(np.uint64)
    )
    order = trigram_keys.argsort(kind="stable")
    repeat_flags = np.zeros(len(word_hashes), np.int64)
    repeat_flags[trigram_starts[order[1:][np.diff(trigram_keys[order]) == 0]]] = 1
    repeat_flags[1:] += 2 * (
        (word_hashes[1:] == word_hashes[:-1]) & (row[1:] == row[:-1])
    )

    features = np.stack(
        [word_hashes, (shape + 4).view(np.uint64), repeat_flags.view(np.uint64)]
    )
    return row, (mix64(features) >> np.uint64(64 - HASH_BITS)).view(np.int64)


def _fit_scorer(texts: pa.Array, targets: np.ndarray) -> np.ndarray:
    """Minimise cross-entropy to `targets` with Nesterov's method; return the weights, then bias."""
    entries, row_offset = [], 0
    for batch in iter_text_batches([pa.record_batch({"text": texts})], _BATCH_BYTES):
        row, features = _extract_features(batch["text"])
        flat_index, count = np.unique((row << HASH_BITS) + features, return_counts=True)
        freq = count / (np.bincount(row) + _SMOOTHING_WORDS)[flat_index >> HASH_BITS]
        entries.append(
            (row_offset + (flat_index >> HASH_BITS), flat_index % 2**HASH_BITS, freq)
        )
        row_offset += len(batch)
    row, feature, freq = map(np.concatenate, zip(*entries))
    has_words = np.bincount(row, minlength=len(texts)) > 0

    params = lookahead = np.zeros(2**HASH_BITS + 1)
    for step in range(_STEPS):
        logits = lookahead[-1] + np.bincount(row, lookahead[feature] * freq, len(texts))
        errors = (_sigmoid(logits) - targets) * has_words / max(has_words.sum(), 1)
        gradient = np.append(
            np.bincount(feature, errors[row] * freq, 2**HASH_BITS), errors.sum()
        )
        params, prev_params = lookahead - gradient - _RIDGE * lookahead, params
        lookahead = params + step / (step + 3) * (params - prev_params)
    return params
