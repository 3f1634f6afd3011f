"""Score documents with a trigram model smoothed by deleted interpolation.

As in Jelinek and Mercer (1980), a token's probability is a mixture of the uniform, unigram, bigram
and trigram maximum-likelihood estimates. The weights depend on the context's frequency.
Expectation-maximisation fits them on a tenth of the training documents (the *deleted* split),
whose own counts are excluded from the estimates during fitting.

The model stays distributed. Documents are partitioned into blocks, each block sends its distinct
n-grams with their counts to hash buckets, and each bucket responds with the corpus-wide totals.
Even the most frequent n-gram therefore costs only one record per block.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import mix64, lengths_to_offsets
from touchline.llm.corpus import bucket_count, group_by_bucket, save, text_or_empty
from touchline.llm.exchange import PARCELS, Exchange
from touchline.llm.units import Words
from touchline.operators.keyed import union_by_name

ORDER = 3
BLOCK_BYTES = 2**22
RECORDS_PER_BUCKET = 2**20
BASE_SMOOTHING = 0.1

# All documents in a block have the same role (data split), and each role's block ids are contiguous.
_KEPT, _DELETED, _HELD_OUT = _ROLES = range(3)
# Trigrams outnumber all shorter n-grams combined. Counting them separately halves disk usage.
_PASSES = (slice(0, 2), slice(2, ORDER))
_END = np.uint64(0xE0D0E0D0E0D0E0D1)
# Higher-order n-grams keep this many hash bits beyond those that select the bucket.
_BITS_IN_BUCKET = 40
# Estimates are quantized in half powers of two below the largest one; the last step means zero.
_STEPS = 64
_CONTEXT_BUCKETS = (ORDER + 1) * 64
_CELL_SHAPE = (_CONTEXT_BUCKETS, *[_STEPS] * (ORDER + 1))
_SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows where `held_out` is false, and score all rows.

    Tokens are the words, with A to Z lower-cased, plus an end token; a null or empty text has only
    the end token. Returns for each row: doc_id, held_out, n_tokens, n_known (tokens seen in
    training), train_tokens, `score`, the log10 probability of the text, and `base_score`, the same
    under an add-0.1 unigram model. A null `held_out` is treated as true. Duplicate rows are counted
    separately. Without training rows, every token is out of vocabulary and has probability 1. Long
    texts are not truncated, other columns are ignored, and empty input gives an empty result.

    Words are identified by 63-bit hashes. About one in two million higher-order n-grams collides
    with another and shares its count.
    """
    blocks, role_bounds, text_bytes = _assign_blocks(docs, held_out)
    counter = _NGramCounter(
        role_bounds, bucket_count(docs, text_bytes / 3, RECORDS_PER_BUCKET)
    )
    counts = union_by_name(_count_ngrams(counter, blocks, orders) for orders in _PASSES)
    totals = _CorpusTotals(
        *(
            total or 0
            for total in counts.agg(*map(F.sum, _CorpusTotals._fields)).first()
        )
    )

    def count_events(block: pa.Table, parcels: pa.Table) -> pa.Table:
        ngram_counts, bounds = counter.look_up(block, parcels, delete=True)
        kept_tokens = totals.tokens - totals.deleted_tokens
        cells = _encode_grid_cells(
            *_estimate_probabilities(
                ngram_counts, bounds, kept_tokens, totals.vocabulary
            )
        )
        return pa.table(list(np.unique(cells, return_counts=True)), ["cell", "events"])

    deleted_split = (df.filter("is_deleted") for df in (blocks, counts))
    block_histograms = _map_blocks(
        counter, *deleted_split, count_events, "cell bigint, events bigint"
    )
    histogram = (
        block_histograms.groupBy("cell")
        .agg(F.sum("events").alias("events"))
        .toArrow()
        .sort_by("cell")
    )
    weights = fit_weights(
        *_decode_grid_cells(histogram["cell"].to_numpy()),
        histogram["events"].to_numpy(),
    )

    def score_block(block: pa.Table, parcels: pa.Table) -> pa.Table:
        scores = _scores(
            *counter.look_up(block, parcels, delete=False), totals, weights
        )
        return pa.table(
            {"doc_id": block["doc_id"], "held_out": block["held_out"], **scores}
        )

    return _map_blocks(counter, blocks, counts, score_block, _SCORES)


def fit_weights(
    bucket: np.ndarray,
    estimates: np.ndarray,
    event_counts: np.ndarray,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Fit each context bucket's mixture weights to maximise the held-out likelihood.

    `estimates` has a row per order and a column per event type, with frequencies `event_counts`.
    A pseudocount of one for each order that a bucket can use keeps its weight above zero.
    """
    is_usable = np.arange(ORDER + 1) <= np.arange(_CONTEXT_BUCKETS)[:, None] // 64
    weights = is_usable / is_usable.sum(axis=1, keepdims=True)
    while True:
        responsibilities = weights.T[:, bucket] * estimates
        responsibilities *= event_counts / responsibilities.sum(axis=0)
        expected_counts = is_usable + np.stack(
            [np.bincount(bucket, r, _CONTEXT_BUCKETS) for r in responsibilities], 1
        )
        weights, prev_weights = (
            expected_counts / expected_counts.sum(axis=1, keepdims=True),
            weights,
        )
        if np.abs(weights - prev_weights).max() < tolerance:
            return weights


class _CorpusTotals(NamedTuple):
    tokens: int
    deleted_tokens: int
    vocabulary: int


class _NGramCounter:
    """Executor-side n-gram counting: blocks request counts, buckets respond, blocks look them up.

    A `slot` is the index of a key among the sorted keys that its block requested.
    """

    def __init__(self, role_bounds: np.ndarray, num_buckets: int):
        self._role_bounds = role_bounds
        self.blocks = int(role_bounds[-1])
        self._key_bits = min(63, num_buckets.bit_length() + _BITS_IN_BUCKET)
        self.questions = Exchange(
            num_buckets,
            ["key", "slot"],
            key="<u8",
            block="<u4",
            slot="<u4",
            count="<u4",
        )
        self.answers = Exchange(
            self.blocks, ["slot"], orders="u1", slot="<u4", train="<i8", deleted="<i8"
        )

    def ask(self, block: pa.Table, orders: slice) -> pa.Table:
        keys, counts = np.unique(self._keys(block)[0][orders], return_counts=True)
        parcels = self.questions.pack(
            bucket=self.questions.bucket_of(keys),
            key=keys,
            block=np.full(len(keys), block["bucket"][0].as_py()),
            slot=np.arange(len(keys)),
            count=counts,
        )
        return pa.table(parcels)

    def answer(self, parcels: pa.Table, orders: slice) -> pa.Table:
        requests = self.questions.unpack(parcels)
        keys, inverse = np.unique(requests["key"], return_inverse=True)
        role = np.searchsorted(self._role_bounds[1:], requests["block"], "right")
        train_counts = np.bincount(inverse, requests["count"] * (role != _HELD_OUT))
        deleted_counts = np.bincount(inverse, requests["count"] * (role == _DELETED))

        is_unigram = keys & np.uint64(1) == 1
        totals = (
            train_counts[is_unigram].sum(),
            deleted_counts[is_unigram].sum(),
            np.count_nonzero(train_counts[is_unigram]),
        )
        tables = [
            pa.table({name: [int(n)] for name, n in zip(_CorpusTotals._fields, totals)})
        ]
        for is_deleted in (False, True):
            indices = np.flatnonzero((role == _DELETED) == is_deleted)
            packed = self.answers.pack(
                bucket=requests["block"][indices],
                orders=np.full(len(indices), orders.start, np.uint8),
                slot=requests["slot"][indices],
                train=train_counts[inverse[indices]],
                deleted=(deleted_counts * is_deleted)[inverse[indices]],
            )
            flags = pa.repeat(is_deleted, len(packed))
            tables.append(pa.table(packed.append_column("is_deleted", flags)))
        return pa.concat_tables(tables, promote_options="default")

    def look_up(
        self, block: pa.Table, parcels: pa.Table, delete: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the count of the n-gram of each order ending at each token, and text bounds."""
        keys, bounds = self._keys(block)
        responses = self.answers.unpack(parcels)
        counts = responses["train"] - delete * responses["deleted"]
        ngram_counts = np.empty(keys.shape)
        for orders in _PASSES:
            in_pass = responses["orders"] == orders.start
            counts_by_slot = np.empty(np.count_nonzero(in_pass))
            counts_by_slot[responses["slot"][in_pass]] = counts[in_pass]
            ngram_counts[orders] = counts_by_slot[
                np.unique(keys[orders], return_inverse=True)[1]
            ]
        return ngram_counts, bounds

    def _keys(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram keys by order and last token, and text bounds. Only unigram keys are odd."""
        words = Words(block["text"].combine_chunks(), fold_case=True)
        tokens = np.insert(words.hashes(1), words.bounds[1:], _END)
        bounds = words.bounds + np.arange(len(words.bounds))
        keys = np.empty((ORDER, len(tokens)), np.uint64)
        keys[0] = tokens | np.uint64(1)
        for order in range(1, ORDER):
            context = np.roll(keys[order - 1], 1)
            context[bounds[:-1]] = order
            keys[order] = mix64(mix64(context) + tokens)
        keys[1:] &= np.uint64(2**64 - 2 ** (64 - self._key_bits))
        return keys, bounds


def _assign_blocks(
    docs: DataFrame, held_out: Column
) -> tuple[DataFrame, np.ndarray, int]:
    """Return the rows with their block id as `bucket`, each role's block bounds and total bytes."""
    df = docs.select(
        F.col("doc_id").cast("bigint"),
        text_or_empty().cast("binary").alias("text"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
    )
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(10)) == 0
    df = df.withColumn("is_deleted", ~F.col("held_out") & is_sampled)
    role = (
        F.when(F.col("held_out"), _HELD_OUT)
        .when(F.col("is_deleted"), _DELETED)
        .otherwise(_KEPT)
    )
    bytes_per_role = dict(
        df.groupBy(role).agg(F.sum(F.octet_length("text") + 8)).collect()
    )
    total_bytes = sum(bytes_per_role.values())
    num_blocks = bucket_count(docs, total_bytes, BLOCK_BYTES)
    blocks_per_role = [
        num_blocks * bytes_per_role.get(role_id, 0) // max(total_bytes, 1) + 1
        for role_id in _ROLES
    ]
    bounds = lengths_to_offsets(blocks_per_role)
    block_offset = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(blocks_per_role)[role]
    ).cast("int")
    return (
        df.withColumn("bucket", F.lit(bounds.tolist())[role] + block_offset),
        bounds,
        total_bytes,
    )


def _count_ngrams(
    counter: _NGramCounter, blocks: DataFrame, orders: slice
) -> DataFrame:
    """Count n-grams of the given orders and save the per-block responses and per-bucket totals."""
    grouped_blocks = group_by_bucket(blocks, counter.blocks)
    requests = counter.questions.deliver(
        grouped_blocks.applyInArrow(lambda b: counter.ask(b, orders), PARCELS)
    )
    totals_schema = ", ".join(f"{name} bigint" for name in _CorpusTotals._fields)
    schema = f"{totals_schema}, {PARCELS}, is_deleted boolean"
    return save(
        requests.applyInArrow(lambda parcels: counter.answer(parcels, orders), schema)
    )


def _map_blocks(
    counter: _NGramCounter,
    blocks: DataFrame,
    counts: DataFrame,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its count responses and apply `step`."""
    parcels = counts.filter(F.isnotnull("bucket")).select("bucket", "payload")
    cogrouped = group_by_bucket(blocks, counter.blocks).cogroup(
        counter.answers.deliver(parcels)
    )
    return cogrouped.applyInArrow(step, schema)


def _scores(
    ngram_counts: np.ndarray,
    bounds: np.ndarray,
    totals: _CorpusTotals,
    weights: np.ndarray,
) -> dict[str, np.ndarray]:
    """Compute each text's token counts and scores from the corpus counts of its n-grams."""

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, bounds[:-1])

    bucket, estimates = _estimate_probabilities(
        ngram_counts, bounds, totals.tokens, totals.vocabulary
    )
    mixture = sum(
        weight[bucket] * estimate for weight, estimate in zip(weights.T, estimates)
    )
    smoothed_total = totals.tokens + BASE_SMOOTHING * (totals.vocabulary + 1)
    return {
        "n_tokens": np.diff(bounds),
        "n_known": sum_per_text((ngram_counts[0] > 0).astype(np.int64)),
        "train_tokens": np.full(len(bounds) - 1, totals.tokens),
        "base_score": sum_per_text(
            np.log10((ngram_counts[0] + BASE_SMOOTHING) / smoothed_total)
        ),
        "score": sum_per_text(np.log10(mixture)),
    }


def _estimate_probabilities(
    ngram_counts: np.ndarray, bounds: np.ndarray, num_tokens: int, vocab_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's context bucket and its probability under orders 0 (uniform) to ORDER.

    A context's count is that of the n-gram ending one token earlier; the start of a text uses the
    end token's count. The bucket encodes the highest order whose context was seen, and the binary
    exponent of that context's count.
    """
    context_counts = np.roll(ngram_counts, (1, 1), axis=(0, 1))
    context_counts[1:, bounds[:-1]] = ngram_counts[0, -1]
    context_counts[0] = num_tokens
    estimates = np.full((ORDER + 1, ngram_counts.shape[1]), 1 / (vocab_size + 1))
    np.divide(
        np.minimum(ngram_counts, context_counts),
        np.maximum(context_counts, 1),
        out=estimates[1:],
    )
    bucket = np.zeros(ngram_counts.shape[1], np.int64)
    for order, counts in enumerate(context_counts, 1):
        bucket = np.where(counts > 0, order * 64 + np.frexp(counts)[1], bucket)
    return bucket, estimates


def _encode_grid_cells(bucket: np.ndarray, estimates: np.ndarray) -> np.ndarray:
    """Encode everything the weights depend on as a cell id, to count events on a fixed grid."""
    with np.errstate(divide="ignore"):
        steps = np.rint(-2 * np.log2(estimates / estimates.max(axis=0)))
    return np.ravel_multi_index(
        (bucket, *np.minimum(steps, _STEPS - 1).astype(int)), _CELL_SHAPE
    )


def _decode_grid_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bucket, *steps = np.unravel_index(cells, _CELL_SHAPE)
    return bucket, np.append(2 ** (-np.arange(_STEPS - 1) / 2), 0)[np.stack(steps)]
