"""Shard a corpus so equal text windows are co-located, without shuffling most of the text twice.

The *anchor* of a window is its fixed-length substring with the smallest hash (a minimizer:
Roberts et al., 2004). Equal windows have equal anchors and adjacent windows usually share one,
so there are few anchors, and a window with a unique anchor cannot be a duplicate. The remaining
windows are sharded by the location of their anchor's first occurrence. The windows of a
duplicated passage share that location, so the passage is shuffled as one record. Hashes are used
only for partitioning: a collision adds work but does not affect correctness.

An anchor that occurs in many texts is a hot key, flagged as `crowded`. To limit skew, its passages
are split across as many shards as they fill. Each shard resolves what it can locally and reports
the rest as unresolved, to be merged afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    run_start_mask,
    mix64,
    find_runs,
    sliding_min,
    iter_text_batches,
)
from touchline.llm.corpus import (
    bucket_count,
    save,
    shuffle_partitions,
    total_bytes,
    utf8_texts,
)
from touchline.llm.exchange import PARCELS, Exchange, Records
from touchline.llm.units import ByteView, Words, window_start_mask

# `version` is a hash of the text that distinguishes different texts with the same doc_id.
TEXT_KEY = ["doc_id", "version"]

BATCH_BYTES = 2**21
SHARD_BYTES = 2**20
RECORDS_PER_BUCKET = 2**19
# An anchor is hot if it occurs in more than this many texts in one batch, or in the corpus.
CROWDED_IN_BATCH = 16
CROWDED_IN_CORPUS = 256

# Anchors that first occur in the same block of this many units share a shard.
_STRETCH = 4096
# Content-defined chunking: split hot passages at one in N anchors, the same ones in every copy.
_CUT_ONE_IN = 256


@dataclass(frozen=True)
class WindowConfig:
    """Window size (`length`) and anchor size (`anchor`), both measured in units of `view`.

    `own_repeats` controls whether equal windows within one document must also be co-located.
    """

    view: type[ByteView] | type[Words]
    length: int
    anchor: int
    own_repeats: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.anchor < self.length:
            raise ValueError(
                "A window must have at least two units, and more than its anchor."
            )

    def expected_anchors(self, text_bytes: int) -> float:
        num_units = text_bytes if self.view is ByteView else text_bytes / 4
        return 2 * num_units / (self.length - self.anchor + 2)


class Shard:
    """A shard's passages, concatenated into `units`. All other arrays have one entry per unit."""

    def __init__(self, passages: pa.RecordBatch, config: WindowConfig):
        self.units = config.view(passages["text"])
        self.starts_window = window_start_mask(self.units.bounds, config.length)
        self._passages = passages
        self._passage = np.repeat(np.arange(len(passages)), np.diff(self.units.bounds))
        self.is_crowded = (passages["shard"].to_numpy() < 0)[self._passage]

    def doc_ids(self, positions: np.ndarray) -> np.ndarray:
        return self._passages["doc_id"].to_numpy()[self._passage[positions]]

    def ranks(self, positions: np.ndarray) -> np.ndarray:
        """Return sort keys that put shard positions in corpus order."""
        keys = np.column_stack([self._passages[name] for name in TEXT_KEY])
        text_rank = np.unique(keys, axis=0, return_inverse=True)[1].ravel()
        start_rank = (text_rank << 32) + self._passages["start"].to_numpy()
        return (
            positions + (start_rank - self.units.bounds[:-1])[self._passage[positions]]
        )

    def locate(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Map shard positions to their doc_id, version and `start` offset in the source text."""
        passage = self._passage[positions]
        columns = {
            name: self._passages[name].to_numpy()[passage]
            for name in (*TEXT_KEY, "start")
        }
        return {
            **columns,
            "start": columns["start"] + positions - self.units.bounds[passage],
        }


def versioned_texts(docs: DataFrame) -> DataFrame:
    return utf8_texts(docs).withColumn("version", F.xxhash64("text"))


def drop_null_doc_ids(texts: DataFrame) -> DataFrame:
    return texts.filter(F.isnotnull("doc_id"))


def join_findings(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Return each row's doc_id and text, with its findings' non-key columns in an array `found`."""
    details = F.struct(*(name for name in findings.columns if name not in TEXT_KEY))
    findings_by_text = findings.groupBy(TEXT_KEY).agg(
        F.collect_list(details).alias("found")
    )
    joined = drop_null_doc_ids(texts).join(findings_by_text, TEXT_KEY, "left")
    all_rows = joined.unionByName(
        texts.filter(F.isnull("doc_id")), allowMissingColumns=True
    )
    return all_rows.select(
        "doc_id", "text", F.coalesce("found", F.array()).alias("found")
    )


def map_shards(
    texts: DataFrame,
    config: WindowConfig,
    compare: Callable[[Shard], Iterable[dict]],
    fields: dict[str, str],
) -> DataFrame:
    """Apply `compare` to every shard and materialize the column dicts it yields as a DataFrame.

    `fields` maps each column to `bigint` or `binary`. Columns missing from a dict are null.
    """
    arrow_types = {"bigint": pa.int64(), "binary": pa.binary()}
    schema = pa.schema(
        {name: arrow_types[sql_type] for name, sql_type in fields.items()}
    )

    def process_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in _rebatch_by_shard(batches):
            for result in compare(Shard(passages, config)):
                nulls = pa.nulls(len(result["doc_id"]))
                yield pa.record_batch({n: result.get(n, nulls) for n in fields}).cast(
                    schema
                )

    sort_keys = ["shard", F.when(F.col("shard") < 0, F.col("doc_id"))]
    passages = save(_passages(drop_null_doc_ids(texts), config))
    partitioned = passages.repartitionByRange(shuffle_partitions(texts), *sort_keys)
    ddl = ", ".join(f"{name} {sql_type}" for name, sql_type in fields.items())
    return save(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(process_shards, ddl)
    )


def _passages(texts: DataFrame, config: WindowConfig) -> DataFrame:
    """Extract the text of each run of windows assigned to the same shard."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, BATCH_BYTES // 4):
            units, row = (
                config.view(batch["text"]),
                batch["runs"].value_parent_indices(),
            )
            start, count, shard = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            text_start, text_end = (
                units.bounds[row.to_numpy() + offset] for offset in (0, 1)
            )
            length = np.minimum(
                count + config.length - 1, text_end - text_start - start
            )
            is_valid = length >= config.length
            keys = batch.select(TEXT_KEY).take(row.filter(is_valid)).columns
            text = units.cut((text_start + start)[is_valid], length[is_valid])
            columns = [*keys, start[is_valid], shard[is_valid], text]
            yield pa.record_batch(columns, [*TEXT_KEY, "start", "shard", "text"])

    candidates = texts.join(save(_find_candidate_runs(texts, config)), "doc_id")
    schema = "doc_id bigint, version bigint, start int, shard int, text binary"
    return candidates.mapInArrow(extract_passages, schema)


def _find_candidate_runs(texts: DataFrame, config: WindowConfig) -> DataFrame:
    """Return the `runs` of possible duplicate windows per doc_id. Hot runs get a negative shard."""
    buckets = bucket_count(
        texts, config.expected_anchors(total_bytes(texts)), RECORDS_PER_BUCKET
    )
    run_fields = {"doc_id": "<i8", "start": "<i4", "count": "<i4"}
    by_anchor = Exchange(buckets, anchor="<u4", is_first="?", crowded="?", **run_fields)
    by_document = Exchange(buckets, shard="<i4", **run_fields)

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, BATCH_BYTES):
            anchor, row, start, count = _find_anchors(batch["text"], config)
            order = anchor.argsort(kind="stable")
            offsets, sizes = find_runs(anchor[order])
            is_first, is_hot = np.empty((2, len(anchor)), bool)
            is_first[order] = run_start_mask(anchor[order], row[order])
            doc_freq = np.add.reduceat(is_first[order], offsets)
            is_hot[order] = np.repeat(doc_freq > CROWDED_IN_BATCH, sizes)
            # Salt hot anchors, leaving one occurrence to flag the anchor as hot in its own bucket.
            salted = is_hot.copy()
            salted[order[offsets]] = False
            key = np.where(
                salted, mix64(anchor + np.arange(len(anchor), dtype=np.uint64)), anchor
            )
            yield by_anchor.pack(
                bucket=by_anchor.bucket_of(key),
                anchor=anchor,
                is_first=is_first,
                crowded=is_hot,
                doc_id=batch["doc_id"].to_numpy()[row],
                start=start,
                count=count,
            )

    def assign_bucket_shards(packed: pa.Table) -> pa.Table:
        candidates = _assign_shards(by_anchor.unpack(packed), config.own_repeats)
        candidates["bucket"] = by_document.bucket_of(
            mix64(candidates["doc_id"].view(np.uint64))
        )
        return pa.table(by_document.pack(**candidates))

    def merge_bucket_runs(packed: pa.Table) -> pa.Table:
        return _merge_runs(by_document.unpack(packed))

    # Sort so that a retried task builds the same batches and detects the same hot anchors.
    anchors = texts.sortWithinPartitions(TEXT_KEY).mapInArrow(emit_anchors, PARCELS)
    assigned = by_anchor.deliver(anchors).applyInArrow(assign_bucket_shards, PARCELS)
    return by_document.deliver(assigned).applyInArrow(
        merge_bucket_runs,
        "doc_id bigint, runs array<struct<start: int, count: int, shard: int>>",
    )


def _find_anchors(texts: pa.Array, config: WindowConfig) -> tuple[np.ndarray, ...]:
    """Return each anchor's hash and row, and the start and count of the windows that share it."""
    units = config.view(texts)
    hashes = units.hashes(config.anchor)
    min_hashes = sliding_min(hashes, config.length - config.anchor + 1)
    is_valid = window_start_mask(units.bounds, config.length)[: len(min_hashes)]
    is_run_start = run_start_mask(min_hashes, is_valid)
    if config.own_repeats:
        # In periodic text, an anchor that leaves the window is followed by an equal one.
        is_run_start[1:] |= (hashes[: len(min_hashes)] == min_hashes)[:-1]
    counts = np.diff(starts := np.flatnonzero(is_run_start), append=len(min_hashes))
    starts, counts = starts[is_valid[starts]], counts[is_valid[starts]]
    row = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, units.bounds))
    )
    return mix64(min_hashes[starts]), row, starts - units.bounds[row], counts


def _assign_shards(records: Records, own_repeats: bool) -> Records:
    """Assign a `shard` to occurrences of repeated anchors. `is_first` marks one per text."""
    # Sorting anchors packed with their row indices is several times faster than argsort.
    indexed = records["anchor"].astype(np.uint64) << np.uint64(32)
    indexed = np.sort(indexed | np.arange(len(indexed), dtype=np.uint64))
    order, (_, sizes) = indexed.astype(np.uint32), find_runs(indexed >> np.uint64(32))
    order = order[np.repeat(sizes > 1, sizes) | records["crowded"][order]]
    runs = {name: values[order] for name, values in records.items()}

    offsets, sizes = find_runs(runs["anchor"])
    first_doc = np.minimum.reduceat(runs["doc_id"], offsets)
    starts = np.where(
        runs["doc_id"] == np.repeat(first_doc, sizes), runs["start"], 2**31 - 1
    )
    block = (np.minimum.reduceat(starts, offsets) // _STRETCH).astype(np.uint64)
    shard = (mix64(mix64(first_doc.view(np.uint64)) + block) >> np.uint64(33)).astype(
        np.int32
    )
    doc_freq = np.add.reduceat(runs["is_first"], offsets)
    is_hot = np.logical_or.reduceat(runs["crowded"], offsets) | (
        doc_freq > CROWDED_IN_CORPUS
    )
    hot_shard = ~(runs["anchor"][offsets] >> np.uint32(1)).astype(np.int32)
    runs["shard"] = np.repeat(np.where(is_hot, hot_shard, shard), sizes)
    is_candidate = np.repeat((doc_freq > 1) | is_hot | own_repeats, sizes)
    return {name: values[is_candidate] for name, values in runs.items()}


def _merge_runs(records: Records) -> pa.Table:
    """Merge adjacent runs of a shard. Adjacent hot runs merge under their smallest shard id."""
    order = np.lexsort((records["start"], records["doc_id"]))
    columns = [records[name][order] for name in ("doc_id", "start", "count", "shard")]
    is_distinct = run_start_mask(*columns)
    doc_id, start, count, shard = (column[is_distinct] for column in columns)
    run_starts = run_start_mask(
        doc_id, np.maximum(shard, -1), start - (count.cumsum() - count)
    )
    run_starts = np.flatnonzero(run_starts | ((shard < 0) & (shard % _CUT_ONE_IN == 0)))
    merged = {
        "start": start[run_starts],
        "count": np.add.reduceat(count, run_starts, dtype=np.int32),
        "shard": np.minimum.reduceat(shard, run_starts),
    }
    doc_starts, _ = find_runs(doc_id[run_starts])
    offsets = np.append(doc_starts, len(run_starts)).astype(np.int32)
    runs_by_doc = pa.ListArray.from_arrays(
        offsets, pa.record_batch(merged).to_struct_array()
    )
    return pa.table({"doc_id": doc_id[run_starts][doc_starts], "runs": runs_by_doc})


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sorted passages in batches of about SHARD_BYTES. Only hot shards are ever split."""
    buffered: list[pa.RecordBatch] = []
    for batch in iter_text_batches(batches, SHARD_BYTES // 8):
        buffered.append(batch)
        if sum(chunk["text"].nbytes for chunk in buffered) >= SHARD_BYTES:
            passages = pa.concat_batches(buffered)
            shard = passages["shard"].to_numpy()
            split_index = (
                len(shard) if shard[-1] < 0 else np.searchsorted(shard, shard[-1])
            )
            buffered = [passages[split_index:]]
            if split_index:
                yield passages[:split_index]
    if any(map(len, buffered)):
        yield pa.concat_batches(buffered)
