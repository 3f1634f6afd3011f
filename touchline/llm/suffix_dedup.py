"""Remove substrings that occur in an earlier document, using one suffix array per shard.

Implements the exact substring deduplication of Lee et al. (2022). Instead of building one array
over the corpus, `passages` co-locates candidate duplicates in small, independently sorted shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    binary_array,
    byte_buffers,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    iter_text_batches,
    find_true_runs,
)
from touchline.llm.corpus import save
from touchline.llm.passages import (
    BATCH_BYTES,
    Shard,
    WindowConfig,
    map_shards,
    versioned_texts,
    join_findings,
)
from touchline.llm.suffix_array import permuted_lcp, suffix_array
from touchline.llm.units import ByteView

# Each row is either a run of `count` duplicate windows or one unresolved (`open`) window from a
# hot-key passage, which must be checked across shards.
_FINDING_FIELDS = {
    **dict.fromkeys(("doc_id", "version", "start", "count"), "bigint"),
    "open": "binary",
}
_UNRESOLVED_BATCH_SIZE = 2**15


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every `min_bytes`-byte substring that also occurs in a document with a smaller doc_id.

    Matching uses the UTF-8 bytes of the original input and never crosses document boundaries.
    Duplicates within a single document are kept. Returns for each row: doc_id, n_bytes, n_removed,
    `spans` (start and exclusive end of each maximal removed range) and `kept` (the remaining
    bytes). `kept` is binary because a removal may split a multi-byte character.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Rows
    that share a doc_id are each processed, but are not deduplicated against each other. A row with
    a null doc_id is returned intact and causes no removals in other rows. Other columns are
    ignored, and empty input returns an empty result.
    """
    texts = versioned_texts(docs)
    config = WindowConfig(ByteView, min_bytes, anchor=min_bytes * 3 // 5)
    findings = map_shards(
        texts, config, partial(_find_repeats, length=min_bytes), _FINDING_FIELDS
    )

    unresolved = findings.filter(F.isnotnull("open"))
    doc_id_ranges = unresolved.groupBy("open").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    shared_windows = save(
        doc_id_ranges.filter(F.col("first") < F.col("last")).drop("last")
    )
    cross_shard = unresolved.join(shared_windows, "open").filter(
        F.col("doc_id") > F.col("first")
    )
    duplicates = (
        findings.filter(F.isnull("open"))
        .unionByName(cross_shard.drop("first"))
        .drop("open")
    )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _remove_repeats(batch, min_bytes)
            for batch in iter_text_batches(batches, BATCH_BYTES)
        )

    return join_findings(texts, duplicates).mapInArrow(
        deduplicate_batches,
        "doc_id bigint, n_bytes bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
    )


def _find_repeats(shard: Shard, length: int) -> Iterator[dict]:
    """Yield the shard's duplicate runs, then the windows that need a cross-shard check.

    Suffixes that share a `length`-byte prefix are adjacent in the suffix array. Within each such
    group, the occurrences with the smallest doc_id are kept.
    """
    data = shard.units.data
    suffixes = suffix_array(data)
    group_ids = (permuted_lcp(data, suffixes) < length)[suffixes].cumsum()
    is_full_window = shard.starts_window[suffixes]
    suffixes, (group_starts, sizes) = suffixes[is_full_window], find_runs(
        group_ids[is_full_window]
    )
    doc_ids = shard.doc_ids(suffixes)
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[suffixes] = doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_starts), sizes
    )

    starts, counts = find_true_runs(is_duplicate)
    yield {**shard.locate(starts), "count": counts}
    unresolved = np.flatnonzero(shard.is_crowded & shard.starts_window & ~is_duplicate)
    for starts in np.array_split(
        unresolved, len(unresolved) // _UNRESOLVED_BATCH_SIZE + 1
    ):
        ones = np.ones_like(starts)
        substrings = shard.units.cut(starts, ones * length)
        yield {**shard.locate(starts), "count": ones, "open": substrings}


def _remove_repeats(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, bounds = byte_buffers(batch["text"])
    row = batch["found"].value_parent_indices().to_numpy()
    start, count = (field.to_numpy() for field in batch["found"].flatten().flatten())
    order = (start := start + bounds[row]).argsort()
    start, max_end = start[order], np.maximum.accumulate(
        (start + count + length - 1)[order]
    )

    group_starts = np.flatnonzero(run_start_mask(row) | (start > np.roll(max_end, 1)))
    row = row[group_starts]
    start = start[group_starts]
    end = np.maximum.reduceat(max_end, group_starts)
    span_offsets = np.searchsorted(row, np.arange(len(bounds)))
    removed_before = lengths_to_offsets(end - start)[span_offsets]
    spans = pa.record_batch({"start": start - bounds[row], "end": end - bounds[row]})
    remaining_bytes = np.delete(data, concat_ranges(start, end - start))
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_bytes": np.diff(bounds),
            "n_removed": np.diff(removed_before),
            "spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), spans.to_struct_array()
            ),
            "kept": binary_array(remaining_bytes, bounds - removed_before),
        }
    )
