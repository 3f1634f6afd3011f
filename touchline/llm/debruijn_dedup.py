"""Remove repeated spans of words by compacting the corpus's de Bruijn graph.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and its *source*
is its first occurrence. As in BCALM 2 (Chikhi, Limasset and Medvedev, 2016), edges are partitioned
by minimizer, each shard compacts its repeated edges into *segments*, and Spark joins merge
segments into *paths* wherever the graph does not branch. Every later occurrence is a *walk* along
a path. Edges and nodes are hashes, so before anything is removed, each path's words are read from
its source and compared with the words of each walk to rule out collisions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    run_start_mask,
    find_runs,
    iter_text_batches,
    find_true_runs,
)
from touchline.llm.corpus import WORD_PATTERN, save
from touchline.llm.passages import (
    BATCH_BYTES,
    TEXT_KEY,
    Shard,
    WindowConfig,
    map_shards,
    drop_null_doc_ids,
    versioned_texts,
    join_findings,
)
from touchline.llm.units import Words

_SOURCE = ["source_doc_id", "source_version"]
# A segment's edges start at word offsets `first` through `last` of its source.
_SEGMENT = [*_SOURCE, "first", "last"]
_WALK = [*TEXT_KEY, "start", "edges", "source_start", *_SEGMENT, "head", "tail"]

_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT = pa.schema(
    {"n_words": "int64", "n_removed": "int64", "spans": _SPANS, "kept": "binary"}
)


def remove_repeated_spans(docs: DataFrame, window_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that also occurs earlier.

    Earlier means in a document with a smaller doc_id or at a lower offset in the same one, and
    windows are matched against the original input. Returns for each row: doc_id, n_words,
    n_removed, `spans` (start and exclusive end of each maximal removed run) and `kept`, the
    remaining words joined by a space.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Duplicate
    rows count as one document and get the same result; different texts with the same doc_id are
    ordered by hash. A row with a null doc_id keeps all its words and is never used as a source.
    Other columns are not read; empty input gives an empty result. A hash collision can never
    remove a word.
    """
    texts = versioned_texts(docs)
    walks = find_repeat_walks(texts, window_words)
    segments = save(compact_paths(walks))
    candidates = save(
        _attach_source_words(
            _merge_walks(walks, segments),
            segments,
            drop_null_doc_ids(texts),
            window_words,
        )
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, BATCH_BYTES):
            rows = zip(batch["text"].to_pylist(), batch["found"].to_pylist())
            cleaned = [
                _remove_verified_spans(text, matches, window_words)
                for text, matches in rows
            ]
            result = pa.RecordBatch.from_pylist(cleaned, _RESULT)
            yield result.add_column(0, "doc_id", batch["doc_id"])

    cleaned = join_findings(texts, candidates).mapInArrow(
        remove_spans,
        "doc_id bigint, n_words bigint, n_removed bigint, "
        "spans array<struct<start: bigint, end: bigint>>, kept binary",
    )
    return cleaned.withColumn("kept", F.col("kept").cast("string"))


def find_repeat_walks(texts: DataFrame, k: int) -> DataFrame:
    """Find each run of `edges` windows at `start` that repeats a segment from `source_start`."""
    window_config = WindowConfig(Words, k, anchor=max(1, k * 2 // 5), own_repeats=True)
    fields = dict.fromkeys([*_WALK, "open"], "bigint")
    compacted = map_shards(texts, window_config, partial(_compact_shard, k=k), fields)

    # An edge of a high-frequency passage has a first occurrence in several shards. Use the earliest.
    unresolved = compacted.filter(F.isnotnull("open"))
    position = F.struct(*TEXT_KEY, "start")
    sources = unresolved.groupBy("open").agg(
        F.min(position).alias("source"), F.count("*").alias("n")
    )
    repeated = unresolved.join(save(sources.filter(F.col("n") > 1)), "open")
    cross_shard_walks = repeated.filter(position > F.col("source")).withColumns(
        {
            **{
                f"source_{name}": F.col("source")[name] for name in (*TEXT_KEY, "start")
            },
            **dict.fromkeys(("first", "last"), F.col("source.start")),
            "edges": F.lit(1),
        }
    )
    return save(
        compacted.filter(F.isnull("open"))
        .select(_WALK)
        .union(cross_shard_walks.select(_WALK))
    )


def compact_paths(walks: DataFrame) -> DataFrame:
    """Assign each segment a `path`, identified by the path's starting word offset in the source.

    Two segments are merged if their shared node has no other repeated edge in or out and they are
    adjacent in the source. A path is thus a contiguous source range and needs no pointer chasing.
    """
    segments = walks.select(*_SEGMENT, "head", "tail").distinct()
    is_unbranched = F.col("degree") == 1
    single_out_nodes = (
        segments.groupBy("head").agg(F.count("*").alias("degree")).filter(is_unbranched)
    )
    incoming = segments.groupBy(F.col("tail").alias("head")).agg(
        F.count("*").alias("degree"),
        *(F.min(name).alias(name) for name in _SOURCE),
        F.min(F.col("last") + 1).alias("first"),
    )
    merge_nodes = incoming.filter(is_unbranched).join(
        single_out_nodes, "head", "left_semi"
    )
    linked_segments = segments.join(merge_nodes, ["head", *_SOURCE, "first"], "left")
    path_start = F.when(F.isnull("degree"), F.col("first"))
    path = F.max(path_start).over(Window.partitionBy(_SOURCE).orderBy("first"))
    return linked_segments.select(*_SEGMENT, path.alias("path"))


def _merge_walks(walks: DataFrame, segments: DataFrame) -> DataFrame:
    """Merge walks that continue across consecutive segments of the same path."""
    group_keys = [*TEXT_KEY, *_SOURCE, "path", "shift"]
    shift = F.col("source_start") - F.col("start")
    cumulative_edges = F.sum("edges").over(
        Window.partitionBy(group_keys).orderBy("start")
    )
    end = F.col("start") + F.col("edges")
    path_walks = walks.join(segments, _SEGMENT).withColumn("shift", shift)
    contiguous_runs = path_walks.withColumn("skipped", end - cumulative_edges).groupBy(
        *group_keys, "skipped"
    )
    return contiguous_runs.agg(F.min("start").alias("start"), F.max(end).alias("end"))


def _attach_source_words(
    walks: DataFrame, segments: DataFrame, texts: DataFrame, k: int
) -> DataFrame:
    """Return each walk's `start` with the corresponding `words` from its source."""
    paths = segments.groupBy(*_SOURCE, "path").agg(
        (F.max("last") - F.col("path") + k).alias("n")
    )
    paths_by_source = paths.groupBy(_SOURCE).agg(
        F.collect_list(F.struct("path", "n")).alias("paths")
    )
    words = F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD_PATTERN), 0)
    sources = texts.join(paths_by_source.toDF(*TEXT_KEY, "paths"), TEXT_KEY)
    path_words = (
        sources.select(*TEXT_KEY, "paths", words.alias("words"))
        .select(*TEXT_KEY, "words", F.inline("paths"))
        .select(*TEXT_KEY, "path", F.slice("words", F.col("path") + 1, F.col("n")))
        .toDF(*_SOURCE, "path", "words")
    )
    offset = F.col("start") + F.col("shift") - F.col("path")
    source_words = F.slice("words", offset + 1, F.col("end") - F.col("start") + k - 1)
    return walks.join(path_words, [*_SOURCE, "path"]).select(
        *TEXT_KEY,
        "start",
        F.array_join(source_words, " ").cast("binary").alias("words"),
    )


def _compact_shard(shard: Shard, k: int) -> Iterator[dict]:
    """Yield the walks along the shard's segments, then the edges to resolve across shards."""
    starts = np.flatnonzero(shard.starts_window)
    edge_hashes = shard.units.hashes(k)[starts]
    node_hashes = shard.units.hashes(k - 1)
    ranks = shard.ranks(starts)
    order = np.lexsort((ranks, edge_hashes))
    group_starts, group_sizes = find_runs(edge_hashes[order])
    source_idx = np.empty(len(starts), np.int64)
    source_idx[order] = np.repeat(order[group_starts], group_sizes)
    is_repeat = ranks > ranks[source_idx]

    # Locate each repeated edge at its source. Adjacent edges are merged at unbranched nodes.
    repeated, edge_idx = np.unique(starts[source_idx[is_repeat]], return_inverse=True)
    is_segment_start = run_start_mask(repeated - np.arange(len(repeated)))
    is_segment_start |= _is_duplicated(node_hashes[repeated]) | np.roll(
        _is_duplicated(node_hashes[repeated + 1]), 1
    )
    first = repeated[is_segment_start]
    last = repeated[np.roll(is_segment_start, -1)]

    repeat_starts = starts[is_repeat]
    segment_ids = (is_segment_start.cumsum() - 1)[edge_idx]
    walk_starts, edge_counts = find_runs(
        repeat_starts - np.arange(len(repeat_starts)),
        repeat_starts - edge_idx,
        segment_ids,
    )
    source_starts = repeated[edge_idx[walk_starts]]
    first = first[segment_ids[walk_starts]]
    last = last[segment_ids[walk_starts]]
    source_location = shard.locate(source_starts)
    yield {
        **shard.locate(repeat_starts[walk_starts]),
        **{f"source_{name}": values for name, values in source_location.items()},
        "edges": edge_counts,
        "first": source_location["start"] + first - source_starts,
        "last": source_location["start"] + last - source_starts,
        "head": node_hashes[first].view(np.int64),
        "tail": node_hashes[last + 1].view(np.int64),
    }
    is_unresolved = shard.is_crowded[starts] & ~is_repeat
    hashes = {
        "open": edge_hashes[is_unresolved],
        "head": node_hashes[starts[is_unresolved]],
        "tail": node_hashes[starts[is_unresolved] + 1],
    }
    yield {
        **shard.locate(starts[is_unresolved]),
        **{name: h.view(np.int64) for name, h in hashes.items()},
    }


def _is_duplicated(values: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _remove_verified_spans(text: bytes, candidates: list[dict], k: int) -> dict:
    """Remove runs of at least `k` words that exactly match a candidate's source words."""
    words, spans = text.split(), []
    kept_words = words
    if candidates:
        is_removed = np.zeros(len(words), bool)
        for candidate in candidates:
            start, source_words = candidate["start"], candidate["words"].split()
            span_words = words[start : start + len(source_words)]
            matching_runs = [(0, len(span_words))]
            if span_words != source_words:
                matching_runs = zip(
                    *find_true_runs(
                        np.array([a == b for a, b in zip(span_words, source_words)])
                    )
                )
            for first, count in matching_runs:
                if count >= k:
                    is_removed[start + first : start + first + count] = True
        spans = [
            {"start": first, "end": first + n}
            for first, n in zip(*find_true_runs(is_removed))
        ]
        kept_words = list(compress(words, (~is_removed).tolist()))
    counts = {"n_words": len(words), "n_removed": len(words) - len(kept_words)}
    return {**counts, "spans": spans, "kept": b" ".join(kept_words)}
