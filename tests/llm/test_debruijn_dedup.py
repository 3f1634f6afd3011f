"""Test word span deduplication against a brute-force sliding-window reference."""

import re

import numpy as np
import xxhash

from tests.llm.corpora import documents, generate_text, rows_with_duplicates
from tests.support import sort_rows, collect_sorted_rows
from touchline.llm import debruijn_dedup, passages
from touchline.llm.debruijn_dedup import (
    compact_paths,
    remove_repeated_spans,
    find_repeat_walks,
)
from touchline.llm.units import Words


def brute_force(rows, k):
    def sort_key(row):
        return row[0], int.from_bytes(
            xxhash.xxh64_digest(row[1], 42), "big", signed=True
        )

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    removal_masks = {row: bytearray(len(row[1].split())) for row in texts}
    seen = set()
    for row in sorted({row for row in texts if row[0] is not None}, key=sort_key):
        words = tuple(row[1].split())
        for i in range(len(words) - k + 1):
            if words[i : i + k] in seen:
                removal_masks[row][i : i + k] = b"\1" * k
            seen.add(words[i : i + k])
    for doc_id, text in texts:
        mask = removal_masks[doc_id, text]
        deduped_text = b" ".join(
            word for word, is_removed in zip(text.split(), mask) if not is_removed
        ).decode()
        yield doc_id, len(mask), sum(mask), [
            run.span() for run in re.finditer(b"\1+", mask)
        ], deduped_text


def test_span_removal_matches_brute_force(spark, shard_sizes):
    rows = rows_with_duplicates()
    deduped_rows = remove_repeated_spans(documents(spark, rows)).collect()
    assert sort_rows(map(tuple, deduped_rows)) == sort_rows(brute_force(rows, 20))


def test_duplicate_spanning_shards_merges_into_one_path(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 800)
    texts = passages.versioned_texts(
        documents(spark, [(i, generate_text(1, 15_000)) for i in (1, 2)])
    )
    segments = collect_sorted_rows(
        compact_paths(find_repeat_walks(texts, 20)), "source_doc_id", "path"
    )
    assert len(segments) > 2 and set(segments) == {(1, 0)}


def test_paths_end_at_branch_nodes(spark):
    rows = list(enumerate(["a b c d e f", "a b c d x y"] * 2))
    segments_df = compact_paths(
        find_repeat_walks(passages.versioned_texts(documents(spark, rows)), 3)
    )
    assert set(collect_sorted_rows(segments_df, "source_doc_id", "path")) == {
        (0, 0),
        (0, 2),
        (1, 2),
    }


def test_hash_collisions_do_not_remove_words(spark, monkeypatch):
    class CollidingWords(Words):
        def hashes(self, length):
            return super().hashes(length) % np.uint64(5)

    monkeypatch.setattr(debruijn_dedup, "Words", CollidingWords)
    docs = documents(spark, [(i, generate_text(i, 60)) for i in range(4)])
    assert find_repeat_walks(passages.versioned_texts(docs), 20).count() > 0
    assert collect_sorted_rows(remove_repeated_spans(docs), "n_removed") == [(0,)] * 4


def test_empty_table(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []
