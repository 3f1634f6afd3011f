"""Test suffix arrays and repeated-byte removal against brute-force reference implementations."""

import re
from os.path import commonprefix

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpora import documents, generate_text, rows_with_duplicates
from tests.support import sort_rows
from touchline.llm import passages
from touchline.llm.suffix_array import permuted_lcp, suffix_array
from touchline.llm.suffix_dedup import remove_repeated_bytes
from touchline.llm.units import ByteView

PIECES = st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"abaab" * 30])


@settings(deadline=None, database=None)
@given(st.binary() | st.lists(PIECES, max_size=60).map(b"".join))
@example(b"")
@example(b"a" * 2000)
@example(bytes(range(256)) * 3)
@example(generate_text(1, 400).encode() * 2)
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = suffix_array(data)
    assert suffixes.tolist() == expected
    adjacent_pairs = zip([len(text), *expected], expected)
    expected_lcp = [len(commonprefix([text[a:], text[b:]])) for a, b in adjacent_pairs]
    assert permuted_lcp(data, suffixes)[suffixes].tolist() == expected_lcp


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, text in sorted(row for row in texts if row[0] is not None):
        for i in range(len(text) - length + 1):
            first_doc_ids.setdefault(text[i : i + length], doc_id)
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if doc_id is not None and first_doc_ids[text[i : i + length]] < doc_id:
                mask[i : i + length] = b"\1" * length
        kept = bytes(byte for byte, removed in zip(text, mask) if not removed)
        yield doc_id, len(text), sum(mask), [
            run.span() for run in re.finditer(b"\1+", mask)
        ], kept


def test_removal_matches_brute_force(spark, shard_sizes):
    rows = rows_with_duplicates()
    cleaned_rows = remove_repeated_bytes(documents(spark, rows)).collect()
    assert sort_rows(map(tuple, cleaned_rows)) == sort_rows(brute_force(rows, 50))


def test_respects_document_boundaries_and_keeps_intra_document_repeats(spark):
    rows = [(1, "abc"), (2, "def"), (3, "abcdef"), (4, "xabcdx wxyz wxyz")]
    cleaned_df = remove_repeated_bytes(documents(spark, rows), min_bytes=4).orderBy(
        "doc_id"
    )
    assert [row.kept for row in cleaned_df.collect()] == [
        b"abc",
        b"def",
        b"abcdef",
        b"xx wxyz wxyz",
    ]


def test_passage_shared_by_all_documents_does_not_skew_shards(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 8000)
    rows = [
        (
            i,
            f"{generate_text(i, 20)} {generate_text(0, 60)} {generate_text(5000 + i, 20)}",
        )
        for i in range(1, 1000)
    ]

    def measure_shard(shard):
        yield {"doc_id": [0], "size": [len(shard.units.data)]}

    texts_df = passages.versioned_texts(documents(spark, rows))
    fields = {"doc_id": "bigint", "size": "bigint"}
    shards = passages.map_shards(
        texts_df, passages.WindowConfig(ByteView, 50, 30), measure_shard, fields
    ).collect()
    assert len(shards) > 40 and max(shard.size for shard in shards) < 12_000


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).collect() == []
