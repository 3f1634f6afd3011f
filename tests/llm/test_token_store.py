"""Test wavelet matrices against plain arrays, and the token store's write/read round trip."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, generate_text
from tests.support import sort_rows, collect_sorted_rows
from touchline.llm import tokenizing
from touchline.llm.token_store import write_tokens
from touchline.llm.tokenizing import Encoder
from touchline.llm.wavelet import WaveletMatrix

EDGE_CASE_FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0\u2003\u3000",
    *"aé’.,",
    "'s",
    "12",
    "😀",
    "<|endoftext|>",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@settings(deadline=None, database=None, max_examples=50)
@given(st.lists(st.integers(0, 5) | st.integers(0, 70_000), min_size=1))
@example([3] * 512)
@example(list(range(256)) * 4)
@example(np.random.default_rng(0).geometric(0.01, 3000).tolist())
def test_access_rank_and_select_match_plain_array(sequence):
    tokens = np.array(sequence, np.uint32)
    all_positions = np.arange(len(sequence) + 1)
    matrix = WaveletMatrix.from_bytes(
        len(tokens), **WaveletMatrix.of(tokens).to_bytes()
    )
    assert (
        matrix.tokens().tolist()
        == matrix.access(all_positions[:-1]).tolist()
        == sequence
    )
    for token in (sequence[0], sequence[-1], max(sequence)):
        positions = np.flatnonzero(tokens == token)
        assert (
            matrix.rank(token, all_positions)
            == np.searchsorted(positions, all_positions)
        ).all()
        assert (matrix.select(token, np.arange(len(positions))) == positions).all()
    assert not matrix.rank(80_000, all_positions).any()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(name):
    rng = np.random.default_rng(0)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = Encoder(tokenizer.to_str())
    for _ in range(2):
        texts = [
            "".join(rng.choice(EDGE_CASE_FRAGMENTS, size % 14)) for size in range(3000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_cache_eviction_and_similar_words_do_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "SLOT_BITS", 2)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    encoder = Encoder(tokenizer.to_str())
    words = [
        char * size + suffix
        for char in "a\0é"
        for size in range(18)
        for suffix in ("", "b")
    ]
    for word in [repeated for word in words for repeated in (word, word)] + words:
        expected = tokenizer.encode(word, add_special_tokens=False).ids
        assert encoder.encode(pa.array([word]))[0].tolist() == expected


def test_round_trip_and_queries(spark, tmp_path):
    rows = [(None, "no id"), (-1, None), (0, ""), (1, "twice!"), (1, "twice!")]
    rows += [
        *((i, generate_text(i, 10 * i)) for i in range(2, 40)),
        (2**40, generate_text(1, 40_000)),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_file())
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for _, text in rows
    ]
    expected_docs = list(
        zip((doc_id for doc_id, _ in rows), accumulate(map(len, ids), initial=0), ids)
    )
    stream = [token for doc_tokens in ids for token in doc_tokens]

    store_dir = tmp_path / "tokens"
    store = write_tokens(
        documents(spark, rows[::-1]), str(store_dir), tokenizer_file(), 0, 2000
    )
    files = list(store_dir.glob("*.parquet"))
    assert len(files) > 5 and sum(file.stat().st_size for file in files) < 2 * len(
        stream
    )
    assert collect_sorted_rows(store.documents()) == expected_docs
    assert collect_sorted_rows(store.checksums()) == [
        (doc_id, start, len(doc_tokens), zlib.crc32(np.array(doc_tokens, "<u4")))
        for doc_id, start, doc_tokens in expected_docs
    ]
    assert collect_sorted_rows(store.count([0, 13, 9])) == [
        (t, stream.count(t)) for t in (0, 9, 13)
    ]
    assert collect_sorted_rows(store.find(13)) == sort_rows(
        (doc_id, offset, start + offset)
        for doc_id, start, doc_tokens in expected_docs
        for offset, token in enumerate(doc_tokens)
        if token == 13
    )
    assert (
        collect_sorted_rows(store.find(9))
        == collect_sorted_rows(store.window(len(stream), 5))
        == []
    )
    assert (
        collect_sorted_rows(store.window(1500, 6000))
        == list(enumerate(stream))[1500:7500]
    )


def test_empty_table(spark, tmp_path):
    store = write_tokens(
        documents(spark, []), str(tmp_path / "tokens"), tokenizer_file()
    )
    assert store.checksums().collect() == []
