"""Encode batches of texts with a tokenizer from the `tokenizers` library."""

from __future__ import annotations

import json
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm.arrays import (
    binary_array,
    byte_buffers,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
)
from touchline.llm.units import LOW_BYTE_MASKS, is_space

# Short pieces are stored in a fixed-size, direct-mapped cache; a collision evicts the old entry.
SLOT_BITS = 21
_SLOT_BYTES, _SLOT_IDS = 15, 7
# The library is twice as fast on multi-word lines as on individual words.
_WORDS_PER_LINE, _LINES_AT_ONCE = 32, 64


class Encoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`.

    A byte-level tokenizer never merges a word with the whitespace, comma or full stop after it, so
    texts are split at those boundaries and only cache misses are tokenized. Other tokenizers
    receive the full texts.
    """

    def __init__(self, definition: str):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        id_dtype = np.min_scalar_type(len(self._token_bytes))
        slot_dtype = [
            ("head", "<u8"),
            ("tail", "<u8"),
            ("count", id_dtype),
            ("ids", id_dtype, _SLOT_IDS),
        ]
        self._slots = np.zeros(2**SLOT_BITS, slot_dtype)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return the concatenated token ids and per-text offsets."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, offsets = byte_buffers(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        ids, starts = self._recall_or_encode(data, bounds)
        return ids, starts[np.searchsorted(bounds, offsets)]

    def _recall_or_encode(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return token ids and offsets for the pieces between `bounds`, encoding cache misses."""
        head, tail = _pack_piece_keys(data, bounds)
        slots = (mix64(mix64(head) + tail) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        cached = self._slots.take(slots)
        misses = np.flatnonzero((cached["head"] != head) | (cached["tail"] != tail))
        pieces = binary_array(data, bounds).take(misses).dictionary_encode()
        encoded = self._encode_pieces(*byte_buffers(pieces.dictionary)).take(
            pieces.indices
        )

        counts = cached["count"].astype(np.int64)
        counts[misses] = encoded.value_lengths()
        starts = lengths_to_offsets(counts)
        cached_positions = concat_ranges(np.arange(len(cached)) * _SLOT_IDS, counts)
        ids = cached["ids"].take(cached_positions, mode="clip").astype(np.uint32)
        ids[concat_ranges(starts[misses], counts[misses])] = encoded.flatten()

        cacheable = misses[
            (bounds[misses + 1] - bounds[misses] <= _SLOT_BYTES)
            & (counts[misses] <= _SLOT_IDS)
        ]
        padded = ids.take(starts[cacheable, None] + np.arange(_SLOT_IDS), mode="clip")
        fields = [head[cacheable], tail[cacheable], counts[cacheable], padded]
        self._slots.put(slots[cacheable], np.rec.fromarrays(fields, self._slots.dtype))
        return ids, starts

    def _encode_pieces(self, data: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Join pieces that meet at a word boundary, encode them, and split ids by byte length."""
        is_line_end = ~_word_end_mask(data)[bounds]
        is_line_end[::_WORDS_PER_LINE] = True
        ids, _ = self._encode_whole(binary_array(data, bounds[is_line_end]))
        offsets = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), bounds)
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = []
        for start in range(0, len(texts), _LINES_AT_ONCE):
            lines = texts.slice(start, _LINES_AT_ONCE).cast(pa.string()).to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                lines, add_special_tokens=False
            )
            ids += (encoding.ids for encoding in encodings)
        return np.fromiter(chain.from_iterable(ids), np.uint32), lengths_to_offsets(
            list(map(len, ids))
        )


def _respects_word_boundaries(definition: dict) -> bool:
    """Return whether tokens reproduce the text byte for byte and never span a word boundary."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and all(
            re.fullmatch(r"[!-+/-~]+", token["content"])
            and not (token["lstrip"] or token["rstrip"])
            for token in definition["added_tokens"]
        )
    )


def _pack_piece_keys(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack each piece's first 15 bytes and its length (capped at 16) into two uint64 values."""
    starts = bounds[:-1]
    lengths = np.minimum(np.diff(bounds), _SLOT_BYTES + 1)
    chunks = sliding_uint64(np.pad(data, (0, 8)))
    length_range = np.arange(_SLOT_BYTES + 2)
    head = chunks[starts] & LOW_BYTE_MASKS[length_range.clip(0, 8)][lengths]
    tail = chunks[8:][starts] & LOW_BYTE_MASKS[(length_range - 8).clip(0, 7)][lengths]
    return head, tail | lengths.view(np.uint64) << np.uint64(56)


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Mark word ends: ASCII whitespace after definite non-whitespace, and "." or "," after a-z.

    Non-ASCII whitespace has the UTF-8 lead byte C2 or E1 to E3, so any character with one of those
    lead bytes is treated as possible whitespace.
    """
    spaces = is_space(data)
    ends = np.zeros(len(data) + 1, bool)
    ends[1:-1] = spaces[1:] & ~spaces[:-1]
    ends[2:-1] &= data[:-2] != 0xC2
    ends[3:-1] &= data[:-3] - np.uint8(0xE1) > 2
    ends[1:-1] |= (data[:-1] - np.uint8(97) < 26) & (
        (data[1:] == 44) | (data[1:] == 46)
    )
    return ends
