"""Views of a batch of texts as one flat sequence of units (bytes or words).

Both views expose `bounds`, the index of each text's first unit followed by the total unit count;
`hashes(n)`, the hash of the n-unit window at each position; and `cut`, which extracts the text of
unit ranges. Hashes of windows that cross a text boundary are invalid, and callers must skip them.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import (
    binary_array,
    byte_buffers,
    mix64,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    sequence_hashes,
)

LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | (data - np.uint8(9) < 5)


def window_start_mask(bounds: np.ndarray, length: int) -> np.ndarray:
    """Mark the start positions where a window of `length` units fits within a single text."""
    sizes = np.diff(bounds)
    tail_lengths = np.minimum(sizes, length - 1)
    mask = np.ones(bounds[-1], bool)
    mask[concat_ranges(bounds[1:] - tail_lengths, tail_lengths)] = False
    return mask


class ByteView:
    def __init__(self, texts: pa.Array):
        self.data, self.bounds = byte_buffers(texts)

    def hashes(self, length: int) -> np.ndarray:
        chunk_size = min(length, 8)
        chunks = sliding_uint64(self.data)[: max(len(self.data) - chunk_size + 1, 0)]
        return sequence_hashes(
            mix64(chunks & LOW_BYTE_MASKS[chunk_size]), length, chunk_size
        )

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        return _gather_slices(self.data, starts, lengths)


class Words:
    def __init__(self, texts: pa.Array, fold_case: bool = False):
        data, offsets = byte_buffers(texts)
        self.data = (
            data | (data - np.uint8(65) < 26) * np.uint8(32) if fold_case else data
        )
        in_word = np.zeros(len(data) + 2, bool)
        in_word[1:-1] = ~is_space(data)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_boundary = prev_in_word != next_in_word
        is_boundary[offsets] = True
        self.starts = np.flatnonzero(is_boundary & next_in_word)
        self.ends = np.flatnonzero(is_boundary & prev_in_word)
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self, length: int) -> np.ndarray:
        return sequence_hashes(self._word_hashes, length)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        byte_starts = self.starts[starts]
        return _gather_slices(
            self.data, byte_starts, self.ends[starts + lengths - 1] - byte_starts
        )

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        """Sum each word's 8-byte chunk hashes, salting each with its distance to the word's end."""
        n_chunks = (self.ends - self.starts + 7) // 8
        offsets = lengths_to_offsets(n_chunks)
        positions = np.repeat(self.starts - 8 * offsets[:-1], n_chunks) + 8 * np.arange(
            offsets[-1]
        )
        remaining = np.repeat(self.ends, n_chunks) - positions
        chunks = (
            sliding_uint64(self.data)[positions]
            & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        prefix_sums = np.zeros(len(positions) + 1, np.uint64)
        np.cumsum(mix64(mix64(chunks) + remaining.view(np.uint64)), out=prefix_sums[1:])
        return np.diff(prefix_sums[offsets])


def _gather_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return binary_array(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )
