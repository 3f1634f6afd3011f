"""Small numpy and Arrow idioms for the work inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# 2^64 over the golden ratio, and a multiplier of SplitMix64.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_SCRAMBLER = np.uint64(0xBF58476D1CE4E5B9)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values, one to one."""
    mixed = values * _GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed *= _SCRAMBLER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def sequence_hashes(hashes: np.ndarray, length: int, covered: int = 1) -> np.ndarray:
    """A hash of the `length` items from each position on, given hashes of `covered` items."""
    while covered < length:
        step = min(covered, length - covered)
        longer = hashes[:-step] * _SCRAMBLER
        longer ^= longer >> np.uint64(31)
        longer += hashes[step:]
        hashes, covered = longer, covered + step
    return hashes


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the `width` values from each position on."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths start when laid end to end, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `arange(start, start + length)` for each pair."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and each one that differs from the row before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs of True."""
    starts, lengths = find_runs(flags)
    return starts[flags[starts]], lengths[flags[starts]]


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, the end included, as one zero-padded number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def byte_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and their offsets in them."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The pieces of `data` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_batches(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Slices with about `size` bytes in the column `text`; a longer text stays whole."""
    for batch in batches:
        starts, _ = find_runs(byte_buffers(batch["text"])[1][:-1] // size)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
