"""Suffix array construction by induced sorting (SA-IS), and permuted LCP arrays.

Implements the algorithms of Nong, Zhang and Chan (2009) and Karkkainen, Manzini and Puglisi (2009),
vectorized in blocks with numpy.
"""

from __future__ import annotations

import numpy as np

from touchline.llm.arrays import (
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)

_PENDING = -1
# Blocks below _MIN_BLOCK do not justify the numpy overhead, so a scalar loop handles the next
# _SINGLE_STEPS slots instead.
_MIN_BLOCK, _SINGLE_STEPS = 48, 192


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of a byte string's suffixes in lexicographic order."""
    symbols = np.zeros(len(text) + 1, np.uint16)
    symbols[:-1] = text + np.uint16(1)
    return _sort_suffixes(symbols)[1:]


def permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix length with its sorted predecessor, in text order.

    If the same byte precedes both suffixes, the value is one less than at the previous position.
    Only the remaining (irreducible) values are computed by direct comparison.
    """
    size = len(text)
    previous = np.empty(size, np.int64)
    previous[suffixes] = np.append(size, suffixes)[:-1]
    is_irreducible = (np.roll(text, 1) != text[previous - 1]) | (previous == 0)
    is_irreducible[:1] = True
    positions = np.flatnonzero(is_irreducible)
    match_ends = np.zeros(size, np.int64)
    match_ends[positions] = positions + _match_lengths(
        text, positions, previous[positions]
    )
    return np.maximum.accumulate(match_ends) - np.arange(size)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of `symbols`, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    # A suffix is S-type if it sorts before the next one. A run of equal symbols shares one type.
    starts, lengths = find_runs(symbols)
    values = symbols[starts]
    is_s_type = np.repeat(np.append(values[:-1] < values[1:], True), lengths)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_starts = np.flatnonzero(is_lms)

    induce = _InducedSorter(symbols, is_s_type)
    first_pass = induce(lms_starts[symbols[lms_starts].argsort(kind="stable")])
    order = is_lms.cumsum(dtype=np.int32)[first_pass.compress(is_lms[first_pass])] - 1
    names = _name_substrings(symbols, lms_starts, order)
    if names.max() < len(names) - 1:
        order = _sort_suffixes(names)
    return induce(lms_starts[order])


def _name_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the leftmost S-type (LMS) substrings, given their sorted `order`."""
    starts = lms_starts[order]
    lengths = np.diff(lms_starts, append=lms_starts[-1])[order] + 1
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    curr, prev = (
        symbols[concat_ranges(starts[idx], lengths[idx])]
        for idx in (candidates, candidates - 1)
    )
    is_new = np.ones(len(order), bool)
    is_new[candidates] = np.logical_or.reduceat(
        curr != prev, lengths_to_offsets(lengths[candidates])[:-1]
    )
    names = np.empty(len(order), np.min_scalar_type(np.count_nonzero(is_new)))
    names[order] = is_new.cumsum() - 1
    return names


class _InducedSorter:
    """Induces the order of all suffixes from the order of the LMS suffixes.

    Each symbol's bucket holds its L-type suffixes, then its S-type suffixes. A left-to-right scan
    places the L-type predecessors, and a right-to-left scan places the S-type predecessors.
    """

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray):
        sizes = np.bincount(
            symbols * np.int64(2) + is_s_type, minlength=2 * int(symbols.max()) + 2
        )
        self._symbols = symbols
        self._buckets = lengths_to_offsets(sizes)[::2]
        self._holds_smaller = np.repeat(np.arange(len(sizes)) % 2 == 1, sizes)
        self._larger_before = np.roll(symbols * ~is_s_type, 1)
        self._smaller_before = np.roll(symbols * is_s_type, 1)

    def __call__(self, seeds: np.ndarray) -> np.ndarray:
        slots = np.where(self._holds_smaller, 0, _PENDING)
        run_starts, counts = find_runs(seed_symbols := self._symbols[seeds])
        slots[
            concat_ranges(self._buckets[1:][seed_symbols[run_starts]] - counts, counts)
        ] = seeds
        _scan(slots, self._larger_before, self._buckets[:-1].copy())

        reversed_slots = np.where(self._holds_smaller[::-1], _PENDING, slots[::-1])
        reversed_slots[-1] = slots[0]
        _scan(reversed_slots, self._smaller_before, len(slots) - self._buckets[1:])
        return reversed_slots[::-1]


def _scan(slots: np.ndarray, prev_bucket: np.ndarray, next_free: np.ndarray) -> None:
    """Scan `slots` in order, writing suffix - 1 to the next free slot of `prev_bucket[suffix]`.

    Bucket 0 means there is nothing to induce. Slots before the first pending slot are final, so
    they are processed as one block.
    """
    cursor, look_ahead = 0, 1024
    slots_view, prev_bucket_view, next_free_view = map(
        memoryview, (slots, prev_bucket, next_free)
    )
    while cursor < len(slots):
        block = slots[cursor : cursor + look_ahead]
        if block[stop := block.argmin()] == _PENDING:
            block = block[:stop]
        look_ahead = 2 * len(block) + 1024
        if len(block) < _MIN_BLOCK:
            for suffix in slots_view[cursor : cursor + _SINGLE_STEPS]:
                if bucket := prev_bucket_view[suffix]:
                    slots_view[next_free_view[bucket]] = suffix - 1
                    next_free_view[bucket] += 1
            cursor += _SINGLE_STEPS
            continue
        buckets = prev_bucket[block]
        inducing = np.flatnonzero(buckets != 0)
        inducing = inducing[buckets[inducing].argsort(kind="stable")]
        run_starts, counts = find_runs(buckets := buckets[inducing])
        target_buckets = buckets[run_starts].astype(np.int64)
        slots[concat_ranges(next_free[target_buckets], counts)] = block[inducing] - 1
        next_free[target_buckets] += counts
        cursor += len(block)


def _match_lengths(text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for each pair of positions, comparing in growing chunks."""
    chunks = sliding_uint64(text)
    limit = len(text) - np.maximum(left, right)
    matched = np.zeros(len(left), np.int64)
    active = np.arange(len(left))
    width = 1
    while len(active):
        offsets = matched[active, None] + 8 * np.arange(width)
        left_chunks = chunks[np.minimum(left[active, None] + offsets, len(text))]
        right_chunks = chunks[np.minimum(right[active, None] + offsets, len(text))]
        is_mismatch = (left_chunks ^ right_chunks).view(np.uint8) != 0
        first_mismatch = is_mismatch.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | is_mismatch[:, 0]
        matched[active] += np.where(has_mismatch, first_mismatch, 8 * width)
        active = active[~has_mismatch & (matched[active] < limit[active])]
        width = min(2 * width, len(text) // (len(active) + 1) + 1)
    return np.minimum(matched, limit)
