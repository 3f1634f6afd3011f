"""A wavelet matrix (Claude, Navarro and Ordonez, 2015) over token ids.

Codes are assigned by descending token frequency, so the high bits are mostly zero and the planes
compress well. Plane 0 holds the most significant bit of every code. Each subsequent plane holds the
next bit, after the tokens are stably partitioned by the previous plane, zeros first.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# The rank directory stores one count per block of this many 64-bit words, a 6% space overhead.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
_LOW_BIT_MASKS = np.array([2**n_bits - 1 for n_bits in range(65)], np.uint64)


class BitPlane(NamedTuple):
    """A bit vector of `length` bits in word blocks, with the count of ones before each block."""

    length: int
    blocks: np.ndarray
    directory: np.ndarray

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        blocks = np.zeros((len(bits) // _BLOCK_BITS + 1, _BLOCK_WORDS), "<u8")
        packed = np.packbits(bits, bitorder="little")
        blocks.view(np.uint8).ravel()[: len(packed)] = packed
        popcounts = np.bitwise_count(blocks).sum(axis=1)
        return cls(len(bits), blocks, (popcounts.cumsum() - popcounts).astype("<u4"))

    def bits(self) -> np.ndarray:
        packed = self.blocks.view(np.uint8)
        return np.unpackbits(packed, count=self.length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return self.blocks.view(np.uint8).ravel()[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `bit` before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        masks = _LOW_BIT_MASKS[
            np.clip(offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        ]
        n_ones = np.bitwise_count(self.blocks[block] & masks).sum(
            axis=1, dtype=np.int64
        )
        n_ones += self.directory[block]
        return np.where(bit, n_ones, positions - n_ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of `bit` with the given 0-based ranks."""
        starts = _BLOCK_BITS * np.arange(len(self.directory))
        block_ranks = self.directory if bit else starts - self.directory
        positions = starts[np.searchsorted(block_ranks, ranks, "right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def down(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions holding `bit` in this plane to their positions in the next plane."""
        return self.rank(bit, positions) + bit * self._zeros()

    def up(self, bit: int, positions: np.ndarray) -> np.ndarray:
        return self.select(bit, positions - bit * self._zeros())

    def _zeros(self) -> int:
        return int(self.rank(0, np.array([self.length]))[0])


class WaveletMatrix(NamedTuple):
    """A token sequence supporting access, rank and select. `alphabet` maps codes to token ids."""

    alphabet: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(tokens)
        by_frequency = np.argsort(-counts, kind="stable")
        size = int(np.count_nonzero(counts))
        codes = by_frequency.argsort().astype(np.min_scalar_type(size)).take(tokens)
        planes = []
        for shift in reversed(range(max(size - 1, 1).bit_length())):
            bits = codes & (1 << shift) != 0
            planes.append(BitPlane.of(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(by_frequency[:size].astype("<u4"), planes)

    @classmethod
    def from_bytes(
        cls, length: int, alphabet: bytes, planes: bytes, directories: bytes
    ) -> WaveletMatrix:
        n_blocks = length // _BLOCK_BITS + 1
        blocks = np.frombuffer(planes, "<u8").reshape(-1, n_blocks, _BLOCK_WORDS)
        parts = zip(blocks, np.frombuffer(directories, "<u4").reshape(-1, n_blocks))
        return cls(
            np.frombuffer(alphabet, "<u4"), [BitPlane(length, *part) for part in parts]
        )

    def to_bytes(self) -> dict[str, bytes]:
        return {
            "alphabet": self.alphabet.tobytes(),
            "planes": b"".join(plane.blocks.tobytes() for plane in self.planes),
            "directories": b"".join(plane.directory.tobytes() for plane in self.planes),
        }

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting the stable partitions, last plane first."""
        codes = np.zeros(self.planes[0].length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits()
            partitioned = codes
            codes = np.empty_like(codes)
            zero_positions = np.flatnonzero(~bits)
            codes[zero_positions] = partitioned[: len(zero_positions)]
            codes[np.flatnonzero(bits)] = partitioned[len(zero_positions) :] | (
                1 << shift
            )
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.down(bits, positions)
        return self.alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of `token` before each position."""
        if token not in self.alphabet:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._descend(token, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def select(self, token: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of `token` for each 0-based rank. The occurrences must exist."""
        positions = self._descend(token, np.zeros(1, np.int64)) + ranks
        for plane, bit in reversed(self._path(token)):
            positions = plane.up(bit, positions)
        return positions

    def _path(self, token: int) -> list[tuple[BitPlane, int]]:
        code = (self.alphabet == token).argmax()
        return list(zip(self.planes, map(int, f"{code:0{len(self.planes)}b}")))

    def _descend(self, token: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token):
            positions = plane.down(bit, positions)
        return positions
