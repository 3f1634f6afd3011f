"""Heuristic labelling functions for text quality, and a label model that estimates their accuracy.

The label model follows Dawid and Skene (1979). It needs no ground truth but relies on overlapping
labelling functions, so each kind of junk should trigger several of them.
"""

from __future__ import annotations

import math
import string
import zlib
from collections.abc import Callable
from operator import eq
from typing import NamedTuple

import numpy as np

JUNK, ABSTAIN, GOOD = range(3)
# Ratios computed over fewer words than this are too noisy to label a text as junk.
MIN_WORDS = 20

_LETTERS = string.ascii_letters.encode() + bytes(range(128, 256))
_CAPITALS = string.ascii_uppercase.encode()
_PROSE_PUNCTUATION = b""".,;:?'"()-"""
_SYMBOLS = string.punctuation.encode().translate(None, _PROSE_PUNCTUATION)
_WHITESPACE = string.whitespace.encode()
_SENTENCE_ENDS = tuple(mark.encode() for mark in """.!?"')…”»。！？""")

# Priors that anchor the junk and good classes: a pseudo-count of texts per class, and each class's
# probabilities of junk, abstain and good votes.
_PRIOR_TEXTS = 20
_PRIOR_VOTES = np.array([[0.4, 0.1, 0.5], [0.01, 0.09, 0.9]])


class _TextStats:
    def __init__(self, raw: bytes):
        self.raw, self.words = raw, raw.split()
        self.lines = [line for line in map(bytes.strip, raw.splitlines()) if line]
        self.visible = raw.translate(None, _WHITESPACE)

    def share_of(self, characters: bytes) -> float:
        return 1 - len(self.visible.translate(None, characters)) / len(self.visible)

    def odd_words(self) -> float:
        return len(
            self.raw.translate(None, _LETTERS + _PROSE_PUNCTUATION).split()
        ) / len(self.words)

    def stutter(self) -> float:
        return sum(map(eq, self.words, self.words[1:])) / len(self.words)

    def repeated_phrases(self) -> float:
        trigrams = set(zip(self.words, self.words[1:], self.words[2:]))
        return 1 - (len(trigrams) + 2) / len(self.words)

    def narrow_vocabulary(self) -> float:
        return 1 - math.log1p(len(set(self.words))) / math.log1p(len(self.words))

    def repeated_lines(self) -> float:
        return 1 - len(set(self.lines)) / len(self.lines)

    def unfinished_lines(self) -> float:
        unterminated = (
            line for line in self.lines if not line.endswith(_SENTENCE_ENDS)
        )
        return sum(map(len, unterminated)) / len(self.raw)

    def compressibility(self) -> float:
        return 1 - len(zlib.compress(self.raw, 1)) / len(self.raw)


class LabellingFunction(NamedTuple):
    """Thresholds a metric: votes good below `good_below`, junk above `junk_above`, or abstains."""

    name: str
    measure: Callable[[_TextStats], float]
    good_below: float
    junk_above: float

    def vote(self, stats: _TextStats) -> int:
        value = self.measure(stats)
        if value > self.junk_above and len(stats.words) >= MIN_WORDS:
            return JUNK
        return GOOD if value < self.good_below else ABSTAIN


LABELLING_FUNCTIONS = (
    LabellingFunction("symbols", lambda stats: stats.share_of(_SYMBOLS), 0.02, 0.05),
    LabellingFunction(
        "few_letters", lambda stats: 1 - stats.share_of(_LETTERS), 0.07, 0.10
    ),
    LabellingFunction("shouting", lambda stats: stats.share_of(_CAPITALS), 0.10, 0.30),
    LabellingFunction("odd_words", _TextStats.odd_words, 0.08, 0.20),
    LabellingFunction("stutter", _TextStats.stutter, 0.05, 0.20),
    LabellingFunction("repeated_phrases", _TextStats.repeated_phrases, 0.20, 0.35),
    LabellingFunction("narrow_vocabulary", _TextStats.narrow_vocabulary, 0.14, 0.18),
    LabellingFunction("repeated_lines", _TextStats.repeated_lines, 0.25, 0.40),
    LabellingFunction("unfinished_lines", _TextStats.unfinished_lines, 0.15, 0.35),
    LabellingFunction("compressibility", _TextStats.compressibility, 0.62, 0.68),
)


def votes_on(raw: bytes) -> bytes:
    """Return one vote byte per labelling function. All votes are JUNK if the text has no words."""
    stats = _TextStats(raw)
    return bytes(lf.vote(stats) if stats.words else JUNK for lf in LABELLING_FUNCTIONS)


class LabelModel(NamedTuple):
    """Dawid-Skene label model.

    `shares[c]` is the prior of class c (0 = junk, 1 = good), and `rates[j, c, v]` is
    P(labelling function j votes v | c).
    """

    shares: np.ndarray
    rates: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, iterations: int = 100
    ) -> LabelModel:
        """Fit by expectation-maximisation, weighting each row of `votes` by `counts`."""
        one_hot = votes[:, :, None] == np.arange(3)
        model = cls(np.array([0.5, 0.5]), np.tile(_PRIOR_VOTES, (votes.shape[1], 1, 1)))
        for _ in range(iterations):
            p_good = model.probability_good(votes)
            weights = np.stack([1 - p_good, p_good]) * counts
            class_totals = weights.sum(axis=1) + _PRIOR_TEXTS
            vote_counts = (
                np.einsum("cn,njv->jcv", weights, one_hot) + _PRIOR_TEXTS * _PRIOR_VOTES
            )
            model = cls(
                class_totals / class_totals.sum(), vote_counts / class_totals[:, None]
            )
        return model

    def probability_good(self, votes: np.ndarray) -> np.ndarray:
        joint = self.shares * self.rates[np.arange(votes.shape[1]), :, votes].prod(
            axis=1
        )
        return joint[:, 1] / joint.sum(axis=1)

    def accuracies(self) -> np.ndarray:
        """Return each labelling function's estimated accuracy, excluding abstentions."""
        joint = self.rates * self.shares[:, None]
        return (joint[:, 0, JUNK] + joint[:, 1, GOOD]) / (
            1 - joint[:, :, ABSTAIN].sum(axis=1)
        )
