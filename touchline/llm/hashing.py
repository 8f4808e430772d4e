"""Vectorised 64-bit hashing of spans, words and word patterns."""

import unicodedata
from collections.abc import Iterable, Sequence

import numpy as np

_BASE = 0x9E3779B97F4A7C15

# Lookup table of letter, mark and digit code points. Covers only the first four Unicode planes;
# higher planes are assumed to contain no word characters.
_IS_WORD_CHAR = np.array(
    [unicodedata.category(chr(code))[0] in "LMN" for code in range(0x40000)]
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that each input bit affects all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def odd_constants(count: int, family: int = 0) -> np.ndarray:
    """Return deterministic pseudorandom odd multipliers, distinct for each hash family."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) + np.uint64(family << 32)
    ) | np.uint64(1)


class RollingHash:
    """Position-independent polynomial hash of any span of a sequence, in constant time per span."""

    def __init__(self, symbols: np.ndarray):
        powers = np.full(len(symbols) + 1, _BASE, np.uint64).cumprod()
        self._sums = np.zeros_like(powers)
        np.cumsum(symbols * powers[:-1], out=self._sums[1:])
        self._inverses = powers[::-1] * np.uint64(pow(_BASE, -len(symbols), 1 << 64))

    def of(self, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
        """Return the hash of each half-open span `[start, stop)`."""
        return (self._sums[stops] - self._sums[starts]) * self._inverses[starts]


def code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def word_hashes(texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the offsets that delimit each text within it.

    A word is a lowercased run of letters, marks and digits, so case, whitespace and punctuation
    are ignored.
    """
    lowered = [text.lower() for text in texts]
    codes = code_points(" ".join(["", *lowered, ""]))
    boundaries = np.flatnonzero(np.diff(_IS_WORD_CHAR.take(codes, mode="clip"))) + 1
    starts, stops = boundaries[::2], boundaries[1::2]
    text_starts = np.cumsum([1, *(len(text) + 1 for text in lowered)])
    return mix64(RollingHash(codes).of(starts, stops)), np.searchsorted(
        starts, text_starts
    )


def pattern_hashes(
    words: np.ndarray, positions: Sequence[int], family: int = 0
) -> np.ndarray:
    """Hash the words at the relative `positions` for every start index where the pattern fits."""
    count = max(len(words) - max(positions), 0)
    hashes = np.zeros(count, np.uint64)
    for pos, multiplier in zip(positions, odd_constants(len(positions), family)):
        hashes += words[pos : pos + count] * multiplier
    return hashes
