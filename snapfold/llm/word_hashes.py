"""Hashes of word sequences, worked out for many texts at once.

A word is a run of bytes between ASCII white space.  Each distinct word has a
pseudo-random 64-bit value; a stretch of words has the polynomial of its
values, modulo 2 to the 64th, whatever its place in the text.
"""

from __future__ import annotations

import numpy as np
import xxhash

#: Odd bases, so that they have inverses; 3 modulo 8, so that powers differ in their low bits.
BASES = (0x9E3779B97F4A7C1B, 0xC2B2AE3D27D4EB4B)


class WordValues(dict):
    """The value of each word, kept for words that come again."""

    LIMIT = 1 << 18

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.LIMIT:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values, so that every bit depends on all others."""
    x = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers_of(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base``, from the zeroth."""
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def stretch_hashes(values: np.ndarray, length: int, base: int = BASES[0]) -> np.ndarray:
    """The hash of every stretch of ``length`` values, by its first place."""
    n = len(values) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers, back = powers_of(base, len(values)), powers_of(pow(base, -1, 1 << 64), n)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(values * powers, dtype=np.uint64)))
    return (sums[length:] - sums[:n]) * back


def lowest_of_next(values: np.ndarray, count: int) -> np.ndarray:
    """The smallest of every ``count`` consecutive values, by the first one's place."""
    have, out = 1, values
    while have < count:
        step = min(have, count - have)
        out = np.minimum(out[: len(out) - step], out[step:])
        have += step
    return out
