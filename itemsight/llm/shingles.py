"""Hashed word shingles of many texts at once."""

from __future__ import annotations

import numpy as np

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
_IS_WORD = np.ones(256, bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(max(n, 1), base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Shingler:
    """Distinct hashes of the runs of ``words`` consecutive words of texts.

    A-Z count as a-z.  A text with fewer words has its whole sequence as its
    one shingle; a text without words, or a null, has none.
    """

    def __init__(self, words: int):
        self.words = words
        self.up = self.down = powers(1, 1)

    def _word_hashes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash and start of every word."""
        if len(data) > len(self.up):
            self.up, self.down = powers(_BASE, 2 * len(data)), powers(pow(_BASE, -1, 2**64), 2 * len(data))
        inside = np.concatenate([[False], _IS_WORD[data], [False]])
        starts, ends = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(data.astype(np.uint64) + np.uint64(1)) * self.up[: len(data)])])
        return mix((sums[ends] - sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64)), starts

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """Sorted distinct hashes per text."""
        data = [(text or "").encode("utf-8", "replace").lower() + b"\n" for text in texts]
        borders = np.concatenate([[0], np.cumsum([len(x) for x in data])])
        hashes, starts = self._word_hashes(np.frombuffer(b"".join(data), np.uint8))
        first = np.searchsorted(starts, borders)
        k = self.words
        runs = np.zeros(max(len(hashes) - k + 1, 0), np.uint64)
        for i in range(k):
            runs = mix(runs + hashes[i : i + len(runs)] + np.uint64(i + 1))
        found = []
        for a, b in zip(first.tolist(), first[1:].tolist()):
            if b - a >= k:
                found.append(np.unique(runs[a : b - k + 1]))
            elif b > a:
                whole = np.zeros(1, np.uint64)
                for i in range(a, b):
                    whole = mix(whole + hashes[i : i + 1] + np.uint64(1000 + b - a))
                found.append(whole)
            else:
                found.append(hashes[:0])
        return found
