"""Hashed word shingles of many texts at once.

Words are runs of anything but ASCII white space, with A-Z in lower case. A
text's shingles are its distinct runs of ``n`` words; a text of fewer words has
one shingle, all of them, and a text without words none. Shingles are 64-bit
hashes: two different ones among a document's few thousand practically never
share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

CHUNK_BYTES = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
MIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
IS_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * MIX[0]
    x = (x ^ (x >> np.uint64(27))) * MIX[1]
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Makes sorted arrays of shingle hashes; keeps the powers that word hashes need."""

    def __init__(self, n: int):
        self.n = n
        self._grow(CHUNK_BYTES)

    def _grow(self, length: int) -> None:
        self.powers = np.cumprod(np.full(length, BASE), dtype=np.uint64)
        self.inverses = np.cumprod(np.full(length, BASE_INVERSE), dtype=np.uint64)

    def sets(self, texts: Iterator[bytes]) -> Iterator[np.ndarray]:
        """For each UTF-8 text its sorted distinct shingles."""
        return map(np.unique, self.runs(texts))

    def runs(self, texts: Iterator[bytes]) -> Iterator[np.ndarray]:
        """For each UTF-8 text the hashes of its runs of ``n`` words, in order."""
        chunk, size = [], 0
        for text in texts:
            if chunk and size + len(text) > CHUNK_BYTES:
                yield from self._chunk(chunk)
                chunk, size = [], 0
            chunk.append(text)
            size += len(text) + 1
        if chunk:
            yield from self._chunk(chunk)

    def _chunk(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        data = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", np.uint8)
        if len(data) > len(self.powers):
            self._grow(len(data))
        space = IS_SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        # A word's hash is its polynomial, moved to where powers begin.
        sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[: len(data)], dtype=np.uint64)
        words = mixed((sums[ends - 1] - sums[starts - 1]) * self.inverses[starts])
        bounds = np.searchsorted(starts, np.cumsum([1] + [len(t) + 1 for t in texts]))
        runs = np.zeros(max(0, len(words) - self.n + 1), np.uint64)
        for i in range(self.n):
            runs = runs * BASE + words[i : len(words) - self.n + 1 + i] if len(runs) else runs
        runs = mixed(runs)
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= self.n:
                yield runs[first : last - self.n + 1]
            elif last > first:
                whole = np.array([last - first], np.uint64)
                for i in range(first, last):
                    whole = mixed(whole * BASE + words[i : i + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
