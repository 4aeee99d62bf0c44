"""Words of texts and their hashes, computed on whole buffers instead of word by word.

A word is a maximal run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``.
Its hash adds up a scrambled number for each byte and its place.  Runs of words are hashed
by joining the hashes of shorter runs, and scrambled after each step, so no regular pattern
of letters or words makes two different ones alike.
"""

from __future__ import annotations

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection for each seed)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def part_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of ``values[start:end]`` for parts that are not empty; made for parts that don't overlap."""
    size = ends - starts
    first = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(first, size)
    picked = values[place + np.repeat(starts, size)].astype(np.uint64)
    sums = mix(picked + (place.astype(np.uint64) << np.uint64(8)), seed)
    return mix(np.add.reduceat(sums, first), seed) if len(first) else sums


def run_hashes(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of the ``width`` values from each place on that has as many."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    odd, size, done = np.uint64(0x9E3779B97F4A7C15), 1, 0
    found = np.zeros(n, np.uint64)
    while True:
        if width & size:
            found = mix(found * odd + values[done:done + n], seed)
            done += size
        if done == width:
            return found
        values = mix(values[:-size] * odd + values[size:], seed)          # runs of twice the size
        size *= 2


class Words:
    """Word hashes of a slice of texts.

    ``hashes`` holds the words of all texts in order; text ``i`` has those from
    ``bounds[i]`` to ``bounds[i + 1]``.  In ``data`` a word lies from ``starts_at`` to ``ends``.
    """

    def __init__(self, texts: list[bytes], lower: bool = False) -> None:
        data = np.frombuffer(b"\n".join(texts), np.uint8)
        data = _LOWER[data] if lower else data
        space = np.ones(len(data) + 2, np.int8)
        space[1:-1] = _SPACE[data]
        edge = np.diff(space)
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        self.bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
        self.hashes = part_hashes(data, starts, ends)
        self.data, self.starts_at, self.ends = data, starts, ends

    @property
    def owner(self) -> np.ndarray:
        """Position of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def starts(self, width: int) -> np.ndarray:
        """Where the runs of ``width`` words within one text start."""
        at = np.arange(max(0, len(self.hashes) - width + 1))
        return at[self.bounds[self.owner[at] + 1] - at >= width]

    def grams(self, starts: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
        """Hashes of ``width`` words from each start."""
        return run_hashes(self.hashes, width, seed)[starts]


def least_in(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Position of the smallest of ``values[low:high]`` for each range, the first one of equals.

    Works through ranges by the power of two that two overlapping halves of them have.
    """
    found = np.empty(len(low), np.int64)
    power = np.frexp((high - low).astype(np.float64))[1] - 1
    where = np.arange(len(values))
    for k in range(int(power.max(initial=-1)) + 1):
        if k:
            half = 1 << (k - 1)
            a, b = where[:-half], where[half:]
            where = np.where(values[b] < values[a], b, a)
        at = np.flatnonzero(power == k)
        a, b = where[low[at]], where[high[at] - (1 << k)]
        found[at] = np.where(values[b] < values[a], b, a)
    return found
