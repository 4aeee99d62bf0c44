"""Substring de-duplication by recompression.

Texts are rewritten in rounds.  First every run of equal words gets a name.  Each round
then names every pair whose first symbol is a head and whose second is a tail, as drawn
by a hash of the symbol and the round.  A name is a hash of what it stands for, so all tasks give
equal substrings the same names without asking each other.  Symbols near the edge of a
repeat may differ, those inside agree; each symbol therefore carries the range of words
that decided it.  A window's anchor is the longest symbol decided inside the window (the one
with the smallest name, if there are several) on the highest level that has any.  Words
themselves are the lowest level, so there always is one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lumenstat.llm.common import Stage
from lumenstat.llm.repeats import digests, remove_repeats
from lumenstat.llm.words import Words, least_in, mix
from lumenstat.sources.tables import read_table

#: Rounds of naming; a round shortens ordinary text by a quarter.
ROUNDS = 6


class Level:
    """Symbols of one level: name, first word, end, and the words ``[left, right)`` that decide it.

    ``text`` is the text that a symbol is in, ``low`` and ``high`` lie just outside it:
    what the edge of a text decides is decided by no window.
    """

    def __init__(self, name, start, end, left, right, text, low, high) -> None:
        self.name, self.start, self.end, self.left, self.right = name, start, end, left, right
        self.text, self.low, self.high = text, low, high

    def neighbours(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether the next symbol is in the same text; left of the previous one; right of the next one."""
        joined = np.append(self.text[1:] == self.text[:-1], False)[:len(self.text)]
        before = np.where(np.roll(joined, 1), np.roll(self.left, 1), self.low[self.text])
        after = np.where(joined, np.roll(self.right, -1), self.high[self.text])
        return joined, before, after

    def runs(self) -> Level:
        """Name every run of equal symbols."""
        joined, before, after = self.neighbours()
        ends = np.flatnonzero(~(joined & (self.name == np.roll(self.name, -1))))
        first = np.append(0, ends[:-1] + 1)[:len(ends)]
        count = (ends - first + 1).astype(np.uint64)
        name = self.name[first]
        name = np.where(count > 1, mix(name + mix(count, 11), 12), name)
        return Level(name, self.start[first], self.end[ends], before[first], after[ends],
                     self.text[first], self.low, self.high)

    def pairs(self, turn: int) -> Level:
        """Name every pair of a head and a tail."""
        joined, before, after = self.neighbours()
        tail = (mix(self.name, 100 + turn) & np.uint64(1)).astype(bool)
        opens = joined & ~tail & np.roll(tail, -1)
        closes = np.roll(opens, 1)
        name = np.where(opens, mix(self.name + mix(np.roll(self.name, -1), 21), 22), self.name)
        end = np.where(opens, np.roll(self.end, -1), self.end)
        # A head alone looked at the next symbol, a tail alone at the previous one.
        left = np.where(tail, before, self.left)
        right = np.where(opens, np.roll(self.right, -1), np.where(tail, self.right, after))
        stays = ~closes
        return Level(name[stays], self.start[stays], end[stays], left[stays], right[stays],
                     self.text[stays], self.low, self.high)


def symbol_anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every window, the longest symbol decided inside it on the highest level that has one."""
    at = np.arange(len(words.hashes))
    levels = [Level(words.hashes, at, at + 1, at, at + 1, words.owner, words.bounds[:-1] - 1, words.bounds[1:] + 1)]
    open_ = words.starts(window)
    if not len(open_):
        return words.hashes[:0], at[:0], at[:0]
    for turn in range(ROUNDS):
        levels.append((levels[-1] if turn else levels[-1].runs()).pairs(turn))
    found = []
    for height in range(ROUNDS, -1, -1):
        level = levels[height]
        low = np.searchsorted(level.left, open_)
        high = np.searchsorted(level.right, open_ + window, "right")
        inside = low < high
        name, length = mix(level.name, 200 + height), level.end - level.start
        rank = (63 - np.minimum(length, 63)).astype(np.uint64) << np.uint64(58) | name >> np.uint64(6)
        chosen = np.unique(least_in(rank, low[inside], high[inside]))
        found.append((name[chosen], level.start[chosen], length[chosen]))
        open_ = open_[~inside]
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def remove_repeated_passages(docs: DataFrame, stage: Stage) -> DataFrame:
    """See :func:`lumenstat.llm.repeats.remove_repeats`."""
    return remove_repeats(docs, stage, symbol_anchors)


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, removed words and digest of what is left for every document."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return digests(remove_repeated_passages(docs, Stage(spark, "substring-dedup")))
