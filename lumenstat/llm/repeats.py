"""Removal of long word passages that documents share, for any way of finding anchors.

An anchor is a place in a text that its surrounding words alone select.  Whoever chooses
anchors must see to it that every window of ``WINDOW`` words holds at least one, chosen
by the words of that window.  Two copies of a window then have an anchor with the same
key, so only windows around keys that occur in several documents need to be compared:

1. each text sends the keys of its anchors, which meet by key;
2. texts with shared anchors send the hashes of the windows around them, which meet too,
   and every window that a smaller ``doc_id`` has as well is marked;
3. the words under marked windows are removed.

Before either meeting each task settles what it can by itself.  So a passage that a third
of the documents hold sends one row per task and not one per document.  Only texts with
something to compare or to remove are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.llm.common import Stage, likely, mark_likely, text_chunks
from lumenstat.llm.words import Words, mix

#: Words of the shortest passage that counts as repeated.
WINDOW = 50

#: Rows that a task gathers before it settles them.
GATHERED = 400_000

#: Keys, first words and word counts of the anchors in a slice of texts.
Anchors = Callable[[Words, int], tuple[np.ndarray, np.ndarray, np.ndarray]]

_ROWS = "key long, mark int, doc_id long, start int, stop int, known boolean"
_WINDOWS = "key long, mark int, doc_id long, spans array<struct<start:int,stop:int>>, known boolean"


def _rows(key: np.ndarray, mark: np.ndarray, doc: np.ndarray, start: np.ndarray, stop: np.ndarray,
          known: bool) -> pa.RecordBatch:
    return pa.record_batch([pa.array(key.view(np.int64)), pa.array(mark.astype(np.int32)), pa.array(doc),
                            pa.array(start.astype(np.int32)), pa.array(stop.astype(np.int32)),
                            pa.array(np.full(len(key), known))],
                           ["key", "mark", "doc_id", "start", "stop", "known"])


def _settled(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> pa.RecordBatch:
    """Rows whose answer is known: a key of their own lets them pass the meeting."""
    key = mix(doc.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + start.astype(np.uint64), 7)
    return _rows(key, np.full(len(key), -1), doc, start, stop, True)


def _window_rows(key: np.ndarray, mark: np.ndarray, doc: np.ndarray, start: np.ndarray, known: bool) -> pa.RecordBatch:
    """One row for adjacent windows of equal key, mark and document, with the ranges of their first words.

    A line that a text repeats over and over so stays one row.
    """
    other = (np.diff(key) != 0) | (np.diff(mark) != 0) | (np.diff(doc) != 0)
    row = np.flatnonzero(np.append(True, other)[:len(key)])
    new = np.flatnonzero(np.append(True, other | (np.diff(start) != 1))[:len(key)])
    stop = start[np.append(new[1:], len(start))[:len(new)] - 1] + 1
    spans = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (start[new], stop)], ["start", "stop"])
    return pa.record_batch(
        [pa.array(key[row].view(np.int64)), pa.array(mark[row].astype(np.int32)), pa.array(doc[row]),
         pa.ListArray.from_arrays(pa.array(np.append(np.searchsorted(new, row), len(new)), pa.int32()), spans),
         pa.array(np.full(len(row), known))], ["key", "mark", "doc_id", "spans", "known"])


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorting order by keys, then the last one; and the group number of each sorted row."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    for key in keys[:-1]:
        new[1:] |= key[order[1:]] != key[order[:-1]]
    return order, np.cumsum(new)


def _gather(parts: Iterator[tuple[np.ndarray, ...]]) -> Iterator[list[np.ndarray]]:
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= GATHERED:
            yield [np.concatenate(c) for c in zip(*held, strict=True)]
            held, size = [], 0
    if size:
        yield [np.concatenate(c) for c in zip(*held, strict=True)]


def shared_anchors(texts: DataFrame, anchors: Anchors, window: int = WINDOW) -> DataFrame:
    """Anchors whose key occurs in more than one document: ``(doc_id, start, stop)`` in words.

    Every window that starts from ``stop - window`` to ``start`` holds such an anchor.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch, part in text_chunks(batches):
            words = Words(part)
            key, start, width = anchors(words, window)
            owner = np.searchsorted(words.bounds, start, "right") - 1
            start = start - words.bounds[owner]
            yield key, batch.column("doc_id").to_numpy()[owner], start, start + width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, doc, start, stop in _gather(found(batches)):
            order = np.lexsort((start, doc, key))
            key, doc, start, stop = key[order], doc[order], start[order], stop[order]
            # Close equal anchors of a document become one: later first word, earlier end.
            new = np.flatnonzero(np.append(True, (np.diff(key) != 0) | (np.diff(doc) != 0)
                                           | (start[1:] - start[:-1] > window - (stop - start)[:-1])))
            key, doc, start, stop = key[new], doc[new], start[np.append(new[1:], len(start)) - 1], stop[new]
            group = np.cumsum(np.diff(key, prepend=key[0]) != 0)
            first = np.flatnonzero(np.diff(group, prepend=-1))
            last = np.append(first[1:], len(group)) - 1
            shared = doc[first] != doc[last]
            here = shared[group]
            alone = ~here
            yield _rows(key[alone], np.zeros(alone.sum()), doc[alone], start[alone], stop[alone], False)
            yield _settled(doc[here], start[here], stop[here])
            # One row tells other tasks that the key is shared.
            one = first[shared]
            yield _rows(key[one], np.zeros(len(one)), doc[one], start[one], np.zeros(len(one)), True)

    same = Window.partitionBy("key")
    return (texts.mapInArrow(run, _ROWS)
            .withColumn("shared", F.max("known").over(same) | (F.max("doc_id").over(same) > F.min("doc_id").over(same)))
            .where("shared and stop > 0").select("doc_id", "start", "stop"))


def repeated_windows(texts: DataFrame, shared: DataFrame, window: int = WINDOW) -> DataFrame:
    """Windows that also start in a document with a smaller ``doc_id``.

    ``shared`` says where to look.  Returns ``(doc_id, spans)`` with ranges of first words.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        for batch, part in text_chunks(batches):
            words = Words(part)
            marks = batch.column("marks")
            owner = np.repeat(np.arange(len(batch)), pa.compute.list_value_length(marks).to_numpy())
            flat = marks.flatten()
            start, stop = (flat.field(i).to_numpy() + words.bounds[owner] for i in (0, 1))
            low = np.maximum(stop - window, words.bounds[owner])
            high = np.minimum(start, words.bounds[owner + 1] - window) + 1
            fits = low < high
            at = _covered(len(words.hashes), low[fits], high[fits])
            key = words.grams(at, window)
            mark = words.grams(at, window, seed=1) >> np.uint64(33)
            owner = np.searchsorted(words.bounds, at, "right") - 1
            yield key, mark, batch.column("doc_id").to_numpy()[owner], at - words.bounds[owner]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, mark, doc, start in _gather(found(batches)):
            order, group = _groups(key, mark, doc)
            key, mark, doc, start = key[order], mark[order], doc[order], start[order]
            least = doc[np.flatnonzero(np.diff(group, prepend=-1))][group]
            first = doc == least
            yield _window_rows(key[first], mark[first], doc[first], start[first], False)
            # The answer for the others is known: a key for each document lets them pass the meeting.
            doc, start = doc[~first], start[~first]
            order = np.lexsort((start, doc))
            doc, start = doc[order], start[order]
            yield _window_rows(mix(doc.view(np.uint64), 7), np.full(len(doc), -1), doc, start, True)

    by_doc = shared.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("marks"))
    same = Window.partitionBy("key", "mark")
    return (likely(texts, shared.select("doc_id")).join(by_doc, "doc_id")
            .mapInArrow(run, _WINDOWS)
            .withColumn("least", F.min("doc_id").over(same))
            .where("known or doc_id > least").select("doc_id", "spans"))


def _covered(n: int, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Positions below ``n`` inside any of the ranges."""
    return np.flatnonzero(np.cumsum(np.bincount(low, minlength=n + 1) - np.bincount(high, minlength=n + 1))[:n])


def remove_repeats(docs: DataFrame, stage: Stage, anchors: Anchors, window: int = WINDOW) -> DataFrame:
    """Remove every word under a window that a document with a smaller ``doc_id`` has too.

    Windows are judged on the input, so a passage that several documents share stays in
    the first of them; repeats inside one document stay.  Returns for each row of
    ``docs``: ``row`` (all its columns), ``n_words``, ``n_removed`` and ``kept``, the
    remaining words joined by one space.  Null and empty texts have no words.  Rows
    without ``doc_id`` are left out.
    """
    docs = docs.where("doc_id is not null")
    texts = docs.select("doc_id", "text")
    shared = stage(shared_anchors(texts, anchors, window), "shared")
    spans = stage(repeated_windows(texts, shared, window), "spans")
    by_doc = spans.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    rows = mark_likely(rows, spans.select("doc_id"))
    some = rows.where("likely").join(by_doc, "doc_id", "left").select("row", "spans")
    none = rows.where("not likely").select("row", F.lit(None).cast(by_doc.schema["spans"].dataType).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in text_chunks(batches, "row.text"):
            total, removed, kept = [], [], []
            for text, spans in zip(part, batch.column("spans"), strict=True):
                words = text.split()
                total.append(len(words))
                if spans.is_valid:
                    low, high = (spans.values.field(i).to_numpy() for i in (0, 1))
                    stay = np.ones(len(words), bool)
                    stay[_covered(len(words), low, high + window - 1)] = False
                    words = list(compress(words, stay.tolist()))
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch.column("row"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  ["row", "n_words", "n_removed", "kept"])

    row = some.schema["row"].dataType.simpleString()
    return some.unionByName(none).mapInArrow(run, f"row {row}, n_words long, n_removed long, kept string")


def digests(removed: DataFrame) -> DataFrame:
    """Word counts and the digest of what is left of each document."""
    return removed.select("row.doc_id", "n_words", "n_removed",
                          F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
