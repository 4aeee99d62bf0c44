"""Quality scores from random-indexing word vectors and a small network.

A word here is a run of letters, of digits or of other signs.  Every word has a fixed sparse
random vector, and its word vector is the sum of those of the words around it, over the
whole corpus.  Words are hashed into a table of fixed size, so the vectors take the same
memory for any corpus, and words that are too rare to have a telling vector do little harm.
A document is the mean of its words' vectors.  A network with one hidden layer turns that
into a probability, whose temperature is set on documents that the network did not learn from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.common import Stage, text_chunks
from lumenstat.llm.words import mix, part_hashes
from lumenstat.sources.tables import read_table

#: Rows of the table of word vectors, and the length of each.
SLOTS, SIZE = 1 << 15, 32

#: Entries of a random vector that are 1 or -1, and how far the words around a word reach.
ENTRIES, REACH = 2, 2

#: Units of the hidden layer.
HIDDEN = 16

#: Most labelled documents that are learnt from.
SAMPLE = 10_000

#: Score from which a text counts as good.
LIMIT = 0.3

#: Kind of each byte: 0 white space, 1 letters (and all beyond ASCII), 2 digits, 3 other signs.
_KIND = np.full(256, 3, np.int8)
_KIND[[0x20, *range(0x09, 0x0E)]] = 0
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2


def random_vectors() -> tuple[np.ndarray, np.ndarray]:
    """For each slot, the places of its random vector that are not 0, and their signs."""
    drawn = np.stack([mix(np.arange(SLOTS, dtype=np.uint64), 500 + k) for k in range(ENTRIES)], axis=1)
    return (drawn % np.uint64(SIZE)).astype(np.int64), (drawn >> np.uint64(63)).astype(np.int64) * 2 - 1


def word_slots(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Slot of every word of all texts in order, and where each text's words begin.

    A word that is the same as one of the two before it counts as a repeat sign, in slot 0.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    kind = np.zeros(len(data) + 2, np.int8)
    kind[1:-1] = _KIND[data]
    edge = np.flatnonzero(np.diff(kind))
    starts, ends = edge[kind[edge + 1] > 0], edge[kind[edge] > 0]
    hashes = part_hashes(data, starts, ends)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    bounds = np.searchsorted(starts, np.concatenate(([0], np.cumsum(lengths))))
    again = np.zeros(len(hashes), bool)
    for back in (1, 2):
        again[back:] |= hashes[back:] == hashes[:-back]
    slots = (hashes % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    slots[again] = 0
    return slots, bounds


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Table of unit word vectors from all ``texts``; slots without words have zeros.

    Each task adds up whole numbers, so the result doesn't depend on how rows are dealt out.
    """
    places, signs = random_vectors()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(SLOTS * SIZE)
        for _, part in text_chunks(batches):
            slots, bounds = word_slots(part)
            owner = np.repeat(np.arange(len(part)), np.diff(bounds))
            for gap in range(1, REACH + 1):
                together = owner[gap:] == owner[:-gap]
                a, b = slots[gap:][together], slots[:-gap][together]
                for word, other in ((a, b), (b, a)):
                    at = word[:, None] * SIZE + places[other]
                    sums += np.bincount(at.ravel(), signs[other].ravel(), SLOTS * SIZE)
        table = sums.reshape(SLOTS, SIZE).astype(np.int64)
        used = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch({"slot": pa.array(used), "sums": pa.FixedSizeListArray.from_arrays(
            pa.array(table[used].ravel()), SIZE).cast(pa.list_(pa.int64()))})

    found = (texts.select("text").mapInArrow(run, "slot long, sums array<long>")
             .groupBy("slot").agg(*[F.sum(F.expr(f"sums[{i}]")).alias(f"s{i}") for i in range(SIZE)]).toArrow())
    vectors = np.zeros((SLOTS, SIZE), np.float32)
    vectors[found["slot"].to_numpy()] = np.stack([found[f"s{i}"].to_numpy() for i in range(SIZE)], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(docs: DataFrame, vectors: np.ndarray) -> DataFrame:
    """``(doc_id, vector)`` for every row: the mean of its words' vectors, zeros without words."""
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in text_chunks(batches):
            slots, bounds = word_slots(part)
            size, mean = np.diff(bounds), np.zeros((len(part), SIZE), np.float32)
            some = size > 0
            if some.any():
                mean[some] = np.add.reduceat(shared.value[slots], bounds[:-1][some]) / size[some, None]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "vector": pa.FixedSizeListArray.from_arrays(
                pa.array(mean.ravel()), SIZE).cast(pa.list_(pa.float32()))})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, vector array<float>")


class Network:
    """Two layers over standardised inputs, with a temperature for its probabilities."""

    def __init__(self, x: np.ndarray, good: np.ndarray, steps: int = 400, seed: int = 0) -> None:
        """Learn from four fifths of the rows and set the temperature on the others."""
        draw = np.random.default_rng(seed)
        self.mean, self.scale = (x.mean(axis=0), x.std(axis=0) + 1e-6) if len(x) else (0.0, 1.0)
        self.weights = [draw.normal(0, SIZE**-0.5, (SIZE, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        share = (good.sum() + 1) / (len(good) + 2)
        self.weights[3][0] = np.log(share / (1 - share))
        if not 0 < good.sum() < len(good):
            return                                                       # one class: its share decides
        self.weights[2] = draw.normal(0, HIDDEN**-0.5, HIDDEN)
        tests = draw.permutation(len(x)) % 5 == 0
        self._learn((x[~tests] - self.mean) / self.scale, good[~tests], steps)
        logits, label = self.logits(x[tests]), good[tests]
        if len(label):
            self.temperature = min(np.geomspace(0.5, 20, 60), key=lambda t: np.logaddexp(0, np.where(label, -1, 1) * logits / t).mean())

    def _learn(self, x: np.ndarray, good: np.ndarray, steps: int) -> None:
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            into, into0, out, _ = self.weights
            hidden = np.tanh(x @ into + into0)
            error = (1 / (1 + np.exp(-(hidden @ out + self.weights[3]))) - good) / len(x)
            by_hidden = error[:, None] * out * (1 - hidden**2)
            gradients = [x.T @ by_hidden + 1e-4 * into, by_hidden.sum(axis=0), hidden.T @ error + 1e-4 * out, error.sum(keepdims=True)]
            for w, g, m, v in zip(self.weights, gradients, first, second, strict=True):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= 0.02 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        into, into0, out, out0 = self.weights
        return np.tanh((x - self.mean) / self.scale @ into + into0) @ out + out0

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(x) / self.temperature))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def fit(pooled: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on at most ``sample`` labelled documents, drawn by a hash of ``doc_id``.

    Labels other than 0 and 1, held-out documents and labels without a document are left out.
    """
    usable = labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
    drawn = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = pooled.join(F.broadcast(drawn), "doc_id").toPandas().sort_values("doc_id")
    return Network(np.array(rows["vector"].tolist(), np.float64).reshape(-1, SIZE), rows["quality"].to_numpy() == 1)


def predict(docs: DataFrame, labels: DataFrame, stage: Stage) -> DataFrame:
    """Fit to the labels and score every document: ``(doc_id, held_out, score, predicted)``.

    Null, empty and blank texts have no words and all get the same score.  Word vectors come
    from all texts, labelled or not.  A text is never cut, so a task needs some 60 bytes for
    each byte of the longest one.  Without labels every score is 0.5; an empty table gives no rows.
    """
    pooled = stage(pool(docs, word_vectors(docs)), "vectors")
    network = fit(pooled, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("vector").flatten().to_numpy().reshape(-1, SIZE)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(network.probabilities(x))})

    return pooled.mapInArrow(run, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"))


def rated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    return predict(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), Stage(spark, "quality"))
