"""Toxicity scores from a small recurrent network over words and their characters.

A word enters as the sum of its own vector, if it was frequent in training, and the
vectors of its character sequences, so inflected and unseen words still carry their stem.
A gated recurrent network reads windows of words in both directions, attention pools its
states, and a logistic unit scores the window.  Windows overlap by half and cover the
whole text; the highest one gives the text's score, because a few words make a text toxic.

Training runs in numpy on a bounded sample.  It first takes every window of a toxic text
as toxic, then only those that the network itself finds worst, against the clean windows
that it finds hardest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.common import text_chunks
from lumenstat.llm.words import Words, mix
from lumenstat.sources.tables import read_table

#: Words of a window, and from one window to the next.
WINDOW, STRIDE = 32, 16

#: Size of the input vectors and of the state in each direction.
INPUT, STATE = 8, 8

#: Bytes of a character sequence; those at the start of a word include a mark.
GRAM = 4

#: Most labelled documents of each class that are learnt from.
SAMPLE = 700

#: Score from which a text counts as toxic.
LIMIT = 0.7

_SLOTS = 1 << 18


class Vocabulary:
    """Rows for known hashes; others get row 0, whose vector stays zero."""

    def __init__(self, parts: list[tuple[np.ndarray, np.ndarray]], least: int) -> None:
        """``parts``: hashes and the documents that they are in; one counts once per document."""
        known, count = np.unique(np.concatenate([
            hashes[np.unique(mix(hashes + mix(documents.astype(np.uint64))), return_index=True)[1]]
            for hashes, documents in parts]), return_counts=True)
        known, count = known[count >= least], count[count >= least]
        known = known[np.argsort(count, kind="stable")]               # of two in a slot the more frequent stays
        self.hash, self.row = np.zeros(_SLOTS, np.uint64), np.zeros(_SLOTS, np.int32)
        slot = known & np.uint64(_SLOTS - 1)
        self.hash[slot], self.row[slot] = known, np.arange(1, len(known) + 1)
        self.size = len(known) + 1

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes & np.uint64(_SLOTS - 1)
        return np.where(self.hash[slot] == hashes, self.row[slot], 0)


class Tokens:
    """Lower-cased words of texts with the character sequences inside them."""

    def __init__(self, texts: list[bytes]) -> None:
        words = Words(texts, lower=True)
        self.bounds, self.hashes = words.bounds, words.hashes
        self.owner = words.owner
        # Each byte of a word starts a sequence, which ends with the word at the latest.
        size = words.ends - words.starts_at
        self.first = np.cumsum(size) - size
        at = np.repeat(words.starts_at - self.first, size) + np.arange(int(size.sum()))
        left = np.repeat(words.ends, size) - at
        packed = np.zeros(len(at), np.uint64)
        for k in range(GRAM):                                            # bytes behind the word count as 0
            packed = packed << np.uint64(8) | np.where(left > k, words.data[np.minimum(at + k, len(words.data) - 1)], 0).astype(np.uint64)
        self.grams = mix(packed, 2)
        self.grams[self.first] = mix(self.grams[self.first], 3)

    @classmethod
    def joined(cls, parts: list[Tokens]) -> Tokens:
        """The tokens of several slices of texts as those of one."""
        whole = cls([])
        words = np.cumsum([0, *(len(p.hashes) for p in parts)])
        grams = np.cumsum([0, *(len(p.grams) for p in parts)])
        texts = np.cumsum([0, *(len(p.bounds) - 1 for p in parts)])
        whole.hashes, whole.grams = (np.concatenate([getattr(p, k) for p in parts]) for k in ("hashes", "grams"))
        whole.bounds = np.concatenate([[0], *(p.bounds[1:] + n for p, n in zip(parts, words, strict=False))])
        whole.owner = np.concatenate([p.owner + n for p, n in zip(parts, texts, strict=False)])
        whole.first = np.concatenate([p.first + n for p, n in zip(parts, grams, strict=False)])
        return whole


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """The network's weights, its forward pass and its gradients."""

    def __init__(self, words: Vocabulary, grams: Vocabulary, seed: int = 0) -> None:
        draw = np.random.default_rng(seed)
        self.words, self.grams = words, grams
        size = {"words": (words.size, INPUT), "grams": (grams.size, INPUT), "attend": (2 * STATE,), "out": (2 * STATE,), "bias": (1,)}
        for side in "fb":
            size |= {f"{side}x": (INPUT, 3 * STATE), f"{side}0": (3 * STATE,), f"{side}gate": (STATE, 2 * STATE), f"{side}new": (STATE, STATE)}
        self.weights = {k: draw.normal(0, 0.1 if k in ("words", "grams") else 0.3, s).astype(np.float32) for k, s in size.items()}
        for k in ("words", "grams"):
            self.weights[k][0] = 0

    def inputs(self, tokens: Tokens) -> np.ndarray:
        """Vector of every word; the last row stands for the place behind a text."""
        x = np.zeros((len(tokens.hashes) + 1, INPUT), np.float32)
        if len(tokens.hashes):
            x[:-1] = np.add.reduceat(self.weights["grams"][self.grams(tokens.grams)], tokens.first)
            x[:-1] += self.weights["words"][self.words(tokens.hashes)]
        return x

    def forward(self, x: np.ndarray, there: np.ndarray, keep: bool = False):
        """Logits of windows from inputs (time, window, INPUT); ``there`` tells words from padding."""
        w, time = self.weights, range(len(x))
        states = np.zeros((*x.shape[:2], 2 * STATE), np.float32)
        steps = {}
        for side, order in (("f", time), ("b", time[::-1])):
            h = np.zeros((x.shape[1], STATE), np.float32)
            for t in order:
                pre = x[t] @ w[f"{side}x"] + w[f"{side}0"]
                gates = _sigmoid(pre[:, :2 * STATE] + h @ w[f"{side}gate"])
                z, r = gates[:, :STATE], gates[:, STATE:]
                new = np.tanh(pre[:, 2 * STATE:] + (r * h) @ w[f"{side}new"])
                if keep:
                    steps[side, t] = h, gates, new
                h = h + z * (new - h)
                states[t, :, STATE * (side == "b"):][:, :STATE] = h
        share = np.where(there, states @ w["attend"], -30)
        share = np.exp(share - share.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tb,tbs->bs", share, states)
        logits = pooled @ w["out"] + w["bias"]
        return (logits, states, share, pooled, steps) if keep else logits

    def gradients(self, x: np.ndarray, there: np.ndarray, label: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss by the weights and by the inputs."""
        w = self.weights
        logits, states, share, pooled, steps = self.forward(x, there, keep=True)
        error = (_sigmoid(logits) - label) / len(label)
        grad = {k: np.zeros_like(v) for k, v in w.items() if k not in ("words", "grams")}
        grad["out"], grad["bias"] = pooled.T @ error, error.sum(keepdims=True)
        by_pooled = error[:, None] * w["out"]
        by_share = share * (np.einsum("tbs,bs->tb", states, by_pooled) - (pooled * by_pooled).sum(axis=1))
        grad["attend"] = np.einsum("tb,tbs->s", by_share, states)
        by_states = share[:, :, None] * by_pooled + by_share[:, :, None] * w["attend"]
        by_x = np.zeros_like(x)
        for side, order in (("f", range(len(x) - 1, -1, -1)), ("b", range(len(x)))):
            carry = np.zeros((x.shape[1], STATE), np.float32)
            for t in order:
                h, gates, new = steps[side, t]
                z, r = gates[:, :STATE], gates[:, STATE:]
                d = carry + by_states[t, :, STATE * (side == "b"):][:, :STATE]
                d_new = d * z * (1 - new * new)
                d_reset = d_new @ w[f"{side}new"].T
                d_gates = np.concatenate((d * (new - h), d_reset * h), axis=1) * gates * (1 - gates)
                carry = d * (1 - z) + d_reset * r + d_gates @ w[f"{side}gate"].T
                d_pre = np.concatenate((d_gates, d_new), axis=1)
                grad[f"{side}new"] += (r * h).T @ d_new
                grad[f"{side}gate"] += h.T @ d_gates
                grad[f"{side}x"] += x[t].T @ d_pre
                grad[f"{side}0"] += d_pre.sum(axis=0)
                by_x[t] += d_pre @ w[f"{side}x"].T
        return grad, by_x

    def window_logits(self, tokens: Tokens, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
        """Logit of each window, given its first word and its text."""
        x, found = self.inputs(tokens), np.empty(len(starts), np.float32)
        for at in range(0, len(starts), 4096):
            place, there = _places(tokens, starts[at:at + 4096], text[at:at + 4096])
            found[at:at + 4096] = self.forward(x[place], there)
        return found

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Score of each text from 0 to 1; texts without words have 0."""
        tokens = Tokens(texts)
        starts, text = windows(tokens)
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, text, self.window_logits(tokens, starts, text))
        return _sigmoid(best)


def windows(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """First words of all windows, and the text that each is in."""
    size = np.diff(tokens.bounds)
    count = np.where(size > 0, np.maximum(1, -(-(size - WINDOW) // STRIDE) + 1), 0)
    text = np.repeat(np.arange(len(size)), count)
    turn = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return tokens.bounds[text] + turn * STRIDE, text


def _places(tokens: Tokens, starts: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = starts + np.arange(WINDOW)[:, None]
    there = place < tokens.bounds[text + 1]
    return np.where(there, place, len(tokens.hashes)), there


def train(texts: list[bytes], toxic: np.ndarray, steps: int = 200, batch: int = 128, seed: int = 0) -> Network:
    """Fit the network to labelled texts with Adam; one class alone gives constant scores."""
    draw = np.random.default_rng(seed)
    # Small slices keep the driver's memory low.
    parts = [Tokens(texts[i:i + 50]) for i in range(0, len(texts), 50)] or [Tokens([])]
    tokens = Tokens.joined(parts)
    least = max(2, len(texts) // 200)
    size = np.diff(np.append(tokens.first, len(tokens.grams)))
    net = Network(Vocabulary([(p.hashes, p.owner) for p in parts], least),
                  Vocabulary([(p.grams, np.repeat(p.owner, np.diff(np.append(p.first, len(p.grams))))) for p in parts], least), seed)
    starts, text = windows(tokens)
    label = toxic[text].astype(np.float32)
    if not len(label) or label.min() == label.max():
        net.weights["out"][:] = 0
        net.weights["bias"][:] = 4 if len(label) and label[0] else -4
        return net
    word_row, gram_row = net.words(tokens.hashes), net.grams(tokens.grams)
    mean = {k: np.zeros_like(v) for k, v in net.weights.items()}
    square = {k: np.zeros_like(v) for k, v in net.weights.items()}
    step = 0
    pools = np.flatnonzero(label == 1), np.flatnonzero(label == 0)
    for phase in range(3):
        if phase:
            logits = np.concatenate([net.window_logits(p, *windows(p)) for p in parts])
            best = np.full(len(texts), -np.inf)
            np.maximum.at(best, text, logits)
            worst = np.flatnonzero((label == 1) & (logits >= best[text] - 0.5))
            clean = np.flatnonzero(label == 0)
            hard = clean[np.argsort(-logits[clean])[:len(clean) // 20 + 1]]
            pools = worst, np.concatenate((np.repeat(hard, 10), clean))
        for _ in range(steps):
            step += 1
            at = np.concatenate([draw.choice(p, batch // 2) for p in pools])
            place, there = _places(tokens, starts[at], text[at])
            used, where = np.unique(place, return_inverse=True)
            used = used[used < len(tokens.hashes)]                       # padding comes last
            count = size[used]
            inside = np.repeat(tokens.first[used] - np.cumsum(count) + count, count) + np.arange(int(count.sum()))
            rows, of = gram_row[inside], np.repeat(np.arange(len(used)), count)
            vectors = np.zeros((len(used) + 1, INPUT), np.float32)
            vectors[:-1] = np.add.reduceat(net.weights["grams"][rows], np.cumsum(count) - count)
            vectors[:-1] += net.weights["words"][word_row[used]]
            grad, by_x = net.gradients(vectors[where.reshape(place.shape)], there, label[at])
            by_word = np.zeros_like(vectors)
            np.add.at(by_word, where.reshape(-1), by_x.reshape(-1, INPUT))
            for name, row, value in (("words", word_row[used], by_word[:-1]), ("grams", rows, by_word[of])):
                grad[name] = 1e-5 * net.weights[name]
                np.add.at(grad[name], row, value)
                grad[name][0] = 0
            for name, g in grad.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                net.weights[name] -= 0.01 * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
    return net


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Train on at most ``sample`` documents of each class, drawn by a hash of ``doc_id``.

    Labels other than 0 and 1, held-out documents and labels without a document are left out.
    """
    usable = labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
    drawn = [usable.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for value in (0, 1)]
    rows = (docs.select("doc_id", "text").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
            .where("text is not null").toPandas().sort_values("doc_id"))
    return train([t.encode() for t in rows["text"]], rows["toxic"].to_numpy() == 1)


def score(docs: DataFrame, network: Network) -> DataFrame:
    """``(doc_id, score)`` for every row; null, empty and blank texts have score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_chunks(batches, limit=500_000):
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": pa.array(shared.value.scores(texts), pa.float64())})

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def predict(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit to the labels and score every document: ``(doc_id, held_out, score, predicted)``."""
    return score(docs, fit(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    return predict(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
