"""Logistic regressions for many labels, folds and vocabularies in shared passes over the rows.

Cross-validation fits one model per label, fold and bucket count to nearly the same rows.
Here the rows are packed once into blocks of plain numbers, which stay cached.  Every pass
sends the current weights of all models to the blocks, and each task returns one sum of
losses and gradients.  So the time follows the rows and hardly the number of models.

Each model is ``IDF -> LogisticRegression`` as in :mod:`lumenstat.operators.classification`:
weighted counts scaled to unit deviation, an intercept, no regularisation, and L-BFGS steps
with a line search for the strong Wolfe conditions (Nocedal and Wright, *Numerical Optimization*).
"""

from __future__ import annotations

from collections.abc import Generator, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.operators.row_gradient import add_up

#: Counts in a block; a task unpacks them to 8 bytes each.
MATRIX_SIZE = 250_000

#: Stands for "not used" among the labels 0 and 1.
UNUSED = 2


class Weights(NamedTuple):
    """A fitted classifier: the score of a row is ``counts * idf . coefficients + intercept``."""
    idf: np.ndarray
    coefficients: np.ndarray
    intercept: float


class Task(NamedTuple):
    """One model to fit: the position of its label, the fold it leaves out and the position of its vocabulary."""
    label: int
    fold: int
    vocabulary: int


def pack_counts(rows: DataFrame, counts: Sequence[str], widths: Sequence[int]) -> DataFrame:
    """Blocks of rows ``(fold, labels, <counts>...)`` that share a fold.

    ``labels`` is an array of 0, 1 or null (not used) per label, and ``counts`` are hashed
    count vectors of the given widths, which a block lays side by side as a full matrix of
    small integers.  So the widths should not exceed some thousand.
    """
    starts, width = np.cumsum([0, *widths]), sum(widths)
    most = max(1, MATRIX_SIZE // width)

    def block(part: pa.RecordBatch) -> list:
        labels = part.column("labels").flatten().fill_null(UNUSED).to_numpy(zero_copy_only=False)
        full = np.zeros((len(part), width))
        for start, name in zip(starts, counts, strict=False):
            buckets, values = (pa.compute.struct_field(part.column(name), field) for field in ("indices", "values"))
            full[pa.compute.list_parent_indices(buckets).to_numpy(), buckets.flatten().to_numpy() + start] = values.flatten().to_numpy()
        kind = np.min_scalar_type(int(full.max()))
        return [part.column("fold")[0].as_py(), len(part), labels.astype(np.int8).tobytes(), full.astype(kind).tobytes(), kind.str]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold in batch.column("fold").unique():
                same = batch.filter(pa.compute.equal(batch.column("fold"), fold))
                for i in range(0, len(same), most):
                    yield pa.record_batch([pa.array([x]) for x in block(same.slice(i, most))], names)

    names = ["fold", "size", "labels", "counts", "kind"]
    return (rows.where(F.exists("labels", lambda y: y.isNotNull())).select("fold", "labels", *counts)
            .mapInArrow(run, "fold long, size long, labels binary, counts binary, kind string"))


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each block's fold, its labels and its counts, a row each."""
    for batch in batches:
        for i in range(len(batch)):
            fold, size, labels, counts, kind = (c[i] for c in batch.columns)
            yield (fold.as_py(), np.frombuffer(labels.as_buffer(), np.int8).reshape(size.as_py(), -1),
                   np.frombuffer(counts.as_buffer(), kind.as_py()).reshape(size.as_py(), -1).astype(float))


def count_sums(blocks: DataFrame, labels: int, folds: int, widths: Sequence[int], tasks: int) -> np.ndarray:
    """Per fold and label, over its used rows: rows, positives, and per bucket documents, counts and squared counts."""
    width = sum(widths)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((folds, labels, 2 + 3 * width))
        for fold, y, x in unpack(batches):
            used = (y != UNUSED).astype(float)
            total[fold] += np.column_stack([used.sum(0), (y == 1).sum(0), used.T @ (x > 0), used.T @ x, used.T @ (x * x)])
        yield pa.record_batch([pa.array([total.tobytes()])], ["sum"])

    return add_up(blocks.mapInArrow(run, "sum binary"), folds * labels * (2 + 3 * width), tasks).reshape(folds, labels, -1)


def loss_sums(blocks: DataFrame, models: dict[Task, tuple[np.ndarray, float]], widths: Sequence[int],
              tasks: int) -> dict[Task, np.ndarray]:
    """Per model, over its training rows: the loss, the sum of ``r`` and that of ``counts * r``.

    ``r`` is the predicted probability less the label; a model is its weights of plain counts and its intercept.
    """
    starts = np.cumsum([0, *widths])
    ends = dict(zip(models, np.cumsum([widths[m.vocabulary] + 2 for m in models]).tolist(), strict=True))
    places = {m: slice(end - widths[m.vocabulary] - 2, end) for m, end in ends.items()}
    length = max(ends.values())
    shared = blocks.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for fold, labels, x in unpack(batches):
            for v in range(len(widths)):
                own = {m: w for m, w in shared.value.items() if m.vocabulary == v and m.fold != fold}
                if not own:
                    continue
                part, y = x[:, starts[v]:starts[v + 1]], labels[:, [m.label for m in own]]
                score = part @ np.column_stack([w for w, _ in own.values()]) + [b for _, b in own.values()]
                small = np.exp(-np.abs(score))
                used = y != UNUSED
                loss = ((np.log1p(small) + np.maximum(score, 0) - y * score) * used).sum(0)
                r = (np.where(score >= 0, 1, small) / (1 + small) - y) * used
                for m, sums in zip(own, np.column_stack([loss, r.sum(0), r.T @ part]), strict=True):
                    total[places[m]] += sums
        yield pa.record_batch([pa.array([total.tobytes()])], ["sum"])

    try:
        sums = add_up(blocks.mapInArrow(run, "sum binary"), length, tasks)
    finally:
        shared.unpersist()
    return {m: sums[place] for m, place in places.items()}


#: A search yields points and is sent the value and gradient there.
Search = Generator[np.ndarray, tuple[float, np.ndarray], "np.ndarray | tuple | None"]


def wolfe_step(x: np.ndarray, way: np.ndarray, value: float, gradient: np.ndarray, step: float) -> Search:
    """``(step, value, gradient)`` at a point along ``way`` that meets the strong Wolfe conditions; None if none is found."""
    slope = gradient @ way
    if slope > 0:
        return None
    low, high = (0.0, value, slope), None
    for turn in range(20):
        if high:                                                       # the step lies between both: cubic interpolation
            (a, fa, da), (b, fb, db) = sorted((low, high), key=lambda p: p[0])
            d = da + db - 3 * (fa - fb) / (a - b)
            root = np.sqrt(max(d * d - da * db, 0.0))
            step = float(np.clip(b - (b - a) * (db + root - d) / (db - da + 2 * root), a + 0.1 * (b - a), a + 0.9 * (b - a)))
        found, there = yield x + step * way
        new = (step, found, there @ way)
        if not np.isfinite(found):
            step /= 2
        elif found > value + 1e-4 * step * slope or (found >= low[1] and (high or turn)):
            high = new
        elif abs(new[2]) <= 0.9 * abs(slope):
            return step, found, there
        elif high:
            low, high = new, low if new[2] * (high[0] - low[0]) >= 0 else high
        elif new[2] >= 0:
            low, high = new, low
        else:
            low, step = new, step * 1.5
    return None


def minimum(x: np.ndarray, steps: int, tolerance: float = 1e-6) -> Search:
    """The point that at most ``steps`` L-BFGS steps reach from ``x``; all steps are remembered."""
    value, gradient = yield x
    past, done, failed = [], 0, False
    while done < steps and np.linalg.norm(gradient) > max(tolerance * value, 1e-8):
        way, shares = -gradient, []
        for moved, change in reversed(past):
            shares.append(moved @ way / (moved @ change))
            way = way - shares[-1] * change
        if past:
            moved, change = past[-1]
            way = way * (moved @ change / (change @ change))
        for (moved, change), share in zip(past, reversed(shares), strict=True):
            way = way + moved * (share - change @ way / (moved @ change))
        found = yield from wolfe_step(x, way, value, gradient, 1.0 if done else 1 / np.linalg.norm(way))
        if found is None or found[0] * np.linalg.norm(gradient) < 1e-10:
            if failed:
                break
            past, failed = [], True                                    # once more, straight downhill
            continue
        step, value, there = found
        past.append((step * way, there - gradient))
        x, gradient, done, failed = x + step * way, there, done + 1, False
    return x


def fit_folds(blocks: DataFrame, labels: int, folds: int, widths: Sequence[int], steps: int) -> dict[Task, Weights]:
    """Fit a classifier per label, fold and vocabulary to the rows of the other folds.

    If these lack a class, all its scores are equal.
    """
    tasks = blocks.select(F.spark_partition_id()).distinct().count()
    sums = count_sums(blocks, labels, folds, widths, tasks)
    starts, fitted, scales, searches, points = np.cumsum([0, *widths]), {}, {}, {}, {}
    for m in (Task(i, k, v) for i in range(labels) for k in range(folds) for v in range(len(widths))):
        (rows, positives), per_bucket = np.split(sums[:, m.label].sum(0) - sums[m.fold, m.label], [2])
        documents, total, squares = per_bucket.reshape(3, -1)[:, starts[m.vocabulary]:starts[m.vocabulary + 1]]
        idf = np.log((rows + 1) / (documents + 1))
        fitted[m] = Weights(idf, np.zeros(len(idf)), 0.0)
        if 0 < positives < rows:
            deviation = idf * np.sqrt(np.maximum(squares - total * total / rows, 0) / (rows - 1))
            scale = np.divide(1.0, deviation, out=np.zeros(len(idf)), where=deviation > 0)
            scales[m] = rows, scale, total / rows * idf * scale
            searches[m] = minimum(np.append(np.zeros(len(idf)), np.log(positives / (rows - positives))), steps)
            points[m] = next(searches[m])

    def weights(m: Task, x: np.ndarray) -> Weights:
        _, scale, mean = scales[m]
        return Weights(fitted[m].idf, x[:-1] * scale, float(x[-1] - x[:-1] @ mean))

    while points:
        now = {m: weights(m, x) for m, x in points.items()}
        found = loss_sums(blocks, {m: (w.idf * w.coefficients, w.intercept) for m, w in now.items()}, widths, tasks)
        for m, (loss, r, *gradient) in found.items():
            rows, scale, mean = scales[m]
            gradient = np.append(np.array(gradient) * fitted[m].idf * scale - r * mean, r) / rows
            try:
                points[m] = searches[m].send((loss / rows, gradient))
            except StopIteration as end:
                fitted[m] = weights(m, end.value)
                del points[m]
    return fitted


def held_out_scores(blocks: DataFrame, models: Sequence[tuple[int, Task, Weights]], widths: Sequence[int]) -> DataFrame:
    """``(target, score, label)``: the raw score of each used row under the models of its fold, in one pass.

    A model is ``(target, task, weights)``.  Terms are added in the order of their buckets, as
    Spark ML does, so equal rows have equal scores.
    """
    starts = np.cumsum([0, *widths])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold, labels, x in unpack(batches):
            entries = []
            for part in np.split(x, starts[1:-1], axis=1):
                row, bucket = np.nonzero(part)
                entries.append((row, bucket, part[row, bucket]))
            for target, task, (idf, coefficients, intercept) in models:
                if task.fold == fold:
                    where, bucket, count = entries[task.vocabulary]
                    score = np.bincount(where, count * idf[bucket] * coefficients[bucket], len(labels)) + intercept
                    label = labels[:, task.label]
                    used = label != UNUSED
                    yield pa.record_batch([pa.array(np.full(used.sum(), target, np.int32)), pa.array(score[used]),
                                           pa.array(label[used].astype(float))], ["target", "score", "label"])

    return blocks.mapInArrow(run, "target int, score double, label double")
