"""Gradient descent on vectors of any width: one distributed gradient per step.

The rows are packed once into blocks of plain numbers, which stay cached.  Every step sends
the weights to the blocks, and each task returns one sum over all its rows.  No matrix of
all pairs of features is ever built, and sparse rows cost only their non-zero entries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lumenstat.functions.vectors import entries
from lumenstat.session import cached

#: Most sums that are added up on the driver; with more tasks, tasks add up sums first.
SUMS_AT_ONCE = 64


def pack_rows(df: DataFrame, features: str, label: str) -> DataFrame:
    """Blocks ``(rows, bad, width, sizes, indices, values, labels)`` of packed numbers.

    ``bad`` counts rows with a null or NaN value; ``width`` is -1 if rows of a block differ in it.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            width, indices, values, y = (batch.column(i) for i in range(4))
            y = y.cast(pa.float64()).to_numpy(zero_copy_only=False)
            flat = values.flatten().to_numpy(zero_copy_only=False)
            sizes = pa.compute.fill_null(pa.compute.list_value_length(values), 0).to_numpy()
            widths = width.drop_null().unique().to_pylist()
            missing = np.bincount(np.repeat(np.arange(len(batch)), sizes), np.isnan(flat), len(batch)) > 0
            bad = missing | np.isnan(y) | width.is_null().to_numpy(zero_copy_only=False)
            yield pa.record_batch([pa.array([x]) for x in (
                len(batch), int(bad.sum()), widths[0] if len(widths) == 1 else -1, sizes.astype(np.int64).tobytes(),
                indices.flatten().to_numpy().astype(np.int32).tobytes(), flat.tobytes(), y.tobytes())],
                ["rows", "bad", "width", "sizes", "indices", "values", "labels"])

    parts = [c.alias(n) for c, n in zip(entries(df, features), ("width", "indices", "values"))]
    return df.select(*parts, F.col(label).cast("double").alias("y")).mapInArrow(
        pack, "rows long, bad long, width long, sizes binary, indices binary, values binary, labels binary")


def add_up(sums: DataFrame, size: int, tasks: int) -> np.ndarray:
    """Total of the packed sums of ``size`` numbers in the column ``sum``, which ``tasks`` partitions hold."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for value in batch.column("sum"):
                total += np.frombuffer(value.as_buffer())
        yield pa.record_batch([pa.array([total.tobytes()])], ["sum"])

    while tasks > SUMS_AT_ONCE:
        tasks = -(-tasks // SUMS_AT_ONCE)
        sums = sums.repartition(tasks).mapInArrow(add, "sum binary")
    return sum((np.frombuffer(r["sum"]) for r in sums.collect()), np.zeros(size))


def gradient_sum(blocks: DataFrame, weights: np.ndarray, intercept: float, tasks: int = 1) -> np.ndarray:
    """Sum over all rows of ``x * r``, and of ``r`` in the last place, with ``r = w.x + b - y``.

    ``tasks`` is the number of partitions that hold blocks.
    """
    shared = blocks.sparkSession.sparkContext.broadcast((weights, intercept))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w, b = shared.value
        total = None
        for batch in batches:
            for block in batch.to_pylist():
                sizes, labels = np.frombuffer(block["sizes"], np.int64), np.frombuffer(block["labels"])
                at, values = np.frombuffer(block["indices"], np.int32), np.frombuffer(block["values"])
                row = np.repeat(np.arange(len(sizes)), sizes)
                r = np.bincount(row, w[at] * values, len(sizes)) + b - labels
                own = np.append(np.bincount(at, values * r[row], len(w)), r.sum())
                total = own if total is None else total + own
        if total is not None:
            yield pa.record_batch([pa.array([total.tobytes()])], ["sum"])

    try:
        return add_up(blocks.mapInArrow(step, "sum binary"), len(weights) + 1, tasks)
    finally:
        shared.unpersist()


def descend_rows(df: DataFrame, features: str, label: str, start: np.ndarray, intercept: bool,
                 steps: int, rate: float) -> tuple[np.ndarray, float]:
    """``steps`` full-batch steps of ``w -= rate * mean(x * r)``, ``b -= rate * mean(r)`` from ``start`` and 0."""
    with cached(pack_rows(df, features, label)) as blocks:
        seen = blocks.withColumn("task", F.spark_partition_id()).agg(
            F.sum("rows").alias("rows"), F.sum("bad").alias("bad"), F.min("width").alias("least"),
            F.max("width").alias("most"), F.count_distinct("task").alias("tasks")).first()
        if not seen["rows"]:
            raise ValueError("cannot fit on an empty dataset")
        if seen["bad"] or not seen["least"] == seen["most"] == len(start):
            raise ValueError("rows have a null or NaN value or a vector of the wrong width")
        weights, b = start.astype(float).copy(), 0.0
        for _ in range(steps):
            gradient = gradient_sum(blocks, weights, b, seen["tasks"]) / seen["rows"]
            weights = weights - rate * gradient[:-1]
            b -= rate * gradient[-1] if intercept else 0.0
            if not np.isfinite(weights).all():
                raise FloatingPointError("gradient descent diverged; scale the features or lower stepSize")
    return weights, float(b)
