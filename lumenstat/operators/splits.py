"""Ordered holdout split and k-fold assignment.

An ordered holdout puts the first ``floor(fraction * m)`` rows by a unique key
into ``train`` and the rest into ``test``.  A global sort or an unpartitioned
window would move every row into one task, so the cut key is found instead by
narrowing histograms: each pass counts the rows of the remaining key range in at
most ``buckets`` equal-width buckets (a small, bounded result), keeps the bucket
that holds the wanted rank, and stops when the range is a single key.  Each
pass is one distributed aggregation; a 64-bit key range needs at most seven
passes and a dense key two or three.  The split is then a plain filter
``key <= cut``, so it is the same under any partitioning.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.functions.folds import key_fold


def train_size(m: int, fraction: float) -> int:
    """``floor(fraction * m)`` computed exactly on the decimal value of ``fraction``."""
    return int(Fraction(str(fraction)) * m)


def key_range(df: DataFrame, key: str):
    """``(lo, hi, n)`` of a key column in one pass."""
    return df.agg(F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(key).alias("n")).first()


def kth_smallest_key(df: DataFrame, key: str, k: int, buckets: int = 1024,
                     stats=None) -> int | None:
    """The ``k``-th smallest value (1-based) of a unique integer key, or None if k < 1."""
    if k < 1:
        return None
    stats = stats or key_range(df, key)
    if stats["n"] is None or stats["n"] < k:
        raise ValueError(f"asked for rank {k} of {stats['n']} keys")
    lo, hi, rank = int(stats["lo"]), int(stats["hi"]), k
    exact = F.col(key).cast("decimal(20,0)")
    while lo < hi:
        width = -(-(hi - lo + 1) // buckets)
        bucket = F.floor((exact - F.lit(lo)) / F.lit(width)).cast("long")
        counts = (df.where((F.col(key) >= lo) & (F.col(key) <= hi))
                    .groupBy(bucket.alias("b")).count().collect())
        seen = 0
        for row in sorted(counts, key=lambda r: r["b"]):
            if seen + row["count"] >= rank:
                b = row["b"]
                break
            seen += row["count"]
        rank -= seen
        lo, hi = lo + b * width, min(hi, lo + (b + 1) * width - 1)
    return lo


def ordered_holdout(df: DataFrame, key: str, fraction: float = 0.8,
                    split_col: str = "split") -> DataFrame:
    """Add ``split`` = ``'train'`` for the first ``floor(fraction*m)`` keys, else ``'test'``.

    ``key`` must be unique in ``df``.  The caller should persist ``df`` when it
    is expensive to recompute: the cut search scans it a few times.
    """
    stats = key_range(df, key)
    cut = kth_smallest_key(df, key, train_size(int(stats["n"]), fraction), stats=stats)
    is_train: Column = F.lit(False) if cut is None else (F.col(key) <= F.lit(cut))
    return df.withColumn(split_col, F.when(is_train, "train").otherwise("test"))


def assign_folds(df: DataFrame, key: str, k: int = 3, seed: int = 42,
                 fold_col: str = "fold") -> DataFrame:
    """Add a fold number in ``0..k-1`` derived from ``(seed, key)`` only."""
    return df.withColumn(fold_col, key_fold(key, k, seed))
