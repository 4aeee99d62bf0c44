"""Count, mean and population variance as mergeable, distributed summaries.

All statistics are Spark's own declarative aggregates (``count``, ``avg``,
``var_pop``).  Their buffers merge exactly, so Spark runs them as a partial
aggregate on every task followed by a final merge: a hot key (one host with a
tenth of all rows) only ever sends one partial row per task through the shuffle.

``pool_moments`` merges already-computed summaries (one row per chunk) with the
textbook pooled formulas

    n    = sum n_i
    mean = sum n_i * mean_i / n
    var  = sum n_i * (var_i + (mean_i - mean)^2) / n

using a scalar subquery for the pooled mean, so the result equals one pass over
the raw rows for any chunking.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moment_aggs(value: Column | str, prefix: str = "") -> list[Column]:
    """``n`` (non-null count), ``mean`` and ``var_pop`` of ``value``."""
    v = F.col(value) if isinstance(value, str) else value
    return [
        F.count(v).alias(f"{prefix}n"),
        F.avg(v).alias(f"{prefix}mean"),
        F.var_pop(v).alias(f"{prefix}var_pop"),
    ]


def moments(df: DataFrame, value: Column | str) -> DataFrame:
    """One row ``(n, mean, var_pop)``; on empty input ``(0, null, null)``."""
    return df.agg(*moment_aggs(value))


def grouped_moments(df: DataFrame, keys: Sequence[Column | str],
                    value: Column | str) -> DataFrame:
    """``(keys..., n, mean, var_pop)`` per group; groups without a value get n = 0."""
    return df.groupBy(*keys).agg(*moment_aggs(value))


def pool_moments(summary: DataFrame, n: str = "n", mean: str = "mean",
                 var: str = "var_pop") -> DataFrame:
    """Merge chunk summaries ``(n, mean, var_pop)`` into one pooled row.

    Output: ``files`` (number of summary rows), ``n``, ``mean``, ``var_pop``.
    Chunks with ``n = 0`` contribute nothing; mean and variance are null when the
    pooled ``n`` is 0.
    """
    used = summary.where(F.col(n) > 0)
    pooled_mean = used.agg(
        F.try_divide(F.sum(F.col(n) * F.col(mean)), F.sum(n))).scalar()
    total = F.sum(F.when(F.col(n) > 0, F.col(n)))
    return summary.agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(total, F.lit(0)).cast("bigint").alias("n"),
        F.try_divide(F.sum(F.when(F.col(n) > 0, F.col(n) * F.col(mean))), total).alias("mean"),
        F.try_divide(
            F.sum(F.when(F.col(n) > 0,
                         F.col(n) * (F.col(var) + F.pow(F.col(mean) - pooled_mean, 2)))),
            total).alias("var_pop"),
    )
