"""Linear scoring as plain column arithmetic (stays inside whole-stage codegen)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_missing(values: Sequence[Column]) -> Column:
    """True when any value is null or NaN."""
    cond = F.lit(False)
    for v in values:
        cond = cond | v.isNull() | F.isnan(v)
    return cond


def linear_score(values: Sequence[Column], weights: Sequence[float], intercept: float = 0.0,
                 null_on_missing: bool = True) -> Column:
    """``intercept + sum_j weights[j] * values[j]``.

    The weights are literals, so the expression is compiled with the rest of the
    projection.  With ``null_on_missing`` the score is null when any value is
    null or NaN (instead of NaN).
    """
    if len(values) != len(weights):
        raise ValueError(f"{len(values)} values but {len(weights)} weights")
    total = F.lit(float(intercept))
    for v, w in zip(values, weights):
        total = total + F.lit(float(w)) * v
    if null_on_missing:
        return F.when(~any_missing(values), total)
    return total


#: Up to this many weights a score is written out, which is compiled; wider ones loop over arrays.
WRITTEN_OUT = 64


def _weights_sql(weights: Sequence[float]) -> str:
    return f"array({', '.join(f'{float(w)!r}D' for w in weights)})"


def entries_score(width: Column, indices: Column, values: Column, weights: Sequence[float], intercept: float) -> Column:
    """``intercept + w.x`` for vectors of any width, given as stored entries.

    The weights are one array literal, so neither the plan nor the work on sparse vectors
    grows with the width.  The score is null for another width and for missing values.
    """
    table = F.expr(_weights_sql(weights))
    products = F.zip_with(indices, values, lambda i, v: F.get(table, i) * v)
    whole = (width == len(weights)) & ~F.exists(values, lambda v: v.isNull() | F.isnan(v))
    return F.when(whole, F.aggregate(products, F.lit(float(intercept)), lambda total, p: total + p))


def array_elements(arr: Column, width: int) -> list[Column]:
    """The first ``width`` elements of an array column, as separate columns."""
    return [arr.getItem(j) for j in range(width)]


def sql_linear_function(name: str, weights: Sequence[float], intercept: float) -> str:
    """``CREATE TEMPORARY FUNCTION`` text for a linear model over ``ARRAY<DOUBLE>``.

    The function returns null when the array has the wrong width or holds a null
    or NaN, and ``intercept + sum_j w_j * x[j]`` otherwise.  Weights are written
    as exact double literals (shortest round-trip decimal with the ``D`` suffix).
    """
    d = len(weights)
    head = f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(x ARRAY<DOUBLE>) RETURNS DOUBLE RETURN "
    if d > WRITTEN_OUT:
        return (f"{head}CASE WHEN size(x) = {d} AND NOT exists(x, v -> v IS NULL OR isnan(v)) THEN "
                f"aggregate(zip_with(x, {_weights_sql(weights)}, (v, w) -> v * w), {float(intercept)!r}D, (t, p) -> t + p) END")
    terms = " + ".join(f"{float(w)!r}D * x[{j}]" for j, w in enumerate(weights))
    missing = " OR ".join(f"x[{j}] IS NULL OR isnan(x[{j}])" for j in range(d))
    return (f"{head}CASE WHEN x IS NULL OR size(x) <> {d} OR {missing} THEN NULL "
            f"ELSE {float(intercept)!r}D + {terms} END")
