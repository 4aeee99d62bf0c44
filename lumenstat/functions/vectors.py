"""Entries of vector and array columns, read without leaving the JVM or filling in zeros."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def vector_entries(col: str) -> tuple[Column, Column]:
    """``(indices, values)`` arrays of the stored entries of a vector column.

    Work on them so costs the number of non-zero entries, not the vector's width.
    """
    parts = F.unwrap_udt(F.col(col))
    return F.coalesce(parts["indices"], _places(parts["values"])), parts["values"]


def _places(values: Column) -> Column:
    return F.when(F.size(values) > 0, F.sequence(F.lit(0), F.size(values) - 1)).otherwise(F.array().cast("array<int>"))


def entries(df: DataFrame, col: str) -> tuple[Column, Column, Column]:
    """``(width, indices, values)`` of a vector or array column; all null where it is null."""
    kind = df.schema[col].dataType
    if isinstance(kind, VectorUDT):
        indices, values = vector_entries(col)
        return F.coalesce(F.unwrap_udt(F.col(col))["size"], F.when(values.isNotNull(), F.size(values))), indices, values
    if isinstance(kind, ArrayType):
        values = F.col(col).cast("array<double>")
        return F.when(values.isNotNull(), F.size(values)), F.when(values.isNotNull(), _places(values)), values
    raise TypeError(f"column {col} must be a vector or an array, not {kind.simpleString()}")
