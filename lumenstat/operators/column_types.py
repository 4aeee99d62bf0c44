"""The narrowest type that holds every value of each text column.

All rows are looked at in one aggregation, so a single odd value in the last file changes
the type, and the counts tell how many values stand in the way of a narrower one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGER, NUMBER = r"\A[+-]?[0-9]+\z", r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _tests(text: Column) -> dict[str, Column]:
    there = text.isNotNull() & ~text.isin("", "NaN")
    return {"present": there, "integers": text.rlike(INTEGER) & text.try_cast("bigint").isNotNull(),
            "numbers": there & text.rlike(NUMBER), "dates": text.rlike(DATE) & text.try_cast("date").isNotNull()}


def column_types(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``(column_name, inferred_type, present, integers, numbers, dates)`` for text ``columns``.

    Null, empty text and ``NaN`` are missing.  Integers are signed digits within 64 bits,
    numbers may have a point and an exponent, dates are real days written YYYY-MM-DD.
    The type is the first of bigint, double, date and string that holds all values; a
    column without values is a string.  Leading zeros don't make an integer text.
    """
    columns = list(columns or df.columns)
    counts = df.agg(*[F.struct(*[F.count_if(test).alias(name) for name, test in _tests(F.col(f"`{c}`")).items()]).alias(c)
                      for c in columns])
    rows = counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("found")) for c in columns])))
    kind = F.when(F.col("present") == 0, "string")
    for count, name in (("integers", "bigint"), ("numbers", "double"), ("dates", "date")):
        kind = kind.when(F.col("present") == F.col(count), name)
    return rows.select("column_name", "found.*").select(
        "column_name", kind.otherwise("string").alias("inferred_type"), "present", "integers", "numbers", "dates")


def schema_of(types: DataFrame, order: Sequence[str]) -> str:
    """The inferred types as a schema for reading the files again, in the order of their fields."""
    found = {r["column_name"]: r["inferred_type"] for r in types.collect()}
    return ", ".join(f"`{c}` {found.get(c, 'string')}" for c in order)
