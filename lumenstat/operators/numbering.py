"""Dense row numbers and running sums for tables of any size, without sorting them in one task.

Every part of a table (a range of its order, or a block of a file) numbers or adds up its
own rows.  One aggregation gives the count or sum of each part, and running sums over
those, which are few, say where each part starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: ``monotonically_increasing_id`` numbers the rows of a partition in its lower bits.
_ROW_BITS = 33


def part_of_row() -> Column:
    """The part of a table stored by :func:`store_ordered` that a row is in."""
    return F.shiftright("at", _ROW_BITS)


def with_positions(rows: DataFrame, group: Sequence[str] = (), total: str | None = None,
                   parts: Sequence[str] = ()) -> DataFrame:
    """Turn ``at``, a number that rises inside each part, into ``position``, from 0 on without gaps.

    ``rows`` must be stored, so that ``at`` is the same whenever they are read.  ``parts``
    are the columns that name the parts in their order; by default they follow from an
    ``at`` made by :func:`store_ordered`.  ``group`` names columns whose rows are numbered
    apart; their values must not be null.  ``total`` names a column for a group's row count.
    """
    keys = list(parts) or ["part"]
    if not parts:
        rows = rows.withColumn("part", part_of_row())
    sizes = rows.groupBy(*group, *keys).agg(F.min("at").alias("first"), F.count("*").alias("size"))
    together = [F.col(c) for c in group] or [F.lit(0)]
    earlier = Window.partitionBy(*together).orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*group, *keys, "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"),
                          *([F.sum("size").over(Window.partitionBy(*together)).alias(total)] if total else []))
    return (rows.join(starts, [*group, *keys])
            .withColumn("position", F.col("start") + F.col("at") - F.col("first"))
            .drop(*keys, "at", "first", "start"))


def store_numbered(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path`` with a column ``at`` that rises with its rows.

    Storing the rows fixes their numbers: a task that runs again can't change them.
    """
    stored = df.withColumn("at", F.monotonically_increasing_id())
    stored.write.parquet(path)
    return df.sparkSession.read.schema(stored.schema).parquet(path)


def store_ordered(df: DataFrame, order: Sequence[str | Column], path: str) -> DataFrame:
    """As :func:`store_numbered`, with the rows sorted by ``order`` across all files."""
    return store_numbered(df.repartitionByRange(*order).sortWithinPartitions(*order), path)


def number_rows(df: DataFrame, order: Sequence[str | Column], path: str, group: Sequence[str] = (),
                total: str | None = None) -> DataFrame:
    """Add ``position``: the place of each row in its group, from 0 on without gaps.

    ``path`` is a new folder for the ordered rows.  Rows that are equal in ``order`` get
    different places in an arbitrary sequence.
    """
    return with_positions(store_ordered(df, [*group, *order], path), group, total)


def with_sum_before(rows: DataFrame, value: str, group: str, order: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same ``group`` that come earlier.

    ``rows`` come from :func:`store_ordered`, sorted by ``group`` and ``order``.  Null is a
    group of its own.
    """
    parted = rows.withColumn("part", part_of_row()).drop("at")
    earlier = (Window.unboundedPreceding, -1)
    sums = parted.groupBy(F.col(group).alias("owner"), F.col("part").alias("its")).agg(F.sum(value).alias("sum"))
    starts = sums.select("owner", "its", F.coalesce(
        F.sum("sum").over(Window.partitionBy("owner").orderBy("its").rowsBetween(*earlier)), F.lit(0)).alias("start"))
    inside = F.sum(value).over(Window.partitionBy(group, "part").orderBy(order).rowsBetween(*earlier))
    return (parted.withColumn("inside", F.coalesce(inside, F.lit(0)))
            .join(starts, F.col(group).eqNullSafe(F.col("owner")) & (F.col("part") == F.col("its")))
            .withColumn(name, F.col("start") + F.col("inside")).drop("part", "inside", "owner", "its", "start"))
