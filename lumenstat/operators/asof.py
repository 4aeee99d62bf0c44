"""As-of join: each row with the last event of its key that is not later than the row.

Events and rows are sorted together by key and time into ranges.  Inside a range the last
event is carried forward by a window; the last event of earlier ranges comes from one row
per key and range.  So a key that holds a third of all rows is worked on by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lumenstat.operators.numbering import part_of_row, store_ordered


def asof_join(rows: DataFrame, events: DataFrame, key: str, time: str, path: str,
              ties: Sequence[str] = (), name: str = "event") -> DataFrame:
    """Add ``name``: a struct of the last event's columns, null if there is none.

    An event at the same ``time`` counts.  Of events at one time the greatest ``ties`` come
    last.  Rows without key or time stay and have no event.  ``path`` is a new folder for
    the sorted rows.
    """
    asked = rows.select(F.col(key).alias("key"), F.col(time).alias("time"), F.lit(True).alias("asks"),
                        F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    told = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.lit(False).alias("asks"),
        F.struct(*ties, F.lit(0).alias("none")).alias("tie"), F.struct(*events.columns).alias("event"))
    both = store_ordered(told.unionByName(asked, allowMissingColumns=True), ["key", "time", "asks", "tie"], path)

    both = both.withColumn("part", part_of_row())
    own = Window.partitionBy("key", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("its_key").orderBy("its_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(F.col("key").alias("its_key"), F.col("part").alias("its_part"))
               .agg(F.max_by("event", F.when(~F.col("asks"), F.col("at"))).alias("newest"))
               .withColumn("carried", F.last("newest", ignorenulls=True).over(earlier)))
    return (both.withColumn("inside", F.last("event", ignorenulls=True).over(own)).where("asks")
            .join(carried, F.col("key").eqNullSafe(F.col("its_key")) & (F.col("part") == F.col("its_part")))
            .select("row.*", F.coalesce("inside", "carried").alias(name)))
