"""Exact nearest neighbours in the plane, among points of one kind.

The points of a kind are cut into cells of about equally many points: first into strips
along x, then each strip along y.  A place first looks for its neighbours in its own cell.
The farthest of them says which other cells may hold a closer one, and only those are
asked as well.  At one place no more than the ``k`` smallest ids can be anybody's
neighbours, so crowds at one place are reduced before anything is shuffled, and places
are looked up once however many points they hold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenstat.sources.sinks import write_table

#: Points of a cell; a task holds the distances of ``BLOCK`` places to all of them.
CELL_POINTS = 4096
BLOCK = 256

#: More than any squared distance: all cells of the kind are asked.
EVERYWHERE = 1 << 62

_PLACE = ["kind", "x", "y"]
_CELL = ["kind", "strip", "tile"]
_FOUND = ("kind string, x long, y long, strip int, tile int, "
          "found array<struct<distance:long,id:long,value:double>>")


def _bands(points: DataFrame, keys: list[str], column: str, cell_points: int, power: float) -> DataFrame:
    """Cut the points of each key into equal ranges of ``column``: ``(n / cell_points) ** power`` of them.

    The quantiles are those that the largest key needs; smaller ones use some of them.
    """
    def parts(n: Column) -> Column:
        return F.ceil(F.pow(n / cell_points, F.lit(power))).cast("int")

    most = points.groupBy(*keys).count().agg(F.max(parts(F.col("count")))).first()[0] or 1
    cut = points.groupBy(*keys).agg(
        parts(F.count("*")).alias("parts"),
        F.percentile_approx(column, [i / most for i in range(most)], max(10_000, 10 * most)).alias("cuts"))
    lows = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                       lambda i: F.when(i > 0, F.get("cuts", F.floor(i * most / F.col("parts")).cast("int"))))
    return cut.withColumn("lows", lows).select(*keys, F.transform(
        "lows", lambda low, i: F.struct(i.alias("band"), low.alias("low"),
                                        (F.get("lows", i + 1) - 1).alias("high"))).alias(f"{column}_bands"))


def _within(places: DataFrame, strips: DataFrame, tiles: DataFrame) -> DataFrame:
    """Each place once per cell that is no farther than its ``reach``, a squared distance.

    With a reach of 0 that is the cell it lies in.
    """
    def gap(band: Column, at: str) -> Column:
        away = F.greatest(band["low"] - F.col(at), F.col(at) - band["high"], F.lit(0))
        return away * away

    across = (places.join(strips, "kind")
              .withColumn("near", F.explode(F.filter("x_bands", lambda b: gap(b, "x") <= F.col("reach"))))
              .withColumns({"strip": F.col("near.band"), "aside": gap(F.col("near"), "x")}).drop("x_bands", "near"))
    return (across.join(tiles, ["kind", "strip"])
            .withColumn("tile", F.explode(F.filter("y_bands", lambda b: gap(b, "y") + F.col("aside") <= F.col("reach"))))
            .withColumn("tile", F.col("tile.band")).drop("y_bands", "aside"))


def _search(places: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest points of the cell that each place is sent to, nearest first."""
    def run(asked: pa.Table, there: pa.Table) -> pa.Table:
        there = there.sort_by("id")
        x, y = there["x"].to_numpy(), there["y"].to_numpy()
        counts, columns, distances = [], [], []
        for start in range(0, len(asked) if len(there) else 0, BLOCK):
            block = asked.slice(start, BLOCK)
            away = (block["x"].to_numpy()[:, None] - x) ** 2 + (block["y"].to_numpy()[:, None] - y) ** 2
            last = min(k, len(x)) - 1
            row, column = np.nonzero(away <= np.partition(away, last, axis=1)[:, last, None])
            order = np.lexsort((column, away[row, column], row))          # of equals the smaller id comes first
            row, column = row[order], column[order]
            keep = np.arange(len(row)) - np.searchsorted(row, row) < k
            counts.append(np.bincount(row[keep], minlength=len(block)))
            columns.append(column[keep])
            distances.append(away[row[keep], column[keep]])
        if not counts:
            asked, counts, columns, distances = asked.slice(0, 0), [[]], [[]], [[]]
        picked = there.take(pa.array(np.concatenate(columns).astype(np.int64))).combine_chunks()
        found = pa.StructArray.from_arrays(
            [pa.array(np.concatenate(distances).astype(np.int64)),
             *[pa.array(picked[c].to_numpy(), picked.schema.field(c).type) for c in ("id", "value")]],
            ["distance", "id", "value"])
        ends = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
        return asked.select([*_PLACE, "strip", "tile"]).append_column("found", pa.ListArray.from_arrays(pa.array(ends), found))

    return (places.select(*_PLACE, "strip", "tile").groupBy(*_CELL)
            .cogroup(points.select(*_CELL, "x", "y", "id", "value").groupBy(*_CELL)).applyInArrow(run, _FOUND))


def nearest(spark: SparkSession, points: DataFrame, k: int, path: str, cell_points: int = CELL_POINTS) -> DataFrame:
    """For every place, its ``k`` nearest points of the same kind, those at the place included.

    ``points`` has ``kind`` (string), whole coordinates ``x`` and ``y``, a unique ``id`` and a
    ``value``; none but the value is null.  Returns ``(kind, x, y, found)``; ``found`` holds
    ``(distance, id, value)`` by squared distance, then id.  Tables that cut the lineage go
    to the new folder ``path``.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    rank = F.row_number().over(Window.partitionBy(*_PLACE).orderBy("id"))
    near = stored(points.select(*_PLACE, "id", "value").withColumn("rank", rank).where(F.col("rank") <= k), "near")
    strips = stored(_bands(near, ["kind"], "x", cell_points, 0.5), "strips")
    # A strip's tiles are found from the points in it, so first all of y is one tile.
    whole = strips.select("kind", F.explode("x_bands").alias("band")).select(
        "kind", F.col("band.band").alias("strip"), F.expr(
            "array(named_struct('band', 0, 'low', cast(null as long), 'high', cast(null as long)))").alias("y_bands"))
    near = near.withColumn("reach", F.lit(0))
    tiles = stored(_bands(_within(near, strips, whole), ["kind", "strip"], "y", cell_points, 1), "tiles")
    near = stored(_within(near, strips, tiles), "cells")

    own = stored(_search(near.where("rank = 1"), near, k), "own")
    reach = F.when(F.size("found") == k, F.element_at("found", -1)["distance"]).otherwise(EVERYWHERE)
    asking = own.select(*_PLACE, F.struct("strip", "tile").alias("home"), reach.alias("reach"))
    others = _within(asking, strips, tiles).where(F.struct("strip", "tile") != F.col("home"))
    return (own.unionByName(_search(others, near, k)).groupBy(*_PLACE)
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("found"))), 1, k).alias("found")))
