"""Prices of listings beside those of their neighbours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.prices import price_value
from lumenstat.operators.nearest import nearest
from lumenstat.session import work_dir
from lumenstat.sources import tables
from lumenstat.sources.sinks import write_table

#: Neighbours that a price is compared with.
COMPARABLES = 10

#: A place with more than this share of all listings is answered without a shuffle.
CROWD = 0.001


def _median(values: Column) -> Column:
    """Median of an array of prices, null if it is empty."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def listing_nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing's price and the median price of the ten nearest others of its room type.

    The newest line of a listing counts, if it has a valid price and a position.  A degree
    of longitude is taken as three quarters of one of latitude.  Of listings equally far
    away the smaller ids count.
    """
    path = work_dir(spark, "listing_nearest_comparables")
    line = ["scraped_at", "source_file", "line_no"]
    lines = tables.listings(spark, data_dir, ["listing_id", "room_type", "price", "latitude", "longitude", *line])
    newest = lines.groupBy("listing_id").agg(
        F.max_by(F.struct("room_type", "price", "latitude", "longitude"), F.struct(*line)).alias("l"))
    placed = newest.select(
        F.col("l.room_type").alias("kind"), "listing_id", price_value("l.price").alias("price"),
        *[(F.round(F.col(f"l.{c}") * 100_000).cast("long") * unit).alias(name)
          for name, c, unit in (("x", "latitude", 4), ("y", "longitude", 3))]
    ).where((F.abs("l.latitude") < float("inf")) & (F.abs("l.longitude") < float("inf")) & F.col("price").isNotNull())
    write_table(placed, f"{path}/listings")
    placed = spark.read.parquet(f"{path}/listings")

    # One more than asked for, as a listing finds itself too.
    found = nearest(spark, placed.withColumnsRenamed({"listing_id": "id", "price": "value"}), COMPARABLES + 1, f"{path}/nearest")
    write_table(found, f"{path}/found")
    found = spark.read.parquet(f"{path}/found")

    # By its definition there are at most 1 / CROWD crowded places, so they may be broadcast.
    place = ["kind", "x", "y"]
    crowds = placed.groupBy(*place).count().where(F.col("count") > CROWD * placed.count()).drop("count")
    crowded = F.broadcast(found.join(F.broadcast(crowds), place))
    with_found = placed.join(crowded, place).unionByName(
        placed.join(F.broadcast(crowds), place, "left_anti").join(found, place))
    others = F.slice(F.filter("found", lambda f: f["id"] != F.col("listing_id")), 1, COMPARABLES)
    return with_found.withColumn("others", others).select(
        "listing_id", "price", F.size("others").alias("comparables"),
        _median(F.col("others.value")).alias("comparable_price"))


LISTING_NEAREST_COMPARABLES_SQL = f"""
WITH newest AS (
  SELECT * FROM listings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, source_file DESC, line_no DESC) = 1),
used AS (
  SELECT listing_id, room_type, CAST(price AS DOUBLE) AS price, CAST(round(latitude * 100000) AS BIGINT) AS lat,
         CAST(round(longitude * 100000) AS BIGINT) AS lon
  FROM newest
  WHERE regexp_full_match(price, '[0-9]+') AND abs(latitude) < 'Infinity'::DOUBLE AND abs(longitude) < 'Infinity'::DOUBLE),
ranked AS (
  SELECT a.listing_id, a.price, b.price AS other
  FROM used a LEFT JOIN used b ON a.room_type = b.room_type AND a.listing_id <> b.listing_id
  QUALIFY row_number() OVER (PARTITION BY a.listing_id
                             ORDER BY 16 * (a.lat - b.lat) ** 2 + 9 * (a.lon - b.lon) ** 2, b.listing_id) <= {COMPARABLES})
SELECT listing_id, any_value(price) AS price, CAST(count(other) AS INTEGER) AS comparables, median(other) AS comparable_price
FROM ranked GROUP BY listing_id
"""
