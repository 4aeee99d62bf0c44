"""Expected prices: least squares over room type, area and three figures of a listing."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.prices import price_value
from lumenstat.plans.listings import normalized_area
from lumenstat.session import cached, work_dir
from lumenstat.sources import tables
from lumenstat.sources.sinks import write_table

LOG = logging.getLogger(__name__)

FIGURES = ["minimum_nights", "number_of_reviews", "availability_365"]


def priced_listings(lines: DataFrame) -> DataFrame:
    """The newest line of each listing, if it has a valid price and all figures."""
    newest = F.max(F.struct("scraped_at", "source_file", "line_no", "room_type", *FIGURES,
                            normalized_area("neighbourhood_group").alias("area"),
                            price_value("price").alias("price"))).alias("line")
    return (lines.groupBy("listing_id").agg(newest).select("listing_id", "line.*")
            .select("listing_id", "room_type", "area", "price", *FIGURES)
            .dropna(subset=["price", *FIGURES]))


def expected_price(listings: DataFrame) -> DataFrame:
    """Add ``expected_price``, the least-squares value for each row of ``listings``.

    Two aggregations do the work that grows with the rows.  The second one gives a row for
    each pair of room type and area, from which the driver solves the normal equations.
    Columns are scaled, and effects that the data can't tell apart share their weight.
    """
    centre = listings.agg(F.avg("price").alias("price"), *[F.avg(c).alias(c) for c in FIGURES],
                          *[F.stddev_pop(c).alias(f"{c}_spread") for c in FIGURES]).first()
    if centre["price"] is None:
        return listings.withColumn("expected_price", F.lit(None).cast("double"))
    z: list[Column] = [(F.col(c) - centre[c]) / (centre[f"{c}_spread"] or 1.0) for c in FIGURES]
    y = F.col("price") - centre["price"]
    cells = listings.groupBy("room_type", "area").agg(
        F.count("*"), F.sum(y), *[F.sum(a) for a in z], *[F.sum(a * y) for a in z],
        *[F.sum(a * b) for a in z for b in z]).collect()

    k = len(FIGURES)
    levels = [sorted({row[i] for row in cells}, key=repr) for i in (0, 1)]
    member = np.hstack([np.array([[row[i] == level for level in levels[i]] for row in cells], float) for i in (0, 1)])
    sums = np.array([row[2:] for row in cells], float)
    rows, prices, figures = sums[:, 0], sums[:, 1], sums[:, 2:2 + k]
    cross = member.T @ figures
    gram = np.block([[member.T @ (rows[:, None] * member), cross],
                     [cross.T, sums[:, 2 + 2 * k:].sum(axis=0).reshape(k, k)]])
    right = np.concatenate((member.T @ prices, sums[:, 2 + k:2 + 2 * k].sum(axis=0)))
    scale = np.sqrt(np.where(np.diag(gram) > 0, np.diag(gram), 1))
    weights = np.linalg.lstsq(gram / np.outer(scale, scale), right / scale, rcond=1e-12)[0] / scale

    base = member @ weights[:-k] + centre["price"]
    effects = listings.sparkSession.createDataFrame(
        [(row[0], row[1], float(b)) for row, b in zip(cells, base, strict=True)],
        "room string, place string, base double")
    value = sum((float(w) * a for w, a in zip(weights[-k:], z, strict=True)), F.col("base"))
    # As many rows as the driver has just solved for, so they fit a broadcast.
    same = F.col("room_type").eqNullSafe(F.col("room")) & F.col("area").eqNullSafe(F.col("place"))
    return listings.join(F.broadcast(effects), same).withColumn("expected_price", value).drop("room", "place", "base")


def expected_price_job(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Write the expected price of every usable listing and log the root mean squared error."""
    with cached(priced_listings(lines)) as listings:
        write_table(expected_price(listings).select("listing_id", "price", "expected_price"), output_dir)
    stored = spark.read.parquet(output_dir)
    error = stored.agg(F.sqrt(F.avg((F.col("expected_price") - F.col("price")) ** 2))).first()[0]
    LOG.info("Expected prices are in %s; root mean squared error: %s", output_dir, error)
    return stored


def listing_expected_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price and expected price of every listing whose newest line has all that the model needs."""
    lines = tables.listings(spark, data_dir, ["listing_id", "room_type", "neighbourhood_group", "price", *FIGURES,
                                              "scraped_at", "source_file", "line_no"])
    return expected_price_job(spark, lines, work_dir(spark, "listing_expected_price"))
