"""Prices over time, across exports and from stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.prices import is_valid_price, price_value
from lumenstat.operators.asof import asof_join
from lumenstat.operators.bootstrap import mean_intervals
from lumenstat.operators.column_types import column_types, schema_of
from lumenstat.operators.state_tables import FileSummaryTable
from lumenstat.plans.listings import LISTING_PRICE_CHANGES_SQL, listing_price_changes, normalized_area
from lumenstat.session import work_dir
from lumenstat.sources import tables
from lumenstat.sources.csv_files import read_with_header
from lumenstat.sources.sinks import write_table

LINE = ["source_file", "line_no"]

#: Size of a quantile sketch; the rank error of merged ones stays well below 0.5 %.
SKETCH_SIZE = 1000

#: The fields of a listings export, without the three that tell where a line came from.
EXPORT_FIELDS = tables.LISTING_COLUMNS[:16]


def listing_last_exported_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each captured listing price beside the last valid price exported before it.

    A price exported at the instant of the capture counts.  Repeated lines count once.
    """
    captured = tables.listings(spark, data_dir, [*LINE, "listing_id", "price", "scraped_at"]).dropDuplicates(LINE)
    exported = (tables.read_table(spark, data_dir, "price_exports").where(is_valid_price("price")).dropDuplicates(LINE)
                .select(*LINE, "listing_id", "scraped_at", price_value("price").alias("price")))
    joined = asof_join(captured, exported, "listing_id", "scraped_at",
                       f"{work_dir(spark, 'listing_last_exported_price')}/sorted", ties=LINE, name="last")
    price = price_value("price")
    return joined.select(*LINE, "listing_id", price.alias("price"), F.col("last.price").alias("exported_price"),
                         F.col("last.scraped_at").alias("exported_at"), (price - F.col("last.price")).alias("difference"))


LISTING_LAST_EXPORTED_PRICE_SQL = """
WITH captured AS (SELECT DISTINCT source_file, line_no, listing_id, price, scraped_at FROM listings),
exported AS (
  SELECT DISTINCT source_file, line_no, listing_id, scraped_at, CAST(price AS DOUBLE) AS price
  FROM price_exports WHERE regexp_full_match(price, '[0-9]+'))
SELECT c.source_file, c.line_no, c.listing_id,
       CASE WHEN regexp_full_match(c.price, '[0-9]+') THEN CAST(c.price AS DOUBLE) END AS price,
       e.price AS exported_price, timezone('UTC', e.scraped_at) AS exported_at,
       CASE WHEN regexp_full_match(c.price, '[0-9]+') THEN CAST(c.price AS DOUBLE) END - e.price AS difference
FROM captured c LEFT JOIN exported e ON e.listing_id = c.listing_id AND e.scraped_at <= c.scraped_at
QUALIFY row_number() OVER (PARTITION BY c.source_file, c.line_no
                           ORDER BY e.scraped_at DESC NULLS LAST, e.source_file DESC, e.line_no DESC) = 1
"""


def price_sketches(spark: SparkSession, root: str) -> FileSummaryTable:
    """The stored table of price counts and quantile sketches, one small row per export file."""
    return FileSummaryTable(spark, root, [F.count("value").alias("n"),
                                          F.kll_sketch_agg_double("value", SKETCH_SIZE).alias("sketch")])


def quantiles_of(summaries: DataFrame) -> DataFrame:
    """``(files, n, q1, median, q3)`` from stored sketches alone; the quantiles are null without prices."""
    merged = summaries.agg(F.count("*").alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                           F.kll_merge_agg_double(F.when(F.col("n") > 0, F.col("sketch")), SKETCH_SIZE).alias("sketch"))
    sketch = F.when(F.col("n") > 0, F.col("sketch"))
    return merged.select("files", "n", *[F.kll_sketch_get_quantile_double(sketch, F.lit(rank)).alias(name)
                                         for name, rank in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])


def price_quantiles_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of all prices, served from summaries that were stored as files arrived.

    All files arrive together, then the first one comes again and replaces its summary.
    """
    lines = tables.listings(spark, data_dir, [*LINE, "price"]).select(*LINE, price_value("price").alias("value"))
    table = price_sketches(spark, work_dir(spark, "price_quantiles_incremental"))
    table.deliver(lines)
    first = lines.agg(F.min("source_file")).first()[0]
    table.deliver(lines.where(F.col("source_file") == first))
    return quantiles_of(table.table())


def _median(value: Column) -> Column:
    return F.percentile(value, F.lit(0.5))


def price_change_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price change from one export file to the next, per area of the listings.

    Most prices stay the same, so the median of those that moved is given too.
    """
    newest = (tables.listings(spark, data_dir, ["listing_id", "neighbourhood_group", "scraped_at", *LINE])
              .groupBy("listing_id").agg(F.max_by("neighbourhood_group", F.struct("scraped_at", *LINE)).alias("area"))
              .select("listing_id", normalized_area("area").alias("area")))
    moved = F.when(F.col("change") != 0, F.col("change"))
    return (listing_price_changes(spark, data_dir).join(newest, "listing_id", "left").groupBy("area")
            .agg(F.count("change").alias("changes"), F.count(moved).alias("moved"),
                 _median(F.col("change")).alias("median_change"), _median(moved).alias("median_move")))


PRICE_CHANGE_BY_AREA_SQL = r"""
WITH newest AS (
  SELECT listing_id, lower(regexp_replace(neighbourhood_group, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS area
  FROM listings
  QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY scraped_at DESC, source_file DESC, line_no DESC) = 1)
SELECT area, count(change) AS changes, count(change) FILTER (change <> 0) AS moved,
       quantile_cont(change, 0.5) AS median_change, quantile_cont(change, 0.5) FILTER (change <> 0) AS median_move
FROM (""" + LISTING_PRICE_CHANGES_SQL + """) LEFT JOIN newest USING (listing_id)
GROUP BY area
"""


def price_mean_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per area with its 95 % confidence interval, to tell real differences from noise.

    Prices of one listing are alike, so each listing counts once, with its newest line.
    """
    newest = (tables.listings(spark, data_dir, ["listing_id", "neighbourhood_group", "price", "scraped_at", *LINE])
              .groupBy("listing_id").agg(F.max_by(F.struct("neighbourhood_group", "price"), F.struct("scraped_at", *LINE)).alias("l")))
    return mean_intervals(newest.select(normalized_area("l.neighbourhood_group").alias("area"), price_value("l.price").alias("price")),
                          "area", "price")


def export_types_job(spark: SparkSession, export_path: str, output_dir: str) -> DataFrame:
    """Find the type of each export field, and store the files' records under those types."""
    raw = read_with_header(spark, export_path)
    types = column_types(raw, EXPORT_FIELDS)
    write_table(types, f"{output_dir}/types")
    types = spark.read.parquet(f"{output_dir}/types")
    write_table(read_with_header(spark, export_path, schema_of(types, raw.columns)), f"{output_dir}/listings")
    return types


def _types_sql() -> str:
    text = {"name", "host_name", "neighbourhood_group", "neighbourhood", "room_type", "price", "last_review"}
    doubles = {"latitude", "longitude", "reviews_per_month"}
    parts = []
    for c in EXPORT_FIELDS:
        if c in text:
            there = f"{c} IS NOT NULL AND {c} NOT IN ('', 'NaN')"
            tests = [f"regexp_full_match({c}, '[+-]?[0-9]+') AND try_cast({c} AS BIGINT) IS NOT NULL",
                     f"regexp_full_match({c}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')",
                     f"regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_cast({c} AS DATE) IS NOT NULL"]
        else:
            there = f"{c} IS NOT NULL AND lower(CAST({c} AS VARCHAR)) NOT LIKE '%nan'"
            tests = ["false" if c in doubles else there, there, "false"]
        parts.append(f"SELECT '{c}' AS column_name, count(*) FILTER ({there}) AS present, "
                     + ", ".join(f"count(*) FILTER ({t}) AS {n}" for t, n in zip(tests, ("integers", "numbers", "dates"), strict=True))
                     + " FROM listings")
    return f"""
SELECT column_name, CASE WHEN present = 0 THEN 'string' WHEN present = integers THEN 'bigint' WHEN present = numbers THEN 'double'
                         WHEN present = dates THEN 'date' ELSE 'string' END AS inferred_type, present, integers, numbers, dates
FROM ({' UNION ALL '.join(parts)})"""


EXPORT_COLUMN_TYPES_SQL = _types_sql()
