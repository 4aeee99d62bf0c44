"""Price statistics over the listings export.

Every job reads only the columns it needs from the ``listings`` table, applies
the price rule of :mod:`lumenstat.functions.prices` and aggregates with Spark's
mergeable ``count`` / ``avg`` / ``var_pop``.  Each job is a function of
``(spark, data_dir)``; the ``*_SQL`` constants state the same results in plain
SQL over a ``listings`` view and serve as independent checks.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from lumenstat.functions.prices import is_valid_price, price_is_missing, price_value
from lumenstat.operators.moments import grouped_moments, moments, pool_moments
from lumenstat.session import summary_dir, work_dir
from lumenstat.sources import tables
from lumenstat.sources.csv_files import read_positional
from lumenstat.sources.sinks import write_summary, write_table

LOG = logging.getLogger(__name__)

# --------------------------------------------------------------------------- helpers


def _prices(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    df = tables.listings(spark, data_dir, [*keys, "price"])
    return df.withColumn("value", price_value("price"))


def utc_day(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def normalized_area(c) -> F.Column:
    """Area name with surrounding white space removed, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    ws = "[ \\t\\n\\x0B\\f\\r]"
    return F.lower(F.regexp_replace(col, f"\\A{ws}+|{ws}+\\z", ""))


# --------------------------------------------------------------------------- one-row summaries


def price_stats(listings: DataFrame) -> DataFrame:
    """``(n, mean, var_pop)`` of valid prices in one pass."""
    return moments(listings.select(price_value("price").alias("value")), "value")


def price_stats_job(spark: SparkSession, listings: DataFrame, output_dir: str) -> DataFrame:
    """Compute the summary, write it below ``output_dir`` as the newest one, return it."""
    summary = price_stats(listings)
    written = write_summary(summary, output_dir)
    return spark.read.schema(summary.schema).option("header", True).csv(written)


def listing_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of valid prices, one summary row."""
    listings = tables.listings(spark, data_dir, ["price"])
    return price_stats_job(spark, listings, summary_dir(spark, "listing_price_stats"))


LISTING_PRICE_STATS_SQL = """
SELECT count(v) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM (SELECT CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
"""


def export_price_summary(spark: SparkSession, export_path: str, output_dir: str,
                         with_mean: bool = True, with_var: bool = True) -> DataFrame:
    """Price summary straight from raw export files.

    The files are read as quote-aware CSV without a header (the header line is an
    ordinary record whose price field is the word ``price``, so it is skipped by
    the digit rule, as are records too short to have field 9).  The one-line
    summary is written below ``output_dir`` and counts instead of earlier ones.
    """
    raw = read_positional(spark, export_path, columns=10)
    values = raw.select(price_value(F.col("_c9")).alias("value"))
    aggs = [F.count("value").alias("n")]
    if with_mean:
        aggs.append(F.avg("value").alias("mean"))
    if with_var:
        aggs.append(F.var_pop("value").alias("var_pop"))
    summary = values.agg(*aggs)
    written = write_summary(summary, output_dir)
    return spark.read.schema(summary.schema).option("header", True).csv(written)


def price_mean_job(spark: SparkSession, export_path: str, output_dir: str) -> DataFrame:
    """The first export job: ``(n, mean)`` of valid prices in the export files."""
    return export_price_summary(spark, export_path, output_dir, with_var=False)


def price_variance_job(spark: SparkSession, export_path: str, output_dir: str) -> DataFrame:
    """The second export job: ``(n, var_pop)`` of valid prices in the export files."""
    return export_price_summary(spark, export_path, output_dir, with_mean=False)


LISTING_PRICE_MEAN_SQL = """
SELECT count(v) AS n, avg(v) AS mean
FROM (SELECT CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
"""

LISTING_PRICE_VARIANCE_SQL = """
SELECT count(v) AS n, var_pop(v) AS var_pop
FROM (SELECT CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
"""

# --------------------------------------------------------------------------- grouped summaries


def price_file_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable ``(n, mean, var_pop)`` per export file, files without valid prices included."""
    return grouped_moments(_prices(spark, data_dir, "source_file"), ["source_file"], "value")


PRICE_FILE_MOMENTS_SQL = """
SELECT source_file, count(v) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM (SELECT source_file,
             CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
GROUP BY source_file
"""


def price_moments_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pool the per-file summaries into one row; equals the one-pass statistics.

    The summary table (one row per file) is persisted so that the pooled mean
    and the pooled variance read it, not the listings, twice.
    """
    from pyspark import StorageLevel
    summary = price_file_moments(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    return pool_moments(summary)


PRICE_MOMENTS_MERGE_SQL = """
SELECT count(DISTINCT source_file) AS files, count(v) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM (SELECT source_file,
             CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
"""


def price_moments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of valid prices per UTC capture day
    of ``scraped_at``; late lines go to their own day."""
    df = _prices(spark, data_dir, "scraped_at").withColumn("day", utc_day("scraped_at"))
    return grouped_moments(df, ["day"], "value")


PRICE_MOMENTS_BY_DAY_SQL = """
SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day,
       count(v) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM (SELECT scraped_at,
             CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
GROUP BY 1
"""


def price_moments_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of valid prices per area (neighbourhood
    group trimmed and lower-cased); null areas form one row."""
    df = _prices(spark, data_dir, "neighbourhood_group").withColumn(
        "area", normalized_area("neighbourhood_group"))
    return grouped_moments(df, ["area"], "value")


PRICE_MOMENTS_BY_AREA_SQL = r"""
SELECT lower(regexp_replace(neighbourhood_group, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS area,
       count(v) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM (SELECT neighbourhood_group,
             CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
GROUP BY 1
"""


def price_moments_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of valid prices per room type, compared
    exactly as stored."""
    return grouped_moments(_prices(spark, data_dir, "room_type"), ["room_type"], "value")


PRICE_MOMENTS_BY_ROOM_TYPE_SQL = """
SELECT room_type, count(v) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM (SELECT room_type,
             CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
GROUP BY room_type
"""


def host_price_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean and population variance of valid prices per host.

    One host holds a tenth of the rows; the partial aggregate on every task folds
    it to one buffer per task before the shuffle, so the hot key costs no more
    than any other and needs no salting."""
    return grouped_moments(_prices(spark, data_dir, "host_id"), ["host_id"], "value")


HOST_PRICE_MOMENTS_SQL = """
SELECT host_id, count(v) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM (SELECT host_id,
             CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
GROUP BY host_id
"""

# --------------------------------------------------------------------------- row-level rules


def price_digit_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose price is a plain digit string, with the price as a number."""
    df = tables.listings(spark, data_dir, ["source_file", "line_no", "price"])
    return (df.where(is_valid_price("price"))
              .select("source_file", "line_no", F.col("price").alias("price_text"),
                      price_value("price").alias("price")))


PRICE_DIGIT_FILTER_SQL = """
SELECT source_file, line_no, price AS price_text, CAST(price AS DOUBLE) AS price
FROM listings WHERE regexp_full_match(price, '[0-9]+')
"""


def price_missing_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line: is the price null or empty?"""
    df = tables.listings(spark, data_dir, ["source_file", "line_no", "price"])
    return df.select("source_file", "line_no", price_is_missing("price").alias("price_missing"))


PRICE_MISSING_MASK_SQL = """
SELECT source_file, line_no, (price IS NULL OR price = '') AS price_missing FROM listings
"""


def price_missing_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of lines and how many lack a price."""
    df = tables.listings(spark, data_dir, ["price"])
    return df.agg(F.count(F.lit(1)).alias("total_rows"),
                  F.count_if(price_is_missing("price")).alias("missing"))


PRICE_MISSING_COUNT_SQL = """
SELECT count(*) AS total_rows, CAST(count_if(price IS NULL OR price = '') AS BIGINT) AS missing
FROM listings
"""


def missing_audit(df: DataFrame) -> DataFrame:
    """Missing-value count of every column of ``df``, one row per column.

    Null is missing everywhere; the empty string also for text, NaN also for
    doubles.  All counts come from a single aggregation pass.
    """
    aggs = [F.count(F.lit(1)).alias("__total")]
    for field in df.schema.fields:
        c = F.col(field.name)
        miss = c.isNull()
        if isinstance(field.dataType, StringType):
            miss = miss | (c == F.lit(""))
        elif isinstance(field.dataType, DoubleType):
            miss = miss | F.isnan(c)
        aggs.append(F.count_if(miss).alias(field.name))
    wide = df.agg(*aggs)
    names = [f.name for f in df.schema.fields]
    return (wide.unpivot(["__total"], names, "column_name", "missing")
                .select("column_name", F.col("__total").alias("total_rows"),
                        F.col("missing").cast("bigint")))


def listing_missing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listing rows lack a value, for each of the 19 columns."""
    return missing_audit(tables.listings(spark, data_dir, tables.LISTING_COLUMNS))


def _audit_sql() -> str:
    text = {"name", "host_name", "neighbourhood_group", "neighbourhood", "room_type", "price",
            "last_review", "source_file"}
    dbl = {"latitude", "longitude", "reviews_per_month"}
    parts = []
    for c in tables.LISTING_COLUMNS:
        cond = f"{c} IS NULL"
        if c in text:
            cond += f" OR {c} = ''"
        elif c in dbl:
            cond += f" OR lower(CAST({c} AS VARCHAR)) LIKE '%nan'"
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS total_rows, "
                     f"CAST(count_if({cond}) AS BIGINT) AS missing FROM listings")
    return "\nUNION ALL\n".join(parts)


LISTING_MISSING_AUDIT_SQL = _audit_sql()

# --------------------------------------------------------------------------- validation on load


def _quarantine_tags(df: DataFrame) -> DataFrame:
    ok = is_valid_price("price")
    return (df.withColumn("status", F.when(ok, "accepted").otherwise("rejected"))
              .withColumn("reason", F.when(ok, F.lit(None).cast("string"))
                          .when(price_is_missing("price"), "missing")
                          .otherwise("malformed")))


def price_quarantine_job(spark: SparkSession, listings: DataFrame, output_root: str) -> dict:
    """Split lines into a clean table and a quarantine folder in one pass.

    One write partitioned by ``status`` produces both: ``status=accepted`` is the
    clean listings table (valid price), ``status=rejected`` the quarantine with
    every field as read plus ``reason``.  Returns the two folders and the counts,
    which are logged too.
    """
    tagged = _quarantine_tags(listings)
    write_table(tagged, output_root, partition_by=["status"])
    stored = spark.read.parquet(output_root)
    counts = {r["status"]: r["count"] for r in stored.groupBy("status").count().collect()}
    LOG.info("Prices: %d lines accepted, %d rejected", counts.get("accepted", 0), counts.get("rejected", 0))
    return {"clean": f"{output_root}/status=accepted",
            "quarantine": f"{output_root}/status=rejected",
            "accepted": counts.get("accepted", 0), "rejected": counts.get("rejected", 0)}


def listing_price_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and reason for every line; clean and quarantined lines are stored."""
    root = work_dir(spark, "listing_price_quarantine")
    price_quarantine_job(spark, tables.listings(spark, data_dir), root)
    return spark.read.parquet(root).select("source_file", "line_no", "status", "reason")


LISTING_PRICE_QUARANTINE_SQL = """
SELECT source_file, line_no,
       CASE WHEN regexp_full_match(price, '[0-9]+') THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN regexp_full_match(price, '[0-9]+') THEN NULL
            WHEN price IS NULL OR price = '' THEN 'missing' ELSE 'malformed' END AS reason
FROM listings
"""

# --------------------------------------------------------------------------- typed load

# Column types of the typed listings table, in export (file) order.
LISTING_TYPES = {
    "listing_id": "bigint", "name": "string", "host_id": "bigint", "host_name": "string",
    "neighbourhood_group": "string", "neighbourhood": "string", "latitude": "double",
    "longitude": "double", "room_type": "string", "price": "double", "minimum_nights": "int",
    "number_of_reviews": "int", "last_review": "date", "reviews_per_month": "double",
    "calculated_host_listings_count": "int", "availability_365": "int",
    "source_file": "string", "line_no": "bigint", "scraped_at": "timestamp",
}

EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def real_date(c) -> F.Column:
    """A ``YYYY-MM-DD`` text that names a real calendar day, as a date; else null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
                  F.try_to_date(col, "yyyy-MM-dd"))


def typed_listings(raw: DataFrame) -> DataFrame:
    """Turn an all-text export frame into the typed listings table.

    ``price`` follows the digit rule, ``last_review`` must be a real date, the
    capture time is parsed from its ISO text; other numbers use ``try_cast`` so a
    malformed field becomes null instead of failing the job.
    """
    out = []
    for name, typ in LISTING_TYPES.items():
        c = F.col(name)
        if name == "price":
            out.append(price_value(c).alias(name))
        elif name == "last_review":
            out.append(real_date(c).alias(name))
        elif name == "scraped_at":
            out.append(F.try_to_timestamp(c, F.lit(EXPORT_TIMESTAMP_FORMAT)).alias(name))
        elif typ == "string":
            out.append(c)
        else:
            out.append(c.try_cast(typ).alias(name))
    return raw.select(*out)


def typed_load_job(spark: SparkSession, export_path: str, output_dir: str) -> DataFrame:
    """Read export files (header line, quoted multi-line records) and store them typed."""
    from lumenstat.sources.csv_files import read_with_header
    typed = typed_listings(read_with_header(spark, export_path))
    write_table(typed, output_dir)
    return spark.read.parquet(output_dir)


LISTING_TYPED_LOAD_SQL = """
SELECT listing_id, source_file, line_no,
       CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS price,
       CASE WHEN regexp_full_match(last_review, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(last_review AS DATE) END AS last_review
FROM listings
"""

# --------------------------------------------------------------------------- stored state


def merge_latest(spark: SparkSession, listings: DataFrame, state_root: str,
                 deliveries: list[Column] | None = None) -> DataFrame:
    """Merge deliveries of export files into the current-state table at ``state_root``.

    Each delivery (a condition on the lines, true for whole files) is merged in one job, which rewrites the
    state once however many files it holds; by default everything present is
    one delivery.  Files already merged (also by an earlier, interrupted run)
    are skipped.  Returns the final state: the newest capture of every listing.
    """
    from lumenstat.operators.state_tables import CurrentStateTable
    table = CurrentStateTable(spark, state_root, key="listing_id",
                              order_cols=["scraped_at", "source_file", "line_no"],
                              value_cols=["host_id", "price"])
    for delivered in deliveries if deliveries is not None else [F.lit(True)]:
        table.merge(listings.where(delivered))
    return table.snapshot()


def listing_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest capture of each listing.  All export files arrive together and are merged in
    one job; then the newest one comes again, which changes nothing."""
    listings = tables.listings(spark, data_dir, ["listing_id", "host_id", "price", "scraped_at",
                                                 "source_file", "line_no"])
    newest = listings.agg(F.max("source_file")).first()[0]
    deliveries = [F.lit(True), F.col("source_file") == newest]
    state = merge_latest(spark, listings, work_dir(spark, "listing_latest"), deliveries)
    return state.select("listing_id", "host_id", "price", "scraped_at", "source_file", "line_no")


LISTING_LATEST_SQL = """
SELECT listing_id, host_id, price, timezone('UTC', scraped_at) AS scraped_at, source_file, line_no
FROM (SELECT *, row_number() OVER (PARTITION BY listing_id
                                   ORDER BY scraped_at DESC, source_file DESC, line_no DESC) AS rk
      FROM listings)
WHERE rk = 1
"""


def deliver_price_summaries(spark: SparkSession, deliveries: list[DataFrame], root: str) -> DataFrame:
    """Store the price summary of every file in each delivery; return the pooled row.

    A delivery is one job however many files it holds, and a file that comes again
    replaces its own summary.
    """
    from lumenstat.operators.state_tables import FileSummaryTable
    table = FileSummaryTable(spark, root)
    for lines in deliveries:
        table.deliver(lines.select("source_file", "line_no", price_value("price").alias("value")))
    return table.pooled()


def price_moments_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """All files delivered together, then the first one again; pooled summary afterwards."""
    listings = tables.listings(spark, data_dir, ["source_file", "line_no", "price"])
    first = listings.agg(F.min("source_file")).first()[0]
    return deliver_price_summaries(spark, [listings, listings.where(F.col("source_file") == first)],
                                   work_dir(spark, "price_moments_incremental"))


PRICE_MOMENTS_INCREMENTAL_SQL = """
SELECT count(DISTINCT source_file) AS files, count(v) AS n, avg(v) AS mean, var_pop(v) AS var_pop
FROM (SELECT DISTINCT source_file, line_no,
             CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
"""

# --------------------------------------------------------------------------- prices over time and area


def price_quantiles_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and quartiles of valid prices per area, interpolated between neighbours.

    Spark counts equal prices before the shuffle, so a large area sends its distinct prices.
    """
    df = _prices(spark, data_dir, "neighbourhood_group").withColumn("area", normalized_area("neighbourhood_group"))
    return df.groupBy("area").agg(F.count("value").alias("n"), *[
        F.percentile("value", q).alias(name) for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))])


PRICE_QUANTILES_BY_AREA_SQL = r"""
SELECT lower(regexp_replace(neighbourhood_group, '^[ \t\n\v\f\r]+|[ \t\n\v\f\r]+$', '', 'g')) AS area,
       count(v) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
FROM (SELECT neighbourhood_group,
             CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS v
      FROM listings)
GROUP BY 1
"""


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price change of each listing from one export file that holds it to the next.

    The newest capture of a listing in a file gives its price there.
    """
    lines = tables.read_table(spark, data_dir, "price_exports")
    newest = (lines.groupBy("listing_id", "source_file")
              .agg(F.max(F.struct("scraped_at", "line_no", price_value("price").alias("price"))).alias("line"))
              .select("listing_id", "source_file", F.col("line.price").alias("price")))
    earlier = Window.partitionBy("listing_id").orderBy("source_file")
    return (newest.withColumn("previous_file", F.lag("source_file").over(earlier))
            .withColumn("previous_price", F.lag("price").over(earlier))
            .where("previous_file is not null")
            .select("listing_id", "source_file", "previous_file", "previous_price", "price",
                    (F.col("price") - F.col("previous_price")).alias("change")))


LISTING_PRICE_CHANGES_SQL = """
WITH newest AS (
  SELECT listing_id, source_file,
         CASE WHEN regexp_full_match(price, '[0-9]+') THEN CAST(price AS DOUBLE) END AS price
  FROM price_exports
  QUALIFY row_number() OVER (PARTITION BY listing_id, source_file ORDER BY scraped_at DESC, line_no DESC) = 1)
SELECT listing_id, source_file, previous_file, previous_price, price, price - previous_price AS change
FROM (SELECT *, lag(source_file) OVER w AS previous_file, lag(price) OVER w AS previous_price
      FROM newest WINDOW w AS (PARTITION BY listing_id ORDER BY source_file))
WHERE previous_file IS NOT NULL
"""
