"""Readers for the Parquet tables the jobs work on.

Each table lives at ``<data_dir>/<name>.parquet``.  Only the columns a job names
are read: Spark prunes the Parquet scan to them and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTING_COLUMNS = [
    "listing_id", "name", "host_id", "host_name", "neighbourhood_group",
    "neighbourhood", "latitude", "longitude", "room_type", "price",
    "minimum_nights", "number_of_reviews", "last_review", "reviews_per_month",
    "calculated_host_listings_count", "availability_365", "source_file",
    "line_no", "scraped_at",
]

LABELS = ["toxic", "obscene", "threat", "insult", "identity_hate"]

COMMENT_COLUMNS = ["comment_id", "comment_text", *LABELS, "page_id", "posted_at"]

FEATURES = [f"f{j}" for j in range(1, 11)]


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """Read a table, pruned to ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def listings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Listing export lines."""
    return read_table(spark, data_dir, "listings", columns)


def comments(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Labelled comment corpus."""
    return read_table(spark, data_dir, "comments", columns)


def features(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Regression predictors by row_id."""
    return read_table(spark, data_dir, "features", columns)


def targets(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Regression responses by row_id."""
    return read_table(spark, data_dir, "targets", columns)
