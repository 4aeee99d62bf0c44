"""Streaming jobs: running price moments, feature scoring, comment scoring, page counts.

Each job takes a source folder, a sink folder and a checkpoint folder, runs all
available input through a checkpointed query and returns the final result read
from its sink.  Run it again with the same folders after new files arrive (or
after a crash) and it continues where it stopped.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.linear import linear_score
from lumenstat.functions.prices import price_value
from lumenstat.functions.text import clean_text
from lumenstat.operators.classification import positive_probability
from lumenstat.plans.listings import utc_day
from lumenstat.sources.tables import FEATURES
from lumenstat.streaming.sinks import BATCH_BYTES, current_rows, file_stream, read_sink, run_to_end

# Lines may arrive up to this much older than the newest line seen and still count.
# A watermark drops what lies on it, so it trails by a little more.
PRICE_LATENESS = "21 days 1 second"


def stream_price_moments(spark: SparkSession, source_dir: str, sink_dir: str,
                         checkpoint_dir: str, max_bytes: int = BATCH_BYTES,
                         state_partitions: int | None = None) -> DataFrame:
    """Running ``(day, n, mean, var_pop)`` of valid prices per UTC capture day.

    A line, identified by ``(source_file, line_no)``, counts once: repeats are
    dropped by a deduplication state kept until the watermark passes the
    line's capture time.  The per-day aggregate keeps one small buffer per day.
    """
    lines = file_stream(spark, source_dir, max_bytes).select(
        "source_file", "line_no", "scraped_at", "price")
    distinct = (lines.withWatermark("scraped_at", PRICE_LATENESS)
                     .dropDuplicates(["source_file", "line_no", "scraped_at"]))
    daily = (distinct.select(utc_day("scraped_at").alias("day"),
                             price_value("price").alias("value"))
                     .groupBy("day")
                     .agg(F.count("value").alias("n"), F.avg("value").alias("mean"),
                          F.var_pop("value").alias("var_pop")))
    run_to_end(daily, sink_dir, checkpoint_dir, output_mode="update",
               state_partitions=state_partitions)
    return current_rows(spark, sink_dir, "day date, n bigint, mean double, var_pop double",
                          ["day"])


def stream_feature_scoring(spark: SparkSession, source_dir: str, sink_dir: str,
                           checkpoint_dir: str, weights: list[float], intercept: float,
                           max_bytes: int = BATCH_BYTES, state_partitions: int | None = None) -> DataFrame:
    """Score arriving feature rows with a linear model; a row_id is scored once."""
    rows = file_stream(spark, source_dir, max_bytes).select("row_id", *FEATURES)
    fresh = rows.dropDuplicates(["row_id"])
    scored = fresh.select("row_id", linear_score([F.col(c) for c in FEATURES], weights,
                                                 intercept).alias("prediction"))
    run_to_end(scored, sink_dir, checkpoint_dir, state_partitions=state_partitions)
    return read_sink(spark, sink_dir, "row_id bigint, prediction double").drop("batch_id")


def stream_comment_scoring(spark: SparkSession, model_dir: str, source_dir: str, sink_dir: str,
                           checkpoint_dir: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Score arriving comments with a stored classifier (every row read is scored)."""
    model = PipelineModel.load(model_dir)
    comments = file_stream(spark, source_dir, max_bytes).select(
        "comment_id", "comment_text", "posted_at")
    scored = model.transform(clean_text(comments)).select(
        "comment_id", "posted_at", positive_probability("probability").alias("probability"))
    run_to_end(scored, sink_dir, checkpoint_dir)
    return read_sink(spark, sink_dir,
                     "comment_id string, posted_at timestamp, probability double").drop("batch_id")


def stream_page_label_counts(spark: SparkSession, source_dir: str, sink_dir: str,
                             checkpoint_dir: str, max_bytes: int = BATCH_BYTES,
                             state_partitions: int | None = None) -> DataFrame:
    """Running per-page counts of comments, labelled comments and toxic comments.

    Every row counts, late or repeated; the state is three counters per page.
    """
    comments = file_stream(spark, source_dir, max_bytes).select("page_id", "toxic")
    counts = comments.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("toxic").isin("0", "1")).alias("labelled"),
        F.count_if(F.col("toxic") == "1").alias("toxic"))
    run_to_end(counts, sink_dir, checkpoint_dir, output_mode="update",
               state_partitions=state_partitions)
    return current_rows(spark, sink_dir,
                          "page_id bigint, comments bigint, labelled bigint, toxic bigint",
                          ["page_id"])
