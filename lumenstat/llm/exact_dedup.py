"""Exact de-duplication: a tree of merges over runs of text digests.

Every partition turns its texts into a run of digests, one row for each distinct one.
In every round runs are merged in groups, each digest keeping the best row seen so far
and the number of copies, until one logical run is left.  The runs are spread over tasks
by digest, so no task ever holds a whole run.  A text that fills a third of the corpus
sends one row per run, then one per merged run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.common import Stage
from lumenstat.sources.tables import read_table

#: Runs that meet in one merge.
FAN_IN = 16


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """Merge runs ``(run, digest, n_chars, rank, copies)`` round by round into one.

    Copies must agree in the digest and in the normalised length.
    """
    while True:
        runs = (runs.groupBy("digest", "n_chars", F.floor(F.col("run") / fan_in).alias("run"))
                .agg(F.min("rank").alias("rank"), F.sum("copies").alias("copies")))
        n_runs = -(-n_runs // fan_in)
        if n_runs <= 1:
            return runs


def deduplicate(docs: DataFrame, stage: Stage, fan_in: int = FAN_IN) -> DataFrame:
    """Which row of each group of equal texts stays.

    Texts are equal when they are identical without ASCII white space; null counts as
    empty, and empty texts form a group.  The longest original text stays, then the
    smallest ``doc_id``.  Returns ``(doc_id, keep_id, group_size, kept, text_sha256)``
    for every row; other columns of ``docs`` are ignored.  An empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    bare = F.translate(text, " \t\n\x0b\x0c\r", "")
    digests = stage(docs.select(
        "doc_id", F.unhex(F.sha2(bare, 256)).alias("digest"), F.length(bare).alias("n_chars"),
        F.length(text).alias("length"), F.spark_partition_id().alias("run")), "digests")
    n_runs = (digests.agg(F.max("run")).first()[0] or 0) + 1
    rank = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id"))
    merged = merge_runs(digests.select("run", "digest", "n_chars", rank.alias("rank"),
                                       F.lit(1).cast("long").alias("copies")), n_runs, fan_in)
    best = merged.select("digest", "n_chars", F.col("rank.doc_id").alias("keep_id"),
                         F.col("copies").alias("group_size"))
    return (digests.join(best, ["digest", "n_chars"])
            .select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group, size and surviving row for every document."""
    return deduplicate(read_table(spark, data_dir, "documents", ["doc_id", "text"]),
                       Stage(spark, "exact-dedup"))
