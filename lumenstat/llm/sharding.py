"""Shuffled shards by a two-pass external shuffle, with DataFrame functions only.

The first pass scatters rows uniformly by seeded hashes: first to a shard, then to a
bucket of the shard that fits in memory.  The second pass draws a Fisher-Yates
permutation for each bucket, sorts its rows by it and writes them.  Only the number of
buckets follows the size of the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lumenstat.llm.common import Stage
from lumenstat.sources.tables import read_table

#: Text bytes of a bucket.
BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with the key is largest.

    With one more shard a row stays, or goes to the new one.
    """
    return F.greatest(*[F.struct(F.xxhash64(F.lit(seed), F.lit(i), key).alias("weight"),
                                 F.lit(i).alias("shard")) for i in range(shards)]).getField("shard")


def write_shards(docs: DataFrame, stage: Stage, shards: int = 16, seed: int = 0,
                 bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` as ``shards`` shuffled shards and read them back.

    Rows are placed by ``doc_id``, which must be unique.  Null texts count as empty.
    Besides ``doc_id`` and ``text`` the result has ``size`` (UTF-8 bytes plus 1),
    ``shard`` and ``slot``, the row's place in its shard from 0 on without gaps.
    An empty table gives no rows.
    """
    sized = docs.select("doc_id", "text",
                        (F.octet_length(F.coalesce("text", F.lit(""))) + 1).cast("long").alias("size"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, -(-total // (shards * bucket_bytes)))
    placed = sized.withColumns({
        "shard": shard_of(F.col("doc_id"), shards, seed),
        "bucket": F.pmod(F.xxhash64(F.lit(~seed), "doc_id"), F.lit(buckets))})

    # One row per bucket: its permutation, and where it starts in the shard.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ids = docs.select("doc_id", shard_of(F.col("doc_id"), shards, seed).alias("shard"),
                      F.pmod(F.xxhash64(F.lit(~seed), "doc_id"), F.lit(buckets)).alias("bucket"))
    orders = stage(ids.groupBy("shard", "bucket").agg(F.count("*").cast("int").alias("rows"))
                   .withColumn("first", F.coalesce(F.sum("rows").over(before), F.lit(0)))
                   .withColumn("order", F.shuffle(F.sequence(F.lit(0), F.col("rows") - 1), F.lit(seed)))
                   .drop("rows"), "orders")

    row = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy("doc_id"))
    shuffled = (placed.withColumn("row", row).join(orders, ["shard", "bucket"])
                .select("doc_id", "text", "size",
                        (F.col("first") + F.element_at("order", F.col("row"))).alias("slot"), "shard")
                .sortWithinPartitions("shard", "slot"))
    path = f"{stage.folder}/shards"
    shuffled.write.partitionBy("shard").parquet(path)
    return stage.spark.read.schema(shuffled.schema).parquet(path)


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as 16 shuffled shards and say where each row lies."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return write_shards(docs, Stage(spark, "shards"), 16).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        shard_of(F.col("doc_id"), 17, 0).alias("grown_shard"))
