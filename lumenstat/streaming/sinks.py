"""Shared pieces of the streaming jobs: file sources and exactly-once sinks.

Sources are folders of Parquet files that grow as data arrives; a stream reads
them oldest first, up to ``max_bytes`` per micro-batch.

Sinks are written from ``foreachBatch``: every micro-batch goes to its own
``batch_id=<n>/attempt=<m>`` partition.  Structured Streaming replays an unfinished
batch with the same id after a restart; the replay is a new attempt, and readers take
the last attempt of each batch.  The checkpoint makes sure no batch is skipped: no lost
and no doubled rows.

For aggregations in ``update`` mode each batch holds the new values of the keys
it touched; :func:`current_rows` folds them into a snapshot with one row per key.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lumenstat.session import hadoop_list_dirs, hadoop_path_exists

#: Input of a micro-batch; a file is never split.
BATCH_BYTES = 10 * 2**30

#: Keeps the state of a stream off the JVM heap.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, source_dir: str, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """A streaming frame over the Parquet files of ``source_dir``."""
    schema = spark.read.parquet(source_dir).schema
    return (spark.readStream.schema(schema)
            .option("maxBytesPerTrigger", max_bytes)
            .parquet(source_dir))


def batch_writer(sink_dir: str):
    """A ``foreachBatch`` function that stores each micro-batch idempotently."""
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{sink_dir}/batch_id={batch_id}"
        attempt = len(hadoop_list_dirs(batch.sparkSession, folder))
        batch.write.parquet(f"{folder}/attempt={attempt}")
    return write


def run_to_end(stream: DataFrame, sink_dir: str, checkpoint_dir: str,
               output_mode: str = "append", state_partitions: int | None = None) -> StreamingQuery:
    """Process everything available now (in micro-batches), then stop.

    Starting again with the same ``checkpoint_dir`` resumes after the last
    committed batch and picks up files that arrived since.  ``state_partitions``
    sets how many partitions the stateful operators use; it only counts when the
    query first starts, after which the checkpoint keeps it.
    """
    spark = stream.sparkSession
    wanted = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB}
    if state_partitions:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        query = (stream.writeStream.outputMode(output_mode)
                 .foreachBatch(batch_writer(sink_dir))
                 .option("checkpointLocation", checkpoint_dir)
                 .trigger(availableNow=True)
                 .start())
    finally:
        for key, value in previous.items():
            spark.conf.set(key, value)
    query.awaitTermination()
    return query


def read_sink(spark: SparkSession, sink_dir: str, schema: str) -> DataFrame:
    """All rows written to a sink (``schema`` without the batch column)."""
    full = f"{schema}, batch_id bigint"
    if not hadoop_path_exists(spark, sink_dir):
        return spark.createDataFrame([], full)
    rows = spark.read.schema(f"{full}, attempt int").parquet(sink_dir)
    # One row per replayed batch, so at most one per restart of the stream.
    replayed = rows.where("attempt > 0").groupBy("batch_id").agg(F.max("attempt").alias("last"))
    return (rows.join(F.broadcast(replayed), "batch_id", "left").where("last is null or attempt = last")
            .select(*[c for c in rows.columns if c != "attempt"]))


def current_rows(spark: SparkSession, sink_dir: str, schema: str,
                 keys: Sequence[str]) -> DataFrame:
    """The newest row of every key of an update-mode sink, from a snapshot beside the sink.

    Batches that came after the last complete snapshot are folded into a new one, so no
    batch is read twice.  Older snapshots and their batches are no longer needed.
    """
    root = f"{sink_dir}-current"
    complete = [name for name in hadoop_list_dirs(spark, root)
                if hadoop_path_exists(spark, f"{root}/{name}/_SUCCESS")]
    rows, full = read_sink(spark, sink_dir, schema), f"{schema}, batch_id bigint"
    stored = None
    if complete:
        stored = spark.read.schema(full).parquet(f"{root}/{complete[-1]}")
        rows = rows.where(F.col("batch_id") > int(complete[-1].split("-")[0]))
    last = rows.agg(F.max("batch_id")).first()[0]
    if last is not None:
        values = [c for c in rows.columns if c not in keys]
        best = F.max_by(F.struct(*values), F.col("batch_id")).alias("__v")
        path = f"{root}/{last:012d}-{uuid.uuid4().hex[:8]}"
        (rows if stored is None else stored.unionByName(rows)).groupBy(*keys).agg(best).select(
            *keys, *[F.col(f"__v.{c}").alias(c) for c in values]).write.parquet(path)
        stored = spark.read.schema(full).parquet(path)
    return (rows if stored is None else stored).drop("batch_id")
