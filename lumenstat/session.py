"""Session helpers: a tuned builder and the shared work folder.

Jobs that persist intermediate tables (stored state, stream checkpoints, model
folders, summary outputs) put them under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  The folder is read from the session; the library never
invents a machine-local one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "lumenstat",
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here relies on.

    ``checkpoint_dir`` is only applied when the session has none yet.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (b.config("spark.sql.adaptive.enabled", "true")
          .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
          .config("spark.sql.adaptive.skewJoin.enabled", "true")
          .config("spark.sql.session.timeZone", "UTC")
          # Streaming state (line and row-id deduplication) grows with the keys
          # seen; RocksDB keeps it off the JVM heap and checkpoints it in increments.
          .config("spark.sql.streaming.stateStore.providerClass",
                  "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
          .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = b.getOrCreate()
    if checkpoint_dir and checkpoint_base(spark, required=False) is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_base(spark: SparkSession, required: bool = True) -> str | None:
    """The shared checkpoint folder of the session, or None / an error when unset."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and required:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder")
    return base.rstrip("/") if base else None


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_base(spark)}/lumenstat/{job}-{uuid.uuid4().hex[:12]}"


def summary_dir(spark: SparkSession, job: str) -> str:
    """The folder where every run of ``job`` leaves its summary."""
    return f"{checkpoint_base(spark)}/lumenstat/{job}"


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` in the executors' caches for as long as the block runs."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def hadoop_list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
