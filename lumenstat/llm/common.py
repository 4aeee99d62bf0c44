"""What the operators share: staged tables, a bounded id filter and connected components."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.session import work_dir

#: Bits of an id filter; it takes 1 MiB whatever the number of ids.
FILTER_BITS = 1 << 23

#: Text handled at once inside a task; numpy works on about ten times as much.
CHUNK_BYTES = 1_000_000


class Stage:
    """Tables that one run of a job writes to the shared folder to cut its lineage."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark, self.folder = spark, work_dir(spark, job)

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and read it back."""
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def mark_likely(rows: DataFrame, ids: DataFrame, name: str = "likely") -> DataFrame:
    """Add ``name``: true for every row whose ``doc_id`` is in the only column of ``ids``, and for few others.

    It keeps rows without a partner out of a shuffle.  The ids become a bitmap of fixed
    size, which may be sent to every task; with very many ids more rows are marked and the
    join behind it still decides.
    """
    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))

    bitmap = (ids.select(slot(F.col(ids.columns[0])).alias("slot")).groupBy(F.expr("slot div 64").alias("word"))
              .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits")))
    own = slot(rows["doc_id"])
    return (rows.join(F.broadcast(bitmap), F.floor(own / 64) == F.col("word"), "left")
            .withColumn(name, F.coalesce(F.getbit("bits", (own % 64).cast("int")) == 1, F.lit(False)))
            .drop("word", "bits"))


def likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows that :func:`mark_likely` marks."""
    return mark_likely(rows, ids, "_likely").where("_likely").drop("_likely")


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` is not among ``ids``; only likely hits are shuffled."""
    marked = mark_likely(docs, ids, "_likely")
    hits = marked.where("_likely").join(ids.select("doc_id"), "doc_id", "left_anti")
    return marked.where("not _likely").unionByName(hits).drop("_likely")


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers live on after a task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)             # only some C libraries have it
    if trim:
        trim(0)


def text_chunks(batches: Iterator[pa.RecordBatch], text: str = "text",
                limit: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``limit`` bytes of text (null: empty).

    ``text`` may name a field of a struct, as in ``row.text``.  A text is never cut, so a
    longer one is a slice of its own.
    """
    for batch in batches:
        column, *fields = text.split(".")
        column = batch.column(column)
        for field in fields:
            column = pa.compute.struct_field(column, field)
        column = column.cast(pa.large_binary()).fill_null(b"")
        ends = np.cumsum(pa.compute.binary_length(column).to_numpy(zero_copy_only=False))
        at = 0
        while at < len(batch):
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, stop - at), column.slice(at, stop - at).to_pylist()
            at = stop
    release_memory()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Regroup batches so that adjacent rows with the same ``key`` stay together.

    For many small groups this saves a call for each; a group must fit in memory.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(key).to_numpy()
        new = np.flatnonzero(keys != keys[-1])
        cut = new[-1] + 1 if len(new) else 0
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield batch.slice(0, cut)
        held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)
    release_memory()


def block_links(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Star links ``(a, b)`` that join the same ids as the given pairs, one per id at most.

    So a group in which everything is linked leaves a task as a line per member.
    """
    ids, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = at[:len(a)], at[len(a):]
    root = np.arange(len(ids))
    while True:
        least, new = np.minimum(root[i], root[j]), root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            break
        root = new
    links = pd.DataFrame({"a": ids, "b": ids[root]}, dtype=np.int64)
    return links[links["a"] != links["b"]]


def connected_components(stage: Stage, edges: DataFrame, name: str = "components") -> DataFrame:
    """Smallest id reachable from each id of ``edges`` (a, b: long): rows ``(id, component_id)``.

    Alternates large-star and small-star steps, which turn every component into a star
    around its smallest id in a logarithmic number of rounds.  Each step is a minimum per
    id and a join, so an id with very many links is never gathered in one task.  Ids
    without links are absent.
    """
    def linked_to_least(pairs: DataFrame, keep: Column) -> DataFrame:
        least = pairs.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return (pairs.join(least, "u").where(keep)
                .select(F.col("v").alias("a"), F.col("m").alias("b")).where("a <> b"))

    links = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), f"{name}-0")
    mark, step = None, 0
    while True:
        both = links.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            links.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = linked_to_least(both, F.col("v") > F.col("u")).distinct()
        down = large.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        least = down.groupBy("u").agg(F.min("v").alias("m"))
        small = (down.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
                 .where("a <> b").distinct())
        step += 1
        links = stage(small, f"{name}-{step}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()))
