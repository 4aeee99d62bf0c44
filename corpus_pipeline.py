"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is written
and read again as the next stage's ``docs``.  All but the last return the columns of
``documents``.  Rows without ``doc_id`` can't be told apart and are left out by the stage
that removes repeated passages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm import exact_dedup, minhash_dedup, packing, substring_dedup, toxicity
from lumenstat.llm.common import Stage, without
from lumenstat.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity network does not reject."""
    decided = toxicity.predict(docs, read_table(spark, data_dir, "labels"))
    return without(docs, Stage(spark, "drop-toxic")(decided.where("predicted = 1").select("doc_id"), "toxic"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    stage = Stage(spark, "drop-copies")
    return without(docs, stage(exact_dedup.deduplicate(docs, stage).where("not kept").select("doc_id"), "copies"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    stage = Stage(spark, "drop-near-copies")
    return without(docs, stage(minhash_dedup.near_duplicates(docs, stage).where("not kept").select("doc_id"), "copies"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the long passages that an earlier one has too.

    A text that loses nothing keeps its white space; what is left of the others is joined
    by single spaces, and ``n_chars`` is counted anew.
    """
    cut = substring_dedup.remove_repeated_passages(docs, Stage(spark, "cut-repeats"))
    changed = F.col("n_removed") > 0
    new = {"text": F.when(changed, F.col("kept")).otherwise(F.col("row.text")),
           "n_chars": F.when(changed, F.length("kept")).otherwise(F.col("row.n_chars")).cast("long")}
    return cut.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each piece of every document, and where it lies in the training sequences."""
    return packing.pack_documents(docs, Stage(spark, "pack"), with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    stage, docs = Stage(spark, "pipeline"), read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
