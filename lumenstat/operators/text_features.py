"""Hashed term counts and TF-IDF weights, as vectors and in long form.

A term's bucket is Spark ML ``HashingTF``'s: MurmurHash3 (x86, 32 bit, seed 42)
of its UTF-8 bytes, taken non-negative modulo ``num_features``; colliding terms
add up.  IDF is ``ln((N + 1) / (df + 1))`` over documents, unnormalised, as in
Spark ML's ``IDF``.  The long form ``(doc, bucket, value)`` keeps only buckets
with a positive count.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumenstat.functions.vectors import vector_entries


def hashing_tf(num_features: int, input_col: str = "filtered",
               output_col: str = "raw_features") -> HashingTF:
    """Hashed term counts of a token column."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features)


def idf(input_col: str = "raw_features", output_col: str = "features") -> IDF:
    """Inverse document frequency weighting of a count vector column."""
    return IDF(inputCol=input_col, outputCol=output_col)


def term_counts(df: DataFrame, num_features: int, tokens_col: str = "filtered",
                output_col: str = "raw_features") -> DataFrame:
    """Add the hashed count vector of ``tokens_col``."""
    return hashing_tf(num_features, tokens_col, output_col).transform(df)


def _positive(counts_col: str, values_col: str | None, value_name: str) -> Column:
    """Array of ``(bucket, value)`` for the buckets whose count is positive."""
    buckets, counts = vector_entries(counts_col)
    # Weighting keeps the stored buckets of a count vector and their order.
    values = counts if values_col is None else vector_entries(values_col)[1]
    stored = F.arrays_zip(buckets.alias("bucket"), counts.alias("n"), values.alias("value"))
    return F.transform(F.filter(stored, lambda e: e["n"] > 0),
                       lambda e: F.struct(e["bucket"].cast("int").alias("bucket"), e["value"].alias(value_name)))


def nonzero_entries(df: DataFrame, keys: list[str], counts_col: str,
                    values_col: str | None = None, value_name: str = "count") -> DataFrame:
    """Long form ``(keys..., bucket, value)`` for every bucket whose count is positive.

    ``value`` is taken from ``values_col`` (for example the TF-IDF vector) when
    given, else from the counts themselves.
    """
    return df.select(*keys, F.inline(_positive(counts_col, values_col, value_name)))


def distinct_entries(df: DataFrame, key: str, counts_col: str,
                     values_col: str | None = None, value_name: str = "count") -> DataFrame:
    """The different rows of :func:`nonzero_entries`, for keys that repeat a few times.

    Rows meet by key before their entries are laid out, so one row per document is
    shuffled and not one per entry.
    """
    entries = _positive(counts_col, values_col, value_name)
    return (df.groupBy(key).agg(F.flatten(F.collect_set(entries)).alias("entries"))
            .select(key, F.inline(F.array_distinct("entries"))))


def bucket_document_frequency(counts: DataFrame, counts_col: str, num_features: int) -> DataFrame:
    """``(bucket, df, idf)`` for every bucket ``0..num_features-1``.

    ``df`` counts documents with a positive count in the bucket; ``N`` is the
    number of documents.  Buckets come from a range of ``num_features`` rows, so
    empty buckets appear with ``df = 0``.
    """
    spark = counts.sparkSession
    idx, vals = vector_entries(counts_col)
    per_bucket = (counts.select(F.inline(F.arrays_zip(idx.alias("bucket"), vals.alias("c"))))
                        .where(F.col("c") > 0)
                        .groupBy(F.col("bucket").cast("int").alias("bucket"))
                        .agg(F.count(F.lit(1)).alias("df")))
    n_docs = counts.agg(F.count(F.lit(1))).scalar()
    buckets = spark.range(num_features).select(F.col("id").cast("int").alias("bucket"))
    joined = buckets.join(per_bucket, "bucket", "left")
    df_col = F.coalesce(F.col("df"), F.lit(0)).cast("bigint")
    return joined.select("bucket", df_col.alias("df"),
                         F.log((n_docs + F.lit(1.0)) / (df_col + F.lit(1.0))).alias("idf"))
