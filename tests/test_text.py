import math
from itertools import product

import numpy as np
import pytest
from pyspark.ml.feature import StopWordsRemover, StringIndexer
from pyspark.sql import functions as F

from lumenstat.functions.text import ENGLISH_STOP_WORDS, clean_text
from lumenstat.operators.auc import binned_auc, exact_auc
from lumenstat.operators.text_features import (bucket_document_frequency, nonzero_entries,
                                               term_counts)
from lumenstat.plans import comments as C
from lumenstat.sources import tables

from helpers import bucket


def test_stop_word_list_is_sparks_default(spark):
    assert ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(ENGLISH_STOP_WORDS) == 181


def test_tokens_and_filtered_fixture(spark):
    texts = [(1, " The  Cat,\nsat the. "), (2, ""), (3, "  "), (4, None),
             (5, "Tab\there\r\nCRLF nbsp \u000bvt\fff"), (6, "ÉCOLE Привет 😀 I'm")]
    df = spark.createDataFrame(texts, "id int, comment_text string")
    got = {r.id: (r.words, r.filtered) for r in clean_text(df).collect()}
    assert got[1] == (["", "the", "", "cat,", "sat", "the."], ["", "", "cat,", "sat", "the."])
    assert got[2] == ([""], [""])
    assert got[3] == ([], [])
    assert got[4] == ([], [])
    assert got[5][0] == ["tab", "here", "", "crlf nbsp", "", "vt", "ff"]
    assert got[6] == (["école", "привет", "😀", "i'm"], ["école", "привет", "😀"])


def test_hashing_buckets_match_murmur3(spark):
    terms = ["", "a", "cat", "data", "spark", "é"]
    df = spark.createDataFrame([(i, [t]) for i, t in enumerate(terms)], "id int, filtered array<string>")
    counts = nonzero_entries(term_counts(df, 200), ["id"], "raw_features").collect()
    got = {terms[r.id]: r.bucket for r in counts}
    assert got == {"": 172, "a": 67, "cat": 51, "data": 95, "spark": 86, "é": 103}
    assert all(bucket(t, 200) == b for t, b in got.items())


def test_term_counts_brute_force(spark, small_dir):
    rows = C.comment_clean_text(spark, small_dir).collect()
    expected = set()
    for r in rows:
        per = {}
        for t in r.filtered:
            b = bucket(t, 200)
            per[b] = per.get(b, 0) + 1
        expected |= {(r.comment_id, b, float(c)) for b, c in per.items()}
    got = {(r.comment_id, r.bucket, r["count"]) for r in C.comment_term_counts(spark, small_dir).collect()}
    assert got == expected


def test_idf_fixture_and_bucket_table(spark):
    from pyspark.ml.linalg import Vectors, VectorUDT
    from pyspark.sql.types import StructField, StructType
    schema = StructType([StructField("raw_features", VectorUDT())])
    df = spark.createDataFrame([(Vectors.dense([1.0, 0.0, 0.0]),), (Vectors.dense([2.0, 1.0, 0.0]),),
                                (Vectors.dense([1.0, 0.0, 0.0]),)], schema)
    got = {r.bucket: (r.df, r.idf) for r in bucket_document_frequency(df, "raw_features", 3).collect()}
    assert got[0] == (3, 0.0)
    assert got[1][0] == 1 and got[1][1] == pytest.approx(math.log(2))
    assert got[2][0] == 0 and got[2][1] == pytest.approx(math.log(4))


def test_bucket_idf_and_tfidf_consistent(spark, small_dir):
    n = tables.comments(spark, small_dir).count()
    idf = {r.bucket: r for r in C.bucket_idf(spark, small_dir).collect()}
    assert sorted(idf) == list(range(200))
    counts = C.comment_term_counts(spark, small_dir).collect()
    weights = {(r.comment_id, r.bucket): r.weight for r in C.comment_tfidf(spark, small_dir).collect()}
    for r in counts:
        assert idf[r.bucket].idf == pytest.approx(math.log((n + 1) / (idf[r.bucket].df + 1)))
        assert weights[(r.comment_id, r.bucket)] == pytest.approx(r["count"] * idf[r.bucket].idf)


def test_label_index_agrees_with_string_indexer(spark, small_dir):
    df = tables.comments(spark, small_dir)
    got = C.label_index(spark, small_dir).collect()
    for t in tables.LABELS:
        model = StringIndexer(inputCol=t, outputCol="i", handleInvalid="skip").fit(df.where(F.col(t).isNotNull()))
        ours = [r.value for r in sorted((r for r in got if r.target == t), key=lambda r: r["index"])]
        assert ours == list(model.labels)


def test_label_index_tie_order(spark):
    df = spark.createDataFrame([("1",), ("1",), ("0",)], "y string")
    assert list(StringIndexer(inputCol="y", outputCol="i").fit(df).labels) == ["1", "0"]


def test_auc_fixture_and_brute_force(spark):
    rows = [("a", 0.1, 0), ("a", 0.4, 0), ("a", 0.4, 1), ("a", 0.8, 1), ("b", 1.0, 1)]
    df = spark.createDataFrame(rows, "target string, score double, label int")
    got = {r.target: r for r in exact_auc(df).collect()}
    assert got["a"].auc == pytest.approx(0.875)
    assert (got["b"].positives, got["b"].negatives, got["b"].auc) == (1, 0, None)
    import random
    rnd = random.Random(3)
    data = [("t", float(rnd.randint(0, 20)), rnd.randint(0, 1)) for _ in range(400)]
    pos = [s for _, s, l in data if l == 1]
    neg = [s for _, s, l in data if l == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p, n in product(pos, neg)) / (len(pos) * len(neg))
    frame = spark.createDataFrame(data, "target string, score double, label int")
    assert exact_auc(frame).first().auc == pytest.approx(brute)
    binned = binned_auc(frame, ["t"], 1000).first()
    assert binned.auc == pytest.approx(brute, abs=1e-9)


def test_length_auc_binned_within_tolerance(spark, odd_dir):
    exact = {r.target: r for r in C.length_auc(spark, odd_dir).collect()}
    for r in C.length_auc_binned(spark, odd_dir).collect():
        e = exact[r.target]
        assert (r.positives, r.negatives) == (e.positives, e.negatives)
        if e.auc is None:
            assert r.auc is None
        else:
            assert abs(r.auc - e.auc) <= 0.01


def test_folds_balanced_and_stable(spark, data_root):
    d = f"{data_root}/sf0.01"
    a = C.kfold_assign(spark, d)
    b = C.kfold_assign(spark, d)
    assert sorted(a.collect()) == sorted(b.repartition(5).collect())
    ids = a.distinct()
    n = ids.count()
    for r in ids.groupBy("fold").count().collect():
        assert 0.30 <= r["count"] / n <= 0.37
    assert ids.groupBy("comment_id").agg(F.countDistinct("fold").alias("k")).where("k > 1").count() == 0


def test_csv_roundtrip_keeps_text(spark, scratch):
    from lumenstat.sources.csv_files import read_with_header, write_text
    # Made-up values chosen to stress CSV quoting.
    vals = [" pad ", "", None, 'quote " comma , newline\nend', "cr\r\nlf", "\\N", "tab\t", " nb"]
    df = spark.createDataFrame(list(enumerate(vals)), "id int, t string")
    write_text(df.select(F.col("id").cast("string").alias("id"), "t"), f"{scratch}/c")
    back = {int(r.id): r.t for r in read_with_header(spark, f"{scratch}/c").collect()}
    assert back == dict(enumerate(vals))


def test_bucket_in_every_document_weighs_zero(spark):
    from pyspark.ml.feature import IDF
    # Made-up documents: every one contains "shared".
    docs = [(f"{i:016x}", ["shared", w]) for i, w in enumerate(["alpha", "beta", "gamma"])]
    df = term_counts(spark.createDataFrame(docs, "comment_id string, filtered array<string>"), 200)
    weighted = IDF(inputCol="raw_features", outputCol="features").fit(df).transform(df)
    long = nonzero_entries(weighted, ["comment_id"], "raw_features", "features", "weight").collect()
    shared = bucket("shared", 200)
    assert {r.weight for r in long if r.bucket == shared} == {0.0}
    assert all(r.weight > 0 for r in long if r.bucket != shared)


def test_long_form_with_many_buckets(spark, small_dir):
    n = 1 << 18
    rows = C.comment_clean_text(spark, small_dir).collect()
    expected = set()
    for r in rows:
        per = {}
        for t in r.filtered:
            per[bucket(t, n)] = per.get(bucket(t, n), 0) + 1
        expected |= {(r.comment_id, b, float(c)) for b, c in per.items()}
    got = {(r.comment_id, r.bucket, r["count"])
           for r in C.comment_term_counts(spark, small_dir, num_features=n).collect()}
    assert got == expected


def test_auc_of_continuous_scores_in_ranges(spark):
    """One target holds nearly all rows; with 40 ranges no task sorts more than a part of its scores."""
    rng = np.random.default_rng(8)
    rows = [("hot" if i % 50 else None, float(s) if i % 9 else 0.25, int(rng.uniform() < s)) for i, s in enumerate(rng.uniform(size=3000))]
    old = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.target: r for r in exact_auc(spark.createDataFrame(rows, "target string, score double, label int")).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    for target in ("hot", None):
        pos = np.array([s for t, s, y in rows if t == target and y])
        neg = np.array([s for t, s, y in rows if t == target and not y])
        wins = (pos[:, None] > neg).sum() + (pos[:, None] == neg).sum() / 2
        assert (got[target].positives, got[target].negatives) == (len(pos), len(neg))
        assert got[target].auc == pytest.approx(wins / len(pos) / len(neg), rel=1e-12)


def test_csv_roundtrip_times_are_utc_in_any_session_zone(spark, small_dir):
    from helpers import assert_same_rows, duck
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert_same_rows(C.comment_csv_roundtrip(spark, small_dir), duck(small_dir),
                         C.COMMENT_CSV_ROUNDTRIP_SQL)
        assert_same_rows(C.comment_length_moments(spark, small_dir), duck(small_dir),
                         C.COMMENT_LENGTH_MOMENTS_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_label_quarantine_job_stores_both_sides(spark, odd_dir, scratch):
    from lumenstat.sources import tables
    comments = tables.comments(spark, odd_dir)
    res = C.label_quarantine_job(spark, comments, f"{scratch}/lq")
    training = spark.read.parquet(res["training"])
    rejected = spark.read.parquet(res["quarantine"])
    assert training.count() == res["accepted"] and rejected.count() == res["rejected"]
    assert res["accepted"] + res["rejected"] == comments.count()
    for t in C.LABELS:
        assert training.where(~F.col(t).isin("0", "1")).count() == 0
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {
        "unlabelled", "unscored", "invalid"}
