"""Inputs that lie on an edge: huge counts, short first records, hours that a time zone skips."""

import datetime

from pyspark.sql import functions as F

from lumenstat.operators.auc import exact_auc
from lumenstat.plans import comments, listings
from lumenstat.streaming import jobs


def test_auc_of_more_pairs_than_a_bigint_holds(spark, monkeypatch):
    counts = spark.createDataFrame([("t", 1.0, 0, 9 * 10**10), ("t", 2.0, 9 * 10**9, 0)], "target string, score double, pos long, neg long")
    monkeypatch.setattr("lumenstat.operators.auc.score_counts", lambda *a: counts)
    assert exact_auc(counts).first()["auc"] == 1.0


def test_short_first_record(spark, tmp_path):
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "a.csv").write_text("1,short\n" + ",".join("123456789") + ",50,1\n" + ",".join("123456789") + ",70,1\n")
    row = listings.price_mean_job(spark, str(tmp_path / "export"), str(tmp_path / "out")).first()
    assert (int(row["n"]), float(row["mean"])) == (2, 60.0)


def test_utc_text_in_a_skipped_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        micros = int(datetime.datetime(2026, 3, 8, 2, 30, tzinfo=datetime.timezone.utc).timestamp()) * 10**6 + 7
        df = spark.range(1).select(F.timestamp_micros(F.lit(micros)).alias("t"))
        assert df.select(comments.utc_text("t")).first()[0] == "2026-03-08T02:30:00.000007Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_line_exactly_21_days_late_counts(spark, tmp_path):
    source, new = str(tmp_path / "in"), datetime.datetime(2026, 5, 22, 12)
    for k, at in enumerate([new, new + datetime.timedelta(0), new - datetime.timedelta(days=21)]):
        (spark.createDataFrame([(f"f{k}", k, at, "10")], "source_file string, line_no long, scraped_at timestamp, price string")
         .coalesce(1).write.mode("append").parquet(source))
        rows = jobs.stream_price_moments(spark, source, str(tmp_path / "sink"), str(tmp_path / "ckpt"), state_partitions=1).collect()
    assert sum(r["n"] for r in rows) == 3


def test_bucket_terms(spark, small_dir):
    terms = comments.bucket_terms(spark, small_dir).collect()
    counted = {}
    for row in comments.comment_clean_text(spark, small_dir).collect():
        for t in row.filtered or []:
            counted.setdefault(t, []).append(id(row))
    assert {r.term: (r.documents, r.occurrences) for r in terms} == {t: (len(set(ids)), len(ids)) for t, ids in counted.items()}
    from helpers import bucket
    assert all(r.bucket == bucket(r.term, 200) for r in terms)
