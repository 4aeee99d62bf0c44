from pyspark.sql import functions as F

from lumenstat.functions.prices import is_valid_price, price_is_missing, price_value
from lumenstat.operators.moments import grouped_moments, moments, pool_moments
from lumenstat.plans import listings as jobs
from lumenstat.sources.csv_files import read_positional


def test_digit_rule(spark):
    texts = ["1", "007", "0", "-1", "1.5", " 12", "12 ", "", None, "$120", "1,250",
             "１４３", "price", "12\n", "99"]
    df = spark.createDataFrame([(t,) for t in texts], "p string")
    got = {r.p: (r.ok, r.v, r.miss) for r in df.select(
        "p", is_valid_price("p").alias("ok"), price_value("p").alias("v"),
        price_is_missing("p").alias("miss")).collect()}
    assert got["007"] == (True, 7.0, False)
    assert got["0"] == (True, 0.0, False)
    assert got["99"] == (True, 99.0, False)
    for bad in ["-1", "1.5", " 12", "12 ", "$120", "1,250", "１４３", "price", "12\n"]:
        assert got[bad] == (False, None, False), bad
    assert got[""] == (False, None, True)
    assert got[None] == (False, None, True)


def test_moments_and_empty_input(spark):
    df = spark.createDataFrame([(float(x),) for x in [1, 3, 5, 7, 9]], "x double")
    r = moments(df, "x").first()
    assert (r.n, r.mean, r.var_pop) == (5, 5.0, 8.0)
    empty = moments(df.where("x > 100"), "x").first()
    assert (empty.n, empty.mean, empty.var_pop) == (0, None, None)


def test_pooled_moments_equal_one_pass(spark):
    rows = [(1, 1.0), (1, 3.0), (2, 5.0), (2, 7.0), (2, 9.0), (3, None)]
    df = spark.createDataFrame(rows, "chunk int, x double")
    parts = {r.chunk: (r.n, r.mean, r.var_pop)
             for r in grouped_moments(df, ["chunk"], "x").collect()}
    assert parts[1] == (2, 2.0, 1.0)
    assert parts[2][0] == 3 and parts[2][1] == 7.0 and abs(parts[2][2] - 8 / 3) < 1e-12
    assert parts[3] == (0, None, None)
    pooled = pool_moments(grouped_moments(df, ["chunk"], "x")).first()
    assert (pooled.files, pooled.n, pooled.mean) == (3, 5, 5.0)
    assert abs(pooled.var_pop - 8.0) < 1e-12


def test_pool_of_nothing(spark):
    df = spark.createDataFrame([(1, None)], "chunk int, x double")
    r = pool_moments(grouped_moments(df, ["chunk"], "x")).first()
    assert (r.files, r.n, r.mean, r.var_pop) == (1, 0, None, None)


def test_positional_csv_job(spark, scratch):
    # Made-up export lines: field 9 holds the price; one record is short, one
    # field holds a comma, a newline and a doubled quote.
    lines = [
        "id,name,a,b,c,d,e,f,g,price,h",
        '1,"Loft, with ""view""\nand more",a,b,c,d,e,f,g,1,h',
        "2,x,a,b,c,d,e,f,g,3,h",
        "3,x,a,b,c,d,e,f,g,5,h",
        "4,x,a,b,c,d,e,f,g,007,h",
        "5,x,a,b,c,d,e,f,g,9,h",
        "6,x,a,b,c,d,e,f,g,-1,h",
        "7,x,a,b,c,d,e,f,g,1.5,h",
        '8,x,a,b,c,d,e,f,g," 12",h',
        "9,x,a,b,c,d,e,f,g,,h",
        "10,short,row",
    ]
    path = f"{scratch}/export.csv"
    with open(path, "w", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    raw = read_positional(spark, path, columns=10)
    assert raw.count() == len(lines)
    out = jobs.export_price_summary(spark, path, f"{scratch}/out").first()
    assert (out.n, out.mean, out.var_pop) == (5, 5.0, 8.0)
    again = jobs.price_mean_job(spark, path, f"{scratch}/out").collect()
    assert len(again) == 1 and again[0].n == 5 and again[0].mean == 5.0


def test_newest_complete_summary_counts(spark, scratch):
    import os
    from lumenstat.sources.sinks import newest_summary, write_summary
    assert newest_summary(spark, f"{scratch}/s") is None
    first, second = (write_summary(spark.range(n), f"{scratch}/s") for n in (1, 2))
    os.mkdir(f"{scratch}/s/run-000000003-stopped")
    assert newest_summary(spark, f"{scratch}/s") == second
    assert spark.read.option("header", True).csv(first).count() == 1


def test_missing_audit_rules(spark):
    df = spark.createDataFrame([("", 1.0, None), (" ", float("nan"), 3), (None, None, 4)],
                               "s string, d double, i int")
    got = {r.column_name: (r.total_rows, r.missing) for r in jobs.missing_audit(df).collect()}
    assert got == {"s": (3, 2), "d": (3, 2), "i": (3, 1)}


def test_area_and_day_normalisation(spark):
    df = spark.createDataFrame([("Riverside ",), ("RIVERSIDE",), ("\triverside",), (None,)], "g string")
    got = sorted((r.a for r in df.select(jobs.normalized_area("g").alias("a")).collect()),
                 key=lambda x: (x is None, x))
    assert got == ["riverside", "riverside", "riverside", None]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = spark.createDataFrame([(1,)], "x int").select(
            F.to_timestamp(F.lit("2026-03-01 23:30:00-05:00")).alias("t"))
        assert str(ts.select(jobs.utc_day("t")).first()[0]) == "2026-03-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_quarantine_job_stores_both_sides(spark, small_dir, scratch):
    from lumenstat.sources import tables
    res = jobs.price_quarantine_job(spark, tables.listings(spark, small_dir), f"{scratch}/q")
    clean = spark.read.parquet(res["clean"])
    rejected = spark.read.parquet(res["quarantine"])
    assert clean.count() == res["accepted"] and rejected.count() == res["rejected"]
    assert res["accepted"] == jobs.price_digit_filter(spark, small_dir).count()
    assert set(rejected.columns) >= {"price", "name", "reason"}
    assert {r.reason for r in rejected.select("reason").distinct().collect()} <= {"missing", "malformed"}
