"""Reports on prices over time against SQL and plain versions."""

import random

import numpy as np
import pytest
from helpers import assert_same_rows, duck
from pyspark.sql import functions as F

from lumenstat.operators.asof import asof_join
from lumenstat.operators.column_types import column_types
from lumenstat.plans import price_reports as P
from lumenstat.sources import tables
from lumenstat.sources.csv_files import write_text


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(P.listing_last_exported_price, P.LISTING_LAST_EXPORTED_PRICE_SQL),
                                     (P.price_change_by_area, P.PRICE_CHANGE_BY_AREA_SQL)])
def test_report_matches_sql(spark, data_root, which, job, sql):
    assert_same_rows(job(spark, f"{data_root}/{which}"), duck(f"{data_root}/{which}"), sql)


def test_column_types_of_files_match_sql(spark, small_dir, scratch):
    write_text(tables.listings(spark, small_dir, tables.LISTING_COLUMNS).repartition(3), f"{scratch}/exports")
    found = P.export_types_job(spark, f"{scratch}/exports", f"{scratch}/typed")
    assert_same_rows(found, duck(small_dir), P.EXPORT_COLUMN_TYPES_SQL)
    typed = dict(spark.read.parquet(f"{scratch}/typed/listings").dtypes)
    assert (typed["listing_id"], typed["latitude"], typed["price"]) == ("bigint", "double", "string")


def test_one_odd_value_changes_a_type(spark):
    columns = {"whole": ["007", "+5", "-1", str(2**63 - 1), "", None], "wide": ["1", str(2**63), None, None, None, None],
               "half": ["1", ".5", "5.", "1e9", "NaN", "2"], "day": ["2024-02-29", None, "", None, None, "2023-01-01"],
               "no_day": ["2023-02-29", None, None, None, None, None], "padded": ["1"] * 5 + [" 1"], "none": [None] * 5 + [""],
               "wide digits": ["1"] * 5 + ["１"]}
    df = spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"`{c}` string" for c in columns))
    found = {r.column_name: r for r in column_types(df).collect()}
    assert {c: r.inferred_type for c, r in found.items()} == {
        "whole": "bigint", "wide": "double", "half": "double", "day": "date", "no_day": "string", "padded": "string",
        "none": "string", "wide digits": "string"}
    assert found["half"][2:] == (5, 2, 5, 0) and found["padded"][2:] == (6, 5, 5, 0)


def test_last_event_of_a_hot_key(spark, scratch):
    """One key holds most rows, and forty ranges of its times are worked on apart."""
    draw = random.Random(6)
    keys = [None, "a", "b", *["hot"] * 9]
    rows = [(i, draw.choice(keys), draw.choice([None, *range(60)])) for i in range(500)]
    events = [(i, draw.choice(keys), draw.choice([None, *range(0, 60, 3)]), draw.randrange(3)) for i in range(300)]
    settings = {"spark.sql.shuffle.partitions": "40", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = {r.id: r.event and r.event.id for r in asof_join(
            spark.createDataFrame(rows, "id long, k string, t long"), spark.createDataFrame(events, "id long, k string, t long, tie long"),
            "k", "t", f"{scratch}/sorted", ties=["tie", "id"]).collect()}
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    for i, key, time in rows:
        before = [(t, tie, e) for e, k, t, tie in events if k == key and key is not None and None not in (t, time) and t <= time]
        assert found[i] == (max(before)[2] if before else None)


def test_quantiles_come_from_stored_sketches(spark, scratch):
    draw = np.random.default_rng(7)
    prices = {f"f{i}": np.round(draw.lognormal(4, 1, 4000 * (i + 1))) for i in range(4)} | {"none": [None]}
    lines = spark.createDataFrame([(f, n, None if v is None else float(v)) for f, vs in prices.items() for n, v in enumerate(vs)],
                                  "source_file string, line_no long, value double")
    table = P.price_sketches(spark, f"{scratch}/sketches")
    table.deliver(lines.where("source_file in ('f1', 'none')"))
    # A new run goes on with the files that have no summary; one of them came in part before.
    table = P.price_sketches(spark, f"{scratch}/sketches")
    table.deliver(lines.where("source_file = 'f2' and line_no < 10"))
    table.deliver(lines.where("source_file = 'f2'").unionByName(lines.where("source_file = 'f2'")))
    rest = table.unfinished(lines)
    assert {r[0] for r in rest.select("source_file").distinct().collect()} == {"f0", "f3"}
    table.deliver(rest)
    row = P.quantiles_of(table.table()).first()
    every = np.concatenate([v for f, v in prices.items() if f != "none"])
    assert (row.files, row.n) == (5, len(every)) and row.q1 <= row.median <= row.q3
    for rank, value in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
        assert (every < value).mean() <= rank + 0.01 and (every <= value).mean() >= rank - 0.01
    assert max(len(r.sketch) for r in table.table().where("n > 0").collect()) < 40_000
    assert tuple(P.quantiles_of(table.table().where(F.col("n") == 0)).first()) == (1, 0, None, None, None)


def test_incremental_counts_equal_sql(spark, small_dir):
    row = P.price_quantiles_incremental(spark, small_dir).first()
    expected = duck(small_dir).execute("SELECT count(DISTINCT source_file), count(*) FILTER (regexp_full_match(price, '[0-9]+')) "
                                       "FROM (SELECT DISTINCT source_file, line_no, price FROM listings)").fetchall()[0]
    assert (row.files, row.n) == expected
    assert row.q1 <= row.median <= row.q3
