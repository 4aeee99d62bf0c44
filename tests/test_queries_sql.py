"""Every library query that has a SQL statement of its result is compared with it."""

import pytest

from lumenstat.plans import comments, listings, regression

from helpers import assert_same_rows, duck


GD_CASES = [
    (regression.gd_fit_intercept, regression.GD_FIT_INTERCEPT_SQL),
    (regression.prediction_preview, regression.PREDICTION_PREVIEW_SQL),
    (regression.model_roundtrip, regression.MODEL_ROUNDTRIP_SQL),
    (regression.holdout_rmse, regression.HOLDOUT_RMSE_SQL),
    (regression.gd_loss_trace, regression.GD_LOSS_TRACE_SQL),
]


@pytest.mark.parametrize("fn,sql", GD_CASES, ids=[c[0].__name__ for c in GD_CASES])
def test_fit_matches_recursive_sql(spark, small_dir, fn, sql):
    assert_same_rows(fn(spark, small_dir), duck(small_dir), sql, rel=1e-7)


def test_holdout_files_job_matches_sql(spark, small_dir, scratch):
    from lumenstat.sources import tables
    from lumenstat.sources.csv_files import write_text
    write_text(tables.features(spark, small_dir, ["row_id", *regression.FEATURES]),
               f"{scratch}/f", header=False)
    write_text(tables.targets(spark, small_dir, ["row_id", "target"]), f"{scratch}/t", header=False)
    predictions, report = regression.holdout_regression_files_job(
        spark, f"{scratch}/f", f"{scratch}/t", f"{scratch}/out")
    con = duck(small_dir)
    assert_same_rows(predictions, con, regression.HOLDOUT_REGRESSION_SQL, rel=1e-7)
    assert_same_rows(report, con, regression.HOLDOUT_RMSE_SQL, rel=1e-7)


def test_export_file_jobs_match_sql(spark, small_dir, scratch):
    from pyspark.sql import functions as F

    from lumenstat.sources import tables
    from lumenstat.sources.csv_files import write_text
    df = tables.listings(spark, small_dir, tables.LISTING_COLUMNS).withColumn(
        "scraped_at", F.date_format("scraped_at", listings.EXPORT_TIMESTAMP_FORMAT))
    write_text(df.repartition(3), f"{scratch}/exports", header=True)
    con = duck(small_dir)
    assert_same_rows(listings.price_mean_job(spark, f"{scratch}/exports", f"{scratch}/m"),
                     con, listings.LISTING_PRICE_MEAN_SQL)
    assert_same_rows(listings.price_variance_job(spark, f"{scratch}/exports", f"{scratch}/v"),
                     con, listings.LISTING_PRICE_VARIANCE_SQL)
    typed = listings.typed_load_job(spark, f"{scratch}/exports", f"{scratch}/typed")
    assert_same_rows(typed.select("listing_id", "source_file", "line_no", "price", "last_review"),
                     con, listings.LISTING_TYPED_LOAD_SQL)
    original = tables.listings(spark, small_dir)
    assert typed.select("scraped_at", "name").exceptAll(original.select("scraped_at", "name")).count() == 0
