"""Physical-plan checks: single scans, pruned columns, no Python evaluation."""

import pytest

from lumenstat.plans import comments, listings, regression


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    listings.listing_missing_audit, listings.host_price_moments, listings.price_moments_by_day,
    regression.linear_predict, regression.mean_gradient, regression.feature_moments,
    comments.comment_clean_text, comments.comment_term_counts, comments.length_auc,
    comments.page_toxicity_rate, comments.label_index,
], ids=lambda f: f.__name__)
def test_no_python_evaluation(spark, small_dir, fn):
    plan = _plan(fn(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summary_is_one_pruned_scan(spark, small_dir):
    from lumenstat.sources import tables
    plan = _plan(listings.price_stats(tables.listings(spark, small_dir)))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<price:string>" in plan


def test_pairing_shuffles_each_side_once(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(regression.pair_features_targets(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "SortMergeJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_hot_key_is_aggregated_before_the_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(listings.host_price_moments(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert "partial_var_pop" in plan or "partial_avg" in plan
