"""Bootstrap intervals: coverage, independence of partitions and odd groups."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lumenstat.operators.bootstrap import mean_intervals
from lumenstat.plans.price_reports import price_mean_interval


def test_intervals_hold_the_true_mean(spark):
    """300 made-up samples of 80 skewed values each, all drawn with a mean of 50."""
    values = np.random.default_rng(3).gamma(2, 25, (300, 80)).round()
    df = spark.createDataFrame([(i, float(v)) for i, row in enumerate(values) for v in row], "sample int, v double")
    found = mean_intervals(df, "sample", "v").collect()
    assert len(found) == 300 and all(r.n == 80 and r.mean == pytest.approx(values[r.sample].mean()) for r in found)
    assert 0.90 <= np.mean([r.low <= 50 <= r.high for r in found]) <= 0.98
    spread = np.mean([r.high - r.low for r in found])
    assert spread == pytest.approx(2 * 1.96 * values.std() / 80**0.5, rel=0.1)


def test_intervals_do_not_depend_on_partitions(spark):
    df = spark.range(900).select((F.col("id") % 3).alias("k"), (F.col("id") % 17).cast("double").alias("v"))
    assert sorted(mean_intervals(df, "k", "v").collect()) == sorted(mean_intervals(df.repartition(7, "v"), "k", "v").collect())


def test_odd_groups(spark):
    df = spark.createDataFrame([("one", 5.0), (None, 1.0), (None, 3.0), ("none", None), ("none", float("nan"))], "k string, v double")
    found = {r.k: r for r in mean_intervals(df, "k", "v").collect()}
    assert set(found) == {"one", None}
    assert tuple(found["one"])[1:] == (1, 5.0, 5.0, 5.0)
    assert found[None].n == 2 and 1 <= found[None].low < found[None].mean == 2 < found[None].high <= 3


def test_areas_have_an_interval_around_their_mean(spark, small_dir):
    found = price_mean_interval(spark, small_dir).collect()
    assert len(found) > 4 and all(r.low <= r.mean <= r.high for r in found)
