import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lumenstat.operators.regression import (GradientDescentRegression,
                                            GradientDescentRegressionModel)
from lumenstat.operators.splits import kth_smallest_key, ordered_holdout, train_size
from lumenstat.plans import regression as R


def _two_rows(spark):
    return spark.createDataFrame([([1.0], 3.0), ([2.0], 5.0)], "features array<double>, label double")


def test_one_and_two_steps_by_hand(spark):
    df = _two_rows(spark)
    one = GradientDescentRegression(maxIter=1, stepSize=0.1).fit(df)
    assert one.getCoefficients()[0] == pytest.approx(1.3) and one.getIntercept() == pytest.approx(0.8)
    two = GradientDescentRegression(maxIter=2, stepSize=0.1).fit(df)
    assert two.getCoefficients()[0] == pytest.approx(1.71) and two.getIntercept() == pytest.approx(1.05)
    half = GradientDescentRegression(maxIter=1, stepSize=0.1, fitIntercept=False,
                                     loss="half_mse").fit(df)
    assert half.getCoefficients()[0] == pytest.approx(0.65) and half.getIntercept() == 0.0


def test_predict_and_rmse_fixture(spark):
    from lumenstat.operators.metrics import rmse
    model = GradientDescentRegressionModel(coefficients=[1.3], intercept=0.8)
    scored = model.transform(_two_rows(spark))
    out = scored.orderBy("label").collect()
    assert [r.prediction for r in out] == pytest.approx([2.1, 3.4])
    assert rmse(scored, "label").first().rmse == pytest.approx(1.298075498574717)
    assert rmse(scored.where("label > 10"), "label").first().rmse is None


def test_bad_inputs_fail_clearly(spark):
    ragged = spark.createDataFrame([([1.0, 2.0], 1.0), ([1.0], 2.0)], "features array<double>, label double")
    with pytest.raises(Exception):
        GradientDescentRegression(maxIter=1).fit(ragged)
    empty = spark.createDataFrame([], "features array<double>, label double")
    with pytest.raises(ValueError):
        GradientDescentRegression(maxIter=1).fit(empty)
    nan = spark.createDataFrame([([float("nan")], 1.0)], "features array<double>, label double")
    with pytest.raises(ValueError):
        GradientDescentRegression(maxIter=1).fit(nan)


def _usable_numpy(spark, data_dir):
    rows = R.usable_rows(spark, data_dir).orderBy("row_id").collect()
    x = np.array([[r[c] for c in R.FEATURES] for r in rows])
    y = np.array([r.target for r in rows])
    return rows, x, y


def test_gd_matches_row_by_row_loop(spark, small_dir):
    rows, x, y = _usable_numpy(spark, small_dir)
    w, b = np.zeros(x.shape[1]), 0.0
    for _ in range(R.HOLDOUT_STEPS):
        r = x @ w + b - y
        w, b = w - 0.01 * 2 * (x * r[:, None]).mean(0), b - 0.01 * 2 * r.mean()
    got = {r.term: r.value for r in R.gd_fit_intercept(spark, small_dir).collect()}
    assert got["intercept"] == pytest.approx(b, rel=1e-9)
    assert [got[c] for c in R.FEATURES] == pytest.approx(list(w), rel=1e-8, abs=1e-10)


def test_no_intercept_gd_reaches_least_squares(spark, small_dir):
    _, x, y = _usable_numpy(spark, small_dir)
    exact = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.term: r.value for r in R.gd_fit(spark, small_dir).collect()}
    assert [got[c] for c in R.FEATURES] == pytest.approx(list(exact), rel=1e-3)


def test_least_squares_fit(spark, small_dir):
    _, x, y = _usable_numpy(spark, small_dir)
    exact = np.linalg.lstsq(np.c_[np.ones(len(x)), x], y, rcond=None)[0]
    got = {r.term: r.value for r in R.least_squares_fit(spark, small_dir).collect()}
    assert [got["intercept"], *[got[c] for c in R.FEATURES]] == pytest.approx(list(exact), rel=1e-6)


def test_holdout_rmse_and_predictions(spark, small_dir):
    rows, x, y = _usable_numpy(spark, small_dir)
    k = int(len(rows) * 4 // 5)
    w, b = np.zeros(x.shape[1]), 0.0
    for _ in range(R.HOLDOUT_STEPS):
        r = x[:k] @ w + b - y[:k]
        w, b = w - 0.02 * (x[:k] * r[:, None]).mean(0), b - 0.02 * r.mean()
    pred = x[k:] @ w + b
    rep = R.holdout_rmse(spark, small_dir).first()
    assert (rep.train_rows, rep.test_rows) == (k, len(rows) - k)
    assert rep.rmse == pytest.approx(float(np.sqrt(np.mean((y[k:] - pred) ** 2))), rel=1e-9)
    preds, _ = R.holdout_regression_job(R.usable_rows(spark, small_dir))
    got = sorted((r.row_id, r.prediction) for r in preds.collect())
    assert [g[0] for g in got] == [r.row_id for r in rows[k:]]
    assert [g[1] for g in got] == pytest.approx(list(pred), rel=1e-9)


def test_holdout_split_independent_of_partitioning(spark):
    ids = [3, 17, 18, 40, 41, 99, 100, 1000, 5000, 123456789012]
    base = spark.createDataFrame([(i,) for i in ids], "row_id long")
    for parts in (1, 3, 7):
        out = ordered_holdout(base.repartition(parts), "row_id", 0.8)
        got = {r.row_id: r.split for r in out.collect()}
        assert [got[i] for i in ids] == ["train"] * 8 + ["test"] * 2
    assert train_size(442, 0.8) == 353 and train_size(5, 0.8) == 4


def test_kth_smallest_key_against_sort(spark):
    rng = np.random.default_rng(1)
    ids = sorted(set(int(v) for v in rng.integers(-10**12, 10**12, 500)))
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(4)
    for k in (1, 2, 250, len(ids)):
        assert kth_smallest_key(df, "k", k, buckets=16) == ids[k - 1]
    assert kth_smallest_key(df, "k", 0) is None


def test_model_save_load_exact(spark, small_dir, scratch):
    out = R.model_roundtrip(spark, small_dir).collect()
    assert out and all(r.prediction_saved == r.prediction_loaded for r in out)
    model = GradientDescentRegressionModel(coefficients=[0.1, 1 / 3], intercept=2 / 7)
    model.write().overwrite().save(f"{scratch}/m")
    back = GradientDescentRegressionModel.load(f"{scratch}/m")
    assert back.getCoefficients() == [0.1, 1 / 3] and back.getIntercept() == 2 / 7


def test_pipeline_with_assembler_saves_and_scores(spark, scratch):
    rng = np.random.default_rng(7)
    x = rng.uniform(size=(300, 3))
    y = x @ np.array([1.5, 0.3, -0.7])
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)],
                               "x1 double, x2 double, x3 double, y double")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features"),
                            GradientDescentRegression(labelCol="y", fitIntercept=False,
                                                      loss="half_mse", init="uniform",
                                                      maxIter=100001, stepSize=0.05)])
    model = pipe.fit(df)
    assert model.stages[1].getCoefficients() == pytest.approx([1.5, 0.3, -0.7], abs=1e-3)
    model.write().overwrite().save(f"{scratch}/pipe")
    a = model.transform(df).select("prediction").collect()
    b = PipelineModel.load(f"{scratch}/pipe").transform(df).select("prediction").collect()
    assert a == b


def test_sql_function_equals_column_scoring(spark, small_dir):
    a = {r.row_id: r.prediction for r in R.sql_scoring(spark, small_dir).collect()}
    b = {r.row_id: r.prediction for r in R.linear_predict(spark, small_dir).collect()}
    assert a == b


def test_standardized_features_have_unit_moments(spark, small_dir):
    z = R.standardize_features(spark, small_dir)
    for j in range(1, 11):
        r = z.agg(F.avg(f"z{j}").alias("m"), F.var_pop(f"z{j}").alias("v")).first()
        assert r.m == pytest.approx(0.0, abs=1e-9) and r.v == pytest.approx(1.0, rel=1e-9)


def test_estimator_job_preview_is_first_rows(spark, small_dir):
    scored, preview = R.gd_estimator_job(spark, small_dir)
    first = [r.row_id for r in preview.collect()]
    assert first == sorted(r.row_id for r in scored.select("row_id").collect())[:20]


@pytest.mark.parametrize("d", [4, 28])
@pytest.mark.parametrize("moments", ["pairwise", "matrix"])
def test_both_ways_to_moments_fit_any_width(spark, moments, d):
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, d)) * rng.uniform(0.5, 3, d) + rng.normal(size=d)
    x[:, 3] = 2.5                      # a constant column
    y = x @ rng.normal(size=d) + 7 + rng.normal(size=400)
    df = spark.createDataFrame([([float(v) for v in r], float(t)) for r, t in zip(x, y)],
                               "features array<double>, label double")
    wide = GradientDescentRegression(maxIter=50, stepSize=0.001, moments=moments).fit(df)
    xi = np.c_[x, np.ones(len(x))]
    theta = np.zeros(d + 1)
    for _ in range(50):
        theta -= 0.002 * (xi.T @ (xi @ theta - y)) / len(x)
    assert wide.getCoefficients() == pytest.approx(list(theta[:d]), rel=1e-7, abs=1e-9)
    assert wide.getIntercept() == pytest.approx(theta[d], rel=1e-7)


def test_estimator_job_reaches_no_intercept_least_squares(spark, small_dir):
    rows, x, y = _usable_numpy(spark, small_dir)
    w = np.linalg.lstsq(x, y, rcond=None)[0]
    expected = {r.row_id: float(p) for r, p in zip(rows, x @ w)}
    scored, _ = R.gd_estimator_job(spark, small_dir)
    got = {r.row_id: r.prediction for r in scored.collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) <= 1e-3 * max(1.0, abs(expected[k])) for k in got)


def test_holdout_with_one_usable_row(spark):
    row = [(7, *[1.0] * 10, 100.0)]
    df = spark.createDataFrame(row, "row_id long, " + ", ".join(f"{c} double" for c in R.FEATURES)
                               + ", target double")
    preds, report = R.holdout_regression_job(df)
    r = report.first()
    assert (r.train_rows, r.test_rows) == (0, 1)
    assert [p.prediction for p in preds.collect()] == [0.0]
    empty_preds, empty_report = R.holdout_regression_job(df.where("row_id < 0"))
    e = empty_report.first()
    assert (e.train_rows, e.test_rows, e.rmse) == (0, 0, None) and empty_preds.count() == 0


def test_steps_over_rows_equal_moments(spark):
    """The fit without moments gives the present fit on ten features, for vectors and arrays."""
    rng = np.random.default_rng(12)
    x = rng.normal(size=(300, 10)) * (rng.uniform(size=(300, 10)) < 0.4)
    y = x @ rng.normal(size=10) + 3
    df = spark.createDataFrame([(Vectors.sparse(10, {j: float(v) for j, v in enumerate(r) if v}), [float(v) for v in r], float(t))
                                for r, t in zip(x, y)], ["vec", "arr", "label"]).repartition(3)
    fits = [GradientDescentRegression(featuresCol=c, maxIter=30, stepSize=0.05, moments=m, init="uniform").fit(df)
            for c, m in (("arr", "pairwise"), ("arr", "none"), ("vec", "none"))]
    for fit in fits[1:]:
        assert fit.getCoefficients() == pytest.approx(fits[0].getCoefficients(), rel=1e-9)
        assert fit.getIntercept() == pytest.approx(fits[0].getIntercept(), rel=1e-9)


def test_ten_thousand_sparse_features(spark, scratch):
    """Fit, save, load and score vectors far too wide for a matrix of moments, from SQL too."""
    rng, d = np.random.default_rng(13), 10_000
    true = rng.normal(size=d)
    rows = []
    for i in range(600):
        at = np.sort(rng.choice(d, 30, replace=False))
        rows.append((i, Vectors.sparse(d, at, np.ones(30)), float(true[at].sum())))
    df = spark.createDataFrame(rows, ["id", "features", "label"]).repartition(3)
    model = GradientDescentRegression(maxIter=5, stepSize=0.5).fit(df)
    w, b = np.zeros(d), 0.0
    for _ in range(5):
        r = [sum(w[j] for j in v.indices) + b - t for _, v, t in rows]
        g = np.zeros(d)
        for (_, v, _), e in zip(rows, r):
            g[v.indices] += e
        w, b = w - g / len(rows), b - sum(r) / len(rows)
    assert model.getCoefficients() == pytest.approx(w.tolist(), rel=1e-9, abs=1e-12)
    model.write().save(f"{scratch}/wide")
    loaded = GradientDescentRegressionModel.load(f"{scratch}/wide")
    loaded.register_sql_function(spark, "wide_score")
    scored = loaded.transform(df)
    both = scored.select("id", "prediction", vector_to_array("features").alias("x")).selectExpr("id", "prediction", "wide_score(x) AS sql").collect()
    for r in both:
        expected = sum(w[j] for j in rows[r.id][1].indices) + b
        assert r.prediction == pytest.approx(expected, rel=1e-9) and r.sql == pytest.approx(expected, rel=1e-9)
    odd = spark.createDataFrame([(Vectors.sparse(d, [1], [float("nan")]),), (Vectors.dense([1.0]),), (None,)], ["features"])
    assert [r.prediction for r in loaded.transform(odd).collect()] == [None] * 3


def test_a_hundred_features_fit_in_one_pass(spark):
    rng = np.random.default_rng(14)
    x = rng.normal(size=(50, 100))
    df = spark.createDataFrame([([float(v) for v in r], float(r.sum())) for r in x], "features array<double>, label double")
    fit = GradientDescentRegression().fit(df)
    theta, xi = np.zeros(101), np.c_[x, np.ones(50)]
    for _ in range(1001):
        theta -= 0.02 * (xi.T @ (xi @ theta - x.sum(axis=1))) / 50
    assert fit.getCoefficients() == pytest.approx(list(theta[:100]), rel=1e-6, abs=1e-8)


@pytest.mark.parametrize("row", [(None, 1.0), ([1.0] * 3, 1.0), ([1.0, float("nan")], 1.0), ([1.0, None], 1.0), ([1.0, 2.0], None)])
def test_unusable_rows_end_a_fit_over_rows(spark, row):
    df = spark.createDataFrame([([1.0, 2.0], 1.0), row], "features array<double>, label double")
    df = df.withMetadata("features", {"ml_attr": {"num_attrs": 2}})
    with pytest.raises(ValueError, match="wrong width"):
        GradientDescentRegression(maxIter=2, moments="none").fit(df)
