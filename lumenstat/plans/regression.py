"""Linear-regression jobs over the ``features`` and ``targets`` tables.

*Usable rows* are the row_ids present in both tables (repeats once) whose ten
predictors are all non-null and not NaN and whose target is non-null.  Every
fit aggregates the usable rows once (see :mod:`lumenstat.operators.regression`),
so only coefficients and metrics reach the driver.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.functions.linear import any_missing, linear_score
from lumenstat.operators.metrics import rmse
from lumenstat.operators.pairing import one_per_key, pair_by_key, pair_by_position
from lumenstat.operators.regression import (GradientDescentRegression,
                                            GradientDescentRegressionModel, least_squares,
                                            loss_trace, second_moments)
from lumenstat.operators.splits import ordered_holdout
from lumenstat.session import work_dir
from lumenstat.sources import tables
from lumenstat.sources.csv_files import read_headerless, read_numbered
from lumenstat.sources.sinks import write_table

LOG = logging.getLogger(__name__)

FEATURES = tables.FEATURES
KEY = "row_id"

# The batch job's settings: 1001 steps of 0.01 on the mean squared error, with intercept.
HOLDOUT_STEPS, HOLDOUT_RATE = 1001, 0.01
# The estimator job's settings: 100001 steps of 0.001 on half the mean squared error,
# no intercept, seeded uniform start in [-1, 1).
ESTIMATOR_STEPS, ESTIMATOR_RATE, ESTIMATOR_SEED = 100001, 0.001, 42
# The fixed model used by the scoring jobs: w_j = j / 10, intercept 150.
SCORING_WEIGHTS = [j / 10 for j in range(1, 11)]
SCORING_INTERCEPT = 150.0


def _usable_filter(df: DataFrame) -> DataFrame:
    fs = [F.col(c) for c in FEATURES]
    t = F.col("target")
    return df.where(~any_missing(fs) & t.isNotNull() & ~F.isnan(t))


def usable_from(features: DataFrame, targets: DataFrame) -> DataFrame:
    """Usable ``(row_id, f1..f10, target)`` rows from two keyed frames."""
    return _usable_filter(pair_by_key(features.select(KEY, *FEATURES),
                                      targets.select(KEY, "target"), KEY))


def usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of the ``features`` and ``targets`` tables under ``data_dir``."""
    return usable_from(tables.features(spark, data_dir), tables.targets(spark, data_dir))


def with_vector(df: DataFrame) -> DataFrame:
    """Add ``features = [f1..f10]`` as an array column that states its width."""
    return (df.withColumn("features", F.array(*[F.col(c) for c in FEATURES]))
            .withMetadata("features", {"ml_attr": {"num_attrs": len(FEATURES)}}))


def holdout_estimator() -> GradientDescentRegression:
    """The batch job's estimator: zero start, 1001 steps of 0.01 on the MSE, with intercept."""
    return GradientDescentRegression(featuresCol="features", labelCol="target",
                                     maxIter=HOLDOUT_STEPS, stepSize=HOLDOUT_RATE,
                                     fitIntercept=True, loss="mse", init="zeros")


def no_intercept_estimator() -> GradientDescentRegression:
    """The estimator job's estimator: seeded start, 100001 steps of 0.001 on half the MSE."""
    return GradientDescentRegression(featuresCol="features", labelCol="target",
                                     maxIter=ESTIMATOR_STEPS, stepSize=ESTIMATOR_RATE,
                                     fitIntercept=False, loss="half_mse", init="uniform",
                                     seed=ESTIMATOR_SEED)


def coefficient_table(spark: SparkSession, model: GradientDescentRegressionModel,
                      with_intercept: bool, value_col: str = "value") -> DataFrame:
    """``(term, value)`` rows of a fitted model: intercept first (optional), then f1..f10."""
    rows = [(f, float(w)) for f, w in zip(FEATURES, model.getCoefficients())]
    if with_intercept:
        rows.insert(0, ("intercept", model.getIntercept()))
    return spark.createDataFrame(rows, f"term string, {value_col} double")


# --------------------------------------------------------------------------- pairing and split


def pair_features_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature row with its target, by row_id; values copied unchanged."""
    return pair_by_key(tables.features(spark, data_dir, [KEY, *FEATURES]),
                       tables.targets(spark, data_dir, [KEY, "target"]), KEY)


PAIR_FEATURES_TARGETS_SQL = """
SELECT f.row_id, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, t.target
FROM (SELECT DISTINCT * FROM features) f JOIN (SELECT DISTINCT * FROM targets) t USING (row_id)
"""


KEYLESS_PAIRS_SQL = """
SELECT row_number() OVER (ORDER BY row_id) - 1 AS position, f1, f2, f3, f4, f5, f6, f7, f8, f9, f10, target
FROM (""" + PAIR_FEATURES_TARGETS_SQL + ")"


def sql_nan(c: str) -> str:
    """NaN test in SQL that does not depend on column statistics: the text of NaN."""
    return f"lower(CAST({c} AS VARCHAR)) LIKE '%nan'"


_USABLE_SQL = """
WITH usable AS (
  SELECT f.*, t.target
  FROM (SELECT DISTINCT * FROM features) f JOIN (SELECT DISTINCT * FROM targets) t USING (row_id)
  WHERE t.target IS NOT NULL AND NOT """ + sql_nan("t.target") + "".join(
    f"\n    AND {c} IS NOT NULL AND NOT {sql_nan(c)}" for c in FEATURES) + """
)"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered 80/20 train/test assignment of the usable rows by row_id."""
    usable = usable_rows(spark, data_dir).select(KEY).persist(StorageLevel.MEMORY_AND_DISK)
    return ordered_holdout(usable, KEY, 0.8).select(KEY, "split")


HOLDOUT_SPLIT_SQL = _USABLE_SQL + """
SELECT row_id, CASE WHEN rank() OVER (ORDER BY row_id) <= floor(0.8 * count(*) OVER ())
                    THEN 'train' ELSE 'test' END AS split
FROM usable
"""

# --------------------------------------------------------------------------- the holdout job


def holdout_regression_job(usable: DataFrame, output_dir: str | None = None):
    """Split 80/20 by row_id, fit with intercept on train, predict the test rows.

    Returns ``(predictions, report)``: predictions ``(row_id, target,
    prediction)`` for the test rows (written to ``output_dir`` when given) and a
    one-row report ``(train_rows, test_rows, rmse)``, which is logged too.
    """
    usable = usable.persist(StorageLevel.MEMORY_AND_DISK)
    split = ordered_holdout(usable, KEY, 0.8)
    counts = split.agg(F.count_if(F.col("split") == "train").alias("train_rows"),
                       F.count_if(F.col("split") == "test").alias("test_rows")).first()
    train = with_vector(split.where(F.col("split") == "train"))
    test = with_vector(split.where(F.col("split") == "test"))
    if counts["train_rows"]:
        model = holdout_estimator().fit(train)
    else:
        # Nothing to learn from: the model stays at its zero start.
        model = GradientDescentRegressionModel(coefficients=[0.0] * len(FEATURES), intercept=0.0,
                                               featuresCol="features")
    predictions = model.transform(test).select(KEY, "target", "prediction")
    if output_dir is not None:
        write_table(predictions, output_dir)
        predictions = predictions.sparkSession.read.parquet(output_dir)
    error = rmse(predictions, "target", "prediction").first()["rmse"]
    LOG.info("Holdout: %d rows to train, %d to test, RMSE %s", counts["train_rows"], counts["test_rows"], error)
    report = usable.sparkSession.createDataFrame(
        [(int(counts["train_rows"]), int(counts["test_rows"]), error)],
        "train_rows bigint, test_rows bigint, rmse double")
    return predictions, report


def keyless_pairs(spark: SparkSession, features_path: str, targets_path: str) -> DataFrame:
    """``(position, f1..f10, target)`` from headerless files of predictors and of targets.

    The files have no key: the k-th record of one folder belongs to the k-th of the other,
    however the records are spread over files.
    """
    store = work_dir(spark, "keyless_pairs")
    return pair_by_position(read_numbered(spark, features_path, FEATURES, f"{store}/features"),
                            read_numbered(spark, targets_path, ["target"], f"{store}/targets"))


def holdout_regression_keyless_job(spark: SparkSession, features_path: str, targets_path: str,
                                   output_dir: str):
    """The batch job on files without a key; ``row_id`` is the record's position."""
    pairs = keyless_pairs(spark, features_path, targets_path).withColumnRenamed("position", KEY)
    return holdout_regression_job(_usable_filter(pairs), output_dir)


def holdout_regression_files_job(spark: SparkSession, features_path: str, targets_path: str,
                                 output_dir: str):
    """The batch job on headerless numeric files ``row_id, f1..f10`` and ``row_id, target``."""
    f_schema = "row_id bigint, " + ", ".join(f"{c} double" for c in FEATURES)
    features = read_headerless(spark, features_path, f_schema)
    targets = read_headerless(spark, targets_path, "row_id bigint, target double")
    return holdout_regression_job(usable_from(features, targets), output_dir)


def holdout_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test sizes and the RMSE of the holdout job on its test rows."""
    _, report = holdout_regression_job(usable_rows(spark, data_dir))
    return report


# --------------------------------------------------------------------------- fits


def gd_fit_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient descent with intercept on all usable rows: ``(term, value)``."""
    model = holdout_estimator().fit(with_vector(usable_rows(spark, data_dir)))
    return coefficient_table(spark, model, with_intercept=True)


def gd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient descent without intercept on half the MSE: ``(term, value)`` for f1..f10."""
    model = no_intercept_estimator().fit(with_vector(usable_rows(spark, data_dir)))
    return coefficient_table(spark, model, with_intercept=False)


def estimator_pipeline() -> Pipeline:
    """Assembler then estimator; the target is never one of the assembled inputs."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="error"),
        no_intercept_estimator(),
    ])


def gd_estimator_job(spark: SparkSession, data_dir: str, model_dir: str | None = None):
    """Fit the two-stage pipeline, score every usable row, keep the fitted chain.

    Returns ``(scored, preview)``; ``preview`` is the first 20 rows by row_id.
    """
    usable = usable_rows(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = estimator_pipeline().fit(usable)
    if model_dir is not None:
        model.write().save(model_dir)
    scored = model.transform(usable).select(KEY, "target", "prediction")
    return scored, scored.orderBy(KEY).limit(20)


def gd_estimator_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable row scored by the saved no-intercept pipeline; the log shows the first 20."""
    model_dir = work_dir(spark, "gd_estimator_job")
    _, preview = gd_estimator_job(spark, data_dir, model_dir)
    LOG.info("First scored rows:\n%s", preview.toPandas().to_string(index=False))
    usable = usable_rows(spark, data_dir)
    return PipelineModel.load(model_dir).transform(usable).select(KEY, "target", "prediction")


def least_squares_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact least squares with intercept, from one aggregation of co-moments."""
    usable = usable_rows(spark, data_dir)
    m = second_moments([F.col(c) for c in FEATURES], F.col("target"), usable)
    w, b = least_squares(m, intercept=True)
    model = GradientDescentRegressionModel(coefficients=[float(v) for v in w], intercept=b)
    return coefficient_table(spark, model, with_intercept=True)


def gd_loss_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training MSE after every step (0..1001) of the with-intercept fit on all usable rows.

    Shows whether the fixed step count and rate have converged; computed from
    the same single aggregation as the fit.
    """
    import numpy as np
    usable = usable_rows(spark, data_dir)
    m = second_moments([F.col(c) for c in FEATURES], F.col("target"), usable)
    trace = loss_trace(m, HOLDOUT_STEPS, 2 * HOLDOUT_RATE, True, np.zeros(len(FEATURES) + 1))
    return spark.createDataFrame(list(enumerate(trace)), "step int, mse double")


MEAN_GRADIENT_WEIGHTS = [0.1] * 10
MEAN_GRADIENT_INTERCEPT = 100.0


def mean_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """``mean(x_j * r)`` and ``mean(r)`` at w_j = 0.1, b = 100, over usable rows."""
    usable = usable_rows(spark, data_dir)
    r = linear_score([F.col(c) for c in FEATURES], MEAN_GRADIENT_WEIGHTS,
                     MEAN_GRADIENT_INTERCEPT, null_on_missing=False) - F.col("target")
    row = usable.select(r.alias("r"), *FEATURES).agg(
        F.avg("r").alias("intercept"), *[F.avg(F.col(c) * F.col("r")).alias(c) for c in FEATURES])
    return row.unpivot([], ["intercept", *FEATURES], "term", "gradient")


MEAN_GRADIENT_SQL = _USABLE_SQL + """,
res AS (SELECT *, 100 + 0.1 * (f1 + f2 + f3 + f4 + f5 + f6 + f7 + f8 + f9 + f10) - target AS r
        FROM usable)
SELECT 'intercept' AS term, avg(r) AS gradient FROM res
""" + "".join(f"UNION ALL SELECT '{c}', avg({c} * r) FROM res\n" for c in FEATURES)

# --------------------------------------------------------------------------- scoring


def linear_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct feature row with w_j = j/10 and intercept 150 (null on missing)."""
    f = one_per_key(tables.features(spark, data_dir, [KEY, *FEATURES]), KEY)
    pred = linear_score([F.col(c) for c in FEATURES], SCORING_WEIGHTS, SCORING_INTERCEPT)
    return f.select(KEY, pred.alias("prediction"))


LINEAR_PREDICT_SQL = """
SELECT row_id,
       CASE WHEN """ + " OR ".join(f"{c} IS NULL OR {sql_nan(c)}" for c in FEATURES) + """
            THEN NULL
            ELSE 150 + """ + " + ".join(f"{j / 10} * f{j}" for j in range(1, 11)) + """ END AS prediction
FROM (SELECT DISTINCT * FROM features)
"""


def sql_scoring(spark: SparkSession, data_dir: str, name: str = "linear_model_score") -> DataFrame:
    """Register the fixed model as a SQL function and score from a SQL query."""
    model = GradientDescentRegressionModel(coefficients=SCORING_WEIGHTS,
                                           intercept=SCORING_INTERCEPT)
    fn = model.register_sql_function(spark, name)
    view = f"{name}_input"
    one_per_key(tables.features(spark, data_dir, [KEY, *FEATURES]), KEY) \
        .createOrReplaceTempView(view)
    return spark.sql(f"SELECT row_id, {fn}(array({', '.join(FEATURES)})) AS prediction "
                     f"FROM {view}")


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 20 usable rows by row_id, scored by the with-intercept fit."""
    usable = with_vector(usable_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    model = holdout_estimator().fit(usable)
    return model.transform(usable).select(KEY, "target", "prediction").orderBy(KEY).limit(20)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a fitted model before saving and after loading it back."""
    usable = with_vector(usable_rows(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    model = holdout_estimator().fit(usable)
    path = work_dir(spark, "model_roundtrip")
    model.write().save(path)
    loaded = GradientDescentRegressionModel.load(path)
    saved_scored = model.copy().setPredictionCol("prediction_saved").transform(usable)
    both = loaded.setPredictionCol("prediction_loaded").transform(saved_scored)
    return both.select(KEY, "prediction_saved", "prediction_loaded")


# --------------------------------------------------------------------------- feature tables


def distinct_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``features`` row per row_id (repeated rows are copies)."""
    return one_per_key(tables.features(spark, data_dir, [KEY, *FEATURES]), KEY)


def feature_moments_of(df: DataFrame) -> DataFrame:
    """Per predictor: n (neither null nor NaN), missing, mean, var_pop — one pass."""
    aggs = []
    for c in FEATURES:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"{c}__n"), F.count_if(v.isNull()).alias(f"{c}__missing"),
                 F.avg(v).alias(f"{c}__mean"), F.var_pop(v).alias(f"{c}__var")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("n"),
                              F.col(f"{c}__missing").alias("missing"),
                              F.col(f"{c}__mean").alias("mean"),
                              F.col(f"{c}__var").alias("var_pop")) for c in FEATURES])
    return wide.select(F.inline(rows))


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predictor: n, missing, mean and var_pop over the distinct feature rows."""
    return feature_moments_of(distinct_features(spark, data_dir))


FEATURE_MOMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS feature, count(v) AS n, CAST(count_if(v IS NULL) AS BIGINT) AS missing, "
    f"avg(v) AS mean, var_pop(v) AS var_pop "
    f"FROM (SELECT CASE WHEN NOT {sql_nan(c)} THEN {c} END AS v FROM (SELECT DISTINCT * FROM features))"
    for c in FEATURES)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """z_j = (f_j - mean_j) / sqrt(var_pop_j); null for missing values or zero variance."""
    df = distinct_features(spark, data_dir)
    stats = {r["feature"]: r for r in feature_moments_of(df).collect()}
    out = [F.col(KEY)]
    for j, c in enumerate(FEATURES, start=1):
        s = stats[c]
        if s["var_pop"] is None or s["var_pop"] == 0:
            z = F.lit(None).cast("double")
        else:
            z = F.when(~F.isnan(F.col(c)),
                       (F.col(c) - F.lit(s["mean"])) / F.lit(float(s["var_pop"]) ** 0.5))
        out.append(z.alias(f"z{j}"))
    return df.select(*out)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """``features = [f1..f10]`` per distinct row; rows with a null predictor are absent."""
    df = distinct_features(spark, data_dir)
    no_null = F.lit(True)
    for c in FEATURES:
        no_null = no_null & F.col(c).isNotNull()
    return df.where(no_null).select(KEY, F.array(*FEATURES).alias("features"))


ASSEMBLE_FEATURES_SQL = """
SELECT row_id, [f1, f2, f3, f4, f5, f6, f7, f8, f9, f10] AS features
FROM (SELECT DISTINCT * FROM features)
WHERE """ + " AND ".join(f"{c} IS NOT NULL" for c in FEATURES)


def unpack(packed: DataFrame, col: str = "packed") -> DataFrame:
    """Width, predictor slice and label of a packed ``[x..., label]`` array."""
    p = F.col(col)
    width = (F.size(p) - 1).cast("int")
    return packed.select(KEY, width.alias("width"), F.slice(p, 1, width).alias("x"),
                         F.element_at(p, -1).alias("label"))


def unpack_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack each usable row as ``[f1..f10, target]`` and unpack it into width, x and label."""
    packed = usable_rows(spark, data_dir).select(
        KEY, F.array(*FEATURES, "target").alias("packed"))
    return unpack(packed)


UNPACK_FEATURES_SQL = _USABLE_SQL + """
SELECT row_id, 10 AS width, [f1, f2, f3, f4, f5, f6, f7, f8, f9, f10] AS x, target AS label
FROM usable
"""


# --------------------------------------------------------------------------- SQL statements of the fits
#
# Gradient descent in SQL: the raw moments of the training rows in one CTE, then a
# recursive CTE that carries (step, b, w1..w10) and applies
#     b   <- b   - rate * (b + sum_k w_k mean(f_k) - mean(y))             (intercept)
#     w_j <- w_j - rate * (b mean(f_j) + sum_k w_k mean(f_j f_k) - mean(f_j y))
# for a fixed number of steps.


def _moments_sql(source: str) -> str:
    cols = [f"avg({a} * {b}) AS g_{a}_{b}" for i, a in enumerate(FEATURES) for b in FEATURES[i:]]
    cols += [f"avg({a}) AS m_{a}" for a in FEATURES]
    cols += [f"avg({a} * target) AS h_{a}" for a in FEATURES]
    cols += ["avg(target) AS m_y", "avg(target * target) AS m_yy", "count(*) AS n_rows"]
    return f"SELECT {', '.join(cols)} FROM {source}"


def _g(a: str, b: str) -> str:
    i, j = FEATURES.index(a), FEATURES.index(b)
    return f"g_{a}_{b}" if i <= j else f"g_{b}_{a}"


def _gd_sql(source: str, steps: int, rate: float, intercept: bool, start: list[float]) -> str:
    """Recursive CTE ``gd`` holding the state after ``steps`` steps, over rows ``source``."""
    r = repr(float(rate))
    b0 = "0.0::DOUBLE AS b"
    w0 = ", ".join(f"{float(v)!r}::DOUBLE AS w_{c}" for c, v in zip(FEATURES, start))
    if intercept:
        b_next = f"b - {r} * (b + {' + '.join(f'w_{c} * m_{c}' for c in FEATURES)} - m_y)"
    else:
        b_next = "b"
    w_next = []
    for a in FEATURES:
        grad = " + ".join(f"w_{c} * {_g(a, c)}" for c in FEATURES)
        lead = f"b * m_{a} + " if intercept else ""
        w_next.append(f"w_{a} - {r} * ({lead}{grad} - h_{a})")
    return (f"mom AS MATERIALIZED ({_moments_sql(source)}),\n"
            f"gd AS (SELECT 0 AS step, {b0}, {w0}\n"
            f"       UNION ALL\n"
            f"       SELECT step + 1, {b_next}, {', '.join(w_next)} FROM gd, mom "
            f"WHERE step < {steps})")


def _final(steps: int) -> str:
    return f"fit AS (SELECT * FROM gd WHERE step = {steps})"


def _score(prefix: str = "") -> str:
    return "b + " + " + ".join(f"w_{c} * {prefix}{c}" for c in FEATURES)


_TRAIN_SQL = """,
train AS (SELECT * FROM usable QUALIFY row_number() OVER (ORDER BY row_id) <= floor(0.8 * count(*) OVER ())),
test AS (SELECT * FROM usable WHERE row_id NOT IN (SELECT row_id FROM train))"""


def _recursive(body: str) -> str:
    return body.replace("WITH usable AS", "WITH RECURSIVE usable AS", 1)


_ZEROS = [0.0] * len(FEATURES)

GD_FIT_INTERCEPT_SQL = _recursive(
    _USABLE_SQL + ",\n" + _gd_sql("usable", HOLDOUT_STEPS, 2 * HOLDOUT_RATE, True, _ZEROS)
    + ",\n" + _final(HOLDOUT_STEPS) + "\n"
    + "SELECT 'intercept' AS term, b AS value FROM fit\n"
    + "".join(f"UNION ALL SELECT '{c}', w_{c} FROM fit\n" for c in FEATURES))

PREDICTION_PREVIEW_SQL = _recursive(
    _USABLE_SQL + ",\n" + _gd_sql("usable", HOLDOUT_STEPS, 2 * HOLDOUT_RATE, True, _ZEROS)
    + ",\n" + _final(HOLDOUT_STEPS) + "\n"
    + f"SELECT row_id, target, {_score('u.')} AS prediction FROM usable u, fit "
    + "ORDER BY row_id LIMIT 20")

MODEL_ROUNDTRIP_SQL = _recursive(
    _USABLE_SQL + ",\n" + _gd_sql("usable", HOLDOUT_STEPS, 2 * HOLDOUT_RATE, True, _ZEROS)
    + ",\n" + _final(HOLDOUT_STEPS) + "\n"
    + f"SELECT row_id, {_score('u.')} AS prediction_saved, {_score('u.')} AS prediction_loaded "
    + "FROM usable u, fit")

HOLDOUT_REGRESSION_SQL = _recursive(
    _USABLE_SQL + _TRAIN_SQL + ",\n"
    + _gd_sql("train", HOLDOUT_STEPS, 2 * HOLDOUT_RATE, True, _ZEROS)
    + ",\n" + _final(HOLDOUT_STEPS) + "\n"
    + f"SELECT row_id, target, {_score('t.')} AS prediction FROM test t, fit")

HOLDOUT_RMSE_SQL = _recursive(
    _USABLE_SQL + _TRAIN_SQL + ",\n"
    + _gd_sql("train", HOLDOUT_STEPS, 2 * HOLDOUT_RATE, True, _ZEROS)
    + ",\n" + _final(HOLDOUT_STEPS) + "\n"
    + "SELECT (SELECT count(*) FROM train) AS train_rows, (SELECT count(*) FROM test) AS test_rows, "
    + f"(SELECT sqrt(avg(power(target - ({_score('t.')}), 2))) FROM test t, fit) AS rmse")


def _estimator_start() -> list[float]:
    return [float(v) for v in no_intercept_estimator().start_point(len(FEATURES))]


def _no_intercept_sql(select: str) -> str:
    return _recursive(
        _USABLE_SQL + ",\n"
        + _gd_sql("usable", ESTIMATOR_STEPS, ESTIMATOR_RATE, False, _estimator_start())
        + ",\n" + _final(ESTIMATOR_STEPS) + "\n" + select)


GD_FIT_SQL = _no_intercept_sql(
    "SELECT 'f1' AS term, w_f1 AS value FROM fit\n"
    + "".join(f"UNION ALL SELECT '{c}', w_{c} FROM fit\n" for c in FEATURES[1:]))

GD_ESTIMATOR_JOB_SQL = _no_intercept_sql(
    f"SELECT row_id, target, {_score('u.')} AS prediction FROM usable u, fit")


def _mse_sql() -> str:
    quad = " + ".join(f"w_{a} * w_{b} * {_g(a, b)}" for a in FEATURES for b in FEATURES)
    lin = " + ".join(f"w_{a} * m_{a}" for a in FEATURES)
    cross = " + ".join(f"w_{a} * h_{a}" for a in FEATURES)
    return f"{quad} + 2 * b * ({lin}) + b * b - 2 * ({cross} + b * m_y) + m_yy"


GD_LOSS_TRACE_SQL = _recursive(
    _USABLE_SQL + ",\n" + _gd_sql("usable", HOLDOUT_STEPS, 2 * HOLDOUT_RATE, True, _ZEROS) + "\n"
    + f"SELECT CAST(step AS INTEGER) AS step, {_mse_sql()} AS mse FROM gd, mom")
