"""Full-batch gradient-descent linear regression as a Spark ML Estimator/Model.

The squared loss has the gradient

    mean(x * (w.x + b - y)) = G [w; b] - h,   G = mean(x' x'^T),  h = mean(x' y)

with ``x' = [x; 1]``.  So one distributed aggregation over the rows — means and
population co-moments, all mergeable — does every piece of work that grows with
the data, and each descent step afterwards only touches a ``(d+1) x (d+1)``
matrix on the driver.  The result equals stepping through the rows ``maxIter``
times (up to floating-point rounding), at the cost of one pass.  Co-moments use
Spark's numerically stable ``covar_pop``; ``G`` is rebuilt from them as
``cov + mean mean^T``.

Update rules (``c = 2`` for ``loss="mse"``, ``c = 1`` for ``loss="half_mse"``):

    r = w.x + b - y
    w <- w - stepSize * c * mean(x * r)
    b <- b - stepSize * c * mean(r)          (only with fitIntercept)

Aggregated moments need a value for each pair of features.  For vectors of more than
``MATRIX_WIDTH`` features the estimator therefore takes one distributed gradient per step
instead (see :mod:`lumenstat.operators.row_gradient`).

The model keeps its weights in Params, so ``DefaultParamsWritable`` saves them
with the stage and ``load`` restores them exactly.  Scoring is a column
expression with literal weights (no Python UDF).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (HasFeaturesCol, HasLabelCol, HasMaxIter,
                                     HasPredictionCol, HasSeed, HasStepSize)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lumenstat.functions.linear import WRITTEN_OUT, array_elements, entries_score, linear_score, sql_linear_function
from lumenstat.functions.vectors import entries
from lumenstat.operators.row_gradient import descend_rows

#: Most features for moments with one expression per pair, and for a matrix of moments.
PAIRWISE_WIDTH, MATRIX_WIDTH = 20, 1000


def as_array(df: DataFrame, col: str) -> Column:
    """A numeric array view of a vector or array column."""
    dt = df.schema[col].dataType
    if isinstance(dt, VectorUDT):
        return vector_to_array(F.col(col), "float64")
    if isinstance(dt, ArrayType):
        return F.col(col).cast("array<double>")
    raise TypeError(f"column {col} must be a vector or an array, not {dt.simpleString()}")


def vector_width(df: DataFrame, col: str) -> int:
    """Width from the column's ML attribute metadata, else from one row."""
    meta = df.schema[col].metadata.get("ml_attr", {})
    if "num_attrs" in meta:
        return int(meta["num_attrs"])
    row = df.select(entries(df, col)[0].alias("d")).where(F.col("d") >= 0).first()
    if row is None:
        raise ValueError("cannot fit on an empty dataset")
    return int(row["d"])


@dataclass
class SecondMoments:
    """Row count, means and population co-moments of ``(x_1..x_d, y)``."""
    n: int
    mean_x: np.ndarray
    mean_y: float
    cov_xx: np.ndarray
    cov_xy: np.ndarray
    var_y: float = 0.0

    @property
    def mean_y2(self) -> float:
        """``mean(y^2)``."""
        return self.var_y + self.mean_y ** 2

    def gram(self, intercept: bool) -> tuple[np.ndarray, np.ndarray]:
        """``G = mean(x' x'^T)`` and ``h = mean(x' y)``, with ``x' = [x; 1]`` for an intercept."""
        g = self.cov_xx + np.outer(self.mean_x, self.mean_x)
        h = self.cov_xy + self.mean_x * self.mean_y
        if intercept:
            d = len(self.mean_x)
            g2 = np.empty((d + 1, d + 1))
            g2[:d, :d], g2[:d, d], g2[d, :d], g2[d, d] = g, self.mean_x, self.mean_x, 1.0
            return g2, np.append(h, self.mean_y)
        return g, h


def second_moments(xs: list[Column], y: Column, df: DataFrame,
                   invalid: Column | None = None) -> SecondMoments:
    """One aggregation pass: count, means, and every ``covar_pop`` pair.

    Rows with a null or NaN value (or matching ``invalid``) make the fit fail
    with a clear error; the check is part of the same pass.
    """
    d = len(xs)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"), F.var_pop(y).alias("vy")]
    aggs += [F.avg(x).alias(f"m{i}") for i, x in enumerate(xs)]
    aggs += [F.covar_pop(xs[i], y).alias(f"cy{i}") for i in range(d)]
    aggs += [F.covar_pop(xs[i], xs[j]).alias(f"c{i}_{j}") for i in range(d) for j in range(i, d)]
    # Finite-value checks ride along in the same pass.
    bad = F.lit(False) if invalid is None else invalid
    for x in [*xs, y]:
        bad = bad | x.isNull() | F.isnan(x)
    aggs.append(F.count_if(bad).alias("bad"))
    r = df.agg(*aggs).first()
    if r["bad"]:
        raise ValueError(f"{r['bad']} rows have a null or NaN value or a vector of the wrong width")
    if not r["n"]:
        raise ValueError("cannot fit on an empty dataset")
    cov = np.empty((d, d))
    for i in range(d):
        for j in range(i, d):
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"]
    return SecondMoments(
        n=int(r["n"]), mean_x=np.array([r[f"m{i}"] for i in range(d)], dtype=float),
        mean_y=float(r["my"]), cov_xx=cov,
        cov_xy=np.array([r[f"cy{i}"] for i in range(d)], dtype=float), var_y=float(r["vy"]))


def second_moments_matrix(df: DataFrame, vector_col: str, label: str) -> SecondMoments:
    """Second moments of ``vector_col`` and ``label`` from Spark ML statistics.

    ``[x, y]`` is assembled into one vector; ``Summarizer`` gives count, means and
    variances, ``Correlation`` the Pearson matrix (a distributed Gramian of the
    centred rows), and ``cov = corr * std_i * std_j`` rescaled to the population
    divisor.  Constant columns have no correlation; their covariances are 0.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation, Summarizer
    joined = VectorAssembler(inputCols=[vector_col, label], outputCol="__xy",
                             handleInvalid="error").transform(df).select("__xy")
    stats = joined.select(Summarizer.metrics("count", "mean", "variance").summary(F.col("__xy"))
                          .alias("s")).first()["s"]
    n = int(stats["count"])
    if n == 0:
        raise ValueError("cannot fit on an empty dataset")
    mean = stats["mean"].toArray()
    var = stats["variance"].toArray() * ((n - 1) / n if n > 1 else 0.0)
    corr = Correlation.corr(joined, "__xy", "pearson").first()[0].toArray()
    std = np.sqrt(var)
    cov = np.nan_to_num(corr) * np.outer(std, std)
    np.fill_diagonal(cov, var)
    d = len(mean) - 1
    return SecondMoments(n=n, mean_x=mean[:d], mean_y=float(mean[d]), cov_xx=cov[:d, :d],
                         cov_xy=cov[:d, d], var_y=float(var[d]))


def descend(g: np.ndarray, h: np.ndarray, start: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """``steps`` full-batch steps ``theta <- theta - rate * (G theta - h)``."""
    theta = start.astype(float).copy()
    for _ in range(steps):
        theta -= rate * (g @ theta - h)
    if not np.all(np.isfinite(theta)):
        raise FloatingPointError("gradient descent diverged; scale the features or lower stepSize")
    return theta


def loss_trace(m: SecondMoments, steps: int, rate: float, intercept: bool,
               start: np.ndarray) -> list[float]:
    """Mean squared error after each of ``0..steps`` descent steps.

    ``mse(theta) = theta' G theta - 2 theta' h + mean(y^2)``, so the whole trace
    comes from the same moments as the fit.
    """
    g, h = m.gram(intercept)
    theta = start.astype(float).copy()
    out = []
    for step in range(steps + 1):
        out.append(float(theta @ g @ theta - 2 * theta @ h + m.mean_y2))
        if step < steps:
            theta -= rate * (g @ theta - h)
    return out


def least_squares(m: SecondMoments, intercept: bool = True) -> tuple[np.ndarray, float]:
    """The exact minimiser of the squared loss from the same moments."""
    if intercept:
        w = np.linalg.solve(m.cov_xx, m.cov_xy)
        return w, float(m.mean_y - w @ m.mean_x)
    g, h = m.gram(False)
    return np.linalg.solve(g, h), 0.0


class _GDParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter, HasStepSize, HasSeed):
    fitIntercept = Param(Params._dummy(), "fitIntercept", "whether to fit an intercept",
                         typeConverter=TypeConverters.toBoolean)
    loss = Param(Params._dummy(), "loss",
                 "'mse' (gradient factor 2) or 'half_mse' (gradient factor 1)",
                 typeConverter=TypeConverters.toString)
    init = Param(Params._dummy(), "init",
                 "'zeros', or 'uniform' for a seeded start in [-1, 1)",
                 typeConverter=TypeConverters.toString)

    moments = Param(Params._dummy(), "moments",
                    "'pairwise' (one pass with an expression per pair of features), 'matrix' (Spark ML's "
                    "correlation matrix), 'none' (one pass over cached rows for each step, for vectors "
                    "of any width), or 'auto' to choose by the number of features",
                    typeConverter=TypeConverters.toString)

    def __init__(self, *args):
        super().__init__(*args)
        self._setDefault(featuresCol="features", labelCol="label", predictionCol="prediction",
                         maxIter=1001, stepSize=0.01, fitIntercept=True, loss="mse",
                         init="zeros", seed=42, moments="auto")

    def getFitIntercept(self) -> bool:
        return self.getOrDefault(self.fitIntercept)

    def getLoss(self) -> str:
        return self.getOrDefault(self.loss)

    def getInit(self) -> str:
        return self.getOrDefault(self.init)


class GradientDescentRegression(Estimator, _GDParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fixed-step, full-batch gradient descent on the squared loss.

    ``maxIter`` is the exact number of steps (no early stop).
    """

    @keyword_only
    def __init__(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                 maxIter=1001, stepSize=0.01, fitIntercept=True, loss="mse", init="zeros",
                 seed=42, moments="auto"):
        super().__init__()
        self._set(**self._input_kwargs)

    @keyword_only
    def setParams(self, *, featuresCol="features", labelCol="label", predictionCol="prediction",
                  maxIter=1001, stepSize=0.01, fitIntercept=True, loss="mse", init="zeros",
                  seed=42, moments="auto"):
        return self._set(**self._input_kwargs)

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def setLabelCol(self, value: str):
        return self._set(labelCol=value)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def setFitIntercept(self, value: bool):
        return self._set(fitIntercept=value)

    def setMaxIter(self, value: int):
        return self._set(maxIter=value)

    def setStepSize(self, value: float):
        return self._set(stepSize=value)

    def setMoments(self, value: str):
        return self._set(moments=value)

    def start_point(self, d: int) -> np.ndarray:
        if self.getInit() == "zeros":
            return np.zeros(d)
        if self.getInit() == "uniform":
            return np.random.default_rng(self.getSeed()).uniform(-1.0, 1.0, d)
        raise ValueError(f"unknown init {self.getInit()!r}")

    def _fit(self, dataset: DataFrame) -> "GradientDescentRegressionModel":
        fc = self.getFeaturesCol()
        d = vector_width(dataset, fc)
        method = self.getOrDefault(self.moments)
        if method == "auto":
            method = "pairwise" if d <= PAIRWISE_WIDTH else "matrix" if d <= MATRIX_WIDTH else "none"
        intercept = self.getFitIntercept()
        rate = self.getStepSize() * {"mse": 2.0, "half_mse": 1.0}[self.getLoss()]
        start = self.start_point(d)
        if method == "none":
            w, b = descend_rows(dataset, fc, self.getLabelCol(), start, intercept, self.getMaxIter(), rate)
            return self._copyValues(GradientDescentRegressionModel(coefficients=w.tolist(), intercept=b))
        arr = as_array(dataset, fc)
        rows = dataset.select(arr.alias("__x"), F.col(self.getLabelCol()).cast("double").alias("__y"))
        x = F.col("__x")
        if method not in ("pairwise", "matrix"):
            raise ValueError(f"unknown moments {method!r}")
        if method == "matrix":
            bad = rows.where((F.size(x) != d) | F.col("__y").isNull() | F.isnan("__y")
                             | F.exists(x, lambda v: v.isNull() | F.isnan(v))).limit(1).count()
            if bad:
                raise ValueError("rows have a null or NaN value or a vector of the wrong width")
            vec = rows.select(array_to_vector(x).alias("__v"), "__y")
            m = second_moments_matrix(vec, "__v", "__y")
        else:
            xs = [F.when(F.size(x) == d, x.getItem(j)) for j in range(d)]
            m = second_moments(xs, F.col("__y"), rows, invalid=F.size(x) != d)
        g, h = m.gram(intercept)
        if intercept:
            start = np.append(start, 0.0)
        theta = descend(g, h, start, self.getMaxIter(), rate)
        w, b = (theta[:d], float(theta[d])) if intercept else (theta, 0.0)
        model = GradientDescentRegressionModel(coefficients=[float(v) for v in w], intercept=b)
        return self._copyValues(model)


class GradientDescentRegressionModel(Model, _GDParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted linear model; appends ``predictionCol = intercept + w . x``.

    The prediction is null when the feature vector holds a null or NaN.
    """

    coefficients = Param(Params._dummy(), "coefficients", "fitted weights",
                         typeConverter=TypeConverters.toListFloat)
    intercept = Param(Params._dummy(), "intercept", "fitted intercept",
                      typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, coefficients=None, intercept=0.0, featuresCol="features",
                 labelCol="label", predictionCol="prediction"):
        super().__init__()
        self._setDefault(coefficients=[], intercept=0.0)
        self._set(**self._input_kwargs)

    def setPredictionCol(self, value: str):
        return self._set(predictionCol=value)

    def setFeaturesCol(self, value: str):
        return self._set(featuresCol=value)

    def getCoefficients(self) -> list[float]:
        return list(self.getOrDefault(self.coefficients))

    def getIntercept(self) -> float:
        return float(self.getOrDefault(self.intercept))

    def score(self, values: list[Column]) -> Column:
        """The prediction expression for the given feature columns."""
        return linear_score(values, self.getCoefficients(), self.getIntercept())

    def _transform(self, dataset: DataFrame) -> DataFrame:
        w = self.getCoefficients()
        if len(w) > WRITTEN_OUT:
            return dataset.withColumn(self.getPredictionCol(), entries_score(
                *entries(dataset, self.getFeaturesCol()), w, self.getIntercept()))
        arr = as_array(dataset, self.getFeaturesCol())
        values = array_elements(arr, len(w))
        pred = F.when(F.size(arr) == len(w), self.score(values))
        return dataset.withColumn(self.getPredictionCol(), pred)

    def register_sql_function(self, spark, name: str) -> str:
        """Make the model callable from SQL as ``name(array<double>)``; returns the name."""
        spark.sql(sql_linear_function(name, self.getCoefficients(), self.getIntercept()))
        return name
