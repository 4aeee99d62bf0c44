"""Confidence intervals by a Poisson bootstrap, in one pass over the rows.

A bootstrap weighs every row anew by a Poisson number with mean 1, a thousand times over.
The weights of ``n`` rows with the same value add up to one Poisson number with mean ``n``,
so equal values are counted first and drawn together.  Each draw is seeded by a hash of the
group and the value, so the intervals don't depend on how the rows are spread over tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How often the rows are weighed anew.
REPLICATES = 1000


def mean_intervals(df: DataFrame, key: str, value: str, level: float = 0.95,
                   replicates: int = REPLICATES, seed: int = 0) -> DataFrame:
    """``(key, n, mean, low, high)`` for every key with values: its mean and a range that holds the true one.

    The range is right in about ``level`` of all cases if the rows are drawn independently;
    a few dozen values are needed for that.  Null and NaN values don't count; rows without
    key form one group.
    """
    @F.pandas_udf("array<long>")
    def weights(start: pd.Series, n: pd.Series) -> pd.Series:
        return pd.Series([np.append(c, np.random.default_rng(s % 2**64).poisson(c, replicates))
                          for s, c in zip(start.tolist(), n.tolist(), strict=True)])

    counted = (df.select(F.col(key), F.col(value).cast("double").alias("value")).where("value = value and not isnan(value)")
               .groupBy(key, "value").agg(F.count("*").alias("n")))
    # Place 0 holds the rows as they are.
    means = (counted.select(key, "value", F.posexplode(weights(F.xxhash64(F.lit(seed), key, "value"), "n")).alias("draw", "n"))
             .groupBy(key, "draw").agg(F.sum("n").alias("n"), F.try_divide(F.sum(F.col("n") * F.col("value")), F.sum("n")).alias("mean")))
    drawn = F.when(F.col("draw") > 0, F.col("mean"))
    return means.groupBy(key).agg(
        F.max(F.when(F.col("draw") == 0, F.col("n"))).alias("n"), F.max(F.when(F.col("draw") == 0, F.col("mean"))).alias("mean"),
        F.percentile(drawn, F.lit((1 - level) / 2)).alias("low"), F.percentile(drawn, F.lit((1 + level) / 2)).alias("high"))
