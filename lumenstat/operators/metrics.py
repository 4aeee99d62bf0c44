"""Regression error metrics as single aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rmse(df: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """One row ``rmse = sqrt(mean((label - prediction)^2))``; null without rows."""
    err = F.col(label) - F.col(prediction)
    return df.agg(F.sqrt(F.avg(err * err)).alias("rmse"))
