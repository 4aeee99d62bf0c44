"""Result sinks.

No writer removes what is there.  A summary goes to a new folder of its own below the
job's output folder, and the newest complete one counts, so a job that runs again
replaces its summary and a run that stops halfway leaves the old one in force.  Every
other writer refuses to write into an existing folder.  Tables that later jobs read back
are written as Parquet.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lumenstat.session import hadoop_list_dirs, hadoop_path_exists
from lumenstat.sources.csv_files import write_text


def _runs(spark: SparkSession, path: str) -> list[str]:
    return [name for name in hadoop_list_dirs(spark, path) if name.startswith("run-")]


def write_summary(df: DataFrame, path: str) -> str:
    """Write a small result (one or a few rows) as one CSV file below ``path``; returns its folder."""
    runs = _runs(df.sparkSession, path)
    number = int(runs[-1].split("-")[1]) + 1 if runs else 1
    folder = f"{path}/run-{number:09d}-{uuid.uuid4().hex[:8]}"
    write_text(df.coalesce(1), folder, header=True)
    return folder


def newest_summary(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest complete summary below ``path``, or None."""
    done = [name for name in _runs(spark, path) if hadoop_path_exists(spark, f"{path}/{name}/_SUCCESS")]
    return f"{path}/{done[-1]}" if done else None


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a Parquet table."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
