"""Pair two tables one to one, by key or by position.

Keyed inputs may repeat a key, but rows sharing a key are copies, so each side is
reduced to one row per key first.  That reduction hash-partitions both sides on
the key, and the inner join then reuses that partitioning: one shuffle per side
in total, never a broadcast of a side that grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key (rows with the same key are identical copies)."""
    return df.dropDuplicates([key])


def pair_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner pairing on ``key``; unmatched keys on either side are dropped."""
    return one_per_key(left, key).join(one_per_key(right, key), key, "inner")


def pair_by_position(left: DataFrame, right: DataFrame, key: str = "position") -> DataFrame:
    """Pair rows with the same dense row number; an error tells if one side has more rows."""
    sizes = left.count(), right.count()
    if sizes[0] != sizes[1]:
        raise ValueError(f"cannot pair by position: {sizes[0]} records on one side, {sizes[1]} on the other")
    return left.join(right, key)
