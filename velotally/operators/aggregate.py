"""Grouped sum and grouped mean of the rental count.

Both are plain hash aggregates: Spark computes a partial aggregate in every
map task, so only one small row per group and task crosses the shuffle and a
hot key costs no more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def total(measure: str = "cnt") -> Column:
    """64-bit sum of ``measure``."""
    return F.sum(F.col(measure).cast("bigint"))


def mean_from(total_col: Column, rows_col: Column) -> Column:
    """Unrounded mean from a 64-bit total and a row count, divided once as doubles."""
    return total_col.cast("double") / rows_col.cast("double")


def mean(measure: str = "cnt") -> Column:
    """Mean of ``measure`` per row: exact 64-bit sum divided once by the row count."""
    return mean_from(total(measure), F.count(measure))


def grouped_sum(df: DataFrame, keys: Sequence[str], measure: str = "cnt", alias: str = "total_cnt") -> DataFrame:
    """One row per key combination present, with the 64-bit sum of ``measure``."""
    return df.groupBy(*keys).agg(total(measure).alias(alias))


def grouped_mean(df: DataFrame, keys: Sequence[str], measure: str = "cnt", alias: str = "avg_cnt") -> DataFrame:
    """One row per key combination present, with the mean of ``measure`` per row."""
    return df.groupBy(*keys).agg(mean(measure).alias(alias))
