"""Duplicate and restatement resolution.

Observations may be loaded twice (identical rows) or restated later with a
corrected count; the row with the greatest ``loaded_at`` per key is current.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OBSERVATION_KEY = ("feed_id", "ts")


def latest_rows(df: DataFrame, keys: Sequence[str] = OBSERVATION_KEY, order_by: str = "loaded_at") -> DataFrame:
    """One row per ``keys``: the one with the greatest ``order_by``.

    A row_number window; Spark places a partial per-key limit before the
    shuffle, so repeated keys are thinned out in the map tasks.
    """
    window = Window.partitionBy(*keys).orderBy(F.col(order_by).desc())
    return df.withColumn("_recency", F.row_number().over(window)).filter(F.col("_recency") == 1).drop("_recency")


def latest_values(df: DataFrame, value: str, keys: Sequence[str] = OBSERVATION_KEY, order_by: str = "loaded_at") -> DataFrame:
    """``keys`` plus the ``value`` of the latest row per key, as a hash aggregate.

    Cheaper than ``latest_rows`` when only one column is needed: ``max_by``
    keeps fixed-width buffers, so it aggregates partially before the shuffle.
    """
    return df.groupBy(*keys).agg(F.max_by(F.col(value), F.col(order_by)).alias(value))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)`` of a line table.

    Rows that share file and line number are identical, so a distinct over
    all four columns keeps exactly one of each.  Equal text in different files stays.
    Rows are dealt out first: few are copies, so gathering them before the shuffle
    would hold whole splits in memory and drop next to nothing.
    """
    columns = ["feed_id", "file_name", "line_no", "line"]
    return lines.select(*columns).repartition(*columns).distinct()
