"""Tuple-formatted text reports: ``(key,value)`` or ``((key1,key2),value)``.

A report is a few dozen rows, so it is written by a single task as exactly
one data file, sorted by its keys.  The aggregation before it stays fully
parallel; only the finished rows are brought into one partition.  Spark's
default save mode refuses an existing folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def tuple_lines(report: DataFrame, keys: Sequence[str], value: str) -> Column:
    """The tuple text of each report row; doubles are written like ``180.0``."""
    if len(keys) == 1:
        key_text = _text(F.col(keys[0]))
    else:
        key_text = F.concat(F.lit("("), F.concat_ws(",", *[_text(F.col(k)) for k in keys]), F.lit(")"))
    return F.concat(F.lit("("), key_text, F.lit(","), _text(F.col(value)), F.lit(")"))


def write_tuple_text(report: DataFrame, keys: Sequence[str], value: str, path: str) -> None:
    """Write ``report`` to ``path`` as one text file, ascending by ``keys``."""
    (
        report.repartition(1)
        .sortWithinPartitions(*keys)
        .select(tuple_lines(report, keys, value).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the text files under ``path`` with 1-based ``line_no`` in file order.

    Each file is read whole (reports are small), so positions are exact.
    """
    files = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), r"\n$", "")
    return (
        files.filter(F.length("value") > 0)
        .select(F.posexplode(F.split(body, "\n", -1)).alias("pos", "line"))
        .select((F.col("pos") + 1).cast("int").alias("line_no"), F.col("line"))
    )
