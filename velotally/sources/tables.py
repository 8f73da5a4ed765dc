"""The input tables, one Parquet dataset per table inside a folder.

* ``hour_lines``: raw CSV export lines (``feed_id, file_name, line_no, line``).
* ``hour_obs``: typed hourly observations of table-delivering feeds.
* ``exports``: when each export file was made (``feed_id, file_name, exported_at``).
* ``feeds``: one row per feed (``feed_id`` unique, ``city`` may be null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def hour_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hour_lines")


def hour_obs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hour_obs")


def exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "exports")


def feeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feeds")
