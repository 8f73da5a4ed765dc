"""Folders of plain or compressed text files as lines.

Hadoop's line reader splits plain files across tasks and decodes compressed
files by their suffix (``.gz``, ``.bz2``, ...; a gzip file is one task).
Line terminators are ``\\n``, ``\\r\\n`` or ``\\r``; nothing else is trimmed,
parsed or dropped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def split_paths(paths: str) -> list[str]:
    """The inputs of a comma-separated argument; commas inside braces belong to a pattern."""
    return [p for p in re.split(r",(?![^{}]*\})", paths) if p]


def read_text_lines(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """One row per line (column ``line``) of every file under ``paths``, subfolders included."""
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    return reader.text(paths if isinstance(paths, str) else list(paths)).withColumnRenamed("value", "line")


def lines_from_text_files(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> DataFrame:
    """Text files in the shape of the line table, for the report jobs.

    ``file_name`` is the file's path; ``feed_id`` and ``line_no`` are null
    because a split text file carries no line numbers.
    """
    lines = read_text_lines(spark, paths, recursive)
    return lines.select(
        F.lit(None).cast("bigint").alias("feed_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.lit(None).cast("int").alias("line_no"),
        F.col("line"),
    )
