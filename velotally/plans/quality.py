"""Data-quality reports over the raw lines and a top-hour report per city.

* ``reexport_conflicts``: hours delivered in several lines (re-exports of
  overlapping ranges, late rows, landing duplicates) whose counts disagree.
* ``late_lines``: lines of a monthly export file whose timestamp belongs to
  an earlier month.
* ``peak_hour_by_city``: the busiest hour of day in each city.
* ``feed_coverage``: per feed, the span of hours reported and how many hours
  inside it are missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotally.functions.calendar import hours_between
from velotally.operators.lines import drop_header_lines, read_fields, rows_where

# The month of a monthly export file: ``<feed_code>/<yyyy-mm>.csv``.
FILE_MONTH = r"/([0-9]{4}-[0-9]{2})\.csv$"

# A timestamp text starting with a four-digit year and two-digit month.
TS_MONTH = r"^[0-9]{4}-[0-9]{2}-"


def readable_lines(lines: DataFrame) -> DataFrame:
    """Data lines the hour report can read: ``feed_id, file_name, line_no, ts, hour, cnt``."""
    parsed = read_fields(drop_header_lines(lines))
    readable = F.col("hour").isNotNull() & F.col("cnt").isNotNull()
    return rows_where(parsed, readable, ("feed_id", "file_name", "line_no", "ts", "hour", "cnt"))


def reexport_conflicts(lines: DataFrame) -> DataFrame:
    """Feed hours whose readable lines carry different counts; ``7:00`` and ``07:00`` are one hour.

    ``n_lines`` lines deliver the hour; ``min_cnt`` and ``max_cnt`` bound the
    disagreement.  One hash aggregate keyed by (feed, hour), with fixed-width
    buffers: a feed's copies of an hour are combined in the map tasks before
    the single shuffle.
    """
    readable = readable_lines(lines)
    padded = F.regexp_replace("ts", r"^(\S+) (\d:)", "$1 0$2")
    per_hour = readable.groupBy("feed_id", padded.alias("ts")).agg(
        F.count("*").alias("n_lines"),
        F.min("cnt").alias("min_cnt"),
        F.max("cnt").alias("max_cnt"),
    )
    return per_hour.filter(F.col("min_cnt") != F.col("max_cnt"))


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines of monthly export files whose timestamp month is before the file's month.

    Narrow: no shuffle.  Files not named by month (re-exports) are skipped.
    """
    data = drop_header_lines(lines)
    ts = F.split_part(F.col("line"), F.lit(","), F.lit(1))
    with_months = data.select(
        "feed_id",
        "file_name",
        "line_no",
        ts.alias("ts"),
        F.regexp_extract(F.col("file_name"), FILE_MONTH, 1).alias("file_month"),
    )
    line_month = F.substring(F.col("ts"), 1, 7)
    is_late = (
        (F.col("file_month") != "")
        & F.col("ts").rlike(TS_MONTH)
        & (line_month < F.col("file_month"))
    )
    return with_months.filter(is_late).select("*", line_month.alias("line_month"))


def peak_hour_by_city(city_hour_totals: DataFrame) -> DataFrame:
    """For each city (null city included), the hour with the highest total; ties go to the earlier hour.

    The input holds at most 24 rows per city, so the window is small.
    """
    ranked = Window.partitionBy("city").orderBy(F.col("total_cnt").desc(), F.col("hour"))
    return (
        city_hour_totals.withColumn("_rank", F.row_number().over(ranked))
        .filter(F.col("_rank") == 1)
        .drop("_rank")
    )


def feed_coverage(obs: DataFrame) -> DataFrame:
    """Per feed: first and last hour, distinct hours, hours missing in between, rows.

    ``missing_hours`` counts the whole hours between ``first_ts`` and
    ``last_ts`` (both included) with no observation.  Rows are first reduced
    to one per (feed, hour), so a feed's duplicates and restatements are
    combined in the map tasks before either shuffle.
    """
    per_hour = obs.groupBy("feed_id", "ts").agg(F.count("*").alias("rows"))
    per_feed = per_hour.groupBy("feed_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("n_hours"),
        F.sum("rows").alias("n_rows"),
    )
    span = hours_between("first_ts", "last_ts") + 1
    return per_feed.select(
        "feed_id", "first_ts", "last_ts", "n_hours", (span - F.col("n_hours")).alias("missing_hours"), "n_rows"
    )
