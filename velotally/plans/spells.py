"""Runs of missing hours and of zero counts: silent feeds and stuck counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotally.functions.calendar import hours_between

def outage_spells(hours: DataFrame) -> DataFrame:
    """``feed_id, state, first_hour, last_hour, hours`` per unbroken run of hours in one state.

    ``hours`` has one row per feed and hour.  An hour between a feed's first and
    last row is ``missing`` when it has no row and ``zero`` when its count is 0.
    Each row knows the gap before it, so missing hours are never made as rows; one
    shuffle and one sort by feed and hour do all the work.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    by_hour = Window.partitionBy("feed_id").orderBy("ts")
    before = hours.select("feed_id", "ts", "cnt", F.lag("ts").over(by_hour).alias("last_ts"), F.lag("cnt").over(by_hour).alias("last_cnt"))
    gap = F.coalesce(F.col("last_ts") + hour < F.col("ts"), F.lit(False))
    zero = F.col("cnt") == 0
    goes_on = F.coalesce(zero & ~gap & (F.col("last_cnt") == 0), F.lit(False))
    missing_hours = F.when(gap, F.struct(F.lit("missing").alias("state"), (F.col("last_ts") + hour).alias("first"), (F.col("ts") - hour).alias("last")))
    zero_hour = F.when(zero, F.struct(F.lit("zero").alias("state"), F.col("ts").alias("first"), F.col("ts").alias("last")))
    numbered = before.withColumn("run", F.sum(F.when(goes_on, 0).otherwise(1)).over(by_hour))
    parts = numbered.select("feed_id", "run", F.explode(F.array_compact(F.array(missing_hours, zero_hour))).alias("part"))
    runs = parts.groupBy("feed_id", "part.state", "run").agg(F.min("part.first").alias("first_hour"), F.max("part.last").alias("last_hour"))
    return runs.select("feed_id", "state", "first_hour", "last_hour", (hours_between("first_hour", "last_hour") + 1).alias("hours"))
