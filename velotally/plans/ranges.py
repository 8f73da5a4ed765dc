"""The usual range of rentals per station and hour of day, from stored summaries of each load.

A load is the rows that were loaded on one date.  It is summarised once, as a
quantile sketch per feed and hour; sketches merge, so later questions read the
summaries and never the rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.functions import hour_of

#: Values a sketch keeps at its top level: fewer rows are kept exactly, more within 0.3 % of rank.
SKETCH_SIZE = 1000

PERCENTILES = {"low_cnt": 0.05, "median_cnt": 0.5, "high_cnt": 0.95}


def add_loads(observations: DataFrame, store_dir: str) -> None:
    """Append a summary per load, feed and hour of day of ``observations``, which must hold whole loads.

    A load that is already stored may be added again, also with corrections: the
    summaries written last count.
    """
    rows = observations.select(F.to_date("loaded_at").alias("load"), "feed_id", hour_of(F.col("ts")).alias("hour"), "cnt")
    summaries = rows.groupBy("load", "feed_id", "hour").agg(
        F.count("*").alias("row_count"), F.kll_sketch_agg_bigint(F.col("cnt").cast("long"), F.lit(SKETCH_SIZE)).alias("sketch")
    )
    summaries.withColumn("written", F.lit(time.time_ns())).write.mode("append").parquet(store_dir)


def typical_ranges(spark: SparkSession, store_dir: str) -> DataFrame:
    """``feed_id, hour, row_count, low_cnt, median_cnt, high_cnt`` over all stored loads.

    The counts are the 5th, 50th and 95th percentile, off by less than one
    percentage point of rank.
    """
    stored = spark.read.parquet(store_dir)
    last = stored.groupBy("load").agg(F.max("written").alias("written"))
    merged = stored.join(last, ["load", "written"]).groupBy("feed_id", "hour").agg(
        F.sum("row_count").alias("row_count"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    return merged.select("feed_id", "hour", "row_count", *[F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)).alias(n) for n, p in PERCENTILES.items()])
