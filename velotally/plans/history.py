"""What was known when: every count with the times between which it was current.

An export line is known from its file's export on, a typed observation from its
load on.  The newest known one is current, but a typed observation is never
replaced by an export line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotally.operators.latest import OBSERVATION_KEY
from velotally.plans.current import dated_hours, station_hours
from velotally.workspace import refuse_existing


def count_history(lines: DataFrame, exports: DataFrame, observations: DataFrame) -> DataFrame:
    """``feed_id, ts, cnt, known_from, known_until`` of every count that was ever current.

    ``known_until`` is null for the current one.  A restatement of the same count
    starts no new row.  Lines of files without an export time are never known.
    All steps run in the one sort by feed, hour and time of knowledge.
    """
    exported = dated_hours(lines, exports).where(F.col("exported_at").isNotNull()).select(
        *OBSERVATION_KEY, "cnt", F.col("exported_at").alias("known_from"), F.lit(False).alias("observed"), "file_name", "line_no"
    )
    observed = observations.select(*OBSERVATION_KEY, "cnt", F.col("loaded_at").alias("known_from"), F.lit(True).alias("observed"))
    by_hour = Window.partitionBy(*OBSERVATION_KEY)
    in_order = by_hour.orderBy("known_from", "observed", "file_name", "line_no")
    following = F.lead("known_from").over(in_order)
    last_of_its_time = following.isNull() | (following > F.col("known_from"))
    outranked = F.max("observed").over(in_order) & ~F.col("observed")
    became_current = (
        exported.unionByName(observed, allowMissingColumns=True)
        .withColumn("_counts", last_of_its_time & ~outranked).where("_counts")
        .withColumn("_before", F.lag("cnt").over(in_order)).where("_before is null or _before != cnt")
    )
    return became_current.select(*OBSERVATION_KEY, "cnt", "known_from", F.lead("known_from").over(in_order).alias("known_until"))


def next_month_start(time: Column) -> Column:
    """The first start of a month that is not before ``time``, as a date."""
    month = F.trunc(time, "MM")
    return F.when(month.cast("timestamp_ntz") == time, month).otherwise(F.add_months(month, 1))


def monthly_totals(history: DataFrame, last_reading: Column) -> DataFrame:
    """``as_of, month, feed_hours, total_cnt``: each month's total as read at every month's start until ``last_reading``.

    A count adds itself at the first reading that knows it and takes itself away at
    the first that knows better.  So the history is summed once into a table of
    months by months, and only that is added up along the readings.
    """
    month = F.trunc("ts", "MM").alias("month")
    comes = F.struct(next_month_start(F.col("known_from")).alias("at"), F.lit(1).alias("rows"), F.col("cnt").cast("long").alias("cnt"))
    goes = F.when(
        F.col("known_until").isNotNull(),
        F.struct(next_month_start(F.col("known_until")).alias("at"), F.lit(-1).alias("rows"), (-F.col("cnt").cast("long")).alias("cnt")),
    )
    changes = history.select(month, F.explode(F.array_compact(F.array(comes, goes))).alias("change")).groupBy("month", "change.at").agg(
        F.sum("change.rows").alias("rows"), F.sum("change.cnt").alias("cnt")
    )
    readings = Window.partitionBy("month").orderBy("at")
    until = F.coalesce(F.add_months(F.lead("at").over(readings), -1), last_reading)
    known = changes.select("month", "at", until.alias("until"), F.sum("rows").over(readings).alias("feed_hours"), F.sum("cnt").over(readings).alias("total_cnt"))
    each = known.where("feed_hours > 0").select(F.explode(F.sequence("at", "until", F.expr("INTERVAL 1 MONTH"))).alias("as_of"), "*")
    return each.select(F.col("as_of").cast("timestamp_ntz").alias("as_of"), "month", "feed_hours", "total_cnt")


def write_monthly_totals(
    spark: SparkSession, lines: DataFrame, exports: DataFrame, observations: DataFrame, history_dir: str, totals_dir: str
) -> DataFrame:
    """Write the history of all feeds, and from it the stations' monthly totals as known; returns the totals."""
    refuse_existing(spark, [history_dir, totals_dir])
    count_history(lines, exports, observations).write.parquet(history_dir)
    times = exports.select(F.col("exported_at").alias("at")).unionByName(observations.select(F.col("loaded_at").alias("at")))
    last = times.agg(next_month_start(F.max("at"))).first()[0]
    totals = monthly_totals(station_hours(spark.read.parquet(history_dir)), F.lit(last).cast("date"))
    totals.write.parquet(totals_dir)
    return spark.read.schema(totals.schema).parquet(totals_dir)
