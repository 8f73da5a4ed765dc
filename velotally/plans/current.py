"""One current count per feed and hour, from re-exported files and typed observations.

Exports overlap: an hour can stand in several files, and the latest export that
holds it is right.  Feeds delivered as tables restate rows instead.  The reports
here count each hour once, whichever way it came.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velotally.functions import parse_decimal
from velotally.functions.calendar import date_parts
from velotally.operators.latest import OBSERVATION_KEY, latest_rows
from velotally.operators.lines import drop_header_lines, read_fields, rows_where
from velotally.workspace import refuse_existing

# The feed whose counts are totals over all stations.
CITYWIDE_FEED = 100

MEASURES = ("t1", "t2", "hum", "wind_speed", "weather_code", "is_holiday", "is_weekend", "season")

# A date, one space and an hour in digits; what follows the hour is ignored.
HOUR_AFTER_DATE = r"^[0-9]+-[0-9]+-[0-9]+ ([0-9]+)(?:[: ]|$)"


def clock_hour(ts_text: Column) -> Column:
    """The wall-clock hour at the start of ``ts_text``, null unless date and hour exist (years 1 to 9999)."""
    year, month, day = (part.try_cast("int") for part in date_parts(ts_text))
    hour = F.regexp_extract(ts_text, HOUR_AFTER_DATE, 1).try_cast("int")
    return F.when(year.between(1, 9999), F.try_make_timestamp_ntz(year, month, day, hour, F.lit(0), F.lit(0)))


def _read_hours(lines: DataFrame) -> DataFrame:
    """Data lines with ``at``, their hour; null where a line has no readable hour or count."""
    parsed = read_fields(drop_header_lines(lines)).withColumnRenamed("temperature", "t1")
    flags = {name: parse_decimal(F.col(name)) for name in ("is_holiday", "is_weekend")}
    return parsed.withColumns(flags | {"season": F.col("season_code"), "at": F.when(F.col("cnt").isNotNull(), clock_hour(F.col("ts")))})


def dated_hours(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """Every export line with a readable hour ``ts`` and count, and the time its file was exported."""
    hours = rows_where(_read_hours(lines), F.col("at").isNotNull(), ["feed_id", "at", "cnt", *MEASURES, "file_name", "line_no"])
    return hours.withColumnRenamed("at", "ts").join(exports.select("file_name", "exported_at").distinct(), "file_name", "left")


def exported_hours(lines: DataFrame, exports: DataFrame) -> DataFrame:
    """One row per feed and hour of the export lines, from the latest export that holds it.

    Of files exported at the same time the greatest name wins, then the last line.
    Rows are dealt out by key before they are sorted, so no task sorts a whole split.
    """
    versions = dated_hours(lines, exports).withColumn("_version", F.struct("exported_at", "file_name", "line_no")).repartition(*OBSERVATION_KEY)
    return latest_rows(versions, order_by="_version").drop("_version")


def uncounted_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line`` of the data lines without a readable hour or count, copies once."""
    return rows_where(_read_hours(lines), F.col("at").isNull(), ["file_name", "line_no", "line"]).distinct()


def current_hours(lines: DataFrame, exports: DataFrame, observations: DataFrame) -> DataFrame:
    """One row per feed and hour over both deliveries; a typed observation replaces an export line."""
    columns = [*OBSERVATION_KEY, "cnt", *MEASURES]
    observed = latest_rows(observations).select(*columns)
    exported = exported_hours(lines, exports).select(*columns)
    return observed.unionByName(exported.join(observed.select(*OBSERVATION_KEY), list(OBSERVATION_KEY), "left_anti"))


def write_current_hours(
    spark: SparkSession, lines: DataFrame, exports: DataFrame, observations: DataFrame, output_dir: str, quarantine_dir: str
) -> DataFrame:
    """Write ``current_hours`` as a Parquet table sorted by key within files, and the uncounted lines; returns the table."""
    refuse_existing(spark, [output_dir, quarantine_dir])
    current = current_hours(lines, exports, observations)
    current.sortWithinPartitions(*OBSERVATION_KEY).write.parquet(output_dir)
    uncounted_lines(lines).write.parquet(quarantine_dir)
    return spark.read.schema(current.schema).parquet(output_dir)


def station_hours(current: DataFrame) -> DataFrame:
    """Current hours without the citywide feed, which repeats the stations' rentals."""
    return current.where(F.col("feed_id") != CITYWIDE_FEED)


def weekly_growth_by_city(stations: DataFrame, feeds: DataFrame) -> DataFrame:
    """Rentals per city and week against the same feeds' same hours a week before.

    Each row is sent to its own hour and to the hour a week later, where it is the
    earlier count; hours that receive both are compared.  That takes one shuffle
    of small rows and reads the stations once.
    """
    week = F.expr("INTERVAL 7 DAYS")
    nothing = F.lit(None).cast("int")
    own = F.struct(F.col("ts").alias("at"), F.col("cnt").alias("now"), nothing.alias("before"))
    later = F.struct((F.col("ts") + week).alias("at"), nothing.alias("now"), F.col("cnt").alias("before"))
    slots = stations.select("feed_id", F.explode(F.array(own, later)).alias("slot")).select("feed_id", "slot.*")
    matched = slots.groupBy("feed_id", "at").agg(F.max("now").alias("now"), F.max("before").alias("before")).where(
        F.col("now").isNotNull() & F.col("before").isNotNull()
    )
    day = F.to_date("at")
    sums = {"matched_hours": F.count("*"), "cnt": F.sum("now"), "week_before_cnt": F.sum("before")}
    per_feed = matched.groupBy("feed_id", F.date_sub(day, F.weekday(day)).alias("week_start")).agg(*[v.alias(k) for k, v in sums.items()])
    per_city = per_feed.join(feeds.select("feed_id", "city"), "feed_id", "left").groupBy("city", "week_start").agg(
        *[F.sum(name).alias(name) for name in sums]
    )
    return per_city.withColumn("ratio", F.when(F.col("week_before_cnt") != 0, F.col("cnt") / F.col("week_before_cnt")))


def split_latest_fifth(stations: DataFrame) -> DataFrame:
    """Adds ``held_out``: whether a row is in the latest fifth of its feed's hours.

    A feed has one row per hour, so a window over a feed stays small.
    """
    feed = Window.partitionBy("feed_id")
    return stations.withColumn("held_out", 5 * F.row_number().over(feed.orderBy("ts")) > 4 * F.count("*").over(feed))
