"""Hourly demand learned from calendar and weather, tested on each feed's latest hours.

A forecast is the feed's mean count times factors for the time of the week and
the weather.  All factors are ratios of sums over the training rows, so learning
is a few aggregations whose results are small.  The rows are written once and read
for each of them; only the factors travel, except for those of single feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.workspace import new_run_folder

# Rows' worth of the pooled pattern that a feed's own pattern has to outweigh.
PRIOR_ROWS = 10

# Degrees per temperature step.
TEMPERATURE_STEP = 3


def _finite(value: Column) -> Column:
    return F.when(~F.isnan(value) & (F.abs(value) < 1e6), value)


def _factor(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Actual over expected count per ``keys``, drawn towards 1 where little is expected.

    Decimals add up to the same sum in any order, so equal training rows give equal factors.
    """
    expected = F.sum(F.col("expected").cast("decimal(28,9)")).cast("double")
    prior = PRIOR_ROWS * expected / F.count("expected")
    return rows.groupBy(*keys).agg(((F.sum("cnt") + prior) / (expected + prior)).alias(name))


def _apply(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with ``expected`` multiplied by the factor that their training rows show for ``keys``."""
    factor = _factor(rows.where("not held_out and expected > 0"), keys, "_factor")
    same = F.lit(True)
    renamed = factor.select("_factor", *[F.col(k).alias(f"_{k}") for k in keys])
    if "feed_id" not in keys:  # codes, flags and steps are few, however many rows there are
        renamed = F.broadcast(renamed)
    for k in keys:
        same = same & rows[k].eqNullSafe(renamed[f"_{k}"])
    joined = rows.join(renamed, same, "left")
    return joined.withColumn("expected", F.col("expected") * F.coalesce("_factor", F.lit(1.0))).drop("_factor", *[f"_{k}" for k in keys])


def forecast_hours(split: DataFrame) -> DataFrame:
    """``feed_id, ts, cnt, predicted_cnt, feed_mean`` of the held-out rows of ``split``.

    ``feed_mean`` is the feed's mean training count (of all training rows for a
    feed without any), the forecast to beat.  Missing or unreadable weather and
    flags are values of their own.  Needs a shared checkpoint folder.
    """
    training = split.where("not held_out")
    means = training.groupBy("feed_id").agg(F.avg("cnt").alias("_mean"))
    overall = training.agg(F.avg("cnt").alias("_overall"))
    rows = split.join(means, "feed_id", "left").join(F.broadcast(overall)).select(
        "feed_id", "ts", "cnt", "held_out",
        F.coalesce("_mean", "_overall", F.lit(0.0)).alias("feed_mean"),
        F.hour("ts").alias("hour"), _finite(F.col("is_weekend")).alias("weekend"), _finite(F.col("is_holiday")).alias("holiday"),
        F.floor(_finite(F.col("t1")) / TEMPERATURE_STEP).alias("temperature"), _finite(F.col("weather_code")).alias("weather"),
        _finite(F.col("season")).alias("season"),
    ).withColumn("expected", F.col("feed_mean"))
    run = new_run_folder(split.sparkSession, "forecast-rows")
    rows.write.parquet(run)
    rows = split.sparkSession.read.schema(rows.schema).parquet(run)
    for keys in (["hour", "weekend", "holiday"], ["temperature"], ["weather"], ["season"], ["feed_id", "hour", "weekend"]):
        rows = _apply(rows, keys)
    return rows.where("held_out").select("feed_id", "ts", "cnt", F.greatest("expected", F.lit(0.0)).alias("predicted_cnt"), "feed_mean")


def squared_errors(forecast: DataFrame) -> DataFrame:
    """One row: the summed squared error of the forecasts and of the feed means."""
    error = lambda name: F.sum(F.pow(F.col(name) - F.col("cnt"), 2))
    return forecast.agg(error("predicted_cnt").alias("forecast_error"), error("feed_mean").alias("mean_error"))
