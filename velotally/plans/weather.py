"""Weather beside the counts: gaps filled from the same city, and what weather does to demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotally.functions import temperature_band, wind_band

READINGS = ("t1", "t2", "hum", "wind_speed", "weather_code")

#: The bands that are compared, by kind of weather.
BANDS = {"temperature": ("cold", "normal", "warm"), "wind": ("no_wind", "windy", "very_windy")}

#: Rows that agree in these differ in little but the weather.
ALIKE = ("feed_id", "month", "hour", "is_weekend", "is_holiday")


def filled_weather(hours: DataFrame, feeds: DataFrame) -> DataFrame:
    """``hours`` with missing readings taken from the latest earlier or same hour of the feed's city.

    A reading is missing when it is null or NaN; each is filled on its own, from the
    smallest feed_id that has it in that hour.  Feeds without a city use only their
    own rows.  The rows are first reduced to one per city and hour, which does not
    grow with the number of feeds; only that table is carried forward in time, so a
    city with most of the feeds costs no more than any other.
    """
    place = F.coalesce(F.concat(F.lit("city "), "city"), F.concat(F.lit("feed "), F.col("feed_id").cast("string")))
    placed = hours.join(feeds.select("feed_id", "city"), "feed_id", "left").select(
        "feed_id", "ts", "cnt", place.alias("place"), *[F.when(~F.isnan(name), F.col(name)).alias(name) for name in READINGS]
    )
    read = placed.groupBy("place", "ts").agg(*[F.min_by(name, F.when(F.col(name).isNotNull(), F.col("feed_id"))).alias(name) for name in READINGS])
    so_far = Window.partitionBy("place").orderBy("ts")
    known = read.select("place", "ts", *[F.last(name, ignorenulls=True).over(so_far).alias(f"known_{name}") for name in READINGS])
    return placed.join(known, ["place", "ts"]).select("feed_id", "ts", "cnt", *[F.coalesce(name, f"known_{name}").alias(name) for name in READINGS])


def weather_effect(stations: DataFrame) -> DataFrame:
    """``weather, band, row_count, cnt, expected_cnt, ratio``: rentals per band against those of like hours.

    Hours are alike when station, month, hour of day and flags agree.  A band is
    expected to have the mean count of the like hours over all bands; groups seen in
    one band only say nothing and are left out.  One aggregation by these keys holds
    all bands side by side.
    """
    keyed = stations.select(
        "feed_id", F.trunc("ts", "MM").alias("month"), F.hour("ts").alias("hour"), "is_weekend", "is_holiday", "cnt",
        temperature_band(F.col("t1")).alias("temperature"), wind_band(F.col("wind_speed")).alias("wind"),
    )
    sums = []
    for weather, bands in BANDS.items():
        for band in bands:
            inside = F.col(weather) == band
            sums += [F.count_if(inside).alias(f"{band}_rows"), F.sum(F.when(inside, F.col("cnt")).otherwise(0)).alias(f"{band}_cnt")]
    groups = keyed.groupBy(*ALIKE).agg(*sums)
    compared = []
    for weather, bands in BANDS.items():
        rows, cnt = (sum((F.col(f"{band}_{of}") for band in bands), F.lit(0)) for of in ("rows", "cnt"))
        for band in bands:
            own = F.col(f"{band}_rows")
            compared.append(
                F.when((own > 0) & (own < rows), F.struct(
                    F.lit(weather).alias("weather"), F.lit(band).alias("band"), own.alias("rows"),
                    F.col(f"{band}_cnt").alias("cnt"), (own * cnt / rows).alias("expected"),
                ))
            )
    found = groups.select(F.explode(F.array_compact(F.array(*compared))).alias("of")).groupBy("of.weather", "of.band").agg(
        F.sum("of.rows").alias("row_count"), F.sum("of.cnt").alias("cnt"), F.sum("of.expected").alias("expected_cnt")
    )
    return found.withColumn("ratio", F.when(F.col("expected_cnt") != 0, F.col("cnt") / F.col("expected_cnt")))
