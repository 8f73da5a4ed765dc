"""The query catalogue: one ``(spark, tables_folder) -> DataFrame`` entry per query.

``tables_folder`` holds the input tables as ``<name>.parquet`` (see
``velotally.sources.tables``).  Jobs that write files put them in a fresh
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.functions import hour_of, temperature_band, weekday_of, wind_band
from velotally.operators.aggregate import grouped_sum, mean_from
from velotally.operators.latest import distinct_lines, latest_rows, latest_values
from velotally.operators.lines import drop_header_lines, positional_fields, read_fields, rows_where
from velotally.plans import current, forecast, history, jobs, observations, profiles, quality, ranges, shifts, specs, spells, weather
from velotally.plans.lines import line_report, quarantine_bad_lines
from velotally.plans.rollup import fine_grain
from velotally.sinks.tuple_text import read_numbered_lines, write_tuple_text
from velotally.sources import tables
from velotally.workspace import new_run_folder

LINE_ID = ("feed_id", "file_name", "line_no")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.hour_lines(spark, folder)


# --- column-level building blocks over the raw lines ---------------------------------


def _read_data_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_fields(drop_header_lines(_lines(spark, folder)))


def derive_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Hour-of-day label of each data line's timestamp text, verbatim and unpadded."""
    return _read_data_lines(spark, folder).select(*LINE_ID, "ts", "hour")


def derive_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month-of-year label of each data line's timestamp text, verbatim."""
    return _read_data_lines(spark, folder).select(*LINE_ID, "ts", "month")


def derive_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """English weekday of each data line's leading (leniently rolled) date."""
    return _read_data_lines(spark, folder).select(*LINE_ID, "ts", "weekday")


def decode_season(spark: SparkSession, folder: str) -> DataFrame:
    """Season name of each data line's season code; null for unknown codes."""
    return _read_data_lines(spark, folder).select(*LINE_ID, "season_text", "season")


def cast_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rental count field of each data line as a strict 32-bit integer."""
    return _read_data_lines(spark, folder).select(*LINE_ID, "cnt_text", "cnt")


def cast_measurements(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature and wind speed fields of each data line as doubles under decimal syntax."""
    return _read_data_lines(spark, folder).select(*LINE_ID, "temperature", "wind_speed")


def filter_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line that is not a header, wherever headers occur."""
    return drop_header_lines(_lines(spark, folder))


def project_positional_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten comma-separated fields of each data line, as text."""
    return positional_fields(drop_header_lines(_lines(spark, folder)))


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every data line some report rejects, with the rejecting reports."""
    return quarantine_bad_lines(_lines(spark, folder))


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line table with landing duplicates removed: one row per file and line."""
    return distinct_lines(_lines(spark, folder))


# --- column-level building blocks over typed observations ----------------------------


def band_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Temperature band of every observation."""
    obs = tables.hour_obs(spark, folder)
    return obs.select("feed_id", "ts", "loaded_at", "t1", temperature_band(F.col("t1")).alias("temperature_band"))


def band_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Wind band of every observation."""
    obs = tables.hour_obs(spark, folder)
    return obs.select("feed_id", "ts", "loaded_at", "wind_speed", wind_band(F.col("wind_speed")).alias("wind_band"))


def grouped_sum_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of the rental count per weekend flag."""
    return observations.grouped_sum_by_weekend(tables.hour_obs(spark, folder))


def grouped_mean_query(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rental count per row for each (weekend, holiday) flag pair."""
    return observations.grouped_mean_by_weekend_holiday(tables.hour_obs(spark, folder))


# --- reports over the typed observation table -----------------------------------------


def total_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Total rentals per hour of day, ascending by hour."""
    return observations.total_by_hour(tables.hour_obs(spark, folder))


def avg_by_hour_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rentals per row for each hour and temperature band."""
    return observations.avg_by_hour_temperature(tables.hour_obs(spark, folder))


def avg_by_hour_wind(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rentals per row for each hour and wind band."""
    return observations.avg_by_hour_wind(tables.hour_obs(spark, folder))


def avg_by_weekday_holiday(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rentals per row for each weekday and holiday flag."""
    return observations.avg_by_weekday_holiday(tables.hour_obs(spark, folder))


def avg_by_weekday_season(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rentals per row for each weekday and season."""
    return observations.avg_by_weekday_season(tables.hour_obs(spark, folder))


def avg_by_month_weekend(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rentals per row for each month of year and weekend flag."""
    return observations.avg_by_month_weekend(tables.hour_obs(spark, folder))


def all_reports(spark: SparkSession, folder: str) -> DataFrame:
    """All six typed reports from one scan, as one union of rows."""
    return observations.all_reports(tables.hour_obs(spark, folder))


def latest_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The most recently loaded observation per feed and hour."""
    return latest_rows(tables.hour_obs(spark, folder))


def total_by_hour_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Total rentals per hour of day counting each feed and hour once, at its latest count."""
    latest = latest_values(tables.hour_obs(spark, folder), "cnt")
    return grouped_sum(latest.select(hour_of(F.col("ts")).alias("hour"), "cnt"), ["hour"]).orderBy("hour")


def total_by_city_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Total rentals per city and hour of day.

    Observations are first summed per (feed, hour), so the join with the
    feed table sees at most 24 rows per feed however many hours a feed
    reports, and a hot feed cannot skew it.  Spark broadcasts the feed side
    only when its measured size is under the broadcast threshold and
    shuffles both sides otherwise.
    """
    obs = tables.hour_obs(spark, folder)
    per_feed = grouped_sum(obs.select("feed_id", hour_of(F.col("ts")).alias("hour"), "cnt"), ["feed_id", "hour"])
    cities = tables.feeds(spark, folder).select("feed_id", "city")
    joined = per_feed.join(cities, "feed_id", "left")
    return grouped_sum(joined, ["city", "hour"], measure="total_cnt")


def avg_by_city_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rentals per observation row for each city and weekday.

    Sums and row counts are taken per (feed, weekday) first, so the feed
    lookup joins at most seven rows per feed; the mean is divided once at
    the end from the combined totals.
    """
    obs = tables.hour_obs(spark, folder)
    per_feed = fine_grain(obs.select("feed_id", weekday_of(F.col("ts")).alias("weekday"), "cnt"), ["feed_id", "weekday"])
    cities = tables.feeds(spark, folder).select("feed_id", "city")
    joined = per_feed.join(cities, "feed_id", "left")
    totals = joined.groupBy("city", "weekday").agg(F.sum("total_cnt").alias("total_cnt"), F.sum("rows").alias("rows"))
    return totals.select("city", "weekday", mean_from(F.col("total_cnt"), F.col("rows")).alias("avg_cnt"))


def total_by_hour_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Total rentals per hour text over the accepted raw lines and the typed observations together."""
    parsed = _read_data_lines(spark, folder)
    from_lines = rows_where(parsed, F.col("hour").isNotNull() & F.col("cnt").isNotNull(), ["hour", "cnt"])
    from_obs = tables.hour_obs(spark, folder).select(hour_of(F.col("ts")).alias("hour"), "cnt")
    return grouped_sum(from_lines.unionByName(from_obs), ["hour"]).orderBy("hour")


# --- jobs over the raw lines ---------------------------------------------------------


def _report_job(spark: SparkSession, folder: str, spec: specs.ReportSpec) -> DataFrame:
    run = new_run_folder(spark, spec.job_name)
    return jobs.run_report_job(
        spark, _lines(spark, folder), spec, f"{run}/{spec.name}", f"{run}/quarantine"
    )


def total_by_hour_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write total rentals per hour of day from the CSV lines, ascending by hour."""
    return _report_job(spark, folder, specs.TOTAL_BY_HOUR)


def avg_by_hour_temperature_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write mean rentals per line for each hour and temperature band from the CSV lines."""
    return _report_job(spark, folder, specs.AVG_BY_HOUR_TEMPERATURE)


def avg_by_hour_wind_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write mean rentals per line for each hour and wind band from the CSV lines."""
    return _report_job(spark, folder, specs.AVG_BY_HOUR_WIND)


def avg_by_weekday_holiday_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write mean rentals per line for each weekday and holiday flag from the CSV lines."""
    return _report_job(spark, folder, specs.AVG_BY_WEEKDAY_HOLIDAY)


def avg_by_weekday_season_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write mean rentals per line for each weekday and season from the CSV lines."""
    return _report_job(spark, folder, specs.AVG_BY_WEEKDAY_SEASON)


def avg_by_month_weekend_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write mean rentals per line for each month and weekend flag from the CSV lines."""
    return _report_job(spark, folder, specs.AVG_BY_MONTH_WEEKEND)


def all_reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write all six reports and one shared quarantine from one reading of the CSV lines."""
    run = new_run_folder(spark, "all_reports_job")
    outputs = {spec.name: f"{run}/{spec.name}" for spec in specs.ALL_REPORTS}
    return jobs.run_all_reports_job(spark, _lines(spark, folder), outputs, f"{run}/quarantine")


def land_lines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Land the CSV lines as a typed table keyed by file and line, quarantining unreadable ones."""
    run = new_run_folder(spark, "land_lines_job")
    return jobs.land_lines(spark, _lines(spark, folder), run)


def line_total_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Total rentals per hour from the CSV lines, without writing files."""
    return line_report(_lines(spark, folder), specs.TOTAL_BY_HOUR)


# --- sink round trip -----------------------------------------------------------------


def sink_tuple_text(spark: SparkSession, folder: str) -> DataFrame:
    """Write total_by_hour as one tuple-text file and read it back with line numbers."""
    path = f"{new_run_folder(spark, 'sink_tuple_text')}/total_by_hour"
    report = grouped_sum(observations.report_dimensions(tables.hour_obs(spark, folder)), ["hour"])
    write_tuple_text(report, ["hour"], "total_cnt", path)
    return read_numbered_lines(spark, path)


# --- data quality and top hours -------------------------------------------------------


def reexport_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed hours delivered more than once whose counts disagree."""
    return quality.reexport_conflicts(_lines(spark, folder))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that sit in a later month's export file than their own month."""
    return quality.late_lines(_lines(spark, folder))


def peak_hour_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest hour of day per city over the typed observations."""
    return quality.peak_hour_by_city(total_by_city_hour(spark, folder))


def feed_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Hours each feed reported, and hours missing inside its span, over the typed observations."""
    return quality.feed_coverage(tables.hour_obs(spark, folder))


# --- current hours over both deliveries -----------------------------------------------


def _sources(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return _lines(spark, folder), tables.exports(spark, folder), tables.hour_obs(spark, folder)


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return current.station_hours(current.current_hours(*_sources(spark, folder)))


def resolved_citywide_hours(spark: SparkSession, folder: str) -> DataFrame:
    """One count per citywide hour, from the latest export that holds it."""
    lines = _lines(spark, folder).where(F.col("feed_id") == current.CITYWIDE_FEED)
    return current.exported_hours(lines, tables.exports(spark, folder)).select("ts", "cnt", "file_name", "exported_at")


def current_hours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current count of every feed and hour as one table, and the lines that do not count."""
    run = new_run_folder(spark, "current_hours")
    return current.write_current_hours(spark, *_sources(spark, folder), f"{run}/hours", f"{run}/quarantine")


def weekly_growth_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly rentals per city against the same stations' same hours a week before."""
    return current.weekly_growth_by_city(_stations(spark, folder), tables.feeds(spark, folder))


def forecast_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Forecasts of the latest fifth of every station's hours; their squared errors are written beside them."""
    run = new_run_folder(spark, "forecast")
    current.split_latest_fifth(_stations(spark, folder)).write.parquet(f"{run}/hours")
    forecast.forecast_hours(spark.read.parquet(f"{run}/hours")).write.parquet(f"{run}/forecast")
    made = spark.read.parquet(f"{run}/forecast")
    forecast.squared_errors(made).write.json(f"{run}/errors")
    return made.drop("feed_mean")


def _hours(spark: SparkSession, folder: str) -> DataFrame:
    return current.current_hours(*_sources(spark, folder))


def _stored(frame: DataFrame, path: str) -> DataFrame:
    """``frame`` written and read again, for work that reads it several times."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def outage_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed's runs of missing hours and of zero counts."""
    return spells.outage_spells(_hours(spark, folder))


def monthly_totals_as_known_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of every count, and each month's total as read at the start of every later month."""
    run = new_run_folder(spark, "monthly_totals")
    return history.write_monthly_totals(spark, *_sources(spark, folder), f"{run}/history", f"{run}/totals")


def filled_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Current hours with missing weather taken from the same city's latest reading up to that hour."""
    run = new_run_folder(spark, "filled_weather")
    return weather.filled_weather(_stored(_hours(spark, folder), f"{run}/hours"), tables.feeds(spark, folder))


def weather_effect_on_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals per temperature and wind band against those of the same stations' like hours."""
    return weather.weather_effect(_stations(spark, folder))


def group_feeds_by_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Stations in four groups by when in the day they are used."""
    run = new_run_folder(spark, "day_profiles")
    return profiles.group_profiles(_stored(profiles.day_profiles(_stations(spark, folder)), f"{run}/profiles"))


def typical_range_by_feed_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's usual range of rentals per hour of day, from summaries of its loads."""
    store = f"{new_run_folder(spark, 'typical_ranges')}/summaries"
    ranges.add_loads(tables.hour_obs(spark, folder), store)
    return ranges.typical_ranges(spark, store)


def demand_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """The weeks in which a station's share of citywide demand changed for good."""
    run = new_run_folder(spark, "demand_shifts")
    return shifts.demand_shifts(_stored(_hours(spark, folder).select("feed_id", "ts", "cnt"), f"{run}/hours"))
