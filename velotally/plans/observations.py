"""The six reports over the typed observation table (``hour_obs``).

Observations carry a wall-clock ``ts`` (timestamp_ntz), an integer ``cnt``,
weather measurements and stored flags.  Calendar keys come from ``ts`` with
no time-zone shift; holiday, weekend and season come from their columns and
are never derived from the date.  Every row counts, duplicates included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotally.functions import hour_of, month_of, season_name, temperature_band, weekday_of, wind_band
from velotally.operators.aggregate import grouped_mean, grouped_sum
from velotally.plans import specs
from velotally.plans.rollup import fine_grain, report_keys, union_rows


def report_dimensions(obs: DataFrame) -> DataFrame:
    """Report keys of each observation next to its count.

    ``season`` fails the job on a code outside the four seasons, rather than
    forming a group; Catalyst prunes that check from reports that do not
    read the season.
    """
    season = F.coalesce(
        season_name(F.col("season")),
        F.raise_error(F.concat(F.lit("unknown season code: "), F.col("season").cast("string"))),
    )
    return obs.select(
        hour_of(F.col("ts")).alias("hour"),
        month_of(F.col("ts")).alias("month"),
        weekday_of(F.col("ts")).alias("weekday"),
        temperature_band(F.col("t1")).alias("temperature_band"),
        wind_band(F.col("wind_speed")).alias("wind_band"),
        F.col("is_holiday"),
        F.col("is_weekend"),
        season.alias("season"),
        F.col("cnt"),
    )


def run_report(obs: DataFrame, spec: specs.ReportSpec) -> DataFrame:
    """One report over typed observations; the total report is ascending by hour."""
    dims = report_dimensions(obs)
    if spec.measure == "sum":
        return grouped_sum(dims, spec.keys).orderBy(*spec.keys)
    return grouped_mean(dims, spec.keys)


def total_by_hour(obs: DataFrame) -> DataFrame:
    """Total rentals per two-digit hour of day, ascending by hour."""
    return run_report(obs, specs.TOTAL_BY_HOUR)


def avg_by_hour_temperature(obs: DataFrame) -> DataFrame:
    """Mean rentals per row for each hour and temperature band (null t1 is its own group)."""
    return run_report(obs, specs.AVG_BY_HOUR_TEMPERATURE)


def avg_by_hour_wind(obs: DataFrame) -> DataFrame:
    """Mean rentals per row for each hour and wind band (null wind is its own group)."""
    return run_report(obs, specs.AVG_BY_HOUR_WIND)


def avg_by_weekday_holiday(obs: DataFrame) -> DataFrame:
    """Mean rentals per row for each weekday and stored holiday flag."""
    return run_report(obs, specs.AVG_BY_WEEKDAY_HOLIDAY)


def avg_by_weekday_season(obs: DataFrame) -> DataFrame:
    """Mean rentals per row for each weekday and season name; an unknown season code fails the job."""
    return run_report(obs, specs.AVG_BY_WEEKDAY_SEASON)


def avg_by_month_weekend(obs: DataFrame) -> DataFrame:
    """Mean rentals per row for each two-digit month (years pooled) and stored weekend flag."""
    return run_report(obs, specs.AVG_BY_MONTH_WEEKEND)


def grouped_sum_by_weekend(obs: DataFrame) -> DataFrame:
    """The sum aggregation on its own: 64-bit total of cnt per weekend flag."""
    return grouped_sum(obs, ["is_weekend"])


def grouped_mean_by_weekend_holiday(obs: DataFrame) -> DataFrame:
    """The mean aggregation on its own: mean cnt per (weekend, holiday) flag pair."""
    return grouped_mean(obs, ["is_weekend", "is_holiday"])


def all_reports(obs: DataFrame) -> DataFrame:
    """All six reports from one scan, as one union of rows.

    Columns ``report, key1, key2, total_cnt, avg_cnt``: ``key2`` is the second
    key as text (flags written ``0.0``/``1.0``), null for the total report and
    where the report's own key is null.  One aggregate by all report keys
    together (partial in the map tasks, bounded by the key domain per task)
    feeds one grouping-sets roll-up with a set per report.
    """
    dims = report_dimensions(obs)
    fine = fine_grain(dims, report_keys(specs.ALL_REPORTS))
    return union_rows(fine, specs.ALL_REPORTS, null_keys_reject=False)
