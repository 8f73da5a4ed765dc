"""The six demand reports, declared once as (name, keys, measure).

The same declarations drive the reports over raw lines, over the typed
observation table, the combined all-reports union and the streams.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ReportSpec:
    """A report: group by ``keys`` and take the ``measure`` of the rental count.

    ``measure`` is ``"sum"`` (64-bit total, column ``total_cnt``) or
    ``"mean"`` (unrounded sum / row count, column ``avg_cnt``).
    """

    name: str
    keys: tuple[str, ...]
    measure: str

    @property
    def value_column(self) -> str:
        return "total_cnt" if self.measure == "sum" else "avg_cnt"

    @property
    def job_name(self) -> str:
        return f"{self.name}_job"


TOTAL_BY_HOUR = ReportSpec("total_by_hour", ("hour",), "sum")
AVG_BY_HOUR_TEMPERATURE = ReportSpec("avg_by_hour_temperature", ("hour", "temperature_band"), "mean")
AVG_BY_HOUR_WIND = ReportSpec("avg_by_hour_wind", ("hour", "wind_band"), "mean")
AVG_BY_WEEKDAY_HOLIDAY = ReportSpec("avg_by_weekday_holiday", ("weekday", "is_holiday"), "mean")
AVG_BY_WEEKDAY_SEASON = ReportSpec("avg_by_weekday_season", ("weekday", "season"), "mean")
AVG_BY_MONTH_WEEKEND = ReportSpec("avg_by_month_weekend", ("month", "is_weekend"), "mean")

# In the order reports are listed in a quarantine row's ``reports`` column.
ALL_REPORTS = (
    TOTAL_BY_HOUR,
    AVG_BY_HOUR_TEMPERATURE,
    AVG_BY_HOUR_WIND,
    AVG_BY_WEEKDAY_HOLIDAY,
    AVG_BY_WEEKDAY_SEASON,
    AVG_BY_MONTH_WEEKEND,
)

REPORTS_BY_NAME = {spec.name: spec for spec in ALL_REPORTS}
