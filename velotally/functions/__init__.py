"""Column expressions used by the reports.  Each takes and returns a Column."""

from velotally.functions.bands import season_name, temperature_band, wind_band
from velotally.functions.calendar import (
    hour_label,
    hour_of,
    month_label,
    month_of,
    weekday_of,
)
from velotally.functions.fields import field, split_fields
from velotally.functions.numbers import parse_decimal, parse_int32

__all__ = [
    "field",
    "hour_label",
    "hour_of",
    "month_label",
    "month_of",
    "parse_decimal",
    "parse_int32",
    "season_name",
    "split_fields",
    "temperature_band",
    "weekday_of",
    "wind_band",
]
