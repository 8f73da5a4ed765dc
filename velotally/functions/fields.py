"""Positional fields of a comma-separated hourly export line.

Export lines are unquoted and read by position:
0 timestamp, 1 cnt, 2 t1, 3 t2, 4 hum, 5 wind_speed, 6 weather_code,
7 is_holiday, 8 is_weekend, 9 season.  Fields after the tenth are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field positions in an export line, 0-based.
TIMESTAMP = 0
COUNT = 1
T1 = 2
T2 = 3
HUMIDITY = 4
WIND_SPEED = 5
WEATHER_CODE = 6
IS_HOLIDAY = 7
IS_WEEKEND = 8
SEASON = 9
N_FIELDS = 10


def split_fields(line: Column) -> Column:
    """Split ``line`` at every comma, with no quoting, escaping or trimming.

    Trailing empty fields are dropped (``'a,b,,'`` has two fields); an empty
    line has one empty field and a line of commas only has none.
    """
    stripped = F.rtrim(line, F.lit(","))
    return F.when((stripped == F.lit("")) & (line != F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(stripped, ",", -1)
    )


def field(fields: Column, position: int) -> Column:
    """Field ``position`` (0-based) of a split line, null when the line is shorter."""
    return F.get(fields, position)
