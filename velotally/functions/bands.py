"""Weather bands and season names.

The thresholds are those the reports have always used; they are arguments so
a caller can study other cut points with the same code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Temperature bands in degrees C: below 10 cold, 10 to 20 inclusive normal, above 20 warm.
COLD_BELOW = 10.0
NORMAL_UP_TO = 20.0

# Wind bands in km/h: up to 12 no_wind, above 12 up to 18 windy, above 18 very_windy.
CALM_UP_TO = 12.0
WINDY_UP_TO = 18.0

# Season names by code: 0 spring, 1 summer, 2 fall, 3 winter.
SEASON_NAMES = ("spring", "summer", "fall", "winter")


def temperature_band(t: Column, cold_below: float = COLD_BELOW, normal_up_to: float = NORMAL_UP_TO) -> Column:
    """``cold`` / ``normal`` / ``warm``; NaN is warm (Spark orders NaN above all numbers); null stays null."""
    return (
        F.when(t < cold_below, "cold")
        .when(t <= normal_up_to, "normal")
        .when(t.isNotNull(), "warm")
    )


def wind_band(w: Column, calm_up_to: float = CALM_UP_TO, windy_up_to: float = WINDY_UP_TO) -> Column:
    """``no_wind`` / ``windy`` / ``very_windy``; negatives are no_wind, NaN very_windy, null stays null."""
    return (
        F.when(w <= calm_up_to, "no_wind")
        .when(w <= windy_up_to, "windy")
        .when(w.isNotNull(), "very_windy")
    )


def season_name(code: Column) -> Column:
    """Season name of a numeric code truncated toward zero; NaN counts as 0.

    So 3.9 is winter and -0.5 is spring.  Null for a null code and for any
    code that does not truncate to 0..3.
    """
    x = F.nanvl(code, F.lit(0.0))
    index = F.greatest(x, F.lit(0.0)).cast("int") + 1
    names = F.array(*[F.lit(name) for name in SEASON_NAMES])
    return F.when((x > -1.0) & (x < float(len(SEASON_NAMES))), F.element_at(names, index))
