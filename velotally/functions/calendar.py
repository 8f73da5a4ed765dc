"""Calendar labels: hour of day, month of year and weekday name.

Two families:

* ``*_label`` read the timestamp *text* of an export line verbatim, exactly as
  the line reports group it (an unpadded ``7`` stays apart from ``07``).
* ``*_of`` read a typed wall-clock timestamp (``timestamp_ntz``) and never
  shift it through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading year-month-day numbers of a timestamp text, capturing only the day:
# one match checks the whole prefix; the rest is ignored.
DATE_PREFIX_DAY = r"^[0-9]+-[0-9]+-([0-9]+)"

# Weekdays repeat every 400 years.
_CYCLE = 400


def _blank_to_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def hour_label(ts_text: Column) -> Column:
    """Text after the first space of ``ts_text`` up to the next ':' or space.

    Not validated or padded; null when there is no space or the text is empty.
    """
    space = F.instr(ts_text, " ")
    after_space = ts_text.substr(space + 1, F.length(ts_text))
    return _blank_to_null(F.when(space > 0, F.substring_index(F.substring_index(after_space, " ", 1), ":", 1)))


def month_label(ts_text: Column) -> Column:
    """Text between the first and second '-' of ``ts_text`` (or to its end).

    Not validated (``2022-02-30`` gives ``02``); null when absent or empty.
    """
    second = F.substring_index(F.substring_index(ts_text, "-", 2), "-", -1)
    return _blank_to_null(F.when(F.instr(ts_text, "-") > 0, second))


def day_name(date: Column) -> Column:
    """English full day name (``Monday``..``Sunday``) of a date column; null stays null.

    A date has no time of day, so formatting it cannot shift it across midnight.
    """
    return F.date_format(date, "EEEE")


def date_parts(ts_text: Column) -> tuple[Column, Column, Column]:
    """Year, month and day numbers at the start of ``ts_text`` (null when absent).

    One regular-expression match validates the prefix and yields the day;
    year and month are then plain cuts at the first two '-'.
    """
    day_text = F.regexp_extract(ts_text, DATE_PREFIX_DAY, 1)
    valid = day_text != F.lit("")
    year_text = F.substring_index(ts_text, "-", 1)
    month_text = F.substring_index(F.substring_index(ts_text, "-", 2), "-", -1)
    return (
        F.when(valid, year_text.try_cast("bigint")),
        F.when(valid, month_text.try_cast("bigint")),
        day_text.try_cast("bigint"),
    )


def weekday_from_parts(year: Column, month: Column, day: Column) -> Column:
    """English weekday of year, month and day numbers; days and months past their range roll forward.

    ``2022-02-30`` counts as 2 March 2022 and day 0 as the last day of the
    month before, in the proleptic Gregorian calendar.  Any year works: the
    date is moved to the same place of a 400-year cycle.  Null when a part is.
    """
    months = F.pmod(F.pmod(year, F.lit(_CYCLE)) * 12 + month - 1, F.lit(12 * _CYCLE)).cast("int")
    first = F.make_date(F.lit(2000) + F.floor(months / 12).cast("int"), months % 12 + 1, F.lit(1))
    return day_name(F.date_add(first, F.pmod(day - 1, F.lit(7)).cast("int")))


def hour_of(ts: Column) -> Column:
    """Two-digit hour ``'00'``..``'23'`` of a wall-clock timestamp."""
    return F.lpad(F.hour(ts).cast("string"), 2, "0")


def month_of(ts: Column) -> Column:
    """Two-digit month ``'01'``..``'12'`` of a wall-clock timestamp."""
    return F.lpad(F.month(ts).cast("string"), 2, "0")


def weekday_of(ts: Column) -> Column:
    """English weekday name of the calendar date of a wall-clock timestamp."""
    return day_name(F.to_date(ts))


def hours_between(first: str, last: str) -> Column:
    """Whole hours from wall-clock timestamp ``first`` to ``last``; no hour is skipped or repeated for clock changes."""
    span = F.col(last) - F.col(first)
    return F.extract(F.lit("DAY"), span).cast("long") * 24 + F.extract(F.lit("HOUR"), span)
