"""Reading raw export lines.

A line table has the columns ``feed_id, file_name, line_no, line`` (one row
per landed line).  These transforms are narrow: they run in the scan's
stage, inside whole-stage code generation, with no Python in the path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.functions import (
    field,
    hour_label,
    month_label,
    parse_decimal,
    parse_int32,
    season_name,
    split_fields,
    temperature_band,
    wind_band,
)
from velotally.functions.calendar import date_parts, weekday_from_parts
from velotally.functions import fields as pos

# Every header line starts with this text; the test is case-sensitive.
HEADER_PREFIX = "timestamp"


def drop_header_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Keep every row whose ``column`` does not start with ``timestamp``.

    Headers repeated mid-file are dropped too; ``Timestamp``, blank and
    broken lines are kept.
    """
    return lines.filter(~F.col(column).startswith(HEADER_PREFIX))


def positional_fields(lines: DataFrame, n_fields: int = pos.N_FIELDS, column: str = "line") -> DataFrame:
    """Split each line into text fields ``f0``..``f{n-1}`` by position (null past the end)."""
    fields = split_fields(F.col(column))
    keep = [c for c in lines.columns if c != column]
    return lines.select(*keep, *[field(fields, i).alias(f"f{i}") for i in range(n_fields)])


def read_fields(lines: DataFrame, column: str = "line") -> DataFrame:
    """Typed reading of every field the reports use, next to the original columns.

    Adds ``ts`` (field 0 verbatim), ``hour``, ``month``, ``weekday``,
    ``cnt_text`` and ``cnt`` (field 1), the decimal fields ``temperature``
    (field 2, the t1 reading), ``t2``, ``hum``, ``wind_speed`` and
    ``weather_code`` (fields 3 to 6), the temperature and wind bands, the
    verbatim flags ``is_holiday`` and ``is_weekend`` (fields 7 and 8),
    ``season_text`` and ``season_code`` (field 9) and the ``season`` name.
    A field that is missing or unreadable is null, so a null says which
    reports reject the line.

    The reading is built in layers (split, then fields, then values, then
    labels) so that each step is computed once per line: Catalyst does not
    merge a layer into the next when that would repeat a costly expression.
    Catalyst prunes whatever a report does not use.
    """
    split = lines.select("*", split_fields(F.col(column)).alias("_fields"))
    fields = F.col("_fields")
    texts = split.select(
        "*",
        field(fields, pos.TIMESTAMP).alias("ts"),
        field(fields, pos.COUNT).alias("cnt_text"),
        field(fields, pos.T1).alias("_t1_text"),
        field(fields, pos.T2).alias("_t2_text"),
        field(fields, pos.HUMIDITY).alias("_hum_text"),
        field(fields, pos.WIND_SPEED).alias("_wind_text"),
        field(fields, pos.WEATHER_CODE).alias("_weather_text"),
        field(fields, pos.IS_HOLIDAY).alias("is_holiday"),
        field(fields, pos.IS_WEEKEND).alias("is_weekend"),
        field(fields, pos.SEASON).alias("season_text"),
    )
    year, month, day = date_parts(F.col("ts"))
    values = texts.select(
        "*",
        hour_label(F.col("ts")).alias("hour"),
        month_label(F.col("ts")).alias("month"),
        year.alias("_year"),
        month.alias("_month"),
        day.alias("_day"),
        parse_int32(F.col("cnt_text")).alias("cnt"),
        parse_decimal(F.col("_t1_text")).alias("temperature"),
        parse_decimal(F.col("_t2_text")).alias("t2"),
        parse_decimal(F.col("_hum_text")).alias("hum"),
        parse_decimal(F.col("_wind_text")).alias("wind_speed"),
        parse_decimal(F.col("_weather_text")).alias("weather_code"),
        parse_decimal(F.col("season_text")).alias("season_code"),
    )
    labels = values.select(
        "*",
        weekday_from_parts(F.col("_year"), F.col("_month"), F.col("_day")).alias("weekday"),
        temperature_band(F.col("temperature")).alias("temperature_band"),
        wind_band(F.col("wind_speed")).alias("wind_band"),
        season_name(F.col("season_code")).alias("season"),
    )
    return labels.drop(*[c for c in labels.columns if c.startswith("_")])


def rows_where(df: DataFrame, condition: Column, columns: Sequence[str]) -> DataFrame:
    """The ``columns`` of the rows of ``df`` meeting ``condition``, evaluated once per row.

    A plain filter on a computed column is pushed by Catalyst below the
    projections that compute it, inlining them into the filter, so a line
    would be parsed twice.  Emitting each kept row through a generator keeps
    the filter above the parse.
    """
    kept = F.when(condition, F.struct(*[F.col(c) for c in columns]))
    return df.select(F.explode(F.array(kept)).alias("_row")).filter(F.col("_row").isNotNull()).select("_row.*")


def all_not_null(*columns: str) -> Column:
    condition = F.lit(True)
    for name in columns:
        condition = condition & F.col(name).isNotNull()
    return condition


def repeat_unnumbered(lines: DataFrame, times: str) -> DataFrame:
    """Undo the grouping of equal lines that carry no line number.

    ``times`` counts the equal rows behind each row.  With a ``line_no`` they
    are copies of one line and stay one row; without, each was a line.
    """
    copies = F.when(F.col("line_no").isNull(), F.col(times)).otherwise(1).cast("int")
    return lines.select("*", F.explode(F.sequence(F.lit(1), copies)).alias("_copy")).drop("_copy", times)
