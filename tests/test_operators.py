"""Smaller operators: concurrent outputs, zone-free hours, pruned checks.

Rows are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import make_lines
from velotally.plans import jobs, observations, specs
from velotally.plans.lines import line_report


def test_run_concurrently_raises_the_first_failure():
    def fail():
        raise ValueError("boom")

    with pytest.raises(ValueError, match="boom"):
        jobs.run_concurrently([lambda: None, fail])


def test_line_hour_ignores_session_zone_on_a_dst_night(spark):
    lines = make_lines(spark, ["2015-03-29 01:30:00,4", "2015-03-29 02:30:00,6"])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        rows = {r.hour: r.total_cnt for r in line_report(lines, specs.TOTAL_BY_HOUR).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert rows == {"01": 4, "02": 6}


OBS_SCHEMA = (
    "feed_id bigint, ts timestamp_ntz, cnt int, t1 double, t2 double, hum double, wind_speed double, "
    "weather_code double, is_holiday double, is_weekend double, season double, loaded_at timestamp_ntz"
)


def test_season_check_only_where_the_season_is_read(spark):
    # Made-up observation with an impossible season code.
    obs = spark.createDataFrame(
        [(1, datetime(2021, 1, 1, 8), 5, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 7.0, datetime(2021, 1, 1, 9))], OBS_SCHEMA
    )
    assert observations.total_by_hour(obs).collect()[0].total_cnt == 5
    with pytest.raises(Exception, match="unknown season code"):
        observations.all_reports(obs).collect()


def test_typed_hour_of_dst_gap_is_wall_clock(spark):
    obs = spark.createDataFrame(
        [(1, datetime(2015, 3, 29, 1, 30), 3, None, None, None, None, None, 0.0, 1.0, 0.0, datetime(2015, 3, 29, 3))],
        OBS_SCHEMA,
    )
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = observations.total_by_hour(obs).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (row.hour, row.total_cnt) == ("01", 3)


def test_null_band_is_its_own_group_in_typed_reports(spark):
    obs = spark.createDataFrame(
        [
            (1, datetime(2021, 1, 1, 8), 4, None, None, None, None, None, 0.0, 0.0, 3.0, datetime(2021, 1, 1, 9)),
            (1, datetime(2021, 1, 2, 8), 6, 12.0, None, None, float("nan"), None, 0.0, 1.0, 3.0, datetime(2021, 1, 2, 9)),
        ],
        OBS_SCHEMA,
    )
    temp = {r.temperature_band: r.avg_cnt for r in observations.avg_by_hour_temperature(obs).collect()}
    wind = {r.wind_band: r.avg_cnt for r in observations.avg_by_hour_wind(obs).collect()}
    assert temp == {None: 4.0, "normal": 6.0}
    assert wind == {None: 4.0, "very_windy": 6.0}
    union = observations.all_reports(obs).filter(F.col("report") == "avg_by_hour_temperature").collect()
    assert sorted((r.key2 or "", r.avg_cnt) for r in union) == [("", 4.0), ("normal", 6.0)]
