"""Odd and broken lines: which reports read them, and how.

Every line here is made up for the tests; many are deliberately broken.
"""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import make_lines
from velotally.functions import parse_decimal, parse_int32, season_name, split_fields
from velotally.operators.lines import drop_header_lines, positional_fields, read_fields
from velotally.plans import jobs, specs
from velotally.plans.lines import line_report, quarantine_bad_lines

GOOD = "2015-01-04 08:00:00,130,-1.5,0,0,12.0,0,0.0,1.0,3.0"


def one(spark, column, text):
    return spark.createDataFrame([(text,)], "t string").select(column(F.col("t")).alias("v")).first().v


@pytest.mark.parametrize(
    "text, expected",
    [("+7", 7), ("-7", -7), ("007", 7), (" 7", None), ("7.0", None), ("", None), ("2147483648", None),
     ("2147483647", 2147483647), ("-2147483648", -2147483648), (None, None)],
)
def test_count_syntax(spark, text, expected):
    assert one(spark, parse_int32, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("-1.5", -1.5), (" 12.0 ", 12.0), ("1e3", 1000.0), (".5", 0.5), ("5.", 5.0), ("Infinity", float("inf")),
     ("n/a", None), ("", None), ("1d", None), ("0x10", None), ("bad", None)],
)
def test_decimal_syntax(spark, text, expected):
    assert one(spark, parse_decimal, text) == expected


def test_nan_is_read_as_nan(spark):
    value = one(spark, parse_decimal, "NaN")
    assert value != value


@pytest.mark.parametrize(
    "code, expected",
    [(3.9, "winter"), (-0.5, "spring"), (float("nan"), "spring"), (0.0, "spring"), (1.0, "summer"),
     (2.5, "fall"), (4.0, None), (-1.0, None), (None, None)],
)
def test_season_codes(spark, code, expected):
    df = spark.createDataFrame([(code,)], "c double")
    assert df.select(season_name(F.col("c")).alias("v")).first().v == expected


@pytest.mark.parametrize(
    "line, expected",
    [("a,b,,", ["a", "b"]), ("", [""]), (",,,", []), (" 12,x", [" 12", "x"]), ("a,,b", ["a", "", "b"])],
)
def test_split_fields(spark, line, expected):
    assert one(spark, split_fields, line) == expected


def test_positional_fields_pad_with_null_and_ignore_extra(spark):
    lines = make_lines(spark, ["a,b", GOOD + ",note"])
    rows = positional_fields(lines).orderBy("line_no").collect()
    assert rows[0].f0 == "a" and rows[0].f1 == "b" and rows[0].f2 is None and rows[0].f9 is None
    assert rows[1].f9 == "3.0"


def test_headers_dropped_anywhere_case_sensitive(spark):
    lines = make_lines(spark, ["timestamp,cnt", GOOD, "timestamp,cnt", "Timestamp,cnt", ""])
    kept = [r.line for r in drop_header_lines(lines).orderBy("line_no").collect()]
    assert kept == [GOOD, "Timestamp,cnt", ""]


def fields_of(spark, line):
    return read_fields(make_lines(spark, [line])).first()


def test_hour_is_verbatim_and_unpadded(spark):
    assert fields_of(spark, "2021-11-12 7:00:00,1").hour == "7"
    assert fields_of(spark, "2021-11-12 07:00:00,1").hour == "07"
    assert fields_of(spark, "2022-05-28T01:00:00,1").hour is None
    assert fields_of(spark, "2015-01-04,1").hour is None


def test_impossible_date_rolls_forward(spark):
    row = fields_of(spark, "2022-02-30 08:00:00,5,1,1,1,1,1,0.0,0.0,3.0")
    assert (row.weekday, row.month) == ("Wednesday", "02")


@pytest.mark.parametrize(
    ("date", "weekday"),
    [
        ("9999-12-31", "Friday"), ("0000-01-01", "Saturday"), ("2022-02-30", "Wednesday"), ("2022-13-01", "Sunday"), ("2022-00-01", "Wednesday"),
        ("2022-03-00", "Monday"), ("12021-01-01", "Friday"), ("2022-01-4000", "Monday"),
    ],
)
def test_weekday_of_any_date(spark, date, weekday):
    assert fields_of(spark, f"{date} 08:00:00,1").weekday == weekday


def test_weekday_ignores_text_after_the_day(spark):
    assert fields_of(spark, "2022-05-28T01:00:00,1").weekday == "Saturday"
    assert fields_of(spark, "Timestamp,1").weekday is None


def test_bands_at_boundaries(spark):
    assert fields_of(spark, "2015-01-04 08:00:00,1,NaN,0,0,-1").temperature_band == "warm"
    assert fields_of(spark, "2015-01-04 08:00:00,1,NaN,0,0,-1").wind_band == "no_wind"
    assert fields_of(spark, "2015-01-04 08:00:00,1,20.0,0,0,NaN").wind_band == "very_windy"
    assert fields_of(spark, "2015-01-04 08:00:00,1,20.0,0,0,18.0").temperature_band == "normal"


def test_flags_stay_verbatim(spark):
    lines = make_lines(
        spark,
        [
            "2015-01-05 08:00:00,10,1,1,1,1,1,1,0,0",
            "2015-01-05 08:00:00,20,1,1,1,1,1,1.0,0.0,0.0",
            "2015-01-05 08:00:00,30,1,1,1,1,1,,0.0,0.0",
        ],
    )
    rows = {r.is_holiday: r.avg_cnt for r in line_report(lines, specs.AVG_BY_WEEKDAY_HOLIDAY).collect()}
    assert rows == {"1": 10.0, "1.0": 20.0, "": 30.0}


def test_short_line_counts_only_in_total(spark):
    lines = make_lines(spark, ["2015-01-04 08:00:00,7", GOOD])
    total = line_report(lines, specs.TOTAL_BY_HOUR).first().total_cnt
    assert total == 137
    q = quarantine_bad_lines(lines).first()
    assert q.line_no == 1 and q.reports == [s.name for s in specs.ALL_REPORTS[1:]]


def test_blank_and_broken_lines_rejected_by_all(spark):
    lines = make_lines(spark, ["", "Timestamp,cnt,t1", "2015-01-04 08:00:00,12.0,1,1,1,1,1,0.0,0.0,0.0"])
    rows = quarantine_bad_lines(lines).collect()
    assert len(rows) == 3
    assert all(r.reports == [s.name for s in specs.ALL_REPORTS] for r in rows)


def test_empty_temperature_rejected_only_by_temperature_report(spark):
    lines = make_lines(spark, ["2015-01-04 08:00:00,7,,0,0,12.0,0,0.0,1.0,3.0"])
    assert quarantine_bad_lines(lines).first().reports == ["avg_by_hour_temperature"]


def test_sum_does_not_wrap_at_32_bits(spark):
    lines = make_lines(spark, ["2015-01-04 08:00:00,2147483647", "2015-01-04 08:00:00,1"])
    assert line_report(lines, specs.TOTAL_BY_HOUR).first().total_cnt == 2147483648


def test_header_only_input_gives_empty_report(spark, tmp_path):
    lines = make_lines(spark, ["timestamp,cnt"])
    rows = jobs.run_report_job(spark, lines, specs.TOTAL_BY_HOUR, str(tmp_path / "o"), str(tmp_path / "q"))
    assert rows.count() == 0
    parts = [p for p in (tmp_path / "o").iterdir() if p.name.startswith("part-")]
    assert len(parts) == 1 and parts[0].read_text() == ""


def test_existing_output_folder_is_refused(spark, tmp_path):
    (tmp_path / "o").mkdir()
    lines = make_lines(spark, [GOOD])
    with pytest.raises(FileExistsError):
        jobs.run_report_job(spark, lines, specs.TOTAL_BY_HOUR, str(tmp_path / "o"), str(tmp_path / "q"))


def test_fail_on_reject_stops_at_a_bad_line(spark, tmp_path):
    lines = make_lines(spark, [GOOD, "2015-01-04 08:00:00, 12"])
    with pytest.raises(Exception, match="rejected line test/2015-01.csv:2"):
        jobs.run_report_job(
            spark, lines, specs.TOTAL_BY_HOUR, str(tmp_path / "o"), str(tmp_path / "q"), fail_on_reject=True
        )


def test_quarantine_lists_file_and_line(spark, tmp_path):
    lines = make_lines(spark, [GOOD, "2015-01-04 08:00:00,n/a"])
    jobs.run_report_job(spark, lines, specs.TOTAL_BY_HOUR, str(tmp_path / "o"), str(tmp_path / "q"))
    row = spark.read.parquet(str(tmp_path / "q")).first()
    assert (row.file_name, row.line_no, row.line) == ("test/2015-01.csv", 2, "2015-01-04 08:00:00,n/a")


def test_unknown_season_fails_typed_report(spark):
    from datetime import datetime

    from velotally.plans.observations import avg_by_weekday_season

    obs = spark.createDataFrame(
        [(1, datetime(2021, 1, 1, 8), 5, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 4.0, datetime(2021, 1, 1, 9))],
        "feed_id bigint, ts timestamp_ntz, cnt int, t1 double, t2 double, hum double, wind_speed double, "
        "weather_code double, is_holiday double, is_weekend double, season double, loaded_at timestamp_ntz",
    )
    with pytest.raises(Exception, match="unknown season code"):
        avg_by_weekday_season(obs).collect()


def test_missing_table_raises(spark, tmp_path):
    from velotally.sources import hour_obs

    with pytest.raises(AnalysisException):
        hour_obs(spark, str(tmp_path)).collect()


def test_land_lines_keeps_one_row_per_line_and_quarantines(spark, tmp_path):
    from velotally.plans.jobs import land_lines, landing_quarantine

    lines = make_lines(spark, ["timestamp,cnt", GOOD, "2015-01-04 08:00:00,x", "2015-01-04 09:00:00,4,n/a"])
    twice = lines.unionByName(lines.filter("line_no = 2"))
    landed = land_lines(spark, twice, str(tmp_path / "land")).collect()
    assert sorted((r.line_no, r.cnt) for r in landed) == [(2, 130), (4, 4)]
    assert [r for r in landed if r.line_no == 4][0].t1 is None
    q = landing_quarantine(spark, str(tmp_path / "land")).collect()
    assert [(r.line_no, r.line) for r in q] == [(3, "2015-01-04 08:00:00,x")]
    # A rerun adds nothing, a new file its own lines only.
    more = lines.unionByName(make_lines(spark, [GOOD], "test/other.csv"))
    assert land_lines(spark, more, str(tmp_path / "land")).count() == 3
    assert landing_quarantine(spark, str(tmp_path / "land")).count() == 1


def test_landing_completes_after_a_stopped_run_and_may_land_nothing(spark, tmp_path):
    from velotally.plans.jobs import land_lines, landing_quarantine

    (tmp_path / "land" / "_temporary" / "0").mkdir(parents=True)
    assert land_lines(spark, make_lines(spark, ["timestamp,cnt", "x"]), str(tmp_path / "land")).collect() == []
    assert landing_quarantine(spark, str(tmp_path / "land")).count() == 1
    assert land_lines(spark, make_lines(spark, [GOOD]), str(tmp_path / "good")).count() == 1
    assert landing_quarantine(spark, str(tmp_path / "good")).collect() == []
