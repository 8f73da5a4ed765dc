"""A small hand-made export through every line report and the text sink."""

import os

import pytest

from tests.conftest import make_lines
from velotally.plans import jobs, specs
from velotally.plans.lines import line_report

HEADER = "timestamp,cnt,temperature,x3,x4,wind_speed,x6,is_holiday,is_weekend,season"

# Invented rows covering both sides of every band boundary, all four seasons,
# a zero count, one month in two years and a repeated header.
GOLDEN_LINES = [
    HEADER,
    "2015-01-04 00:00:00,180,3.0,0,0,6.0,0,0.0,1.0,3.0",
    "2015-01-04 08:00:00,130,-1.5,0,0,12.0,0,0.0,1.0,3.0",
    "2015-01-05 08:00:00,3000,9.9,0,0,12.5,0,0.0,0.0,3.0",
    "2015-04-06 08:00:00,400,10.0,0,0,18.0,0,1.0,0.0,0.0",
    "2015-04-06 17:00:00,2201,15.0,0,0,18.5,0,1.0,0.0,0.0",
    HEADER,
    "2015-07-04 17:00:00,3600,20.5,0,0,25.0,0,0.0,1.0,1.0",
    "2015-07-06 17:00:00,4100,20.0,0,0,0.0,0,0.0,0.0,1.0",
    "2015-10-05 00:00:00,0,12.0,0,0,10.0,0,0.0,0.0,2.0",
    "2016-01-04 08:00:00,2502,5.0,0,0,15.0,0,0.0,0.0,3.0",
]

EXPECTED = {
    "total_by_hour": ["(00,180)", "(08,6032)", "(17,9901)"],
    "avg_by_hour_temperature": [
        "((00,cold),180.0)",
        "((00,normal),0.0)",
        "((08,cold),1877.3333333333333)",
        "((08,normal),400.0)",
        "((17,normal),3150.5)",
        "((17,warm),3600.0)",
    ],
    "avg_by_hour_wind": [
        "((00,no_wind),90.0)",
        "((08,no_wind),130.0)",
        "((08,windy),1967.3333333333333)",
        "((17,no_wind),4100.0)",
        "((17,very_windy),2900.5)",
    ],
    "avg_by_weekday_holiday": [
        "((Monday,0.0),2400.5)",
        "((Monday,1.0),1300.5)",
        "((Saturday,0.0),3600.0)",
        "((Sunday,0.0),155.0)",
    ],
    "avg_by_weekday_season": [
        "((Monday,fall),0.0)",
        "((Monday,spring),1300.5)",
        "((Monday,summer),4100.0)",
        "((Monday,winter),2751.0)",
        "((Saturday,summer),3600.0)",
        "((Sunday,winter),155.0)",
    ],
    "avg_by_month_weekend": [
        "((01,0.0),2751.0)",
        "((01,1.0),155.0)",
        "((04,0.0),1300.5)",
        "((07,0.0),4100.0)",
        "((07,1.0),3600.0)",
        "((10,0.0),0.0)",
    ],
}


def read_part_lines(folder):
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) == 1, parts
    with open(os.path.join(folder, parts[0])) as fh:
        return fh.read().splitlines()


@pytest.mark.parametrize("spec", specs.ALL_REPORTS, ids=lambda s: s.name)
def test_report_job_writes_golden_lines(spark, tmp_path, spec):
    lines = make_lines(spark, GOLDEN_LINES)
    out = str(tmp_path / "out")
    rows = jobs.run_report_job(spark, lines, spec, out, str(tmp_path / "quarantine"))
    assert read_part_lines(out) == EXPECTED[spec.name]
    assert rows.count() == len(EXPECTED[spec.name])
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == 0


def test_total_by_hour_rows_are_ascending(spark):
    rows = line_report(make_lines(spark, GOLDEN_LINES), specs.TOTAL_BY_HOUR).collect()
    assert [(r.hour, r.total_cnt) for r in rows] == [("00", 180), ("08", 6032), ("17", 9901)]


def test_all_reports_job_writes_six_folders(spark, tmp_path):
    lines = make_lines(spark, GOLDEN_LINES)
    outputs = {s.name: str(tmp_path / s.name) for s in specs.ALL_REPORTS}
    union = jobs.run_all_reports_job(spark, lines, outputs, str(tmp_path / "quarantine"))
    for spec in specs.ALL_REPORTS:
        assert read_part_lines(outputs[spec.name]) == EXPECTED[spec.name]
    assert union.count() == sum(len(v) for v in EXPECTED.values())
