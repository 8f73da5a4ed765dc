"""Quality reports on small hand-made rows (made up for the tests, some deliberately broken)."""

from datetime import datetime

from velotally.plans import quality


def lines_from(spark, rows):
    return spark.createDataFrame(rows, "feed_id bigint, file_name string, line_no int, line string")


def test_reexport_conflicts_flags_only_disagreeing_hours(spark):
    lines = lines_from(
        spark,
        [
            (100, "agg/export-000001.csv", 2, "2021-01-01 08:00:00,50"),
            (100, "agg/export-000002.csv", 7, "2021-01-01 8:00:00,52"),
            (100, "agg/export-000001.csv", 3, "2021-01-01 09:00:00,40"),
            (100, "agg/export-000002.csv", 8, "2021-01-01 09:00:00,40"),
            (100, "agg/export-000002.csv", 8, "2021-01-01 09:00:00,40"),
            (100, "agg/export-000002.csv", 9, "2021-01-01 10:00:00,x"),
        ],
    )
    rows = quality.reexport_conflicts(lines).collect()
    assert [(r.ts, r.n_lines, r.min_cnt, r.max_cnt) for r in rows] == [("2021-01-01 08:00:00", 2, 50, 52)]


def test_late_lines_compare_line_month_with_file_month(spark):
    lines = lines_from(
        spark,
        [
            (1, "abc-001/2021-03.csv", 1, "timestamp,cnt"),
            (1, "abc-001/2021-03.csv", 2, "2021-03-01 00:00:00,1"),
            (1, "abc-001/2021-03.csv", 3, "2021-02-28 23:00:00,1"),
            (1, "abc-001/2021-03.csv", 4, ""),
            (100, "agg/export-000001.csv", 2, "2020-12-31 23:00:00,9"),
        ],
    )
    rows = quality.late_lines(lines).collect()
    assert [(r.line_no, r.file_month, r.line_month) for r in rows] == [(3, "2021-03", "2021-02")]


OBS_SCHEMA = (
    "feed_id bigint, ts timestamp_ntz, cnt int, t1 double, t2 double, hum double, wind_speed double, "
    "weather_code double, is_holiday double, is_weekend double, season double, loaded_at timestamp_ntz"
)


def obs(feed, day, hour, cnt, loaded_hour=23):
    return (feed, datetime(2021, 1, day, hour), cnt, None, None, None, None, None, 0.0, 0.0, 3.0,
            datetime(2021, 1, day, loaded_hour))


def test_feed_coverage_counts_missing_hours_inside_the_span(spark):
    rows = [obs(1, 1, 0, 5), obs(1, 1, 1, 5), obs(1, 1, 1, 6, 22), obs(1, 1, 3, 5), obs(2, 2, 5, 1)]
    result = {r.feed_id: r for r in quality.feed_coverage(spark.createDataFrame(rows, OBS_SCHEMA)).collect()}
    assert (result[1].n_hours, result[1].missing_hours, result[1].n_rows) == (3, 1, 4)
    assert (result[2].n_hours, result[2].missing_hours, result[2].n_rows) == (1, 0, 1)


def test_peak_hour_ties_go_to_the_earlier_hour(spark):
    totals = spark.createDataFrame(
        [("Alderby", "08", 10), ("Alderby", "17", 10), ("Alderby", "03", 2), (None, "09", 4)],
        "city string, hour string, total_cnt bigint",
    )
    rows = {r.city: (r.hour, r.total_cnt) for r in quality.peak_hour_by_city(totals).collect()}
    assert rows == {"Alderby": ("08", 10), None: ("09", 4)}

