"""Current hours, growth and forecasts on small rows made up for the tests."""

from datetime import date, datetime, timedelta

from velotally.plans import current, forecast

LINES = "feed_id bigint, file_name string, line_no int, line string"
EXPORTS = "feed_id bigint, file_name string, exported_at timestamp_ntz"


def test_latest_export_gives_the_hour(spark):
    lines = spark.createDataFrame(
        [
            (100, "a.csv", 2, "2021-01-01 7:00,50"),
            (100, "b.csv", 2, "2021-01-01 07:00:00,40"),
            (100, "b.csv", 3, "2021-02-30 07:00:00,40"),
            (100, "b.csv", 4, "2021-01-01 24:00:00,40"),
            (100, "b.csv", 5, "2021-01-01 08:00:00,x"),
        ],
        LINES,
    )
    exports = spark.createDataFrame([(100, "a.csv", datetime(2021, 2, 1)), (100, "b.csv", datetime(2021, 3, 1))], EXPORTS)
    rows = current.exported_hours(lines, exports).select("ts", "cnt", "file_name").collect()
    assert [tuple(r) for r in rows] == [(datetime(2021, 1, 1, 7), 40, "b.csv")]
    assert sorted(r.line_no for r in current.uncounted_lines(lines).collect()) == [3, 4, 5]


def test_growth_compares_only_hours_with_a_partner(spark):
    monday = datetime(2021, 1, 4, 8)
    stations = spark.createDataFrame(
        [(1, monday, 10), (1, monday + timedelta(days=7), 15), (2, monday + timedelta(days=7), 99)], "feed_id bigint, ts timestamp_ntz, cnt int"
    )
    feeds = spark.createDataFrame([(1, None), (2, "Ulm")], "feed_id bigint, city string")
    rows = current.weekly_growth_by_city(stations, feeds).collect()
    assert [tuple(r) for r in rows] == [(None, date(2021, 1, 11), 1, 15, 10, 1.5)]


def test_forecast_learns_the_day_and_ignores_held_out_counts(spark):
    columns = "feed_id bigint, ts timestamp_ntz, cnt int, t1 double, weather_code double, is_holiday double, is_weekend double, season double"
    start = datetime(2021, 1, 4)

    def made(held_out_count):
        rows = [
            (1, start + timedelta(hours=h), (100 if h % 24 == 8 else 10) if h < 192 else held_out_count or (100 if h % 24 == 8 else 10),
             None, float("nan"), 0.0, 0.0, None)
            for h in range(240)
        ]
        return forecast.forecast_hours(current.split_latest_fifth(spark.createDataFrame(rows, columns)))

    errors = forecast.squared_errors(made(None)).first()
    assert errors.forecast_error < errors.mean_error / 2
    assert {r.ts: r.predicted_cnt for r in made(None).collect()} == {r.ts: r.predicted_cnt for r in made(7).collect()}


def test_forecast_uses_the_season(spark):
    columns = "feed_id bigint, ts timestamp_ntz, cnt int, t1 double, weather_code double, is_holiday double, is_weekend double, season double"
    summer = lambda h: h % 2 == 0
    rows = [
        (feed, datetime(2021, 1, 4) + timedelta(days=h), 90 if summer(h) else 10, None, None, 0.0, 0.0, 1.0 if summer(h) else 3.0)
        for feed in (1, 2) for h in range(300)
    ]
    errors = forecast.squared_errors(forecast.forecast_hours(current.split_latest_fifth(spark.createDataFrame(rows, columns)))).first()
    assert errors.forecast_error < errors.mean_error / 100


def test_forecast_rows_are_shuffled_only_for_the_factors_of_their_feed(spark):
    columns = "feed_id bigint, ts timestamp_ntz, cnt int, t1 double, weather_code double, is_holiday double, is_weekend double, season double"
    rows = [(1 + h % 2, datetime(2021, 1, 4) + timedelta(hours=h), h % 24, 1.0 * (h % 9), 1.0, 0.0, 0.0, 1.0) for h in range(96)]
    own = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more rows than fit into memory
    try:
        found = forecast.forecast_hours(current.split_latest_fifth(spark.createDataFrame(rows, columns)))
        shuffled = [line for line in found._jdf.queryExecution().sparkPlan().toString().splitlines() if "SortMergeJoin" in line]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", own)
    assert shuffled and all("feed_id" in line for line in shuffled)
