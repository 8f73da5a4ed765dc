"""Spells, histories, profiles, ranges, shifts and weather on small rows made up for the tests."""

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import numpy as np

from velotally.plans import history, profiles, ranges, shifts, spells, weather

HOURS = "feed_id bigint, ts timestamp_ntz, cnt int"


def hours(spark, *rows):
    return spark.createDataFrame(rows, HOURS)


def test_spells_cross_months_and_part_missing_from_zero_hours(spark):
    at = datetime(2021, 1, 31, 22)
    rows = hours(spark, (1, at, 5), (1, at + timedelta(hours=4), 0), (1, at + timedelta(hours=5), 0), (1, at + timedelta(hours=7), 0), (2, at, 0))
    found = sorted((r.feed_id, r.first_hour, r.last_hour, r.state, r.hours) for r in spells.outage_spells(rows).collect())
    hour = lambda n: at + timedelta(hours=n)
    assert found == [
        (1, hour(1), hour(3), "missing", 3), (1, hour(4), hour(5), "zero", 2), (1, hour(6), hour(6), "missing", 1),
        (1, hour(7), hour(7), "zero", 1), (2, at, at, "zero", 1),
    ]


def test_spells_do_not_depend_on_the_session_time_zone(spark):
    # New York skips 2021-03-14 02:00.
    rows = hours(spark, (1, datetime(2021, 3, 13, 12), 5), (1, datetime(2021, 3, 14, 12), 5))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert [r.hours for r in spells.outage_spells(rows).collect()] == [23]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def known(spark, exported, observed):
    """The history of made-up export lines (file, time, count) and observations (time, count) of one hour."""
    lines = spark.createDataFrame([(1, f, 1, f"2021-01-05 08:00:00,{c}") for f, _, c in exported], "feed_id bigint, file_name string, line_no int, line string")
    exports = spark.createDataFrame([(1, f, t) for f, t, _ in exported], "feed_id bigint, file_name string, exported_at timestamp_ntz")
    rows = spark.createDataFrame([(1, datetime(2021, 1, 5, 8), c, t) for t, c in observed], HOURS + ", loaded_at timestamp_ntz")
    return history.count_history(lines, exports, rows)


def test_an_observation_outranks_later_exports(spark):
    day = lambda m: datetime(2021, m, 10)
    found = known(spark, [("a", day(2), 5), ("b", day(2), 6), ("c", day(4), 6), ("d", day(8), 9)], [(day(6), 7), (day(7), 8)])
    assert sorted((r.known_from, r.known_until, r.cnt) for r in found.collect()) == [(day(2), day(6), 6), (day(6), day(7), 7), (day(7), None, 8)]


def test_totals_change_only_after_a_correction_is_known(spark):
    found = known(spark, [("a", datetime(2021, 2, 1), 5), ("b", datetime(2021, 3, 2), 6)], [])
    totals = history.monthly_totals(found, history.F.lit(date(2021, 5, 1)))
    assert sorted((r.as_of.month, r.month, r.feed_hours, r.total_cnt) for r in totals.collect()) == [
        (2, date(2021, 1, 1), 1, 5), (3, date(2021, 1, 1), 1, 5), (4, date(2021, 1, 1), 1, 6), (5, date(2021, 1, 1), 1, 6),
    ]


def test_weather_is_never_filled_from_later_hours_or_other_cities(spark):
    at = datetime(2021, 1, 1)
    nan, hour = float("nan"), timedelta(hours=1)
    schema = HOURS + ", t1 double, t2 double, hum double, wind_speed double, weather_code double"
    rows = [(1, at, 1, None, -1.0, None, nan, 2.0), (2, at + hour, 1, 4.0, nan, None, 8.0, None), (3, at + hour, 1, 9.0, 9.0, 9.0, 9.0, 9.0),
            (1, at + hour, 1, None, None, 5.0, None, None), (4, at + 2 * hour, 1, None, None, None, None, None)]
    feeds = spark.createDataFrame([(1, "Ulm"), (2, "Ulm"), (3, "Ulm "), (4, None)], "feed_id bigint, city string")
    found = {(r.feed_id, r.ts): tuple(r)[3:] for r in weather.filled_weather(spark.createDataFrame(rows, schema), feeds).collect()}
    assert found == {
        (1, at): (None, -1.0, None, None, 2.0), (2, at + hour): (4.0, -1.0, 5.0, 8.0, 2.0), (3, at + hour): (9.0,) * 5,
        (1, at + hour): (4.0, -1.0, 5.0, 8.0, 2.0), (4, at + 2 * hour): (None,) * 5,
    }


def test_groups_have_the_nearest_mean_and_ignore_row_order(spark):
    made = random.Random(5)
    feeds = [(i, [made.random() / 24 + (3.0 if slot % 4 == i % 4 else 0.0) / 24 for slot in range(48)]) for i in range(40)] + [(99, None)]
    schema = "feed_id bigint, profile array<double>"
    found = {r.feed_id: r for r in profiles.group_profiles(spark.createDataFrame(feeds, schema)).collect()}
    assert found.pop(99).group_no is None
    means = [np.mean([r.profile for r in found.values() if r.group_no == g], axis=0) for g in range(4)]
    for r in found.values():
        away = [math.dist(r.profile, m) for m in means]
        assert away[r.group_no] <= 1.01 * min(away)
    again = profiles.group_profiles(spark.createDataFrame(feeds[::-1], schema).repartition(7)).collect()
    assert {r.feed_id: r.group_no for r in again if r.profile} == {f: r.group_no for f, r in found.items()}


def test_few_different_profiles_are_groups_of_their_own(spark):
    share = lambda slot: [1.0 if i == slot else 0.0 for i in range(48)]
    rows = spark.createDataFrame([(1, share(3)), (2, share(5)), (3, share(3))], "feed_id bigint, profile array<double>")
    found = {r.feed_id: r.group_no for r in profiles.group_profiles(rows).collect()}
    assert found[1] == found[3] != found[2]


def test_ranges_stay_within_a_percentage_point_however_loads_arrive(spark, tmp_path):
    made = random.Random(3)
    loads = [[(1, datetime(2021, 1, 1, 8), int(made.paretovariate(1) * 10), datetime(2021, 2, day, 3)) for _ in range(3000)] for day in (1, 2, 3)]
    schema = HOURS + ", loaded_at timestamp_ntz"
    store = str(tmp_path / "store")
    for load in (loads[2], loads[0], loads[2], loads[1]):  # one of them twice
        ranges.add_loads(spark.createDataFrame(load, schema), store)
    row = ranges.typical_ranges(spark, store).first()
    values = np.array([r[2] for load in loads for r in load])
    assert (row.feed_id, row.hour, row.row_count) == (1, "08", 9000)
    for value, p in ((row.low_cnt, 0.05), (row.median_cnt, 0.5), (row.high_cnt, 0.95)):
        assert np.mean(values < value) <= p + 0.01 and np.mean(values <= value) >= p - 0.01


def cheapest_cuts(values):
    """All ways to cut, compared one by one."""
    n, best = len(values), None
    v = np.mean(np.diff(values) ** 2) / 2
    for k in range(n // 4):
        for cuts in combinations(range(4, n - 3), k):
            edges = [0, *cuts, n]
            runs = [values[a:b] for a, b in zip(edges, edges[1:], strict=False)]
            if min(map(len, runs)) >= 4:
                cost = sum(((r - r.mean()) ** 2).sum() for r in runs) + 5 * v * np.log(n) * k
                if best is None or cost < best[0] - 1e-12:
                    best = cost, list(cuts)
    return best[1]


def test_cuts_are_the_cheapest():
    made = np.random.default_rng(4)
    for size in (8, 9, 13, 17):
        for step in (0.0, 0.5, 3.0):
            values = made.normal(size=size) * 0.3 + step * (np.arange(size) >= size // 2)
            assert shifts.best_cuts(values) == cheapest_cuts(values)
    assert shifts.best_cuts(np.full(50, 0.1)) == [] and shifts.best_cuts(np.array([])) == []
    assert shifts.best_cuts(np.array([1.0, 2, 1, 2])) == []


def test_a_lasting_change_is_dated_to_its_monday(spark):
    monday = datetime(2021, 1, 4, 8)
    rows = [(100, monday + timedelta(weeks=w), 1000 + 100 * (w % 3)) for w in range(20)]
    rows += [(1, t, c // (10 if t < monday + timedelta(weeks=9) else 5) + w % 2) for w, (_, t, c) in enumerate(rows)]
    (found,) = shifts.demand_shifts(hours(spark, *rows)).collect()
    assert (found.feed_id, found.week_start) == (1, date(2021, 3, 8))
    assert abs(found.share_before - 0.1) < 0.002 and abs(found.share_after - 0.2) < 0.002
