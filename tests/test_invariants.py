"""Laws the reports obey whatever the data: totals add up, doubling, order and zone independence."""

import pytest
from pyspark.sql import functions as F

from velotally.operators.aggregate import grouped_sum
from velotally.plans import observations, specs
from velotally.plans.lines import line_report
from velotally.sources import hour_lines, hour_obs


def as_dict(df, value):
    return {tuple(r[c] for c in df.columns if c != value): r[value] for r in df.collect()}


def test_hour_totals_add_up_to_the_table(spark, sf001):
    obs = hour_obs(spark, sf001)
    total = obs.agg(F.sum("cnt")).first()[0]
    assert sum(r.total_cnt for r in observations.total_by_hour(obs).collect()) == total


def test_weekend_sums_add_up_to_the_table(spark, sf001):
    obs = hour_obs(spark, sf001)
    total = obs.agg(F.sum("cnt")).first()[0]
    assert sum(r.total_cnt for r in observations.grouped_sum_by_weekend(obs).collect()) == total


def test_doubling_doubles_totals_and_keeps_means(spark, sf001):
    obs = hour_obs(spark, sf001)
    doubled = obs.unionByName(obs)
    single = as_dict(observations.total_by_hour(obs), "total_cnt")
    assert as_dict(observations.total_by_hour(doubled), "total_cnt") == {k: 2 * v for k, v in single.items()}
    means = as_dict(observations.avg_by_hour_temperature(obs), "avg_cnt")
    doubled_means = as_dict(observations.avg_by_hour_temperature(doubled), "avg_cnt")
    assert doubled_means.keys() == means.keys()
    assert all(doubled_means[k] == pytest.approx(v, rel=1e-12) for k, v in means.items())


def test_line_report_ignores_row_order_and_partitioning(spark, sf001):
    lines = hour_lines(spark, sf001)
    base = as_dict(line_report(lines, specs.AVG_BY_WEEKDAY_SEASON), "avg_cnt")
    shuffled = lines.repartition(13).orderBy(F.rand(7))
    again = as_dict(line_report(shuffled, specs.AVG_BY_WEEKDAY_SEASON), "avg_cnt")
    assert again.keys() == base.keys()
    assert all(again[k] == pytest.approx(v, rel=1e-12) for k, v in base.items())


@pytest.mark.parametrize("zone", ["Europe/London", "America/Sao_Paulo", "Asia/Kolkata"])
def test_typed_reports_ignore_session_time_zone(spark, sf001, zone):
    obs = hour_obs(spark, sf001)
    before = {s.name: as_dict(observations.run_report(obs, s), s.value_column) for s in specs.ALL_REPORTS}
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = {s.name: as_dict(observations.run_report(obs, s), s.value_column) for s in specs.ALL_REPORTS}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert after == before


def test_city_totals_sum_to_hour_totals(spark, sf001):
    from velotally import queries

    by_city = queries.total_by_city_hour(spark, sf001)
    summed = as_dict(grouped_sum(by_city, ["hour"], measure="total_cnt"), "total_cnt")
    assert summed == as_dict(queries.total_by_hour(spark, sf001), "total_cnt")


def test_latest_total_equals_total_over_latest_rows(spark, sf001):
    from velotally import queries

    latest = queries.latest_observations(spark, sf001)
    assert as_dict(observations.total_by_hour(latest), "total_cnt") == as_dict(
        queries.total_by_hour_latest(spark, sf001), "total_cnt"
    )


def test_all_reports_rows_equal_single_reports(spark, sf001):
    obs = hour_obs(spark, sf001)
    union = observations.all_reports(obs).collect()
    for spec in specs.ALL_REPORTS:
        single = observations.run_report(obs, spec).collect()
        mine = [r for r in union if r.report == spec.name]
        assert len(mine) == len(single)
