"""Streams keep the batch results across micro-batches, stops and restarts."""

from datetime import datetime

import pytest

from tests.conftest import make_lines
from velotally.plans import observations, specs
from velotally.plans.lines import line_report
from velotally.streaming.reports import STATE_PARTITIONS, read_quarantine, read_result, start_line_reports, start_observation_report
from velotally.streaming.upsert import read_target, start_upsert

TRIGGER = {"availableNow": True}

# Invented lines: two files' worth, one broken line, one unpadded hour.
LINES_A = ["timestamp,cnt", "2015-01-04 08:00:00,10,5,0,0,3,0,0.0,1.0,3.0", "2015-01-04 9:00:00,5,25,0,0,30,0,0.0,1.0,3.0"]
LINES_B = ["2015-01-05 08:00:00,7,15,0,0,13,0,1.0,0.0,0.0", "2015-01-05 08:00:00, 7", "2015-01-05 08:00:00,3,15,0,0,13,0,1.0,0.0,0.0"]


def run_twice(spark, tmp_path, batches, schema, start):
    """Land each batch as files, then run the stream to completion from the same checkpoint."""
    landing = str(tmp_path / "landing")
    for batch in batches:
        batch.coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
        queries = start(stream)
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()


def rows_of(df, value):
    return {tuple(r[c] for c in df.columns if c != value): r[value] for r in df.collect()}


def test_stream_total_by_hour_survives_restart(spark, tmp_path):
    a, b = make_lines(spark, LINES_A, "f/a.csv"), make_lines(spark, LINES_B, "f/b.csv")
    result, quarantine, checkpoint = (str(tmp_path / n) for n in ("result", "quarantine", "checkpoint"))
    run_twice(
        spark, tmp_path, [a, b], a.schema,
        lambda s: start_line_reports(s, [specs.TOTAL_BY_HOUR], result, quarantine, checkpoint, TRIGGER),
    )
    expected = rows_of(line_report(a.unionByName(b), specs.TOTAL_BY_HOUR), "total_cnt")
    assert rows_of(read_result(spark, result), "total_cnt") == expected == {("08",): 20, ("9",): 5}
    q = spark.read.parquet(quarantine).collect()
    assert [(r.file_name, r.line_no) for r in q] == [("f/b.csv", 2)]


def test_stream_all_reports_matches_batch(spark, tmp_path):
    a, b = make_lines(spark, LINES_A, "f/a.csv"), make_lines(spark, LINES_B, "f/b.csv")
    result, quarantine, checkpoint = (str(tmp_path / n) for n in ("result", "quarantine", "checkpoint"))
    run_twice(
        spark, tmp_path, [a, b], a.schema,
        lambda s: start_line_reports(s, specs.ALL_REPORTS, result, quarantine, checkpoint, TRIGGER),
    )
    got = read_result(spark, result)
    assert got.columns == ["report", "key1", "key2", "total_cnt", "avg_cnt"]
    both = a.unionByName(b)
    for spec in specs.ALL_REPORTS:
        single = line_report(both, spec).collect()
        mine = [r for r in got.collect() if r.report == spec.name]
        assert sorted(tuple(r) for r in single) == sorted(
            (r.key1, *([r.key2] if len(spec.keys) > 1 else []), r.total_cnt if spec.measure == "sum" else r.avg_cnt) for r in mine
        )


def test_report_state_has_few_partitions_and_the_session_keeps_its_own(spark, tmp_path):
    name, own = "spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set(name, "40")
    try:
        lines, queries = make_lines(spark, LINES_A, "f/a.csv"), []
        start = lambda s: queries.extend(start_line_reports(s, [specs.TOTAL_BY_HOUR], *(str(tmp_path / n) for n in "rqc"), TRIGGER)) or queries
        run_twice(spark, tmp_path, [lines], lines.schema, start)
        assert queries[0].lastProgress["stateOperators"][0]["numShufflePartitions"] == STATE_PARTITIONS
        assert spark.conf.get(name) == "40"
    finally:
        spark.conf.set(name, own)


OBS_SCHEMA = (
    "feed_id bigint, ts timestamp_ntz, cnt int, t1 double, t2 double, hum double, wind_speed double, "
    "weather_code double, is_holiday double, is_weekend double, season double, loaded_at timestamp_ntz"
)


def obs_row(feed, hour, cnt, t1, loaded_hour):
    return (feed, datetime(2021, 3, 1, hour), cnt, t1, t1, 50.0, 5.0, 1.0, 0.0, 0.0, 0.0, datetime(2021, 3, 2, loaded_hour))


def test_stream_typed_mean_matches_batch(spark, tmp_path):
    a = spark.createDataFrame([obs_row(1, 8, 10, 5.0, 1), obs_row(1, 9, 4, None, 1)], OBS_SCHEMA)
    b = spark.createDataFrame([obs_row(2, 8, 20, 15.0, 2), obs_row(1, 8, 10, 5.0, 1)], OBS_SCHEMA)
    result, checkpoint = str(tmp_path / "result"), str(tmp_path / "checkpoint")
    run_twice(
        spark, tmp_path, [a, b], a.schema,
        lambda s: start_observation_report(s, specs.AVG_BY_HOUR_TEMPERATURE, result, checkpoint, TRIGGER),
    )
    expected = rows_of(observations.avg_by_hour_temperature(a.unionByName(b)), "avg_cnt")
    assert rows_of(read_result(spark, result), "avg_cnt") == expected


def test_upsert_keeps_latest_even_when_older_load_arrives_late(spark, tmp_path):
    newer = spark.createDataFrame([obs_row(1, 8, 99, 5.0, 5), obs_row(2, 8, 1, 5.0, 1)], OBS_SCHEMA)
    older = spark.createDataFrame([obs_row(1, 8, 10, 5.0, 1), obs_row(1, 8, 10, 5.0, 1), obs_row(3, 9, 7, None, 1)], OBS_SCHEMA)
    target, checkpoint = str(tmp_path / "target"), str(tmp_path / "checkpoint")
    run_twice(spark, tmp_path, [newer, older], newer.schema, lambda s: start_upsert(s, target, checkpoint, trigger=TRIGGER))
    rows = {(r.feed_id, r.ts.hour): r.cnt for r in read_target(spark, target).collect()}
    assert rows == {(1, 8): 99, (2, 8): 1, (3, 9): 7}


def test_upsert_survives_replays_and_a_new_checkpoint(spark, tmp_path):
    from velotally.streaming.upsert import append_batch, compact

    batch = spark.createDataFrame([obs_row(1, 8, 10, 5.0, 1), obs_row(1, 8, 12, 5.0, 2)], OBS_SCHEMA)
    target = str(tmp_path / "target")
    for _ in range(2):
        append_batch(batch, target)
    later = spark.createDataFrame([obs_row(1, 8, 3, 5.0, 1), obs_row(2, 9, 4, 5.0, 1), obs_row(1, 8, 20, 5.0, 9)], OBS_SCHEMA)
    run_twice(spark, tmp_path, [later], later.schema, lambda s: start_upsert(s, target, str(tmp_path / "new"), trigger=TRIGGER))
    compact(spark, target, str(tmp_path / "compacted"))
    for folder in (target, str(tmp_path / "compacted")):
        assert sorted((r.feed_id, r.ts.hour, r.cnt) for r in read_target(spark, folder).collect()) == [(1, 8, 20), (2, 9, 4)]


def test_report_folder_belongs_to_one_checkpoint_and_may_be_empty(spark, tmp_path):
    a = make_lines(spark, ["timestamp,cnt", "x", "x"]).unionByName(make_lines(spark, ["timestamp,cnt", "x", "x"]))
    result, quarantine = str(tmp_path / "r"), str(tmp_path / "q")

    def start(checkpoint):
        return lambda s: start_line_reports(s, [specs.TOTAL_BY_HOUR], result, quarantine, str(tmp_path / checkpoint), TRIGGER)

    run_twice(spark, tmp_path, [a], a.schema, start("c"))
    assert read_result(spark, result).collect() == []
    assert sorted(r.line_no for r in read_quarantine(spark, quarantine).collect()) == [2, 3]
    with pytest.raises(ValueError, match="belongs to"):
        run_twice(spark, tmp_path, [a], a.schema, start("other"))


@pytest.mark.parametrize("n", [1])
def test_stream_schema_matches_batch(spark, tmp_path, n):
    a = make_lines(spark, LINES_A)
    result, quarantine, checkpoint = (str(tmp_path / x) for x in ("r", "q", "c"))
    run_twice(
        spark, tmp_path, [a], a.schema,
        lambda s: start_line_reports(s, [specs.AVG_BY_HOUR_WIND], result, quarantine, checkpoint, TRIGGER),
    )
    assert read_result(spark, result).columns == ["hour", "wind_band", "avg_cnt"]


def test_read_result_takes_the_latest_batch_once(spark, tmp_path):
    from velotally.streaming.reports import append_result

    publish = append_result(str(tmp_path / "r"))
    schema = "hour string, total_cnt bigint"
    publish(spark.createDataFrame([("08", 5)], schema), 0)
    latest = spark.createDataFrame([("08", 9), ("09", 1)], schema)
    publish(latest, 1)
    publish(latest, 1)  # the same batch replayed after a restart
    rows = sorted(tuple(r) for r in read_result(spark, str(tmp_path / "r")).collect())
    assert rows == [("08", 9), ("09", 1)]


LOADS = "feed_id bigint, ts timestamp_ntz, cnt int, loaded_at timestamp_ntz"
