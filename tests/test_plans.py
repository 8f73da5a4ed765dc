"""Plan shape: no Python in the path, one hash exchange per report, pruned scans."""

import pytest

from velotally import queries as q


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


def exchanges(text):
    """Number of shuffle exchanges and how many of them hash-partition."""
    import re

    nodes = re.findall(r"^\(\d+\) Exchange\n.*?Arguments: (\w+)", text, flags=re.M | re.S)
    return len(nodes), sum(1 for kind in nodes if kind == "hashpartitioning")


def scans(text):
    import re

    return len(re.findall(r"^\(\d+\) Scan parquet", text, flags=re.M))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "name",
    ["total_by_hour", "avg_by_hour_temperature", "all_reports", "total_by_city_hour", "line_total_by_hour",
     "quarantine", "derive_weekday", "total_by_hour_latest", "total_by_hour_all_sources"],
)
def test_no_python_evaluation(spark, sf001, name):
    text = formatted(getattr(q, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), text


def test_typed_report_has_one_hash_exchange_and_partial_aggregate(spark, sf001):
    df = q.avg_by_hour_wind(spark, sf001)
    text = formatted(df)
    assert exchanges(text) == (1, 1), text
    assert "partial_sum" in text and "partial_count" in text


def test_all_reports_scans_once_and_rolls_up_the_fine_grain(spark, sf001):
    df = q.all_reports(spark, sf001)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan parquet") == 1, final
    assert final.count("Expand") == 1, final
    assert final.count("Exchange hashpartitioning") == 2, final


def test_line_stage_is_one_scan_one_hash_exchange(spark, sf001):
    from velotally.plans import specs
    from velotally.plans.lines import report_stage
    from velotally.sources import hour_lines

    text = formatted(report_stage(hour_lines(spark, sf001), specs.ALL_REPORTS))
    assert scans(text) == 1, text
    assert exchanges(text) == (1, 1), text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = formatted(q.total_by_hour(spark, sf001))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("t1" not in line and "loaded_at" not in line for line in read_schema), read_schema


def test_city_join_aggregates_before_joining(spark, sf001):
    text = formatted(q.total_by_city_hour(spark, sf001))
    assert "BroadcastHashJoin" in text or "SortMergeJoin" in text, text
    assert text.count("partial_sum") == 2, text



def test_each_line_is_split_once(spark, sf001):
    from pyspark.sql import functions as F

    from velotally.operators.lines import drop_header_lines, read_fields, rows_where
    from velotally.sources import hour_lines

    parsed = read_fields(drop_header_lines(hour_lines(spark, sf001)))
    readable = rows_where(parsed, F.col("hour").isNotNull() & F.col("cnt").isNotNull(), ["hour", "cnt"])
    for df in (readable, q.quarantine(spark, sf001)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert text.count("split(rtrim(line") == 1, text


@pytest.mark.parametrize(("name", "keys", "gathers"), [("dedup_lines", "feed_id", "HashAggregate"), ("resolved_citywide_hours", "feed_id", "Sort [feed_id")])
def test_rows_are_dealt_out_before_they_are_gathered(spark, sf001, name, keys, gathers):
    above, below = plan_text(getattr(q, name)(spark, sf001)).split(f"Exchange hashpartitioning({keys}", 1)
    assert gathers in above
    assert gathers not in below
