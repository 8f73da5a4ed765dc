"""Streaming reports: running totals and means kept in the state store.

Each report stream is one stateful aggregation in ``complete`` mode.  The
state holds one (sum, row count) pair per key combination, bounded by the
key domain however much data arrives, and after every micro-batch the full current
result is written to a result folder.  Rejected lines go to a Parquet
quarantine through Spark's exactly-once file sink.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velotally.operators.aggregate import mean_from
from velotally.operators.lines import repeat_unnumbered, rows_where
from velotally.plans import specs
from velotally.plans.lines import (
    QUARANTINE_COLUMNS,
    fine_grain_sums,
    parse_data_lines,
    stage_report,
    stage_union,
)
from velotally.plans.observations import report_dimensions


def _trigger_options(writer, trigger: dict | None):
    return writer.trigger(**trigger) if trigger else writer


RESULT = "batch-"

#: Partitions, at most, of the state and results of a report stream. They hold some thousand
#: groups however much arrives, and each partition costs several files in every micro-batch.
STATE_PARTITIONS = 8


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Streams started inside get at most STATE_PARTITIONS; the session's own setting is back afterwards.

    A stream copies the session's settings when it starts, and one that resumes keeps the number of its checkpoint.
    """
    name = "spark.sql.shuffle.partitions"
    own = spark.conf.get(name)
    spark.conf.set(name, str(min(int(own), STATE_PARTITIONS)))
    try:
        yield
    finally:
        spark.conf.set(name, own)


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none when it does not exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in fs.listStatus(folder)] if fs.exists(folder) else []


def append_result(result_dir: str):
    """A foreachBatch function that writes each batch's rows to a folder of their own."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{result_dir}/{RESULT}{batch_id:019d}-{uuid.uuid4().hex}")

    return publish


def claim_result(spark: SparkSession, result_dir: str, checkpoint_dir: str) -> None:
    """Tie a result folder to one checkpoint; batch numbers of another would mix with its own."""
    owner = f"{result_dir}/owner"
    if "owner" in _children(spark, result_dir):
        found = spark.read.text(owner).first()[0]
        if found != checkpoint_dir:
            raise ValueError(f"{result_dir} belongs to the stream with checkpoint {found}")
    elif _children(spark, result_dir):
        raise ValueError(f"{result_dir} holds results of an unknown stream")
    else:
        spark.createDataFrame([(checkpoint_dir,)], "value string").coalesce(1).write.text(owner)


def read_result(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current result of a report stream: the rows of its latest finished batch.

    Only that batch's folder is opened.  Without any accepted row it is empty.
    """
    for name in sorted((n for n in _children(spark, result_dir) if n.startswith(RESULT)), reverse=True):
        if "_SUCCESS" in _children(spark, f"{result_dir}/{name}"):
            return spark.read.parquet(f"{result_dir}/{name}")
    raise FileNotFoundError(f"no finished batch under {result_dir}")


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rejected lines, those landed twice listed once; lines without a number are all listed."""
    rows = spark.read.parquet(quarantine_dir)
    return repeat_unnumbered(rows.groupBy(*QUARANTINE_COLUMNS).agg(F.count("*").alias("_times")), "_times")


def line_report_sums(lines_stream: DataFrame, report_specs: Sequence[specs.ReportSpec]) -> DataFrame:
    """Running ``total_cnt`` and ``rows`` per combination of the reports' keys.

    The state holds one row per key combination, bounded by the key domain;
    each report is rolled up from it when the result is published.
    """
    parsed = parse_data_lines(lines_stream, report_specs)
    return fine_grain_sums(parsed, report_specs, with_quarantine=False)


def start_line_reports(
    lines_stream: DataFrame,
    report_specs: Sequence[specs.ReportSpec],
    result_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Start the report stream and the quarantine stream over arriving lines.

    One stateful query computes every report in ``report_specs`` from one
    read of the stream.  Its result folder holds the current rows: one
    report in the report's own columns, several as the
    ``report, key1, key2, total_cnt, avg_cnt`` union.  Rejected lines are
    appended to ``quarantine_dir`` with the rejecting reports; read them with
    ``read_quarantine``.
    """
    claim_result(lines_stream.sparkSession, result_dir, checkpoint_dir)
    sums = line_report_sums(lines_stream, report_specs)
    if len(report_specs) == 1:
        spec = report_specs[0]

        def shape(batch: DataFrame) -> DataFrame:
            return stage_report(batch, spec)
    else:

        def shape(batch: DataFrame) -> DataFrame:
            return stage_union(batch, report_specs)

    publish = append_result(result_dir)
    writer = _trigger_options(
        sums.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: publish(shape(batch), batch_id))
        .option("checkpointLocation", f"{checkpoint_dir}/reports"),
        trigger,
    )
    with few_state_partitions(lines_stream.sparkSession):
        reports = writer.start()
    rejected = rows_where(parse_data_lines(lines_stream, report_specs), F.col("reports").isNotNull(), QUARANTINE_COLUMNS)
    quarantine = _trigger_options(
        rejected.writeStream.format("parquet")
        .option("path", quarantine_dir)
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine"),
        trigger,
    ).start()
    return [reports, quarantine]


def observation_report_sums(obs_stream: DataFrame, spec: specs.ReportSpec) -> DataFrame:
    """Running ``total_cnt`` and ``rows`` per key of one typed report over arriving observations."""
    dims = report_dimensions(obs_stream)
    return dims.groupBy(*spec.keys).agg(
        F.sum(F.col("cnt").cast("bigint")).alias("total_cnt"),
        F.count("cnt").alias("rows"),
    )


def start_observation_report(
    obs_stream: DataFrame,
    spec: specs.ReportSpec,
    result_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep one typed report up to date in ``result_dir`` while observations arrive."""
    claim_result(obs_stream.sparkSession, result_dir, checkpoint_dir)
    sums = observation_report_sums(obs_stream, spec)
    if spec.measure == "sum":
        value = F.col("total_cnt")
    else:
        value = mean_from(F.col("total_cnt"), F.col("rows")).alias("avg_cnt")
    publish = append_result(result_dir)
    writer = _trigger_options(
        sums.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: publish(batch.select(*spec.keys, value), batch_id))
        .option("checkpointLocation", checkpoint_dir),
        trigger,
    )
    with few_state_partitions(obs_stream.sparkSession):
        return writer.start()
