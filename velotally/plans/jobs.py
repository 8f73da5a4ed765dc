"""File-writing jobs: CSV lines in, tuple-text reports and a quarantine out.

Each job reads its input once, builds one report stage (see
``velotally.plans.lines``), checkpoints it to the session's shared checkpoint
folder and writes every output from that small stage.  Output folders that
already exist are refused before any work starts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotally.operators.lines import drop_header_lines, read_fields, repeat_unnumbered
from velotally.plans import specs
from velotally.plans.lines import (
    report_stage,
    stage_quarantine,
    stage_report,
    stage_union,
)
from velotally.sinks.tuple_text import write_tuple_text
from velotally.workspace import checkpoint_root, path_exists, refuse_existing

LANDED_COLUMNS = (
    "feed_id",
    "file_name",
    "line_no",
    "ts",
    "hour",
    "cnt",
    "t1",
    "t2",
    "hum",
    "wind_speed",
    "weather_code",
    "is_holiday",
    "is_weekend",
    "season_code",
)


def run_report_job(
    spark: SparkSession,
    lines: DataFrame,
    spec: specs.ReportSpec,
    output_dir: str,
    quarantine_dir: str,
    fail_on_reject: bool = False,
) -> DataFrame:
    """Write one report as a tuple-text file and its rejected lines as Parquet.

    Returns the report rows (from the checkpointed stage, so reading them
    costs nothing more).  With ``fail_on_reject`` the first rejected line
    fails the job instead.
    """
    checkpoint_root(spark)
    refuse_existing(spark, [output_dir, quarantine_dir])
    stage = report_stage(lines, [spec], fail_on_reject).checkpoint(eager=True)
    report = stage_report(stage, spec)
    unordered = stage_report(stage, spec, ordered=False)
    run_concurrently(
        [
            lambda: write_tuple_text(unordered, spec.keys, spec.value_column, output_dir),
            lambda: stage_quarantine(stage).write.mode("errorifexists").parquet(quarantine_dir),
        ]
    )
    return report


def run_all_reports_job(
    spark: SparkSession,
    lines: DataFrame,
    output_dirs: dict[str, str],
    quarantine_dir: str,
    report_specs: Sequence[specs.ReportSpec] = specs.ALL_REPORTS,
    fail_on_reject: bool = False,
) -> DataFrame:
    """All reports from one reading of ``lines``: one folder each, one shared quarantine.

    ``output_dirs`` maps report name to its folder.  Each quarantine row is a
    rejected line listed once with the reports that reject it.  Returns the
    union of the report rows as ``report, key1, key2, total_cnt, avg_cnt``.
    """
    checkpoint_root(spark)
    refuse_existing(spark, [output_dirs[s.name] for s in report_specs] + [quarantine_dir])
    stage = report_stage(lines, report_specs, fail_on_reject).checkpoint(eager=True)

    def write_report(spec: specs.ReportSpec):
        rows = stage_report(stage, spec, ordered=False)
        return lambda: write_tuple_text(rows, spec.keys, spec.value_column, output_dirs[spec.name])

    run_concurrently(
        [write_report(spec) for spec in report_specs]
        + [lambda: stage_quarantine(stage).write.mode("errorifexists").parquet(quarantine_dir)]
    )
    return stage_union(stage, report_specs)


def run_concurrently(actions: Sequence[Callable[[], object]]) -> None:
    """Run independent Spark actions from parallel driver threads.

    Each output of a job is a small Spark job of its own; submitting them
    together lets the scheduler overlap them instead of paying each one's
    start-up in turn.  The first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()


LANDED = "landed"
QUARANTINED = "quarantined"
STATUS = "status"


ENTRY_SCHEMA = (
    "feed_id bigint, file_name string, line_no int, ts string, hour string, cnt int, t1 double, t2 double, hum double, "
    "wind_speed double, weather_code double, is_holiday string, is_weekend string, season_code double, line string, status string"
)


def landing_entries(lines: DataFrame) -> DataFrame:
    """Landed and quarantined rows of a line table, one per line.

    Copies of a line (equal file and line number) are removed before anything
    is parsed, which also spreads the work.  A line lands when the hour report
    can read it (hour and count); its unreadable measurements are null.  Other
    data lines are quarantined with their text.  Column ``status`` tells the
    two apart.
    """
    columns = ("feed_id", "file_name", "line_no", "line")
    once = repeat_unnumbered(drop_header_lines(lines).groupBy(*columns).agg(F.count("*").alias("_times")), "_times")
    parsed = read_fields(once).withColumnRenamed("temperature", "t1")
    readable = F.col("hour").isNotNull() & F.col("cnt").isNotNull()
    landed = F.struct(
        *[F.col(c) for c in LANDED_COLUMNS], F.lit(None).cast("string").alias("line"), F.lit(LANDED).alias(STATUS)
    )
    kept_text = [F.col(c) if c in columns else F.lit(None).cast(parsed.schema[c].dataType).alias(c) for c in LANDED_COLUMNS]
    quarantined = F.struct(*kept_text, F.col("line"), F.lit(QUARANTINED).alias(STATUS))
    entry = F.when(readable, landed).otherwise(quarantined)
    return parsed.select(F.explode(F.array(entry)).alias("_entry")).select("_entry.*")


def _entries(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(ENTRY_SCHEMA).parquet(output_dir)


def missing_entries(entries: DataFrame, there: DataFrame) -> DataFrame:
    """``entries`` without as many equal unnumbered rows as ``there`` has; numbered rows all stay."""
    unnumbered = F.col("line_no").isNull()
    counted = entries.where(unnumbered).withColumn("_more", F.lit(1)).unionByName(there.where(unnumbered).withColumn("_more", F.lit(-1)))
    lacking = counted.groupBy(*entries.columns).agg(F.sum("_more").alias("_times")).where("_times > 0")
    return entries.where(~unnumbered).unionByName(repeat_unnumbered(lacking, "_times"))


def land_lines(spark: SparkSession, lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse lines into a typed table keyed by ``(file_name, line_no)`` plus a quarantine.

    Both parts lie under ``output_dir``, as ``status=landed`` and
    ``status=quarantined``.  What is there already is left out, so a rerun adds
    nothing, a new file adds its own lines, and a run after a stopped one
    completes it.  Numbered lines are known by file and number, before parsing.
    Lines without numbers are counted: of equal rows of a file, those that the
    output lacks are added, so a file that has grown adds its new lines.
    Returns the landed table, empty when no line is readable.
    """
    if path_exists(spark, output_dir):
        there = _entries(spark, output_dir)
        known = there.where("line_no is not null").select("file_name", "line_no").distinct()
        same = lines["file_name"].eqNullSafe(known["file_name"]) & (lines["line_no"] == known["line_no"])
        entries = missing_entries(landing_entries(lines.join(known, same, "left_anti")), there)
    else:
        entries = landing_entries(lines)
    # Sorted by key inside each file, so Parquet statistics let lookups by
    # file skip row groups; the partitioned write sorts by status anyway.
    entries = entries.sortWithinPartitions(STATUS, "file_name", "line_no")
    entries.write.mode("append").partitionBy(STATUS).parquet(output_dir)
    return landed_table(spark, output_dir)


def landed_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """The landed observations written by ``land_lines``."""
    return _entries(spark, output_dir).where(F.col(STATUS) == LANDED).select(*LANDED_COLUMNS)


def landing_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines ``land_lines`` could not land, with file, line number and text."""
    return _entries(spark, output_dir).where(F.col(STATUS) == QUARANTINED).select("feed_id", "file_name", "line_no", "line")
