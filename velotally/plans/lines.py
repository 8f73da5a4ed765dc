"""The six reports over raw export lines, with their quarantine, in one pass.

Each report reads only the fields it needs and rejects a line when one of
them is missing or unreadable; a line rejected by one report still counts
in the others.  Rejected lines are not counted but listed in a quarantine
with the names of the reports that reject them.

``report_stage`` computes every requested report *and* the quarantine from a
single scan with a single shuffle.  It aggregates once at the finest grain,
all report keys together (hour, bands, weekday, flags, season, month), with
the line's identity added to the grouping only when some report rejects the
line.  Partial aggregation in the map tasks collapses the lines to at most
one row per key combination, a number fixed by the key domain rather than
by the data size, so hot keys cost nothing extra; each rejected
``(file_name, line_no)`` stays a group of its own, listed once.  Every report
is then a roll-up of this small stage, which is checkpointed so that writing
several outputs never rescans the input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.operators.lines import all_not_null, drop_header_lines, read_fields, repeat_unnumbered, rows_where
from velotally.plans import specs
from velotally.plans.rollup import fine_grain, report_keys, report_rows, union_rows

QUARANTINE_COLUMNS = ("feed_id", "file_name", "line_no", "line", "reports")


def accepts(spec: specs.ReportSpec) -> Column:
    """True when every field that ``spec`` reads is present and readable."""
    return all_not_null("cnt", *spec.keys)


def rejecting_reports(report_specs: Sequence[specs.ReportSpec]) -> Column:
    """Names of the reports in ``report_specs`` that reject the line, in order.

    Built by joining the names of rejecting reports (``concat_ws`` skips
    nulls) and splitting again, which stays inside generated code.
    """
    names = F.concat_ws(",", *[F.when(~accepts(s), F.lit(s.name)) for s in report_specs])
    return F.split(names, ",", -1)


def any_rejects(report_specs: Sequence[specs.ReportSpec]) -> Column:
    accepted_by_all = F.lit(True)
    for spec in report_specs:
        accepted_by_all = accepted_by_all & accepts(spec)
    return ~accepted_by_all


def parse_data_lines(lines: DataFrame, report_specs: Sequence[specs.ReportSpec], fail_on_reject: bool = False) -> DataFrame:
    """Header-free lines with their fields read and the rejecting reports listed.

    With ``fail_on_reject`` the job stops on the first line a report rejects,
    naming its file and line number, instead of quarantining it.
    """
    parsed = read_fields(drop_header_lines(lines))
    rejected = any_rejects(report_specs)
    reports = F.when(rejected, rejecting_reports(report_specs))
    if fail_on_reject:
        reports = F.when(
            rejected,
            F.raise_error(
                F.concat(
                    F.lit("rejected line "),
                    F.coalesce(F.col("file_name"), F.lit("?")),
                    F.lit(":"),
                    F.coalesce(F.col("line_no").cast("string"), F.lit("?")),
                    F.lit(" by "),
                    F.array_join(rejecting_reports(report_specs), ","),
                )
            ),
        )
    return parsed.withColumn("reports", reports)


def fine_grain_sums(parsed: DataFrame, report_specs: Sequence[specs.ReportSpec], with_quarantine: bool) -> DataFrame:
    """``total_cnt`` and ``rows`` per combination of all report keys.

    With ``with_quarantine`` a rejected line also keeps ``feed_id, file_name,
    line_no, line, reports`` in its grouping (they are null for accepted
    lines), so it forms a group of its own that still counts in the reports
    that accept it.
    """
    keys = report_keys(report_specs)
    if not with_quarantine:
        return fine_grain(parsed, keys)
    rejected = F.col("reports").isNotNull()
    line_columns = [F.when(rejected, F.col(c)).alias(c) for c in QUARANTINE_COLUMNS]
    return fine_grain(parsed.select(*keys, *line_columns, "cnt"), keys + list(QUARANTINE_COLUMNS), lines="n_lines")


def report_stage(lines: DataFrame, report_specs: Sequence[specs.ReportSpec], fail_on_reject: bool = False) -> DataFrame:
    """Fine-grain sums and the quarantine entries from one scan of ``lines``.

    Roll it up with ``stage_report`` / ``stage_union`` and read the rejected
    lines with ``stage_quarantine``.
    """
    parsed = parse_data_lines(lines, report_specs, fail_on_reject)
    return fine_grain_sums(parsed, report_specs, with_quarantine=True)


def stage_report(stage: DataFrame, spec: specs.ReportSpec, ordered: bool = True) -> DataFrame:
    """One report rolled up from a stage, under the report's own column names."""
    return report_rows(stage, spec, null_keys_reject=True, ordered=ordered)


def stage_union(stage: DataFrame, report_specs: Sequence[specs.ReportSpec]) -> DataFrame:
    """All reports of a stage as ``report, key1, key2, total_cnt, avg_cnt``."""
    return union_rows(stage, report_specs, null_keys_reject=True)


def stage_quarantine(stage: DataFrame) -> DataFrame:
    """The quarantine entries of a stage: one row per rejected (file_name, line_no).

    Lines without a number are different lines even when equal, and are listed each.
    """
    return repeat_unnumbered(stage.filter(F.col("reports").isNotNull()), "n_lines").select(*QUARANTINE_COLUMNS)


def line_report(lines: DataFrame, spec: specs.ReportSpec) -> DataFrame:
    """One report over raw lines, rejected lines left out (no files written)."""
    return stage_report(report_stage(lines, [spec]), spec)


def quarantine_bad_lines(lines: DataFrame, report_specs: Sequence[specs.ReportSpec] = specs.ALL_REPORTS) -> DataFrame:
    """Every data line rejected by at least one report, with the rejecting reports.

    Narrow (no shuffle): a line landed twice gives two rows.
    """
    parsed = parse_data_lines(lines, report_specs)
    return rows_where(parsed, F.col("reports").isNotNull(), QUARANTINE_COLUMNS)
