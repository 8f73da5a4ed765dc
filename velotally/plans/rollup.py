"""Several reports from one fine-grain aggregate.

All six reports group the same rows by different subsets of a few
low-cardinality keys.  Aggregating once by *all* the keys (sum and row count
of the count) gives a small table whose size is fixed by the key domain, not
by the data; each report is then a roll-up of that table.  One scan, one
partial aggregate per input row, one shuffle of pre-aggregated rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velotally.operators.aggregate import mean_from
from velotally.operators.lines import all_not_null
from velotally.plans import specs


def report_keys(report_specs: Sequence[specs.ReportSpec]) -> list[str]:
    """Every key column the reports group by, each once, in report order."""
    return list(dict.fromkeys(k for spec in report_specs for k in spec.keys))


def fine_grain(df: DataFrame, keys: Sequence[str], measure: str = "cnt", lines: str | None = None) -> DataFrame:
    """``total_cnt`` (64-bit) and ``rows`` (counted rows) per combination of ``keys``.

    ``lines`` names a further column for the number of all rows, uncounted ones included.
    """
    every = [F.count("*").alias(lines)] if lines else []
    return df.groupBy(*keys).agg(
        F.sum(F.col(measure).cast("bigint")).alias("total_cnt"),
        F.count(measure).alias("rows"),
        *every,
    )


def rollup(fine: DataFrame, spec: specs.ReportSpec, null_keys_reject: bool) -> DataFrame:
    """``total_cnt`` and ``rows`` per key of ``spec``, summed from a fine-grain table.

    With ``null_keys_reject`` a null key means the report cannot read the
    row, so those rows are left out; otherwise null is a group of its own.
    """
    counted = fine.filter(F.col("rows") > 0)
    if null_keys_reject:
        counted = counted.filter(all_not_null(*spec.keys))
    return counted.groupBy(*spec.keys).agg(F.sum("total_cnt").alias("total_cnt"), F.sum("rows").alias("rows"))


def report_rows(fine: DataFrame, spec: specs.ReportSpec, null_keys_reject: bool, ordered: bool = True) -> DataFrame:
    """One report from a fine-grain table, under the report's own column names.

    A total report is ascending by its key unless ``ordered`` is false (a
    writer that sorts by itself needs no global sort first).
    """
    rolled = rollup(fine, spec, null_keys_reject)
    if spec.measure == "sum":
        rows = rolled.select(*spec.keys, F.col("total_cnt").cast("bigint").alias("total_cnt"))
        return rows.orderBy(*spec.keys) if ordered else rows
    return rolled.select(*spec.keys, mean_from(F.col("total_cnt"), F.col("rows")).alias("avg_cnt"))


def union_rows(fine: DataFrame, report_specs: Sequence[specs.ReportSpec], null_keys_reject: bool) -> DataFrame:
    """All reports as ``report, key1, key2, total_cnt, avg_cnt``.

    ``key2`` is the second key as text (flags written ``0.0``/``1.0``), null
    for single-key reports.  The roll-ups are one GROUPING SETS aggregate
    over the small fine-grain table, one set per report, told apart by
    ``grouping_id``; with ``null_keys_reject`` a set's groups with a null key
    are dropped.
    """
    keys = report_keys(report_specs)
    rolled = (
        fine.filter(F.col("rows") > 0)
        .groupingSets([list(spec.keys) for spec in report_specs], *keys)
        .agg(
            F.grouping_id().alias("_set"),
            F.sum("total_cnt").alias("total_cnt"),
            F.sum("rows").alias("rows"),
        )
    )

    def set_id(spec: specs.ReportSpec) -> int:
        # grouping_id has one bit per key column, set when the column is not grouped.
        return sum(1 << (len(keys) - 1 - i) for i, name in enumerate(keys) if name not in spec.keys)

    def pick(choices: list[tuple[Column, Column]]) -> Column:
        result = F.when(*choices[0])
        for condition, value in choices[1:]:
            result = result.when(condition, value)
        return result

    in_set = {spec.name: F.col("_set") == set_id(spec) for spec in report_specs}
    keep = F.lit(False)
    for spec in report_specs:
        keep = keep | (in_set[spec.name] & all_not_null(*spec.keys) if null_keys_reject else in_set[spec.name])
    mean = mean_from(F.col("total_cnt"), F.col("rows"))
    return rolled.filter(keep).select(
        pick([(in_set[s.name], F.lit(s.name)) for s in report_specs]).alias("report"),
        pick([(in_set[s.name], F.col(s.keys[0]).cast("string")) for s in report_specs]).alias("key1"),
        pick(
            [(in_set[s.name], F.col(s.keys[1]).cast("string") if len(s.keys) > 1 else F.lit(None).cast("string"))
             for s in report_specs]
        ).alias("key2"),
        pick([(in_set[s.name], F.col("total_cnt") if s.measure == "sum" else F.lit(None)) for s in report_specs])
        .cast("bigint")
        .alias("total_cnt"),
        pick([(in_set[s.name], mean if s.measure == "mean" else F.lit(None)) for s in report_specs])
        .cast("double")
        .alias("avg_cnt"),
    )
