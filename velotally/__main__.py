"""Command line: run a report job from CSV files (or a line table) to text files.

    spark-submit --py-files velotally.zip velotally/__main__.py REPORT INPUT OUTPUT
                 [--quarantine DIR] [--fail-on-reject] [--table]
    python -m velotally REPORT INPUT OUTPUT ...

REPORT is one of the six report names, ``all_reports`` (one sub-folder per
report under OUTPUT) or ``land_lines`` (a typed Parquet table under
OUTPUT/status=landed and its quarantine under OUTPUT/status=quarantined).
Arguments after OUTPUT are ignored.  INPUT is a file, folder or glob of
text files, or several joined by commas, gzip and other codecs decoded by suffix; with ``--table`` it is
a Parquet line table instead.  The master
and resources come from spark-submit; nothing is fixed here.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from velotally.plans import jobs, specs
from velotally.sources import lines_from_text_files, split_paths


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="velotally", description=__doc__.split("\n\n")[0])
    parser.add_argument("report", choices=[*specs.REPORTS_BY_NAME, "all_reports", "land_lines"])
    parser.add_argument("input")
    parser.add_argument("output")
    parser.add_argument("ignored", nargs="*", help="further arguments are accepted and ignored")
    parser.add_argument("--quarantine", help="quarantine folder (default: OUTPUT_quarantine)")
    parser.add_argument("--fail-on-reject", action="store_true", help="fail on the first rejected line")
    parser.add_argument("--table", action="store_true", help="INPUT is a Parquet line table")
    args = parser.parse_args(argv)
    if args.fail_on_reject and args.report == "land_lines":
        parser.error("land_lines always quarantines; --fail-on-reject is for reports")

    spark = SparkSession.builder.appName(f"velotally-{args.report}").getOrCreate()
    if args.table:
        lines = spark.read.parquet(args.input)
    else:
        lines = lines_from_text_files(spark, split_paths(args.input))
    quarantine = args.quarantine or f"{args.output.rstrip('/')}_quarantine"
    if args.report == "all_reports":
        outputs = {s.name: f"{args.output.rstrip('/')}/{s.name}" for s in specs.ALL_REPORTS}
        jobs.run_all_reports_job(spark, lines, outputs, quarantine, fail_on_reject=args.fail_on_reject)
    elif args.report == "land_lines":
        jobs.land_lines(spark, lines, args.output)
    else:
        jobs.run_report_job(
            spark, lines, specs.REPORTS_BY_NAME[args.report], args.output, quarantine, args.fail_on_reject
        )


if __name__ == "__main__":
    main()
