"""velotally: bike-rental demand reports as Spark DataFrame jobs.

The library reads hourly rental counts from raw CSV export lines or from a
typed observation table and reports total and mean demand by hour of day,
weather band, weekday, season, month and calendar flags.  Every report is a
declarative DataFrame plan (scan, narrow parsing, partial aggregate, one
small shuffle), so the same code runs on a laptop and on a cluster.

Sub-packages:

* ``functions``  column expressions: field splitting, strict number parsing,
  calendar labels and weather bands.
* ``sources``    readers for the raw line table and for folders of text files.
* ``operators``  DataFrame transforms: header filter, line parsing,
  quarantine, grouped sum and mean, latest-row resolution.
* ``plans``      the reports and the file-writing jobs built from them.
* ``sinks``      the tuple-text report writer.
* ``streaming``  incremental versions of the reports and an upsert merge.
* ``queries``    one ``(spark, tables_folder)`` entry point per query.
"""

__version__ = "0.1.0"
