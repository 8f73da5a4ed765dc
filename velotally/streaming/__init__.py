"""Incremental versions of the reports and an upsert of arriving observations.

All streams use Structured Streaming with a checkpoint folder: progress and
running sums live in the checkpoint's offset log and state store, so a
restart after a stop neither loses nor recounts a row.  There is no
watermark: a late row counts in full whenever it arrives.
"""
