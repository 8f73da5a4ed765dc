"""Readers for the input tables and for folders of text files."""

from velotally.sources.tables import feeds, hour_lines, hour_obs, read_table
from velotally.sources.text import lines_from_text_files, read_text_lines, split_paths

__all__ = ["feeds", "hour_lines", "hour_obs", "lines_from_text_files", "read_table", "read_text_lines", "split_paths"]
