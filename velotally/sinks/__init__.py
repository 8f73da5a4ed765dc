"""Report writers."""

from velotally.sinks.tuple_text import read_numbered_lines, tuple_lines, write_tuple_text

__all__ = ["read_numbered_lines", "tuple_lines", "write_tuple_text"]
