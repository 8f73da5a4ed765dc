"""Strict number reading for text fields.

Spark's own casts are lenient (they trim blanks and accept ``1d``, ``0x1p3``
or ``inf`` as numbers), so each reader first checks the exact syntax and
only then casts.  A value that fails the syntax or the range is null;
callers decide whether a null rejects the line.

The common case is checked without regular expressions: a count may only
contain digits and a sign, a decimal only digits, sign, point, exponent
letter and surrounding blanks.  Within those characters the cast accepts
exactly the documented syntax (one leading sign, digits with optional
fraction, optional exponent) and returns null for anything else, such as
``1-2`` or ``1e``.  Only text with other characters (``NaN``,
``Infinity``, junk) goes through the full pattern.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign then ASCII digits: the syntax of a 32-bit count.
INT_SYNTAX = r"^[+-]?[0-9]+$"

# Decimal number with optional surrounding white space: optional sign, then
# digits with an optional fraction (or a fraction alone) and an optional
# exponent, or NaN or Infinity.
DECIMAL_SYNTAX = r"^\s*[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"

_INT_CHARS = "0123456789+-"
_BLANKS = " \t\n\r\f\u000b"
_DECIMAL_CHARS = "0123456789+-.eE" + _BLANKS


def _only(text: Column, allowed: str) -> Column:
    """True when ``text`` has no character outside ``allowed``."""
    return F.translate(text, allowed, "") == F.lit("")


def parse_int32(text: Column) -> Column:
    """Integer value of ``text`` when it is a sign plus digits within 32 bits, else null."""
    return F.when(_only(text, _INT_CHARS), text.try_cast("int"))


def parse_decimal(text: Column) -> Column:
    """Double value of ``text`` under decimal syntax (NaN kept as NaN), else null."""
    return F.when(_only(text, _DECIMAL_CHARS) | text.rlike(DECIMAL_SYNTAX), text.try_cast("double"))
