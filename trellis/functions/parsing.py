"""Field validation and conversion as Spark column expressions.

Every check is a regular expression plus a ``try_cast``, so parsing stays
inside whole-stage code generation and never calls back into Python.
Patterns are anchored with ``\\z`` (absolute end) rather than ``$``, which in
Java also matches before a final carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and one or more ASCII digits, nothing else.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A line that holds nothing but ASCII white space.
BLANK_PATTERN = r"^[ \t\n\r\f\x0B]*\z"

SPACE_AND_TAB = " \t"
ASCII_WHITE_SPACE = " \t\n\r\f\u000b"


def trim_chars(col: Column, chars: str) -> Column:
    """Remove the given characters from both ends of a string column."""
    return F.btrim(col, F.lit(chars))


def strip_one_carriage_return(line: Column) -> Column:
    """Remove a single carriage return at the very end of the line."""
    return F.regexp_replace(line, r"\r\z", "")


def split_fields(line: Column) -> Column:
    """Split on ',' keeping empty pieces, trailing ones included."""
    return F.split(line, ",", -1)


def drop_last_if_empty(fields: Column) -> Column:
    """Drop one trailing empty field, as left by a trailing comma."""
    n = F.size(fields)
    return F.when((n > 0) & (F.element_at(fields, -1) == ""), F.slice(fields, 1, n - 1)).otherwise(fields)


def drop_trailing_empty(line: Column) -> Column:
    """Split a line on ',' and drop every trailing empty field."""
    stripped = F.regexp_replace(line, r",+\z", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(split_fields(stripped))


def field(fields: Column, index: int) -> Column:
    """The 0-based field ``index``, or null when the line is shorter."""
    return F.get(fields, index)


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is a sign and ASCII digits (range not checked)."""
    return text.rlike(INTEGER_PATTERN)


def to_int64(text: Column) -> Column:
    """The 64-bit value of an integer field, null when malformed or out of range."""
    return F.when(is_integer_text(text), text.try_cast("bigint"))


def is_int64_text(text: Column) -> Column:
    """True when ``text`` is an integer field within the 64-bit signed range."""
    return F.coalesce(is_integer_text(text) & to_int64(text).isNotNull(), F.lit(False))


def to_finite_double(text: Column) -> Column:
    """The nearest double of a decimal or exponent field, null unless finite."""
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def is_blank(line: Column) -> Column:
    """True when the line is empty after trimming ASCII white space."""
    return line.rlike(BLANK_PATTERN)


def lenient_int64(fields: Column, index: int) -> Column:
    """Field ``index`` trimmed of ASCII white space as a 64-bit integer, else null."""
    return to_int64(trim_chars(field(fields, index), ASCII_WHITE_SPACE))
