"""Column expressions for reading delimited text: numbers, dates and quote-aware splitting.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with an optional exponent, such as 3, -0.25, .5 or 8.5e-05.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# A plain decimal number: digits with an optional fraction, no sign other than minus, no exponent.
PLAIN_NUMBER_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def is_number(text: Column) -> Column:
    return text.rlike(NUMBER_PATTERN)


def is_integer(text: Column) -> Column:
    return text.rlike(INTEGER_PATTERN)


def is_valid_date(text: Column) -> Column:
    """True when text is exactly a real calendar date written YYYY-MM-DD."""
    return text.rlike(DATE_PATTERN) & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def split_literal(line: Column, sep: str) -> Column:
    """Split on every occurrence of sep, keeping empty fields; quotes mean nothing."""
    return F.split(line, re.escape(sep), -1)


# One field of a quote-aware line: runs of plain characters and quoted sections, where a
# quoted section may hold separators and doubled quotes. Possessive quantifiers keep the
# match linear and shallow on very long fields.
_FIELD = r'(?:[^{sep}"]++|"(?:[^"]++|"")*+")*+'


def split_outside_quotes(line: Column, sep: str = "\t") -> Column:
    """Split a line on separators that lie outside double quotes.

    A quoted field loses its outer quotes and a doubled quote inside it becomes one, so a
    separator inside quotes stays in the field; empty fields are kept. Each field is one
    regex match that starts at the line start or right after a separator, so the work is
    linear in the line and every character passes through unchanged.
    """
    esc = re.escape(sep)
    pattern = "(?<=^|" + esc + ")(" + _FIELD.format(sep=esc) + ")"
    raw = F.regexp_extract_all(line, F.lit(pattern), 1)
    return F.transform(raw, _unquote)


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def first_false(flags: Column) -> Column:
    """1-based position of the first false entry of a boolean array, 0 when there is none."""
    return F.array_position(flags, False).cast("int")


def delete_quotes(line: Column) -> Column:
    return F.regexp_replace(line, '"', "")
