"""Words and lines of documents as column expressions, and text batches as byte arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\u000b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once."""
    return F.transform(F.array(value), body)[0]


def as_text(column: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def blank_words(column: str | Column) -> Column:
    """Array of the runs of characters other than ASCII white space; empty for null."""
    return F.array_remove(F.split(as_text(column), r"[ \t\n\x0B\f\r]+"), "")


def word_count(column: str | Column) -> Column:
    """Number of such runs, without keeping them."""
    return F.size(blank_words(column)).cast("long")


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of an Arrow string column end to end as bytes, and the n + 1 offsets between
    them. Null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]
