"""Typed projections and prediction reports over whole scored tables.

The scored tables are the reports: every holdout row with its prediction. These helpers
cast and bind columns, render a demand row as one `name: value` line, cut page urls for
display, and take an ordered preview when only the first rows are wanted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treelab.functions.schemas import HOUR_FEATURES, HOUR_LABEL


def cast_double(df: DataFrame, columns: Sequence[str], strict: bool = False) -> DataFrame:
    """df with `columns` cast to double under their own names. Text that is not a number
    becomes null, or raises with strict=True (Spark's ANSI cast)."""
    chosen = set(columns)
    out = [(F.col(c).cast("double") if strict else F.col(c).try_cast("double")).alias(c) if c in chosen else F.col(c)
           for c in df.columns]
    return df.select(*out)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """df bound by name to a narrower record type: its columns in the schema's order and types."""
    return df.to(schema)


def demand_report_lines(scored: DataFrame) -> DataFrame:
    """One text line per scored demand row: the 11 features, cnt and prediction as
    `name: value` pairs, beside the row's key columns."""
    names = HOUR_FEATURES + [HOUR_LABEL, "prediction"]
    pairs = [F.concat(F.lit(f"{n}: "), F.col(n).cast("string")) for n in names]
    keys = [c for c in scored.columns if c not in names]
    return scored.select(*keys, F.concat_ws(" ", *pairs).alias("report"))


def page_report(scored: DataFrame, url_chars: int = 20) -> DataFrame:
    """url cut to its first characters and the prediction of each scored page."""
    keys = [c for c in scored.columns if c not in ("url", "prediction")]
    return scored.select(*keys, F.substring("url", 1, url_chars).alias("url_prefix"), "prediction")


def preview(df: DataFrame, order: Sequence[str], n: int = 10) -> DataFrame:
    """The first n rows in key order; Spark plans it as a top-k, not a full sort."""
    return df.orderBy(*order).limit(n)
