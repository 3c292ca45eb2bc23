"""Positions of rows on a line, for groups of any size, without one task per group."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treelab.plans.workspace import run_dir, write_table


def line_up(df: DataFrame, group: str, keys: Sequence[str], name: str, n_rows: int, length: str | None = None) -> DataFrame:
    """df with `name`: where each row starts when the rows of its group are laid end to end in an
    order fixed by a hash of keys. Rows are `length` long, or 1, which numbers them from 0.

    Rows are dealt into about sqrt(n_rows) blocks by that hash, lined up inside their block, and
    moved on by what the blocks before hold. Both the blocks and the table of block totals grow
    with the square root only. df is read twice, so pass a written table. Rows equal in all keys
    may swap places; rows whose group is null form one group.
    """
    blocks = max(1, math.isqrt(n_rows))
    size = F.col(length) if length else F.lit(1)
    placed = df.withColumn("_key", F.xxhash64(*keys)).withColumn("_block", F.pmod("_key", F.lit(blocks)))
    totals = placed.groupBy(group, "_block").agg(F.sum(size).alias("_total"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(F.col(group).alias("_group"), F.col("_block").alias("_at"),
                            F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = (Window.partitionBy(group, "_block").orderBy("_key", *keys)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    lined = placed.withColumn("_end", F.sum(size).over(inside))
    return (lined.join(offsets, lined[group].eqNullSafe(offsets["_group"]) & (lined["_block"] == offsets["_at"]))
            .withColumn(name, (F.col("_offset") + F.col("_end") - size).cast("bigint")).select(*df.columns, name))


def with_row_ids(df: DataFrame, job: str) -> DataFrame:
    """df written once, with a `row_id` that tells equal rows apart and never changes again."""
    return write_table(df.withColumn("row_id", F.monotonically_increasing_id()), run_dir(df.sparkSession, job))
