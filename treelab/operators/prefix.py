"""Running totals over ordered values within groups, without one task per group.

Exact split searches and ROC curves need, for every distinct value, the sums over all
smaller values in its group. A window partitioned by group would send all values of a group
(say, every distinct value of one continuous feature) to one task. Instead the aggregated
rows are range-partitioned on (group, value) and written once to the checkpoint folder;
each partition's per-group sums give offsets for the partitions after it, and the running
sums inside a partition are a window over that partition's slice only. Every task is
bounded by the size of one range partition, whatever the skew between groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PART = "_part"


def running_totals(df: DataFrame, groups: Sequence[str], order: str, values: Sequence[str],
                   descending: bool = False, partitions: int | None = None,
                   next_value: bool = False) -> DataFrame:
    """df with `cum_<v>` for each value column: the sum over rows of the same group whose
    `order` is at or before this row's (inclusive), in ascending order, or descending when
    asked. With next_value, `next_<order>` holds the following distinct order value in the
    group (null for the last). df must hold at most one row per (group, order value).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.col(order).desc() if descending else F.col(order).asc()
    parted = (df.repartitionByRange(n, *[F.col(g) for g in groups], key)
                .withColumn(PART, F.spark_partition_id()))
    # The partition number must be the same for both uses below, so the partitioned rows
    # are materialised once instead of being recomputed.
    parted = parted.checkpoint(eager=True)

    slices = parted.groupBy(PART, *groups).agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in values],
        (F.max(order) if descending else F.min(order)).alias("_first"))
    # One row per (range partition, group): at most `n` rows per group.
    by_part = Window.partitionBy(*groups).orderBy(PART)
    before = by_part.rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(
        PART, *groups,
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values],
        F.lead("_first").over(by_part).alias("_next_first"))

    joined = parted.join(offsets, [PART, *groups])
    within = Window.partitionBy(PART, *groups).orderBy(key)
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    cols = [F.col(c) for c in df.columns]
    cols += [(F.sum(v).over(upto) + F.col(f"_off_{v}")).alias(f"cum_{v}") for v in values]
    if next_value:
        cols.append(F.coalesce(F.lead(order).over(within), F.col("_next_first")).alias(f"next_{order}"))
    return joined.select(*cols)
