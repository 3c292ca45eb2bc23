"""Repeatable train/holdout assignment by key.

`randomSplit` depends on partitioning and row order, so the same table read with a different
number of partitions gives a different split. Here each key is hashed with the seed instead:
the first 8 hex digits of md5('<seed>:<key parts>') read as an integer, modulo 10,000, choose
the side. The side depends only on the key and the seed, and every copy of a key lands on the
same side. It is a plain column expression, so the split costs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000


def split_bucket(seed: int, keys: Sequence[str | Column]) -> Column:
    """Bucket 0 to 9,999 of each row, from its key columns and the seed."""
    parts = [F.lit(str(seed))] + [F.col(k).cast("string") if isinstance(k, str) else k.cast("string")
                                  for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def split_side(seed: int, keys: Sequence[str | Column], weights: Sequence[float] = (7, 3)) -> Column:
    """'train' or 'test' for each row; the train share is weights[0] / sum(weights)."""
    cut = int(round(BUCKETS * weights[0] / float(sum(weights))))
    return F.when(split_bucket(seed, keys) < cut, F.lit("train")).otherwise(F.lit("test"))


COPIES_AT_ONCE = 10_000


def split_rows(rows: DataFrame, seed: int, weights: Sequence[float] = (7, 3)) -> DataFrame:
    """rows with side, train or test, for tables without a key.

    Equal rows are counted and numbered, and each draws its side from its values, its number and the
    seed. So the result doesn't depend on order, files or partitions. A row with very many copies is
    dealt out in blocks of copies. rows has no columns named _copies, _block, _copy or side.
    """
    cut = int(round(BUCKETS * weights[0] / float(sum(weights))))
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    last_block = F.floor((F.col("_copies") - 1) / COPIES_AT_ONCE)
    blocks = counted.withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), last_block)))
    blocks = blocks.repartition(*rows.columns, "_block")
    begin = F.col("_block") * COPIES_AT_ONCE
    copies = blocks.withColumn("_copy", F.explode(F.sequence(begin, F.least(begin + COPIES_AT_ONCE, "_copies") - 1)))
    draw = F.pmod(F.xxhash64(F.lit(seed), *rows.columns, "_copy"), F.lit(BUCKETS))
    return copies.select(*rows.columns, F.when(draw < cut, "train").otherwise("test").alias("side"))


# The keyed split of distinct instants in SQL, seed 42, weights 7 and 3.
HOUR_KEYED_SPLIT_SQL = """
SELECT instant,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(instant AS VARCHAR)), 1, 8))::BIGINT % 10000 < 7000
            THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT instant FROM bike_hours)
"""

# The keyed split of distinct urlids in SQL, seed 42, weights 7 and 3.
PAGE_KEYED_SPLIT_SQL = """
SELECT urlid,
       CASE WHEN ('0x' || substr(md5('42:' || CAST(urlid AS VARCHAR)), 1, 8))::BIGINT % 10000 < 7000
            THEN 'train' ELSE 'test' END AS side
FROM (SELECT DISTINCT urlid FROM site_pages)
"""
