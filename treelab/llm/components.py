"""Connected components of a link table by alternating star steps.

Each step replaces a node's links by links to its smallest neighbour, first for the larger
neighbours and then for the smaller ones (large-star and small-star). Every component ends
as one star around its smallest node, in a number of steps that grows with the logarithm of
its size. Links stay in tables; a node with very many links costs one aggregated row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.plans.workspace import run_dir, write_table


def _hook(links: DataFrame) -> DataFrame:
    """Distinct links (a, b), a > b."""
    return links.where(F.col("a") != F.col("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    hub = links.join(least, links["b"] == least["node"], "left")
    return _hook(hub.select("a", F.coalesce("low", "b").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    hub = links.join(least, links["a"] == least["node"])
    return _hook(hub.select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select(F.col("node").alias("a"), F.col("low").alias("b"))))


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link, the component being its smallest node.

    links: two columns of comparable ids, in any direction, repeated or not. Rows with a null
    and links of a node to itself are ignored; without links the result is empty.
    """
    spark = links.sparkSession
    one, two = links.columns[:2]
    now = links.where(F.col(one).isNotNull() & F.col(two).isNotNull()).select(
        F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
    folder = run_dir(spark, "components")
    now = write_table(_hook(now), f"{folder}/0")
    state, step = None, 0
    while True:
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(seen) == state or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state, step = tuple(seen), step + 1
        now = write_table(_small_star(_large_star(now)), f"{folder}/{step}")
