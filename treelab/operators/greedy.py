"""Exact greedy decision trees of small depth, grown level by level as Spark jobs.

An exact tree for checking learned ones: every distinct value in a node is a threshold
candidate (no binning). Each level is one pass: rows of open nodes are exploded to
(node, slot, value), reduced to per-value counts on the map side, turned into running
totals along each (node, slot) with the range-partitioned scan, and the best split per node
is a grouped max_by. The split table has at most 2^depth rows, so routing the rows to their
children joins against a table of proven small size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.operators.prefix import running_totals
from treelab.operators.stats import variance_gain
from treelab.plans.workspace import write_table


def _gain(kind: str, n: Column, a: Column, left_n: Column, left_a: Column) -> Column:
    """Impurity of n rows minus that of both sides, times rows. a is the label sum, or the positives.
    Built from counts and sums alone, so equal splits tie exactly and a split that leaves both sides
    with the parent's mean gains exactly nothing."""
    if kind == "variance":
        return variance_gain(n, a, left_n, left_a)
    if kind == "gini":
        return 2.0 * variance_gain(n, a, left_n, left_a)
    if kind == "entropy":
        def part(count, all_of):
            return F.when(count > 0, count * F.log2(all_of / count)).otherwise(0.0)

        def side(rows, positives):
            return part(positives, rows) + part(rows - positives, rows)
        drop = side(n, a) - (side(left_n, left_a) + side(n - left_n, a - left_a))
        return F.when(left_a * n == a * left_n, 0.0).otherwise(drop)
    raise ValueError(f"unknown impurity {kind}")


def greedy_tree(rows: DataFrame, label: str, kind: str, max_depth: int, work_dir: str) -> DataFrame:
    """Grow the tree on rows (features array<double>, label) and return one row per node:
    node_id (root 1, children 2i and 2i+1), depth, n, a (label sum or positives), slot,
    threshold and is_leaf. Value at most the threshold goes left; the best split has the
    largest positive gain, ties to the lowest slot and then the lowest threshold."""
    spark = rows.sparkSession
    current = rows.select(F.lit(1).alias("node"), "features", F.col(label).alias("y"))
    current = write_table(current, f"{work_dir}/level_0")
    levels = []
    for depth in range(max_depth + 1):
        node_stats = current.groupBy("node").agg(
            F.count(F.lit(1)).alias("n"), F.sum("y").alias("a"))
        if depth == max_depth:
            levels.append(node_stats.select("node", F.lit(depth).alias("depth"), "n", "a",
                                            F.lit(None).cast("int").alias("slot"),
                                            F.lit(None).cast("double").alias("threshold")))
            break
        long = current.select("node", F.posexplode("features").alias("slot", "value"), "y")
        stats = long.groupBy("node", "slot", "value").agg(
            F.count(F.lit(1)).alias("vn"), F.sum("y").alias("va"))
        cum = running_totals(stats, ["node", "slot"], "value", ["vn", "va"], next_value=True)
        cand = cum.where(F.col("next_value").isNotNull()).join(node_stats, "node")
        gain = _gain(kind, F.col("n"), F.col("a"), F.col("cum_vn"), F.col("cum_va"))
        cand = cand.select("node", F.col("slot").cast("int").alias("slot"),
                           ((F.col("value") + F.col("next_value")) / 2.0).alias("threshold"), gain.alias("gain"))
        best = (cand.where(F.col("gain") > 0).groupBy("node")
                .agg(F.max_by(F.struct("slot", "threshold"),
                              F.struct(F.col("gain"), -F.col("slot"), -F.col("threshold"))).alias("s"))
                .select("node", F.col("s.slot").alias("slot"), F.col("s.threshold").alias("threshold")))
        best = write_table(best, f"{work_dir}/splits_{depth}")
        levels.append(node_stats.join(best, "node", "left").select(
            "node", F.lit(depth).alias("depth"), "n", "a", "slot", "threshold"))
        # best has at most 2^depth rows, one per open node.
        routed = current.join(F.broadcast(best), "node")
        child = F.col("node") * 2 + F.when(F.get(F.col("features"), F.col("slot")) > F.col("threshold"), 1).otherwise(0)
        current = write_table(routed.select(child.alias("node"), "features", "y"), f"{work_dir}/level_{depth + 1}")
        if current.isEmpty():
            break
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    return nodes.select(F.col("node").cast("int").alias("node_id"), F.col("depth").cast("int").alias("depth"),
                        F.col("n").cast("bigint").alias("n"), "a", "slot", "threshold",
                        F.col("slot").isNull().alias("is_leaf"))
