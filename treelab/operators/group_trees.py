"""One regression tree per group of rows, all grown together, level by level, as Spark jobs.

Fitting thousands of small trees one after another would cost several jobs each. Here one pass per level
counts rows and sums labels per (group, node, feature, bin), picks the best split of every node, and sends the
rows on. Partial sums are made before rows move, so a group of any size is spread over all tasks; what is left
of it are at most max_bins rows per node and feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelab.operators.stats import variance_gain
from treelab.plans.workspace import write_table


def feature_grids(rows: DataFrame, max_categories: int, max_bins: int) -> DataFrame:
    """(group, categories, grids) over rows (group, values): per feature, whether it is a category in this group, and its distinct
    values if so, else the borders between its bins.

    A feature with at most max_categories distinct values is a category. Others have a bin per value, or max_bins bins of about
    equally many rows. A border lies midway between the values beside it.
    """
    counts = rows.select("group", F.posexplode("values").alias("slot", "value")).groupBy("group", "slot", "value").agg(F.count("*").alias("n"))
    feature = Window.partitionBy("group", "slot")
    before = F.sum("n").over(feature.orderBy("value")) - F.col("n")
    several = F.col("distinct") > max_bins
    binned = counts.withColumns({"distinct": F.count("*").over(feature), "place": F.row_number().over(feature.orderBy("value")),
                                 "share": F.floor(before * max_bins / F.sum("n").over(feature))})
    edges = binned.withColumn("bin", F.when(several, F.col("share")).otherwise(F.col("place"))).groupBy("group", "slot", "bin").agg(
        F.min("value").alias("low"), F.max("value").alias("high"), F.first("distinct").alias("distinct"))
    bins = edges.groupBy("group", "slot").agg(F.sort_array(F.collect_list(F.struct("low", "high"))).alias("bins"),
                                              (F.first("distinct") <= max_categories).alias("category"))
    borders = F.transform(F.slice("bins", 2, F.size("bins")), lambda b, i: (F.get("bins", i)["high"] + b["low"]) / 2)
    grid = F.when(F.col("category"), F.transform("bins", lambda b: b["low"])).otherwise(borders)
    slots = bins.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("slot", "category", grid.alias("grid")))).alias("slots"))
    return slots.select("group", F.col("slots.category").alias("categories"), F.col("slots.grid").alias("grids"))


def _goes_right(values: Column) -> Column:
    """Whether a row leaves its node to the right: above the threshold, or a category not among those on the left."""
    value = F.get(values, F.col("slot"))
    return F.when(F.col("left_values").isNotNull(), ~F.array_contains("left_values", value)).otherwise(value > F.col("threshold")).cast("int")


def _best_splits(stats: DataFrame, grids: DataFrame) -> DataFrame:
    """(group, node, slot, threshold, left_values) of each node that a split improves, over (group, node, slot, bin, n, total)."""
    flagged = stats.join(grids.select("group", "categories"), "group").withColumn("category", F.get("categories", F.col("slot")))
    feature = Window.partitionBy("group", "node", "slot")
    # Categories are tried in the order of their means, other bins in the order of their values.
    along = feature.orderBy(F.when(F.col("category"), F.col("total") / F.col("n")).otherwise(F.col("bin")), "bin").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    tried = flagged.select("group", "node", "slot", "bin", F.sum("n").over(feature).alias("all_n"), F.sum("total").over(feature).alias("all_total"),
                           F.sum("n").over(along).alias("left_n"), F.sum("total").over(along).alias("left_total"),
                           F.when(F.col("category"), F.collect_list(F.when(F.col("category"), F.col("bin"))).over(along)).alias("left_bins"))
    gains = tried.where("left_n < all_n").withColumn("gain", variance_gain(*map(F.col, ("all_n", "all_total", "left_n", "left_total"))))
    best = gains.where("gain > 0").groupBy("group", "node").agg(
        F.max_by(F.struct("slot", "bin", "left_bins"), F.struct("gain", -F.col("slot"), -F.col("left_n"))).alias("best"))
    grid = F.get("grids", F.col("best.slot"))
    return best.join(grids, "group").select(
        "group", "node", "best.slot", F.when(F.col("best.left_bins").isNull(), F.get(grid, F.col("best.bin"))).alias("threshold"),
        F.transform("best.left_bins", lambda b: F.get(grid, b)).alias("left_values"))


def grow_trees(rows: DataFrame, work_dir: str, max_categories: int = 24, max_depth: int = 10, max_bins: int = 100) -> DataFrame:
    """Grow a variance tree for each group of rows (group, values array<double>, label) and return their nodes.

    One row per node: group, node (root 1, children 2i and 2i+1), n, prediction, and its split, if it has one: slot with either threshold
    (values up to it go left) or left_values (categories that go left; all others, new ones too, go right). Every group gets
    a tree, a single leaf if nothing divides it. No group depends on others. Rows without a group are left out.
    """
    grids = write_table(feature_grids(rows.where(F.col("group").isNotNull()), max_categories, max_bins), f"{work_dir}/grids")
    place = lambda value, i: F.when(F.get("categories", i), F.array_position(F.get("grids", i), value).cast("int") - 1).otherwise(
        F.size(F.filter(F.get("grids", i), lambda border: border < value)))
    current = write_table(rows.join(grids, "group").select("group", F.lit(1).alias("node"), "values", F.transform("values", place).alias("bins"), "label"),
                          f"{work_dir}/rows_0")
    levels = []
    for depth in range(max_depth + 1):
        stats = write_table(current.select("group", "node", F.posexplode("bins").alias("slot", "bin"), "label").groupBy("group", "node", "slot", "bin").agg(
            F.count("*").alias("n"), F.sum("label").alias("total")), f"{work_dir}/stats_{depth}")
        nodes = stats.where("slot = 0").groupBy("group", "node").agg(F.sum("n").alias("n"), (F.sum("total") / F.sum("n")).alias("prediction"))
        splits = _best_splits(stats, grids)
        splits = write_table(splits if depth < max_depth else splits.limit(0), f"{work_dir}/splits_{depth}")
        levels.append(nodes.join(splits, ["group", "node"], "left"))
        if splits.isEmpty():
            break
        current = write_table(current.join(splits, ["group", "node"]).select(
            "group", (2 * F.col("node") + _goes_right(F.col("values"))).alias("node"), "values", "bins", "label"), f"{work_dir}/rows_{depth + 1}")
    return reduce(DataFrame.unionByName, levels)


def predict_with_trees(rows: DataFrame, nodes: DataFrame, group: str, features: Sequence[str], max_depth: int = 10) -> DataFrame:
    """rows with prediction, by the tree of each row's group; null where the group has none. Features are columns without nulls."""
    at = rows.withColumn("_node", F.lit(1))
    for depth in range(max_depth):
        splits = nodes.where(F.col("slot").isNotNull() & F.col("node").between(2 ** depth, 2 ** (depth + 1) - 1)).select(
            F.col("group").alias("_group"), F.col("node").alias("_from"), "slot", "threshold", "left_values")
        joined = at.join(splits, (F.col(group) == F.col("_group")) & (F.col("_node") == F.col("_from")), "left")
        child = 2 * F.col("_node") + _goes_right(F.array(*features))
        at = joined.withColumn("_node", F.when(F.col("slot").isNull(), F.col("_node")).otherwise(child)).select(*at.columns)
    leaves = nodes.select(F.col("group").alias("_group"), F.col("node").alias("_from"), "prediction")
    return at.join(leaves, (F.col(group) == F.col("_group")) & (F.col("_node") == F.col("_from")), "left").select(*rows.columns, "prediction")
