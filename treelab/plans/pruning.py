"""Cutting a fitted demand tree back to the size that predicts unseen records best.

Records are only read to be counted per leaf: their number, sum and sum of squares are all that any smaller tree's error
needs. A tree of depth 10 has 1,024 leaves at most, so everything after that works on a small table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_LABEL
from treelab.functions.split import split_bucket
from treelab.operators.trees import saved_nodes, tree_stage
from treelab.plans.demand import current_model_rows, fit_demand, with_side
from treelab.plans.workspace import write_split_table, write_table

PARTS = ("grow", "aside", "test")


@dataclass
class Branch:
    """A node with, for each part of the records, their number, sum and sum of squares."""
    children: tuple[int, ...]
    counts: dict[str, tuple[float, float, float]] = field(default_factory=dict)

    def error(self, part: str) -> float:
        """Squared error of predicting the mean of the growing records."""
        n, total, squares = self.counts[part]
        grown, grown_total, _ = self.counts["grow"]
        guess = grown_total / grown
        return max(squares - 2 * guess * total + n * guess * guess, 0.0)


def weakest_links(tree: dict[int, Branch], root: int) -> list[set[int]]:
    """The leaves of each tree that weakest-link pruning passes, from the full one to the root alone.

    Each step turns the inner node into a leaf whose branch saves least squared error per leaf; nodes that tie go together.
    """
    order, waiting = [], [root]
    while waiting:
        order.append(waiting.pop())
        waiting += tree[order[-1]].children
    cut: set[int] = set()
    found = []
    while True:
        below: dict[int, tuple[float, int]] = {}  # error and number of leaves of each branch
        worth: dict[int, float] = {}
        for node in reversed(order):
            children = () if node in cut else tree[node].children
            if not children:
                below[node] = tree[node].error("grow"), 1
                continue
            error, leaves = (sum(x) for x in zip(*(below[c] for c in children), strict=True))
            below[node] = error, leaves
            worth[node] = (tree[node].error("grow") - error) / (leaves - 1)
        reached, leaves_now = [root], set()
        inner = set()
        while reached:
            node = reached.pop()
            if node in worth:
                inner.add(node)
                reached += tree[node].children
            else:
                leaves_now.add(node)
        found.append(leaves_now)
        if not inner:
            return found
        least = min(worth[node] for node in inner)
        cut |= {node for node in inner if worth[node] <= least + 1e-9 * (1 + abs(least))}


def save_cut_tree(spark: SparkSession, model: PipelineModel, nodes: DataFrame, leaves: set[int], path: str) -> None:
    """Save the pipeline with its tree cut at the given nodes. nodes is the node table of the full tree."""
    model.write().save(path)
    rows = {r["id"]: r.asDict(recursive=True) for r in nodes.collect()}
    kept, waiting = [], [0]
    while waiting:
        node = waiting.pop()
        kept.append(node)
        if node not in leaves:
            waiting += [rows[node]["leftChild"], rows[node]["rightChild"]]
    number = {node: k for k, node in enumerate(sorted(kept))}
    no_split = {"featureIndex": -1, "leftCategoriesOrThreshold": [], "numCategories": -1}
    cut = [{**rows[node], "id": k, **({"leftChild": -1, "rightChild": -1, "gain": -1.0, "split": no_split} if node in leaves else
                                      {side: number[rows[node][side]] for side in ("leftChild", "rightChild")})} for node, k in number.items()]
    stage = len(model.stages) - 1
    spark.createDataFrame(cut, nodes.schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/stages/{stage}_{tree_stage(model).uid}/data")


def pruned_tree(spark: SparkSession, bike_hours: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Grow the limit-24 tree on four fifths of train, cut it back step by step, and save the tree with the least error on the
    fifth set aside as <out_dir>/model; ties go to fewer leaves.

    One row per tree, the full one first: step, n_leaves, grow_rmse, aside_rmse, chosen, and test_rmse for the chosen one. The
    holdout influences neither growth nor choice. The error on a part without records is null.
    """
    train, test = write_split_table(with_side(current_model_rows(bike_hours), ["instant"], seed), f"{out_dir}/rows")
    aside = F.pmod(split_bucket(seed + 2, ["instant"]), F.lit(5)) == 0
    model = fit_demand(train.where(~aside), 24, seed=seed)
    model.write().save(f"{out_dir}/full")
    nodes = saved_nodes(spark, f"{out_dir}/full", model)
    tree = {r["id"]: Branch(tuple(c for c in (r["leftChild"], r["rightChild"]) if c >= 0)) for r in nodes.collect()}

    placed = train.withColumn("part", F.when(aside, "aside").otherwise("grow")).unionByName(test.withColumn("part", F.lit("test")))
    for stage in [*model.stages[:-1], tree_stage(model).setLeafCol("leaf")]:
        placed = stage.transform(placed)
    label = F.col(HOUR_LABEL)
    sums = {(r["part"], int(r["leaf"])): (r["n"], r["total"], r["squares"]) for r in placed.groupBy("part", "leaf").agg(
        F.count("*").alias("n"), F.sum(label).alias("total"), F.sum(label * label).alias("squares")).collect()}
    leaf = 0
    in_order = sorted(tree)  # ids are given parents first, left before right
    for node in in_order:
        if not tree[node].children:
            tree[node].counts = {part: sums.get((part, leaf), (0, 0.0, 0.0)) for part in PARTS}
            leaf += 1
    for node in reversed(in_order):
        if tree[node].children:
            tree[node].counts = {part: tuple(sum(x) for x in zip(*(tree[c].counts[part] for c in tree[node].children), strict=True)) for part in PARTS}

    def rmse(leaves: set[int], part: str) -> float | None:
        n = tree[0].counts[part][0]
        return math.sqrt(sum(tree[node].error(part) for node in leaves) / n) if n else None

    steps = weakest_links(tree, 0)
    errors = [rmse(leaves, "aside") for leaves in steps]
    best = min(range(len(steps)), key=lambda k: (errors[k] or 0.0, len(steps[k])))
    save_cut_tree(spark, model, nodes, steps[best], f"{out_dir}/model")
    rows = [(k, len(leaves), rmse(leaves, "grow"), errors[k], k == best, rmse(leaves, "test") if k == best else None) for k, leaves in enumerate(steps)]
    schema = "step int, n_leaves int, grow_rmse double, aside_rmse double, chosen boolean, test_rmse double"
    return write_table(spark.createDataFrame(rows, schema), f"{out_dir}/steps")
