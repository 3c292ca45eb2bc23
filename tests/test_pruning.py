"""Pruning against every subtree of a small tree, and the saved tree against its reported error."""

from __future__ import annotations

import itertools
import math
import random

from pyspark.ml import PipelineModel

from treelab.operators.trees import leaf_count, rmse
from treelab.plans import pruning


def _made_tree(seed):
    """A full tree of depth 3 (nodes 1 to 15) over random counts."""
    rng = random.Random(seed)
    tree = {k: pruning.Branch((2 * k, 2 * k + 1) if k < 8 else ()) for k in range(1, 16)}
    values = {k: [rng.randrange(50) for _ in range(rng.randrange(1, 6))] for k in range(8, 16)}
    for k in range(15, 0, -1):
        values.setdefault(k, values.get(2 * k, []) + values.get(2 * k + 1, []))
        tree[k].counts = {"grow": (len(values[k]), sum(values[k]), sum(x * x for x in values[k]))}
    return tree


def _subtrees(tree, node):
    """The leaves of every way to cut a branch."""
    yield {node}
    if tree[node].children:
        for left, right in itertools.product(*(list(_subtrees(tree, c)) for c in tree[node].children)):
            yield left | right


def test_no_other_pruning_of_equal_size_fits_better():
    for seed in range(30):
        tree = _made_tree(seed)
        error = lambda leaves: sum(tree[k].error("grow") for k in leaves)
        every = list(_subtrees(tree, 1))
        steps = pruning.weakest_links(tree, 1)
        assert steps[-1] == {1} and all(len(a) > len(b) for a, b in itertools.pairwise(steps))
        for leaves in steps:
            assert error(leaves) <= min(error(x) for x in every if len(x) == len(leaves)) + 1e-9


def test_saved_tree_has_the_reported_size_and_error(spark, small_dir, scratch_dir):
    found = pruning.pruned_tree(spark, spark.read.parquet(f"{small_dir}/bike_hours.parquet"), scratch_dir).orderBy("step").collect()
    chosen = [r for r in found if r["chosen"]]
    assert len(chosen) == 1 and chosen[0]["aside_rmse"] == min(r["aside_rmse"] for r in found) and found[-1]["n_leaves"] == 1
    assert all(a["n_leaves"] > b["n_leaves"] and a["grow_rmse"] <= b["grow_rmse"] + 1e-9 for a, b in itertools.pairwise(found))
    model = PipelineModel.load(f"{scratch_dir}/model")
    test = spark.read.parquet(f"{scratch_dir}/rows").where("side = 'test'")
    assert leaf_count(model) == chosen[0]["n_leaves"]
    assert math.isclose(rmse(model.transform(test)).first()["rmse"], chosen[0]["test_rmse"], rel_tol=1e-9)
    assert leaf_count(PipelineModel.load(f"{scratch_dir}/full")) == found[0]["n_leaves"]
