"""Stumps, category orders, bin edges and the exact greedy tree, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from treelab.operators import greedy, stats
from treelab.operators.features import long_features


def _sse(ys):
    if not ys:
        return 0.0
    m = sum(ys) / len(ys)
    return sum((y - m) ** 2 for y in ys)


def _best_stump(xs, ys):
    values = sorted(set(xs))
    best = None
    for a, b in zip(values, values[1:]):
        t = (a + b) / 2
        left = [y for x, y in zip(xs, ys) if x <= t]
        right = [y for x, y in zip(xs, ys) if x > t]
        gain = _sse(ys) - _sse(left) - _sse(right)
        if best is None or gain > best[1] + 1e-9:
            best = (t, gain)
    return best


def _rows(seed=1, n=300):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        f = [float(rnd.randint(0, 5)), round(rnd.random(), 2), float(rnd.randint(1, 3)), 7.0]
        y = 10 * f[0] + (30 if f[1] > 0.6 else 0) + rnd.randint(0, 3)
        out.append((f, float(y)))
    return out


def test_stump_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "features array<double>, cnt double")
    long = long_features(df, "features", ["a", "b", "c", "const"], ["cnt"])
    got = {r["feature"]: r for r in stats.best_threshold_splits(long, "cnt").collect()}
    ys = [y for _, y in rows]
    for slot, name in enumerate(["a", "b", "c"]):
        t, gain = _best_stump([f[slot] for f, _ in rows], ys)
        assert abs(got[name]["threshold"] - t) < 1e-9
        assert abs(got[name]["gain"] - gain) < 1e-6 * max(1.0, gain)
    assert got["const"]["threshold"] is None and got["const"]["gain"] is None
    cat = {r["feature"]: r for r in stats.categorical_splits(long, "cnt", 24).collect()}
    for name in ("a", "c"):
        assert cat[name]["gain"] >= got[name]["gain"] - 1e-6
        assert cat[name]["n_left"] + cat[name]["n_right"] == len(rows)


def test_category_maps_and_bin_edges(spark):
    df = spark.createDataFrame([([v, float(i)], 1.0) for i, v in enumerate([-1.0, 0.0, 2.0, 0.0, 5.0] * 40)],
                               "features array<double>, cnt double")
    long = long_features(df, "features", ["small", "wide"], ["cnt"])
    maps = {(r["feature"], r["value"]): r["index"] for r in stats.category_maps(long, 24).collect()}
    assert maps[("small", 0.0)] == 0 and maps[("small", -1.0)] == 1 and maps[("small", 2.0)] == 2
    assert maps[("wide", None)] is None
    edges = stats.bin_edges(long, 10).collect()
    small = sorted(r["edge"] for r in edges if r["feature"] == "small")
    assert small == [-0.5, 1.0, 3.5]
    wide = sorted((r["k"], r["edge"]) for r in edges if r["feature"] == "wide")
    values = [float(i) for i in range(200)]
    for k, e in wide:
        share = sum(1 for v in values if v <= e) / len(values)
        assert abs(share - k / 10) <= 0.01
    assert [e for _, e in wide] == sorted(e for _, e in wide)


def _grow(rows, depth, max_depth, node, out):
    ys = [y for _, y in rows]
    best = None
    if depth < max_depth:
        for slot in range(len(rows[0][0])):
            values = sorted({f[slot] for f, _ in rows})
            for a, b in zip(values, values[1:]):
                t = (a + b) / 2
                left = [y for f, y in rows if f[slot] <= t]
                right = [y for f, y in rows if f[slot] > t]
                gain = _sse(ys) - _sse(left) - _sse(right)
                if gain > 1e-9 and (best is None or gain > best[0] + 1e-9):
                    best = (gain, slot, t)
    out[node] = (len(rows), None if best is None else best[1], None if best is None else best[2])
    if best is not None:
        _, slot, t = best
        _grow([r for r in rows if r[0][slot] <= t], depth + 1, max_depth, 2 * node, out)
        _grow([r for r in rows if r[0][slot] > t], depth + 1, max_depth, 2 * node + 1, out)


def test_greedy_tree_matches_brute_force(spark, scratch_dir):
    rows = _rows(seed=4, n=200)
    df = spark.createDataFrame(rows, "features array<double>, cnt double")
    nodes = greedy.greedy_tree(df, "cnt", "variance", 3, scratch_dir)
    got = {r["node_id"]: (r["n"], r["slot"], r["threshold"]) for r in nodes.collect()}
    want = {}
    _grow(rows, 0, 3, 1, want)
    assert set(got) == set(want)
    for k, (n, slot, t) in want.items():
        assert got[k][0] == n and got[k][1] == slot
        assert (t is None and got[k][2] is None) or abs(got[k][2] - t) < 1e-9
    leaves = nodes.where(F.col("is_leaf")).agg(F.sum("n")).first()[0]
    assert leaves == len(rows)


def test_greedy_classifier_counts(spark, scratch_dir):
    rnd = random.Random(2)
    rows = [([float(rnd.randint(0, 1)), round(rnd.random(), 1)], float(rnd.random() < 0.3)) for _ in range(150)]
    df = spark.createDataFrame(rows, "features array<double>, label double")
    for kind in ("gini", "entropy"):
        nodes = greedy.greedy_tree(df, "label", kind, 3, f"{scratch_dir}/{kind}").collect()
        by_id = {r["node_id"]: r for r in nodes}
        for r in nodes:
            if not r["is_leaf"]:
                assert by_id[2 * r["node_id"]]["n"] + by_id[2 * r["node_id"] + 1]["n"] == r["n"]
        assert by_id[1]["a"] == sum(y for _, y in rows)


def test_edges_beside_a_value_that_holds_most_rows(spark):
    values = [0.0] * 800 + [float(k) for k in range(1, 201)]
    long = spark.createDataFrame([(0, "f", v) for v in values], "slot int, feature string, value double")
    edges = {r["k"]: r["edge"] for r in stats.bin_edges(long, 50).collect()}
    assert edges and min(edges) >= 40
    for k, edge in edges.items():
        assert abs(sum(v <= edge for v in values) / len(values) - k / 50) <= 0.01


def test_a_fit_does_not_depend_on_the_layout_of_its_rows(spark):
    from treelab.functions.schemas import HOUR_FEATURES
    from treelab.plans.demand import fit_demand

    noise = [((F.xxhash64("id", F.lit(c)) % 1000) / 7.0).alias(c) for c in HOUR_FEATURES]
    rows = spark.range(12_000).select(*noise, (F.col("id") % 97).cast("double").alias("cnt"))
    trees = [fit_demand(df, None, 4, 100).stages[-1].toDebugString.split("\n", 1)[1]
             for df in (rows.repartition(3), rows.repartition(7, "cnt").sortWithinPartitions("hr"))]
    assert trees[0] == trees[1]
