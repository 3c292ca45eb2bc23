"""Running totals, exact and binned AUC, ROC points."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from treelab.operators.prefix import running_totals
from treelab.operators.ranking import auc, auc_small, binned_auc, roc_points


def _pairs_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    won = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return won / (len(pos) * len(neg))


def test_running_totals_match_cumsum(spark):
    rnd = random.Random(3)
    rows = [(g, float(v), rnd.randint(0, 9)) for g in ("a", "b", "c") for v in rnd.sample(range(500), 200)]
    df = spark.createDataFrame(rows, "g string, v double, x long")
    got = {(r["g"], r["v"]): (r["cum_x"], r["next_v"]) for r in
           running_totals(df, ["g"], "v", ["x"], partitions=7, next_value=True).collect()}
    for g in ("a", "b", "c"):
        items = sorted((v, x) for gg, v, x in rows if gg == g)
        total = 0
        for i, (v, x) in enumerate(items):
            total += x
            nxt = items[i + 1][0] if i + 1 < len(items) else None
            assert got[(g, v)] == (total, nxt)


def test_auc_worked_values(spark):
    tie = spark.createDataFrame([(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)], "s double, label double")
    assert abs(auc(tie, "s").first()["auc"] - 0.875) < 1e-12
    hard = spark.createDataFrame([(1.0, 1.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0), (1.0, 0.0)], "s double, label double")
    assert abs(auc_small(hard, "s").first()["auc"] - 0.583333333) < 1e-6
    one_class = spark.createDataFrame([(0.3, 1.0), (0.5, 1.0)], "s double, label double")
    assert auc(one_class, "s").first()["auc"] is None
    # Raw leaf counts against probability: a positive in a leaf [0, 2], a negative in [6, 4].
    kinds = spark.createDataFrame([(2.0, 1.0, 1.0), (4.0, 0.4, 0.0)], "raw double, prob double, label double")
    assert auc_small(kinds, "raw").first()["auc"] == 0.0
    assert auc_small(kinds, "prob").first()["auc"] == 1.0


def test_auc_matches_pairs_and_roc_area(spark):
    rnd = random.Random(5)
    rows = [(round(rnd.random(), 2), float(rnd.random() < 0.4)) for _ in range(400)]
    df = spark.createDataFrame(rows, "s double, label double")
    exact = auc(df, "s").first()["auc"]
    assert abs(exact - _pairs_auc(rows)) < 1e-12
    pts = sorted((r["fpr"], r["tpr"]) for r in roc_points(df, "s").collect())
    area, last = 0.0, (0.0, 0.0)
    for x, y in pts:
        area += (x - last[0]) * (y + last[1]) / 2
        last = (x, y)
    assert abs(area - exact) < 1e-9
    assert pts[-1] == (1.0, 1.0)
    binned = binned_auc(df, ["s"], bins=1000).first()
    assert abs(binned["auc"] - exact) < 0.01 and binned["n"] == len(rows)


def test_auc_per_group_and_sign_flip(spark):
    rnd = random.Random(9)
    rows = [(g, rnd.random(), float(rnd.random() < 0.5)) for g in ("x", "y") for _ in range(150)]
    df = spark.createDataFrame(rows, "g string, s double, label double")
    got = {r["g"]: r["auc"] for r in auc(df, "s", groups=["g"]).collect()}
    flipped = {r["g"]: r["auc"] for r in auc(df.withColumn("s", -F.col("s")), "s", groups=["g"]).collect()}
    for g in ("x", "y"):
        assert abs(got[g] - _pairs_auc([(s, y) for gg, s, y in rows if gg == g])) < 1e-12
        assert abs(got[g] + flipped[g] - 1.0) < 1e-12
