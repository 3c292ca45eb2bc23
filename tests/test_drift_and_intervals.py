"""Drift between two tables, and ranges of AUC, against plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from treelab.operators.drift import feature_drift
from treelab.operators.ranking import auc_intervals, cells_auc


def test_drift_equals_plain_python(spark, scratch_dir):
    rng = np.random.default_rng(3)
    make = lambda n, shift: [(str(rng.choice(["a", "A", "?", "b"][shift:])), float(rng.integers(0, 9) + shift) if rng.random() < 0.8 else None, None)
                             for _ in range(n)]
    schema = "kind string, x double, y double"
    old, new = make(300, 0), make(200, 1)
    a, b = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    found = {r["feature"]: r for r in feature_drift(a, b, ["kind"], ["x", "y"], f"{scratch_dir}/ab").collect()}
    share = lambda rows, k, test: np.mean([test(r[k]) for r in rows if r[k] is not None])
    assert found["x"]["distance"] == pytest.approx(max(abs(share(old, 1, lambda x: x <= v) - share(new, 1, lambda x: x <= v)) for v in range(11)))
    assert found["kind"]["distance"] == pytest.approx(sum(abs(share(old, 0, lambda x: x == v) - share(new, 0, lambda x: x == v)) for v in "aA?b") / 2)
    assert found["x"]["null_new"] == pytest.approx(sum(r[1] is None for r in new) / 200) and found["x"]["n_old"] == sum(r[1] is not None for r in old)
    assert found["y"]["distance"] is None and found["y"]["null_old"] == 1
    back = {r["feature"]: r["distance"] for r in feature_drift(b, a, ["kind"], ["x", "y"], f"{scratch_dir}/ba").collect()}
    assert back == pytest.approx({name: r["distance"] for name, r in found.items()})
    same = feature_drift(a, a.limit(0), ["kind"], ["x", "y"], f"{scratch_dir}/none").collect()
    assert len(same) == 3 and all(r["distance"] is None and r["null_new"] is None for r in same)
    assert {r["distance"] for r in feature_drift(a, a, ["kind"], ["x"], f"{scratch_dir}/aa").collect()} == {0}


def test_auc_ranges_equal_resampling_of_rows(spark):
    rng = np.random.default_rng(5)
    label = rng.integers(0, 2, 3000)
    fine, coarse = rng.normal(label * 0.8), np.round(rng.normal(label * 0.3))
    df = spark.createDataFrame([(float(a), float(b), float(y)) for a, b, y in zip(fine, coarse, label)], "fine double, coarse double, label double")
    found = {r["score"]: r for r in auc_intervals(df, ["fine", "coarse"]).collect()}
    again = {r["score"]: r for r in auc_intervals(df.repartition(5), ["fine", "coarse"], cells=300).collect()}
    for name, score in (("fine", fine), ("coarse", coarse)):
        values, at = np.unique(score, return_inverse=True)

        def exact(rows):
            count = lambda y: np.bincount(at[rows][label[rows] == y], minlength=len(values))
            return cells_auc(count(1), count(0))

        low, high = np.quantile([exact(rng.integers(0, 3000, 3000)) for _ in range(4000)], [0.025, 0.975])
        row = found[name]
        assert row["auc"] == pytest.approx(exact(np.arange(3000))) == again[name]["auc"] and row["n_pos"] == label.sum()
        assert all(abs(r["low"] - low) < (high - low) / 10 and abs(r["high"] - high) < (high - low) / 10 for r in (row, again[name]))
    one_class = auc_intervals(df.where("label = 1"), ["fine"]).first()
    assert (one_class["n_neg"], one_class["auc"], one_class["low"], one_class["high"]) == (0, None, None, None)
