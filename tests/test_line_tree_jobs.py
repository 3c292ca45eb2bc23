"""Tree jobs that start from raw lines: rows used, split, bounds of predictions, and gain over plain guesses."""

from __future__ import annotations

import csv

import pytest
from pyspark.sql import functions as F

from treelab.operators.ranking import auc_small
from treelab.plans import demand, pages


def _number(text):
    try:
        return float(text)
    except ValueError:
        return None


def _data_lines(lines):
    """(file, line_no, line) of all lines that don't equal their file's first line."""
    rows = [(r["file"], r["line_no"], r["line"].removesuffix("\r")) for r in lines.collect()]
    headers = {file: line for file, no, line in sorted(rows, key=lambda r: r[:2], reverse=True)}
    return [r for r in rows if r[2] != headers[r[0]]]


@pytest.mark.parametrize(("job", "hour_is_category"), [(demand.demand_tree_from_lines, None), (demand.demand_tree_declared_schema, False)])
def test_demand_from_lines(spark, data_root, scratch_dir, job, hour_is_category):
    lines = spark.read.parquet(f"{data_root}/sf0.1/bike_hour_lines.parquet")
    run = job(spark, lines, scratch_dir)
    metric, scored = run.metrics.first(), run.scored.collect()
    fields = {(file, no): next(csv.reader([line]), []) for file, no, line in _data_lines(lines)}
    known = {key: f for key, f in fields.items() if len(f) == 17 and _number(f[16]) is not None}
    n = metric["n_train"] + metric["n_test"]
    # The declared reading takes every line of 17 fields, the parsed one leaves out lines with bad fields as well.
    assert n == len(known) if hour_is_category is False else 0.9 * len(known) < n <= len(known)
    assert abs(metric["n_test"] / n - 0.3) < 0.03 and metric["n_test"] == len({(r["file"], r["line_no"]) for r in scored})
    assert all(r["cnt"] == float(known[r["file"], r["line_no"]][16]) and r["hr"] == _number(known[r["file"], r["line_no"]][5]) for r in scored)
    low, high = run.train.agg(F.min("cnt"), F.max("cnt")).first()
    assert all(low <= r["prediction"] <= high for r in scored) and len({r["prediction"] for r in scored}) <= 1024
    assert metric["test_rmse"] < metric["train_mean_rmse"]
    categories = demand.categorical_features(run.model)
    assert categories == [] if hour_is_category is None else "hr" not in categories and "season" in categories


def test_pages_from_literal_lines(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.1/page_lines.parquet")
    run = pages.entropy_lines(spark, lines, scratch_dir)
    used = {}
    for file, no, line in _data_lines(lines):
        f = line.replace('"', "").split("\t")
        if len(f) == 27 and _number(f[26]) in (0, 1) and all(x in ("", "?") or _number(x) is not None for x in f[4:26]):
            used[file, no] = f
    scored = run.scored.collect()
    assert abs(len(scored) / len(used) - 0.3) < 0.02 and len({(r["file"], r["line_no"]) for r in scored}) == len(scored)
    for r in scored:
        f = used[r["file"], r["line_no"]]
        assert (r["url_prefix"], r["label"]) == (f[0][:20], float(f[26])) and r["prediction"] in (0, 1)
    tree = run.model.stages[-1]
    assert tree.numFeatures == len({f[3] for f in used.values()}) + 22 and tree.getImpurity() == "entropy"
    assert auc_small(run.scored, "prediction").first()["auc"] > 0.5


def test_pages_under_declared_columns(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.1/page_lines.parquet")
    run = pages.gini_declared_schema(spark, lines, scratch_dir)
    used = {}
    for file, no, line in _data_lines(lines):
        f = next(csv.reader([line], delimiter="\t"), [])
        if len(f) >= 27 and _number(f[26]) in (0, 1):
            used[file, no] = f
    scored = run.scored.collect()
    assert abs(len(scored) / len(used) - 0.3) < 0.02
    assert all((r["url"], r["label"]) == (used[r["file"], r["line_no"]][0], float(used[r["file"], r["line_no"]][26])) for r in scored)
    assert run.metrics.first()["auc"] > 0.5
