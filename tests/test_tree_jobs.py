"""Tree jobs on the small tables: the laws every run must satisfy."""

from __future__ import annotations

from pyspark.sql import functions as F

from treelab import jobs
from treelab.operators.current import current_hour_records
from treelab.plans import demand, pages


def test_demand_job_laws(spark, small_dir, scratch_dir):
    hours = spark.read.parquet(f"{small_dir}/bike_hours.parquet")
    run = demand.demand_tree_header_read(spark, hours, scratch_dir)
    scored, m = run.scored, run.metrics.first()
    lo, hi = run.train.agg(F.min("cnt"), F.max("cnt")).first()
    bounds = scored.agg(F.min("prediction"), F.max("prediction"), F.countDistinct("prediction")).first()
    assert lo <= bounds[0] and bounds[1] <= hi and bounds[2] <= 1024
    assert m["test_rmse"] < m["train_mean_rmse"]
    total = current_hour_records(hours).where(F.col("cnt").isNotNull()).count()
    assert m["n_train"] + m["n_test"] == total
    assert abs(m["n_test"] / total - 0.3) < 0.05
    nodes = demand.demand_nodes(spark, run)
    rows = {r["node_id"]: r for r in nodes.collect()}
    for r in rows.values():
        if not r["is_leaf"]:
            assert rows[2 * r["node_id"]]["n_train"] + rows[2 * r["node_id"] + 1]["n_train"] == r["n_train"]
            assert (r["threshold"] is None) != (r["left_values"] is None)
    assert sum(r["n_train"] for r in rows.values() if r["is_leaf"]) == m["n_train"]
    imp = demand.importance_from_nodes(nodes, demand.HOUR_FEATURES).collect()
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9 and len(imp) == 11
    by_hour = demand.error_by_hour(scored)
    assert by_hour.agg(F.sum("n")).first()[0] == m["n_test"]
    pooled = by_hour.agg(F.sqrt(F.sum(F.col("n") * F.col("rmse") ** 2) / F.sum("n"))).first()[0]
    assert abs(pooled - m["test_rmse"]) < 1e-9


def test_category_limits(spark, small_dir, scratch_dir):
    hours = spark.read.parquet(f"{small_dir}/bike_hours.parquet")
    rows = {r["setting"]: r for r in demand.category_limit_compare(spark, hours, scratch_dir).collect()}
    assert rows["continuous"]["categorical"] == []
    assert set(rows["limit_20"]["categorical"]) <= set(rows["limit_24"]["categorical"])
    assert "hr" in rows["limit_24"]["categorical"] and "hr" not in rows["limit_20"]["categorical"]


def test_page_job_laws(spark, small_dir, scratch_dir):
    site = spark.read.parquet(f"{small_dir}/site_pages.parquet")
    run = pages.gini_header_read(spark, site, scratch_dir)
    metric = run.metrics.first()
    assert metric["auc"] > 0.5
    test = spark.read.parquet(f"{run.out_dir}/rows").where(F.col("side") == "test")
    leaves = pages.score_pages(run.model, test).groupBy("score", "probability").agg(
        F.countDistinct("prediction").alias("k"))
    assert leaves.where(F.col("k") > 1).count() == 0
    kinds = pages.auc_by_score_kind(spark, run).first()
    assert abs(kinds["auc_raw"] - metric["auc"]) < 1e-12
    cells = pages.confusion_counts(run.scored).collect()
    n = {(r["label"], r["prediction"]): r["n"] for r in cells}
    tpr = n[(1.0, 1.0)] / (n[(1.0, 1.0)] + n[(1.0, 0.0)])
    tnr = n[(0.0, 0.0)] / (n[(0.0, 0.0)] + n[(0.0, 1.0)])
    assert abs((tpr + tnr) / 2 - kinds["auc_hard"]) < 1e-9
    nodes = pages.page_nodes(spark, run).collect()
    rows = {r["node_id"]: r for r in nodes}
    names = pages.slot_names(run.model)
    assert len(names) == len(run.model.stages[0].labels) + 1 + 22
    for r in rows.values():
        if not r["is_leaf"]:
            kids = rows[2 * r["node_id"]], rows[2 * r["node_id"] + 1]
            assert kids[0]["n_train"] + kids[1]["n_train"] == r["n_train"]
            assert kids[0]["positives"] + kids[1]["positives"] == r["positives"]


def test_save_and_score_reloads_same_predictions(spark, small_dir, scratch_dir):
    scored = jobs.page_model_save_and_score(spark, small_dir)
    bad = scored.where((F.col("prediction") == 1.0) != (F.col("probability") > 0.5)).count()
    assert bad == 0
    demand_scored = jobs.demand_model_save_and_score(spark, small_dir)
    assert demand_scored.count() == demand_scored.select("station_id", "dteday", "hr").distinct().count()


def test_missing_measures_are_refused_dropped_or_zero(spark, small_dir, scratch_dir):
    site = spark.read.parquet(f"{small_dir}/site_pages.parquet")
    rows = {r["policy"]: r for r in pages.missing_values_compare(spark, site, f"{scratch_dir}/compare").collect()}
    assert all(r["n_train"] + r["n_test"] == r["n_pages"] for r in rows.values())
    assert rows["zero"]["n_pages"] - rows["drop"]["n_pages"] == rows["error"]["n_missing"] > 0
    assert rows["error"]["n_pages"] == 0 and rows["error"]["auc"] is None
    assert abs(rows["zero"]["auc"] - pages.gini_header_read(spark, site, f"{scratch_dir}/tree").metrics.first()["auc"]) < 1e-9
