"""Trees of the page sweep, against trees fitted one by one."""

from __future__ import annotations

from pyspark.sql import functions as F

from treelab.operators.ranking import auc_small
from treelab.operators.trees import leaf_count, score_pages
from treelab.plans import pages


def test_sweep_prepares_its_rows_once_and_fits_the_same_trees(spark, small_dir, scratch_dir, monkeypatch):
    prepared = []
    order = pages.fit_order
    monkeypatch.setattr(pages, "fit_order", lambda *args: prepared.append(1) or order(*args))
    site = spark.read.parquet(f"{small_dir}/site_pages.parquet")
    found = pages.param_sweep(spark, site, scratch_dir, depths=(5,), bins=(14, 32)).collect()
    assert len(found) == 4 and len(prepared) == 1
    rows = spark.read.parquet(f"{scratch_dir}/rows")
    train, test = rows.where(F.col("side") == "train"), rows.where(F.col("side") == "test")
    for r in found:
        model = pages.fit_pages(train, r["impurity"], r["max_depth"], r["max_bins"])
        assert (r["n_leaves"], r["auc"]) == (leaf_count(model), auc_small(score_pages(model, test), "score").first()["auc"])
