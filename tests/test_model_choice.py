"""Choosing and judging demand models, over made-up hourly records."""

from __future__ import annotations

import datetime
import math
import random

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from treelab.plans import demand, model_choice

SCHEMA = ("instant bigint, dteday string, season double, yr double, mnth double, hr double, holiday double, weekday double, workingday double, "
          "weathersit double, temp double, atemp double, hum double, windspeed double, casual double, registered double, cnt double, "
          "station_id bigint, loaded_at timestamp")


def _row(instant, day, hour, count, loaded):
    date = datetime.date.fromisoformat(day.strip()) if day.strip()[:4].isdigit() else datetime.date(2012, 1, 1)
    return (instant, day, 1.0, 1.0, float(date.month), float(hour), 0.0, float(date.weekday()), 1.0, None, 0.1 * (hour % 7), 0.2, 0.5, None,
            0.0, count, count, 1, datetime.datetime.fromisoformat(loaded))


def _season(days=80):
    """Records from December 2011 on, each delivered on its own day."""
    rng = random.Random(1)
    rows = []
    for k in range(days):
        day = datetime.date(2011, 12, 1) + datetime.timedelta(k)
        for hour in range(0, 24, 3):
            rows.append(_row(len(rows), day.isoformat(), hour, float(10 * hour + rng.randrange(8)), f"{day} {hour:02}:30:00"))
    return rows


@pytest.fixture(scope="module")
def season(spark):
    return spark.createDataFrame(_season(), SCHEMA).repartition(4)


def test_versions_known_at_month_starts(spark):
    rows = [_row(1, " 2012-01-05", 7, 5.0, "2012-01-05 08:00:00"), _row(2, "2012-01-05", 7, 6.0, "2012-01-31 23:59:59"),
            _row(3, "2012-01-05", 7, 7.0, "2012-02-01 00:00:00"), _row(3, "2012-01-05", 7, 7.0, "2012-02-01 00:00:00"),
            _row(4, "2012-01-05", 7, 8.0, "2012-06-10 00:00:00"), _row(5, "soon", 7, 9.0, "2012-01-05 08:00:00")]
    found = model_choice.record_versions(spark.createDataFrame(rows, SCHEMA)).orderBy("known_from")
    month = lambda m: datetime.date(2012, m, 1)
    # The second delivery replaced the first before any month began, and the third came with the first stroke of February.
    assert [(r["cnt"], r["known_from"], r["known_until"]) for r in found.collect()] == [
        (6.0, month(2), month(3)), (7.0, month(3), month(7)), (8.0, month(7), None)]


def test_backtest_sees_only_what_was_known(spark, season, scratch_dir):
    before = {r["month"]: r for r in model_choice.monthly_backtest(spark, season, f"{scratch_dir}/a").collect()}
    assert set(before) == {"2012-01", "2012-02"}
    january = before["2012-01"]
    assert (january["n_train"], january["n_test"]) == (31 * 8, 31 * 8)
    assert january["rmse"] < 10 < january["baseline_rmse"]
    # Corrections of December records that arrive in March change no model and no month's test set.
    late = [_row(9000 + r[0], r[1], r[5], 9999.0, "2012-03-09 00:00:00") for r in _season() if r[1] < "2012-01-01"]
    after = model_choice.monthly_backtest(spark, season.unionByName(spark.createDataFrame(late, SCHEMA)), f"{scratch_dir}/b")
    assert {r["month"]: r for r in after.collect()} == before


def test_selection_matches_the_sweep(spark, season, scratch_dir):
    found = model_choice.select_and_publish(spark, season, f"{scratch_dir}/a", depths=(3, 1), bins=(32,)).orderBy("max_depth").collect()
    chosen = [r for r in found if r["chosen"]]
    assert [r["max_depth"] for r in found] == [1, 3] and len(chosen) == 1 and chosen[0]["cv_rmse"] == min(r["cv_rmse"] for r in found)
    assert [r["test_rmse"] for r in found if not r["chosen"]] == [None]
    sweep = demand.param_sweep(spark, season, f"{scratch_dir}/b", depths=(1, 3), bins=(32,)).collect()
    assert math.isclose(chosen[0]["test_rmse"], next(r["test_rmse"] for r in sweep if r["max_depth"] == chosen[0]["max_depth"]))
    model = PipelineModel.load(f"{scratch_dir}/a/model")
    assert model.stages[-1].getMaxDepth() == chosen[0]["max_depth"]


def test_holdout_does_not_influence_the_choice(spark, season, scratch_dir):
    train = demand.with_side(season, ["instant"]).where("side = 'train'").select("instant", F.lit(True).alias("in_train"))
    changed = season.join(train, "instant", "left").withColumn("cnt", F.when(F.col("in_train"), F.col("cnt")).otherwise(0.0)).drop("in_train")
    errors = [[r["cv_rmse"] for r in model_choice.select_and_publish(spark, rows, f"{scratch_dir}/{k}", depths=(2,), bins=(32,)).collect()]
              for k, rows in enumerate((season, changed))]
    assert errors[0] == errors[1]


def test_ensembles_share_the_split(spark, season, scratch_dir):
    found = {r["model"]: r for r in model_choice.ensembles_compare(spark, season, f"{scratch_dir}/a", trees=3).collect()}
    run = demand.demand_tree_header_read(spark, season, f"{scratch_dir}/b")
    metrics = run.metrics.first()
    assert {(r["n_train"], r["n_test"]) for r in found.values()} == {(metrics["n_train"], metrics["n_test"])}
    assert math.isclose(found["tree"]["test_rmse"], metrics["test_rmse"])
    assert {k: r["n_trees"] for k, r in found.items()} == {"tree": 1, "forest": 3, "boosted": 3}
    assert all(r["test_rmse"] < metrics["train_mean_rmse"] for r in found.values())
    assert len(PipelineModel.load(f"{scratch_dir}/a/forest").stages[-1].trees) == 3


def test_tree_from_comma_separated_files(spark, scratch_dir):
    header = "instant,dteday,season,yr,mnth,hr,holiday,weekday,workingday,weathersit,temp,atemp,hum,windspeed,casual,registered,cnt"
    lines = [f"{k},2012-01-02,1,1,1,{k % 24},0,1,1,1,0.2,0.2,0.5,0.1,0,{k % 24},{k % 24}" for k in range(240)]
    for name, part in (("one/a.csv", lines[:100]), ("two/b.csv", [*lines[100:], header, "999,2012-01-02,1,1,1,3,0,1,1,1,0.2,0.2,0.5,0.1,?,?,?"])):
        spark.createDataFrame([("\n".join([header, *part]),)], "value string").coalesce(1).write.text(f"{scratch_dir}/in/{name}")
    metrics = demand.demand_tree_from_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out").metrics.first()
    assert metrics["n_train"] + metrics["n_test"] == 240 and metrics["test_rmse"] < 1
