"""Trees grown together, one per group."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_FEATURES
from treelab.operators.group_trees import grow_trees, predict_with_trees
from treelab.operators.trees import demand_pipeline
from treelab.plans import demand, station_models

ROWS = "group bigint, values array<double>, label double"


def test_trees_equal_those_fitted_alone(spark, small_dir, scratch_dir):
    """Each station's tree predicts what a tree of pyspark.ml fitted on that station alone does."""
    rows = demand.current_model_rows(spark.read.parquet(f"{small_dir}/city_hours.parquet"))
    train = rows.select(F.col("station_id").alias("group"), F.array(*HOUR_FEATURES).alias("values"), F.col("cnt").alias("label"))
    nodes = grow_trees(train, scratch_dir, max_depth=3)
    got = predict_with_trees(rows, nodes, "station_id", HOUR_FEATURES).select("instant", "station_id", "prediction").cache()
    largest = rows.groupBy("station_id").count().orderBy(F.desc("count")).limit(2).collect()
    for station in largest:
        alone = rows.where(F.col("station_id") == station["station_id"])
        want = {r["instant"]: r["prediction"] for r in demand_pipeline(24, max_depth=3, max_bins=100).fit(alone).transform(alone).collect()}
        mine = {r["instant"]: r["prediction"] for r in got.where(F.col("station_id") == station["station_id"]).collect()}
        same = sum(math.isclose(mine[k], want[k], rel_tol=1e-9) for k in want)
        assert mine.keys() == want.keys() and same >= 0.95 * len(want)


def test_thresholds_categories_and_odd_groups(spark, scratch_dir):
    rng = random.Random(3)
    # Group 1 depends on a category that isn't in order, group 2 on a threshold between 149 and 150, group 3 is a single row, group 4 is all equal.
    rows = [(1, [float(k % 4), rng.random()], 10.0 if k % 4 in (0, 3) else 2.0) for k in range(200)]
    rows += [(2, [1.0, float(k)], 5.0 if k < 150 else 9.0) for k in range(300)]
    rows += [(3, [1.0, 1.0], 7.0)] + [(4, [1.0, 1.0], 3.0)] * 5 + [(None, [1.0, 1.0], 3.0)]
    nodes = grow_trees(spark.createDataFrame(rows, ROWS), f"{scratch_dir}/all").cache()
    found = {(r["group"], r["node"]): r for r in nodes.collect()}
    assert sorted(found) == [(1, 1), (1, 2), (1, 3), (2, 1), (2, 2), (2, 3), (3, 1), (4, 1)]
    assert sorted(found[1, 1]["left_values"]) == [1.0, 2.0] and found[2, 1]["threshold"] == 149.5
    assert (found[3, 1]["prediction"], found[4, 1]["n"], found[4, 1]["slot"]) == (7.0, 5, None)
    new = spark.createDataFrame([(1, 9.0, 0.0), (1, 1.0, 0.0), (2, 9.0, 149.6), (5, 1.0, 1.0)], "g bigint, a double, b double")
    assert [r["prediction"] for r in predict_with_trees(new, nodes, "g", ["a", "b"]).orderBy("g", F.desc("a")).collect()] == [10.0, 2.0, 9.0, None]
    alone = grow_trees(spark.createDataFrame(rows[:200], ROWS), f"{scratch_dir}/one")
    assert sorted(map(str, alone.collect())) == sorted(str(r) for k, r in found.items() if k[0] == 1)


def test_station_models_are_compared_and_saved(spark, small_dir, scratch_dir):
    hours = spark.read.parquet(f"{small_dir}/city_hours.parquet")
    found = {r["station_id"]: r for r in station_models.station_models(spark, hours, scratch_dir).collect()}
    shared = {r["station_id"]: r for r in demand.error_by_station(spark.read.parquet(f"{scratch_dir}/rows"), spark.read.parquet(f"{scratch_dir}/scored")).collect()}
    assert found.keys() == shared.keys() and len(found) > 1
    for station, row in found.items():
        assert (row["n_train"], row["n_test"], row["shared_rmse"]) == tuple(shared[station][c] for c in ("n_train", "n_test", "rmse"))
        assert row["chosen"] == ("own" if row["own_rmse"] is not None and row["own_rmse"] < row["shared_rmse"] else "shared")
    # Loaded again, the saved models give the error of the chosen ones.
    test = spark.read.parquet(f"{scratch_dir}/rows").where("side = 'test'").select("instant", "station_id", *HOUR_FEATURES, "cnt")
    scored = station_models.score_by_station(spark, test, scratch_dir).join(test.select("instant", "cnt"), "instant")
    errors = scored.groupBy("station_id").agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col("cnt"), 2))).alias("rmse"))
    for row in errors.collect():
        one = found[row["station_id"]]
        assert math.isclose(row["rmse"], one["own_rmse"] if one["chosen"] == "own" else one["shared_rmse"], rel_tol=1e-9)
