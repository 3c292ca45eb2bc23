"""Recent demand as it was known when a day began."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_RECORD_COLUMNS
from treelab.plans import recent_demand


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_means_equal_sql(spark, data_root, folder_name):
    path = os.path.join(data_root, folder_name, "bike_hours.parquet")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW bike_hours AS SELECT * FROM read_parquet('{path}')")
    want = {r[0]: r[1:] for r in con.execute(recent_demand.RECENT_DEMAND_SQL).fetchall()}
    got = {r["instant"]: (r["day_mean"], r["hour_mean"]) for r in recent_demand.with_recent_demand(spark.read.parquet(path)).collect()}
    assert got.keys() == want.keys() and any(hour is not None for _, hour in want.values())
    for instant, means in want.items():
        for a, b in zip(got[instant], means, strict=True):
            assert (a is None) == (b is None) and (a is None or math.isclose(a, b, abs_tol=1e-9)), instant


def _deliveries(spark, rows):
    """Made-up deliveries (instant, dteday, hr, cnt, loaded_at) of one station; all other columns are null."""
    names = {"instant", "dteday", "hr", "cnt", "loaded_at", "station_id"}
    made = spark.createDataFrame(rows, "instant bigint, dteday string, hr double, cnt double, loaded_at string")
    return made.withColumns({"loaded_at": F.to_timestamp("loaded_at"), "station_id": F.lit(7).cast("bigint"),
                             **{c: F.lit(None).cast("double") for c in HOUR_RECORD_COLUMNS if c not in names}})


def test_only_what_was_known_at_midnight(spark):
    rows = [(1, "2012-01-01", 5.0, 10.0, "2012-01-01 06:00:00"), (2, "2012-01-01", 6.0, 30.0, "2012-01-02 00:00:00"),
            (3, " 2012-01-01", 5.0, 20.0, "2012-01-03 12:00:00"), (4, "2012-01-02", 5.0, 1.0, "2012-01-09 00:00:00"),
            (5, "2012-01-03", 5.0, 2.0, "2012-01-20 00:00:00"), (6, "2012-01-04", 6.0, 3.0, "2012-02-20 00:00:00"),
            (7, "2012-01-29", 5.0, 4.0, "2012-02-20 00:00:00"), (8, "2012-01-30", 5.0, 5.0, "2012-02-20 00:00:00"),
            (9, "soon", 5.0, 6.0, "2012-01-01 00:00:00"), (10, "2012-01-31", 5.0, None, "2012-01-01 00:00:00")]
    found = {r["instant"]: (r["day_mean"], r["hour_mean"]) for r in recent_demand.with_recent_demand(_deliveries(spark, rows)).collect()}
    assert found == {
        2: (None, None), 3: (None, None),
        4: (10.0, 10.0),             # what came with the first stroke of the day is not known yet
        5: (20.0, 10.0),
        6: (25.0, 30.0),             # the correction of the third of January counts from the fourth on
        7: ((20 + 30 + 1 + 2) / 4, (20 + 1 + 2) / 3),
        8: (1.5, 1.5)}               # the first of January is more than 28 days past


def test_tree_uses_recent_demand(spark, small_dir, scratch_dir):
    scored = recent_demand.recent_history_tree(spark, spark.read.parquet(f"{small_dir}/bike_hours.parquet"), scratch_dir)
    train = scored.where("side = 'train'").agg(F.min("cnt"), F.max("cnt"), F.count("*")).first()
    predicted = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert train[0] <= predicted[0] and predicted[1] <= train[1]
    assert spark.read.parquet(f"{scratch_dir}/metrics").first()["n_test"] == scored.count() - train[2]
