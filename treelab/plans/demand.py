"""Hourly demand jobs: regression trees on current records or raw export lines.

Each job prepares model rows (11 features with null read as 0.0, label cnt), writes them to
its run folder, splits them by key hash, fits on train only, scores the holdout and writes
the scored table and one metrics row. Only the fitted tree reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_FEATURES, HOUR_LABEL, hour_export_schema
from treelab.functions.split import split_side
from treelab.operators.current import CURRENT_HOUR_RECORDS_SQL, current_hour_records
from treelab.operators.features import zero_filled
from treelab.operators.trees import demand_pipeline, fit_order, heap_numbered, leaf_count, rmse, saved_nodes, tree_stage
from treelab.plans.workspace import write_split_table, write_table
from treelab.sources import hour_lines
from treelab.sources.files import read_delimited

RAW = "raw_"


@dataclass
class DemandRun:
    """What a demand job leaves behind: its tables and the fitted pipeline."""
    out_dir: str
    model: PipelineModel
    train: DataFrame
    scored: DataFrame
    metrics: DataFrame


def model_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """Rows with a known cnt: the `keep` columns, each feature as delivered (raw_<name>), the
    zero-filled feature columns the model reads, and cnt."""
    rows = df.where(F.col(HOUR_LABEL).isNotNull())
    return rows.select(*keep, *[F.col(c).alias(RAW + c) for c in HOUR_FEATURES],
                       *zero_filled(HOUR_FEATURES), HOUR_LABEL)


def current_model_rows(bike_hours: DataFrame) -> DataFrame:
    """Model rows of the current hourly records, keyed by instant."""
    return model_rows(current_hour_records(bike_hours), ["instant", "station_id", "dteday"])


def lines_model_rows(bike_hour_lines: DataFrame) -> DataFrame:
    """Model rows of the good data lines of an hourly export, keyed by file and line_no."""
    typed, _ = hour_lines.ingest(bike_hour_lines)
    return model_rows(typed, ["file", "line_no", "instant"])


def declared_model_rows(bike_hour_lines: DataFrame) -> DataFrame:
    """Model rows of export lines read under the declared 17-column schema."""
    return model_rows(hour_lines.read_declared(bike_hour_lines), ["file", "line_no", "instant"])


def with_side(rows: DataFrame, key: list[str], seed: int = 42) -> DataFrame:
    return rows.withColumn("side", split_side(seed, key))


def fit_demand(train: DataFrame, max_categories: int | None, max_depth: int = 10, max_bins: int = 100,
               seed: int = 42, features: Sequence[str] = HOUR_FEATURES) -> PipelineModel:
    columns = [*features, HOUR_LABEL]
    return demand_pipeline(max_categories, max_depth, max_bins, seed, features).fit(fit_order(train, columns, columns))


def _output(scored: DataFrame, keep: list[str]) -> DataFrame:
    return scored.select(*keep, *[F.col(RAW + c).alias(c) for c in HOUR_FEATURES], HOUR_LABEL, "prediction")


def run_demand_tree(spark: SparkSession, rows: DataFrame, out_dir: str, key: list[str], keep: list[str],
                    max_categories: int | None, max_depth: int = 10, max_bins: int = 100,
                    seed: int = 42) -> DemandRun:
    """Split rows 70/30 by key hash, fit on train only, score and write the holdout.

    Writes <out_dir>/rows, /model, /scored and /metrics (n_train, n_test, test rmse and the
    rmse of always predicting the train mean).
    """
    # The tree caches its own binned copy of train, so train is only read, never cached here.
    train, test = write_split_table(with_side(rows, key, seed), f"{out_dir}/rows")
    model = fit_demand(train, max_categories, max_depth, max_bins, seed)
    model.write().save(f"{out_dir}/model")
    scored = write_table(_output(model.transform(test), keep), f"{out_dir}/scored")
    first = train.agg(F.count(F.lit(1)).alias("n"), F.avg(HOUR_LABEL).alias("mean")).first()
    metrics = scored.agg(
        F.lit(first["n"]).cast("bigint").alias("n_train"), F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(HOUR_LABEL), 2))).alias("test_rmse"),
        F.sqrt(F.avg(F.pow(F.col(HOUR_LABEL) - F.lit(first["mean"]), 2))).alias("train_mean_rmse"))
    metrics = write_table(metrics, f"{out_dir}/metrics")
    return DemandRun(out_dir, model, train, scored, metrics)


def demand_tree_header_read(spark: SparkSession, bike_hours: DataFrame, out_dir: str) -> DemandRun:
    """Current records, limit-24 categories, variance tree (depth 10, 100 bins), keyed on instant."""
    return run_demand_tree(spark, current_model_rows(bike_hours), out_dir, ["instant"], ["instant"], 24)


def demand_tree_from_lines(spark: SparkSession, bike_hour_lines: DataFrame, out_dir: str) -> DemandRun:
    """Parsed export lines, every feature continuous, keyed on (file, line_no)."""
    keep = ["file", "line_no", "instant"]
    return run_demand_tree(spark, lines_model_rows(bike_hour_lines), out_dir, ["file", "line_no"], keep, None)


def demand_tree_declared_schema(spark: SparkSession, bike_hour_lines: DataFrame, out_dir: str) -> DemandRun:
    """Export lines under the declared schema, limit-20 categories, keyed on (file, line_no)."""
    keep = ["file", "line_no", "instant"]
    return run_demand_tree(spark, declared_model_rows(bike_hour_lines), out_dir, ["file", "line_no"], keep, 20)


def demand_tree_from_files(spark: SparkSession, path: str, out_dir: str) -> DemandRun:
    """Comma-separated export files with a header, at any depth under the folder path, read under the declared schema;
    limit-24 categories, keyed on instant. Lines without a count, repeated headers among them, are left out."""
    rows = model_rows(read_delimited(spark, path, schema=hour_export_schema()), ["instant"])
    return run_demand_tree(spark, rows, out_dir, ["instant"], ["instant"], 24)


def error_by_hour(scored: DataFrame) -> DataFrame:
    """Per hour of day: n, mean cnt, mean prediction and rmse of the scored holdout."""
    return scored.groupBy("hr").agg(
        F.count(F.lit(1)).alias("n"), F.avg(HOUR_LABEL).alias("mean_cnt"),
        F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(HOUR_LABEL), 2))).alias("rmse"))


def error_by_station(rows: DataFrame, scored: DataFrame) -> DataFrame:
    """Per station: records on both sides, and mean count, mean prediction and rmse of the holdout."""
    sides = rows.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("side") == "train").alias("n_train"),
                                           F.count_if(F.col("side") == "test").alias("n_test"))
    errors = scored.groupBy(F.col("station_id").alias("_station")).agg(
        F.avg(HOUR_LABEL).alias("mean_cnt"), F.avg("prediction").alias("mean_prediction"),
        F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(HOUR_LABEL), 2))).alias("rmse"))
    return sides.join(errors, F.col("station_id").eqNullSafe(F.col("_station")), "left").drop("_station")


def param_sweep(spark: SparkSession, bike_hours: DataFrame, out_dir: str,
                depths=(5, 10, 15), bins=(32, 100), seed: int = 42) -> DataFrame:
    """Train and holdout RMSE of the limit-24 tree for every (max_depth, max_bins)."""
    train, test = write_split_table(with_side(current_model_rows(bike_hours), ["instant"], seed), f"{out_dir}/rows")
    # Several trees are fitted on the same halves, so they are cached once.
    train, test = train.persist(StorageLevel.MEMORY_AND_DISK), test.persist(StorageLevel.MEMORY_AND_DISK)
    n_train, n_test = train.count(), test.count()
    rows = []
    for max_bins in bins:
        for max_depth in depths:
            model = fit_demand(train, 24, max_depth, max_bins, seed)
            err = (model.transform(train).select(F.lit("train").alias("part"), HOUR_LABEL, "prediction")
                   .unionByName(model.transform(test).select(F.lit("test").alias("part"), HOUR_LABEL, "prediction"))
                   .groupBy("part").agg(F.sqrt(F.avg(F.pow(F.col("prediction") - F.col(HOUR_LABEL), 2))).alias("r")))
            by_part = {r["part"]: r["r"] for r in err.collect()}
            rows.append((max_depth, max_bins, n_train, n_test, leaf_count(model),
                         by_part.get("train"), by_part.get("test")))
    train.unpersist()
    test.unpersist()
    schema = ("max_depth int, max_bins int, n_train bigint, n_test bigint, n_leaves int, "
              "train_rmse double, test_rmse double")
    return write_table(spark.createDataFrame(rows, schema), f"{out_dir}/sweep")


def categorical_features(model: PipelineModel) -> list[str]:
    """Names of the features the pipeline's indexer made categorical, in feature order."""
    indexer = next((s for s in model.stages if hasattr(s, "categoryMaps")), None)
    if indexer is None:
        return []
    return [HOUR_FEATURES[i] for i in sorted(indexer.categoryMaps)]


def category_limit_compare(spark: SparkSession, bike_hours: DataFrame, out_dir: str,
                           seed: int = 42) -> DataFrame:
    """Holdout RMSE and leaves of the all-continuous, limit-20 and limit-24 trees on one split."""
    train, test = write_split_table(with_side(current_model_rows(bike_hours), ["instant"], seed), f"{out_dir}/rows")
    # Three trees are fitted on the same train half, so it is cached once.
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    rows = []
    for setting, limit in (("continuous", None), ("limit_20", 20), ("limit_24", 24)):
        model = fit_demand(train, limit, 10, 100, seed)
        err = rmse(model.transform(test)).first()["rmse"]
        rows.append((setting, categorical_features(model), leaf_count(model), err))
    train.unpersist()
    schema = "setting string, categorical array<string>, n_leaves int, test_rmse double"
    return write_table(spark.createDataFrame(rows, schema), f"{out_dir}/compare")


def save_and_score(spark: SparkSession, bike_hours: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Fit the limit-24 tree on every current record with a known cnt, save it, load it back
    and score every current record, known cnt or not."""
    current = write_table(current_hour_records(bike_hours), f"{out_dir}/current")
    train = current.where(F.col(HOUR_LABEL).isNotNull()).select(*zero_filled(HOUR_FEATURES), HOUR_LABEL)
    fit_demand(train, 24, 10, 100, seed).write().save(f"{out_dir}/model")
    model = PipelineModel.load(f"{out_dir}/model")
    scored = model.transform(current.select("station_id", "dteday", F.col("hr").alias("_hr"),
                                            *zero_filled(HOUR_FEATURES), HOUR_LABEL))
    out = scored.select("station_id", "dteday", F.col("_hr").alias("hr"), HOUR_LABEL, "prediction")
    return write_table(out, f"{out_dir}/scored")


def demand_nodes(spark: SparkSession, run: DemandRun) -> DataFrame:
    """The fitted tree of a demand run as one row per node, written beside the saved model.

    node_id 1 is the root, children 2i and 2i+1; a continuous split sends value at most
    threshold left; a categorical split lists the feature values that go left.
    """
    model = run.model
    nodes = heap_numbered(saved_nodes(spark, f"{run.out_dir}/model", model))
    indexer = next((s for s in model.stages if hasattr(s, "categoryMaps")), None)
    back = {}
    if indexer is not None:
        back = {f: {idx: value for value, idx in m.items()} for f, m in indexer.categoryMaps.items()}
    rows = []
    for n in nodes:
        left_values = None
        if n["left_categories"] is not None:
            mapping = back.get(n["feature"], {})
            left_values = sorted(mapping[int(c)] for c in n["left_categories"] if int(c) in mapping)
        rows.append((n["heap_id"], n["depth"], int(n["impurity_stats"][0]), n["prediction"], n["feature"],
                     n["threshold"], left_values, n["is_leaf"], n["gain"]))
    schema = ("node_id bigint, depth int, n_train bigint, prediction double, feature int, threshold double, "
              "left_values array<double>, is_leaf boolean, gain double")
    return write_table(spark.createDataFrame(rows, schema), f"{run.out_dir}/nodes")


def importance_from_nodes(nodes: DataFrame, names: list[str], count_col: str = "n_train",
                          feature_col: str = "feature") -> DataFrame:
    """Share of the tree's total impurity reduction (gain times rows) from splits on each slot."""
    spark = nodes.sparkSession
    slots = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "slot int, name string")
    internal = nodes.where(~F.col("is_leaf"))
    per_slot = internal.groupBy(F.col(feature_col).alias("slot")).agg(
        F.sum(F.col("gain") * F.col(count_col)).alias("_red"))
    total = internal.agg(F.sum(F.col("gain") * F.col(count_col)).alias("_total"))
    # total is one row; slots has one row per feature slot.
    joined = slots.join(per_slot, "slot", "left").crossJoin(F.broadcast(total))
    share = F.when(F.col("_total") > 0, F.coalesce(F.col("_red"), F.lit(0.0)) / F.col("_total")).otherwise(0.0)
    return joined.select("slot", "name", share.alias("importance"))


def profile_baseline(current: DataFrame) -> DataFrame:
    """Per (workingday, hr) group of current records with a known cnt: n, mean cnt and the
    rmse of predicting the group mean (a null workingday is its own group)."""
    rows = current.where(F.col(HOUR_LABEL).isNotNull())
    return rows.groupBy("workingday", "hr").agg(
        F.count(F.lit(1)).alias("n"), F.avg(HOUR_LABEL).alias("mean_cnt"),
        F.stddev_pop(HOUR_LABEL).alias("rmse"))


def daily_demand(current: DataFrame) -> DataFrame:
    """Per station and day of current records: hours covered, rentals, mean weather and the worst
    weather situation. Nulls are left out of each; a column without any value that day is null."""
    return current.groupBy("station_id", "dteday").agg(
        F.count("*").alias("n_hours"), F.count("cnt").alias("n_known"),
        *[F.sum(c).alias(c) for c in ("casual", "registered", "cnt")],
        *[F.avg(c).alias(c) for c in ("temp", "atemp", "hum", "windspeed")], F.max("weathersit").alias("weathersit"))


def _current_known_sql() -> str:
    return f"known AS (SELECT * FROM ({CURRENT_HOUR_RECORDS_SQL}) WHERE cnt IS NOT NULL)"


# The (workingday, hr) profile baseline in SQL.
PROFILE_BASELINE_SQL = f"""
WITH {_current_known_sql()}
SELECT workingday, hr, count(*) AS n, avg(cnt) AS mean_cnt, stddev_pop(cnt) AS rmse
FROM known GROUP BY workingday, hr
"""

# Daily demand per station in SQL.
DAILY_DEMAND_SQL = f"""
SELECT station_id, dteday, count(*) AS n_hours, count(cnt) AS n_known, sum(casual) AS casual,
       sum(registered) AS registered, sum(cnt) AS cnt, avg(temp) AS temp, avg(atemp) AS atemp, avg(hum) AS hum,
       avg(windspeed) AS windspeed, max(weathersit) AS weathersit
FROM ({CURRENT_HOUR_RECORDS_SQL}) GROUP BY station_id, dteday
"""

_FEATURE_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, COALESCE({c}, 0.0) AS value, cnt FROM known" for c in HOUR_FEATURES)

# Mean cnt per value of each hourly feature with at most 24 distinct values, in SQL.
LABEL_MEANS_SQL = f"""
WITH {_current_known_sql()},
long AS ({_FEATURE_ROWS}),
small AS (SELECT feature FROM long GROUP BY feature HAVING count(DISTINCT value) <= 24)
SELECT feature, value, count(*) AS n, avg(cnt) AS mean_cnt,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY avg(cnt), value) AS INTEGER) AS rank
FROM long WHERE feature IN (SELECT feature FROM small)
GROUP BY feature, value
"""

_SLOT_ROWS = " UNION ALL ".join(
    f"SELECT '{c}' AS feature, {i} AS slot, COALESCE({c}, 0.0) AS value FROM known" for i, c in enumerate(HOUR_FEATURES))

# Distinct value counts per hourly feature and the category index of each value of a feature
# with at most 24 values (0.0 first, then ascending), in SQL.
CATEGORY_MAPS_SQL = f"""
WITH {_current_known_sql()},
long AS ({_SLOT_ROWS}),
counts AS (SELECT feature, slot, count(DISTINCT value) AS n_distinct FROM long GROUP BY feature, slot)
SELECT v.feature, CAST(v.slot AS INTEGER) AS slot, c.n_distinct, v.value,
       CAST(row_number() OVER (PARTITION BY v.feature ORDER BY v.value <> 0.0, v.value) - 1 AS INTEGER) AS "index"
FROM (SELECT DISTINCT feature, slot, value FROM long) v JOIN counts c USING (feature)
WHERE c.n_distinct <= 24
UNION ALL
SELECT feature, CAST(slot AS INTEGER), n_distinct, CAST(NULL AS DOUBLE), CAST(NULL AS INTEGER) FROM counts
WHERE n_distinct > 24
"""
