"""A demand tree for every station, beside the tree that all stations share."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_FEATURES, HOUR_LABEL
from treelab.operators.features import zero_filled
from treelab.operators.group_trees import grow_trees, predict_with_trees
from treelab.plans.demand import current_model_rows, error_by_station, run_demand_tree
from treelab.plans.workspace import write_table


def station_models(spark: SparkSession, hours: DataFrame, out_dir: str) -> DataFrame:
    """Compare each station's own limit-24 tree with the shared one on the station's holdout, and save the better.

    One row per station: n_train, n_test, own_rmse, shared_rmse and chosen, own or shared. own_rmse is null without train records,
    both are without holdout records, and the shared tree is chosen then. Writes the shared tree as <out_dir>/model and the nodes of
    chosen own trees as <out_dir>/station_trees, by station; score_by_station reads both.
    """
    run = run_demand_tree(spark, current_model_rows(hours), out_dir, ["instant"], ["instant", "station_id"], 24)
    rows = spark.read.parquet(f"{out_dir}/rows")
    nodes = write_table(grow_trees(run.train.select(F.col("station_id").alias("group"), F.array(*HOUR_FEATURES).alias("values"),
                                                    F.col(HOUR_LABEL).alias("label")), f"{out_dir}/grow"), f"{out_dir}/all_trees")
    own = error_by_station(rows, predict_with_trees(rows.where("side = 'test'"), nodes, "station_id", HOUR_FEATURES))
    own = own.select(F.col("station_id").alias("_own"), F.col("rmse").alias("own_rmse"))
    both = error_by_station(rows, run.scored).join(own, F.col("station_id").eqNullSafe(F.col("_own")))
    compared = write_table(both.select(
        "station_id", "n_train", "n_test", "own_rmse", F.col("rmse").alias("shared_rmse"),
        F.when(F.col("own_rmse") < F.col("rmse"), "own").otherwise("shared").alias("chosen")), f"{out_dir}/stations")
    kept = compared.where("chosen = 'own'").select(F.col("station_id").alias("group"))
    # Sorted by station, so that reading one station's tree skips the rest.
    nodes.join(kept, "group", "left_semi").repartitionByRange("group").sortWithinPartitions("group", "node").write.parquet(f"{out_dir}/station_trees")
    return compared


def score_by_station(spark: SparkSession, records: DataFrame, models_dir: str) -> DataFrame:
    """instant, station_id and prediction of hourly records, each by the model that station_models chose for its station and saved in
    models_dir. Stations it didn't know get the shared tree."""
    rows = records.select("instant", "station_id", *zero_filled(HOUR_FEATURES))
    shared = PipelineModel.load(f"{models_dir}/model").transform(rows).withColumnRenamed("prediction", "shared").select(*rows.columns, "shared")
    scored = predict_with_trees(shared, spark.read.parquet(f"{models_dir}/station_trees"), "station_id", HOUR_FEATURES)
    return scored.select("instant", "station_id", F.coalesce("prediction", "shared").alias("prediction"))
