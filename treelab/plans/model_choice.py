"""Choosing and judging demand models: cross-validation, a backtest month by month, and ensembles.

All of them use the features, label and repeatable split of the hourly demand jobs. Trees are fitted by
pyspark.ml, several at a time where they don't depend on each other.
"""

from __future__ import annotations

import datetime
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_FEATURES, HOUR_KEY, HOUR_LABEL
from treelab.functions.split import split_bucket
from treelab.functions.text import is_valid_date
from treelab.operators.current import keyed_hour_records, latest_per_key
from treelab.operators.features import zero_filled
from treelab.operators.trees import demand_pipeline, fit_order, rmse
from treelab.plans.demand import current_model_rows, fit_demand, with_side
from treelab.plans.workspace import write_split_table, write_table

FITS_AT_ONCE = 4
FOLDS = 5


def select_and_publish(spark: SparkSession, bike_hours: DataFrame, out_dir: str, depths=(5, 10, 15), bins=(32, 100),
                       folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """Choose the limit-24 tree's depth and bins by cross-validation on train, save the winner fitted on
    all of train as <out_dir>/model, and measure it on the holdout.

    One row per setting: max_depth, max_bins, cv_rmse (the mean over folds), chosen, and test_rmse for the chosen one.
    Ties go to the smaller depth, then to fewer bins. A record's fold depends on its instant alone. Every fold has to
    hold a record, so train has to be larger than the number of folds by some.
    """
    train, test = write_split_table(with_side(current_model_rows(bike_hours), ["instant"], seed), f"{out_dir}/rows")
    columns = [*HOUR_FEATURES, HOUR_LABEL]
    # Folds come from a seed of their own: the split has used up the first one's buckets.
    folded = train.withColumn("fold", F.pmod(split_bucket(seed + 1, ["instant"]), F.lit(folds)))
    pipeline = demand_pipeline(24, seed=seed)
    tree = pipeline.getStages()[-1]
    # Depths before bins, both rising: of equal errors, the first one wins.
    grid = ParamGridBuilder().addGrid(tree.maxDepth, sorted(depths)).addGrid(tree.maxBins, sorted(bins)).build()
    chooser = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, numFolds=folds, foldCol="fold", seed=seed, parallelism=FITS_AT_ONCE,
                             evaluator=RegressionEvaluator(labelCol=HOUR_LABEL, metricName="rmse"))
    found = chooser.fit(fit_order(folded, columns, [*columns, "fold"]))
    found.bestModel.write().save(f"{out_dir}/model")
    test_rmse = rmse(found.bestModel.transform(test)).first()["rmse"]
    errors = [float(x) for x in found.avgMetrics]
    best = errors.index(min(errors))
    rows = [(setting[tree.maxDepth], setting[tree.maxBins], error, k == best, test_rmse if k == best else None)
            for k, (setting, error) in enumerate(zip(grid, errors, strict=True))]
    return write_table(spark.createDataFrame(rows, "max_depth int, max_bins int, cv_rmse double, chosen boolean, test_rmse double"),
                       f"{out_dir}/selection")


def record_versions(deliveries: DataFrame) -> DataFrame:
    """Every version of an hourly record that was current at the start of some month.

    Adds day, known_from (the first month start after the version was loaded) and known_until (the month start at which a
    later version replaced it, null for the last one). The current records known at a month start are the versions with
    known_from at or before it and known_until after it. Records without a valid day are left out. Versions are
    reduced to one for each record and month before they meet, so repeated deliveries cost little.
    """
    dated = keyed_hour_records(deliveries).where(is_valid_date(F.col("dteday")))
    known = dated.withColumn("known_from", F.add_months(F.trunc("loaded_at", "month"), 1))
    monthly = latest_per_key(known, [*HOUR_KEY, "known_from"], ["loaded_at", "instant"])
    later = F.lead("known_from").over(Window.partitionBy(*HOUR_KEY).orderBy("known_from"))
    return monthly.withColumns({"day": F.to_date("dteday"), "known_until": later})


def monthly_backtest(spark: SparkSession, bike_hours: DataFrame, out_dir: str, first_month: str = "2012-01", seed: int = 42) -> DataFrame:
    """For each month: fit the limit-24 tree on the records known when it began, and predict its records.

    One row per month from first_month on that has records in both sets: month, n_train, n_test, mean_cnt (of the
    month), baseline_rmse (of always predicting the train mean) and rmse. Train holds days before the month, as delivered
    before it. The month's own records are judged as they are known today. Records without a count are in neither set.
    """
    versions = record_versions(bike_hours).where(F.col("day").isNotNull())
    versions = write_table(versions.select("instant", "day", "known_from", "known_until", *zero_filled(HOUR_FEATURES), HOUR_LABEL),
                           f"{out_dir}/versions").where(F.col(HOUR_LABEL).isNotNull())
    today = versions.where(F.col("known_until").isNull())
    months = today.select(F.trunc("day", "month").alias("month")).where(F.col("month") >= F.lit(f"{first_month}-01").cast("date")).distinct()

    def judge(start: datetime.date) -> tuple | None:
        begin = F.lit(start)
        train = versions.where((F.col("day") < begin) & (F.col("known_from") <= begin)
                               & (F.col("known_until").isNull() | (F.col("known_until") > begin)))
        known = train.agg(F.count("*").alias("n"), F.avg(HOUR_LABEL).alias("mean")).first()
        if not known["n"]:
            return None
        model = fit_demand(train, 24, seed=seed)
        scored = model.transform(today.where((F.col("day") >= begin) & (F.col("day") < F.add_months(begin, 1))))
        error = lambda guess: F.sqrt(F.avg(F.pow(guess - F.col(HOUR_LABEL), 2)))
        found = scored.agg(F.count("*"), F.avg(HOUR_LABEL), error(F.lit(known["mean"])), error(F.col("prediction"))).first()
        return f"{start:%Y-%m}", known["n"], *found

    with ThreadPool(FITS_AT_ONCE) as pool:
        rows = [row for row in pool.map(judge, sorted(r["month"] for r in months.collect()), chunksize=1) if row]
    schema = "month string, n_train bigint, n_test bigint, mean_cnt double, baseline_rmse double, rmse double"
    return write_table(spark.createDataFrame(rows, schema), f"{out_dir}/months")


def ensembles_compare(spark: SparkSession, bike_hours: DataFrame, out_dir: str, trees: int = 20, seed: int = 42) -> DataFrame:
    """Train and holdout RMSE of the limit-24 tree, a random forest and boosted trees on one split.

    The forest averages trees of depth 10, each on its own resample of train with a third of the features tried per
    split. Boosted trees of depth 5 are each fitted to the errors left by those before, at step size 0.1. All three models are
    saved under <out_dir>.
    """
    train, test = write_split_table(with_side(current_model_rows(bike_hours), ["instant"], seed), f"{out_dir}/rows")
    common = {"featuresCol": "features", "labelCol": HOUR_LABEL, "maxBins": 100, "seed": seed}
    forest = RandomForestRegressor(numTrees=trees, maxDepth=10, featureSubsetStrategy="onethird", subsamplingRate=1.0, **common)
    boosted = GBTRegressor(maxIter=trees, maxDepth=5, stepSize=0.1, **common)
    single = demand_pipeline(24, seed=seed).getStages()
    columns = [*HOUR_FEATURES, HOUR_LABEL]
    ordered = fit_order(train, columns, columns)

    def judge(case: tuple) -> tuple:
        name, n_trees, stage = case
        model = Pipeline(stages=[*single[:-1], stage]).fit(ordered)
        model.write().save(f"{out_dir}/{name}")
        on_train, on_test = (rmse(model.transform(rows)).first() for rows in (train, test))
        return name, n_trees, on_train["n"], on_test["n"], on_train["rmse"], on_test["rmse"]

    with ThreadPool(3) as pool:
        rows = pool.map(judge, [("tree", 1, single[-1]), ("forest", trees, forest), ("boosted", trees, boosted)], chunksize=1)
    schema = "model string, n_trees int, n_train bigint, n_test bigint, train_rmse double, test_rmse double"
    return write_table(spark.createDataFrame(rows, schema), f"{out_dir}/compare")
