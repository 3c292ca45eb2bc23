"""Decision-tree pipelines, scoring and the fitted tree as a node table.

Trees are pyspark.ml's: histogram-based, distributed over the training rows, with at most
`maxBins` split candidates per feature. The fitted tree itself is small (at most
2^(maxDepth+1) - 1 nodes) and is the only thing that lives on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_FEATURES, HOUR_LABEL, PAGE_NUMERIC


def demand_pipeline(max_categories: int | None = 24, max_depth: int = 10, max_bins: int = 100,
                    seed: int = 42, features: Sequence[str] = HOUR_FEATURES) -> Pipeline:
    """Assembler of the features, optional category indexer, variance regression tree on cnt.

    With max_categories set, a feature with at most that many distinct train values becomes
    categorical; values are indexed with 0.0 first, then ascending. Values unseen in train
    go to an extra index, which every categorical split sends right. With None every feature
    is continuous.
    """
    stages = []
    if max_categories:
        stages.append(VectorAssembler(inputCols=list(features), outputCol="raw_features"))
        stages.append(VectorIndexer(inputCol="raw_features", outputCol="features",
                                    maxCategories=max_categories, handleInvalid="keep"))
    else:
        stages.append(VectorAssembler(inputCols=list(features), outputCol="features"))
    stages.append(DecisionTreeRegressor(featuresCol="features", labelCol=HOUR_LABEL, impurity="variance",
                                        maxDepth=max_depth, maxBins=max_bins, seed=seed))
    return Pipeline(stages=stages)


def page_pipeline(impurity: str = "gini", max_depth: int = 10, max_bins: int = 14,
                  seed: int = 42) -> Pipeline:
    """Frequency-ordered category index with an extra slot, one-hot, assembler, tree on label.

    The index is fitted on train: most frequent category first, ties by text. A category not
    seen in train, and a null one, go to index K, so the one-hot list has K + 1 slots and
    then the 22 numeric measures follow.
    """
    return Pipeline(stages=[
        StringIndexer(inputCol="alchemy_category", outputCol="category_index",
                      stringOrderType="frequencyDesc", handleInvalid="keep"),
        OneHotEncoder(inputCol="category_index", outputCol="category_onehot", dropLast=False),
        VectorAssembler(inputCols=["category_onehot"] + PAGE_NUMERIC, outputCol="features"),
        DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity=impurity,
                               maxDepth=max_depth, maxBins=max_bins, seed=seed),
    ])


ROWS_PER_FIT_PARTITION = 1_000_000


def fit_order(train: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """The columns a fit needs, dealt and sorted by keys.

    Above some ten thousand rows the tree draws its split candidates from a sample, which depends on
    the partition and place of each row. In this order both depend on the rows alone, so every job that
    fits on the same rows gets the same tree. Rows equal in all keys have to be equal in all columns.
    """
    parts = -(-max(train.count(), 1) // ROWS_PER_FIT_PARTITION)
    wanted = list(dict.fromkeys([*keys, *columns]))
    return train.select(*wanted).repartition(parts, *keys).sortWithinPartitions(*keys)


def tree_stage(model: PipelineModel):
    return model.stages[-1]


def score_pages(model: PipelineModel, df: DataFrame) -> DataFrame:
    """df with prediction, score (positive train rows in the leaf) and probability of class 1."""
    out = model.transform(df)
    return (out.withColumn("score", vector_to_array("rawPrediction")[1])
               .withColumn("probability", vector_to_array("probability")[1]))


def rmse(df: DataFrame, label: str = HOUR_LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: n and the root mean squared error of prediction against label."""
    return df.agg(F.count(F.lit(1)).alias("n"),
                  F.sqrt(F.avg(F.pow(F.col(prediction) - F.col(label), 2))).alias("rmse"))


def saved_nodes(spark: SparkSession, pipeline_path: str, model: PipelineModel) -> DataFrame:
    """The node rows of the tree stage of a saved pipeline, as Spark stores them."""
    tree = tree_stage(model)
    return spark.read.parquet(f"{pipeline_path}/stages/*_{tree.uid}/data")


def heap_numbered(nodes: DataFrame, swap_binary_left_one: bool = False) -> list[dict]:
    """Tree nodes with heap ids: root 1, children 2i and 2i+1, and depth.

    The node table is the fitted model (bounded by 2^(maxDepth+1) - 1 rows), so it is read
    on the driver. A split is a threshold (value at most goes left) or a set of category
    indexes that go left. With swap_binary_left_one, a two-category split that sends
    category 1 left is rewritten as threshold 0.5 with its children swapped, so every split
    on a 0/1 slot reads "value at most 0.5 goes left".
    """
    rows = {r["id"]: r.asDict(recursive=True) for r in nodes.collect()}
    child_ids = {r["leftChild"] for r in rows.values()} | {r["rightChild"] for r in rows.values()}
    root = next(i for i in rows if i not in child_ids)
    out = []
    stack = [(root, 1, 0)]
    while stack:
        node_id, heap_id, depth = stack.pop()
        r = rows[node_id]
        leaf = r["leftChild"] < 0
        split = r.get("split") or {}
        left, right = r["leftChild"], r["rightChild"]
        threshold, categories = None, None
        if not leaf:
            values = list(split.get("leftCategoriesOrThreshold") or [])
            if split.get("numCategories", -1) < 0:
                threshold = values[0]
            elif swap_binary_left_one and split["numCategories"] == 2:
                threshold = 0.5
                if values == [1.0]:
                    left, right = right, left
            else:
                categories = sorted(values)
        out.append({"heap_id": heap_id, "depth": depth, "is_leaf": leaf, "prediction": r["prediction"],
                    "impurity_stats": list(r["impurityStats"]), "raw_count": r.get("rawCount"),
                    "gain": r["gain"], "feature": None if leaf else split["featureIndex"],
                    "threshold": threshold, "left_categories": categories})
        if not leaf:
            stack.append((left, 2 * heap_id, depth + 1))
            stack.append((right, 2 * heap_id + 1, depth + 1))
    return sorted(out, key=lambda n: n["heap_id"])


def leaf_count(model: PipelineModel) -> int:
    tree = tree_stage(model)
    return (tree.numNodes + 1) // 2
