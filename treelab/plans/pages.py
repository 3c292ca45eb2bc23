"""Page classification jobs: is a crawled page lasting (1) or short-lived (0)?

Three ways in, as the page feed arrives: current typed pages, crawl lines read under the
declared schema, and crawl lines read literally. The typed and declared jobs index the
category by train frequency with one extra slot for unseen or null categories and fit a
gini tree; the literal job numbers categories in text order over all rows and fits an
entropy tree with every slot continuous. Holdout AUC is exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treelab.functions.schemas import PAGE_MODEL_COLUMNS, PAGE_NUMERIC
from treelab.functions.split import split_side
from treelab.functions.text import is_number
from treelab.operators.current import current_pages
from treelab.operators.features import category_dictionary, judged_pages, onehot, zero_filled
from treelab.operators.ranking import auc_intervals, auc_small
from treelab.operators.trees import fit_order, heap_numbered, leaf_count, page_pipeline, saved_nodes, score_pages
from treelab.plans.workspace import write_split_table, write_table
from treelab.sources import page_lines


@dataclass
class PageRun:
    out_dir: str
    model: PipelineModel
    scored: DataFrame
    metrics: DataFrame


def page_model_rows(pages: DataFrame, keep: list[str]) -> DataFrame:
    """Judged pages: the keep columns, category, the 22 measures with null as 0.0, label."""
    return judged_pages(pages).select(*keep, "alchemy_category", *zero_filled(PAGE_NUMERIC), "label")


def fit_pages(train: DataFrame, impurity: str = "gini", max_depth: int = 10, max_bins: int = 14,
              seed: int = 42) -> PipelineModel:
    columns = ["alchemy_category", *PAGE_NUMERIC, "label"]
    return page_pipeline(impurity, max_depth, max_bins, seed).fit(fit_order(train, columns, columns))


def run_page_tree(spark: SparkSession, rows: DataFrame, out_dir: str, key: list[str], keep: list[str],
                  seed: int = 42) -> PageRun:
    """Split judged rows 70/30 by key hash, fit the gini tree on train, score the holdout.

    Writes <out_dir>/rows, /model, /scored (keep columns, label, prediction, score) and
    /metrics (n_pos, n_neg and the AUC ranked by score).
    """
    # The tree caches its own binned copy of train, so train is only read, never cached here.
    train, test = write_split_table(rows.withColumn("side", split_side(seed, key)), f"{out_dir}/rows")
    model = fit_pages(train, seed=seed)
    model.write().save(f"{out_dir}/model")
    scored = write_table(score_pages(model, test).select(*keep, "label", "prediction", "score"),
                         f"{out_dir}/scored")
    metrics = write_table(auc_small(scored, "score"), f"{out_dir}/metrics")
    return PageRun(out_dir, model, scored, metrics)


def gini_header_read(spark: SparkSession, site_pages: DataFrame, out_dir: str) -> PageRun:
    """Current judged pages, keyed on urlid."""
    rows = page_model_rows(current_pages(site_pages, PAGE_MODEL_COLUMNS), ["urlid", "url"])
    return run_page_tree(spark, rows, out_dir, ["urlid"], ["urlid", "url"])


def missing_values_compare(spark: SparkSession, site_pages: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Holdout AUC of the gini tree when pages with a missing measure are refused, dropped, or read as 0.0.

    To refuse means to fit nothing if any page misses a measure. Without pages of both kinds in train there
    is no tree either, and auc is null.
    """
    judged = judged_pages(current_pages(site_pages, PAGE_MODEL_COLUMNS))
    missing = F.exists(F.array(*PAGE_NUMERIC), lambda x: x.isNull())
    rows = write_table(judged.select("urlid", "alchemy_category", *zero_filled(PAGE_NUMERIC), "label", missing.alias("missing"),
                                     split_side(seed, ["urlid"]).alias("side")), f"{out_dir}/rows")
    n_missing = rows.where("missing").count()
    found = []
    for policy, used in (("error", rows if not n_missing else rows.limit(0)), ("drop", rows.where("not missing")), ("zero", rows)):
        train, test = used.where("side = 'train'"), used.where("side = 'test'")
        n_train, n_test, kinds = train.count(), test.count(), train.select("label").distinct().count()
        auc = auc_small(score_pages(fit_pages(train, seed=seed), test), "score").first()["auc"] if kinds == 2 else None
        found.append((policy, n_missing, n_train + n_test, n_train, n_test, auc))
    schema = "policy string, n_missing bigint, n_pages bigint, n_train bigint, n_test bigint, auc double"
    return write_table(spark.createDataFrame(found, schema), f"{out_dir}/compare")


def gini_declared_schema(spark: SparkSession, page_lines_df: DataFrame, out_dir: str) -> PageRun:
    """Crawl lines under the declared schema, keyed on (file, line_no)."""
    rows = page_model_rows(page_lines.read_declared(page_lines_df), ["file", "line_no", "url"])
    return run_page_tree(spark, rows, out_dir, ["file", "line_no"], ["file", "line_no", "url"])


def literal_rows(page_lines_df: DataFrame) -> DataFrame:
    """Literal crawl lines usable for training: 27 fields, label field 0 or 1, and the 22
    numeric fields numbers or missing (? or empty, read as 0.0)."""
    split = page_lines.strip_split(page_lines_df).where(F.col("n_fields") == 27)
    f = F.col("fields")
    numbers = F.slice(f, 5, len(PAGE_NUMERIC))
    ok = F.forall(numbers, lambda x: x.isin("", "?") | is_number(x))
    values = F.transform(numbers, lambda x: F.when(is_number(x), x.cast("double")).otherwise(F.lit(0.0)))
    label = F.get(f, 26)
    return (split.where(is_number(label) & label.cast("double").isin(0.0, 1.0) & ok)
            .select("file", "line_no", F.get(f, 0).alias("url"), F.get(f, 3).alias("category"),
                    values.alias("numbers"), label.cast("double").alias("label")))


def entropy_lines(spark: SparkSession, page_lines_df: DataFrame, out_dir: str, seed: int = 42,
                  max_depth: int = 10, max_bins: int = 200) -> PageRun:
    """Literal crawl lines, category ids in text order over all used lines, one-hot plus 22
    numbers as continuous features, entropy tree, holdout scored with hard predictions."""
    rows = write_table(literal_rows(page_lines_df), f"{out_dir}/lines")
    dictionary = write_table(category_dictionary(rows, "category"), f"{out_dir}/dictionary")
    k = dictionary.agg(F.count(F.lit(1)).alias("k"))
    lookup = dictionary.select(F.col("category").alias("_c"), F.col("id").alias("category_id"))
    # k is a single row; the dictionary lookup is a join on category.
    with_id = rows.join(lookup, rows["category"] == lookup["_c"], "left").crossJoin(F.broadcast(k))
    feats = F.concat(onehot(F.col("category_id"), F.col("k")), F.col("numbers"))
    data = with_id.select("file", "line_no", "url", array_to_vector(feats).alias("features"), "label",
                          split_side(seed, ["file", "line_no"]).alias("side"))
    train, test = write_split_table(data, f"{out_dir}/rows")
    tree = DecisionTreeClassifier(featuresCol="features", labelCol="label", impurity="entropy",
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(
        fit_order(train, ["file", "line_no"], ["features", "label"]))
    model = PipelineModel(stages=[tree])
    model.write().save(f"{out_dir}/model")
    scored = write_table(model.transform(test).select(
        "file", "line_no", F.substring("url", 1, 20).alias("url_prefix"), "label", "prediction"),
        f"{out_dir}/scored")
    metrics = write_table(auc_small(scored, "prediction"), f"{out_dir}/metrics")
    return PageRun(out_dir, model, scored, metrics)


def param_sweep(spark: SparkSession, site_pages: DataFrame, out_dir: str, impurities=("gini", "entropy"),
                depths=(5, 10), bins=(14, 32, 200), seed: int = 42) -> DataFrame:
    """Holdout AUC (ranked by leaf positive count) for every impurity, depth and bin count."""
    rows = page_model_rows(current_pages(site_pages, PAGE_MODEL_COLUMNS), ["urlid"])
    train, test = write_split_table(rows.withColumn("side", split_side(seed, ["urlid"])), f"{out_dir}/rows")
    # All trees see the same features of the same rows in the same order, so these are made once.
    columns = ["alchemy_category", *PAGE_NUMERIC, "label"]
    ordered = fit_order(train, columns, columns)
    features = Pipeline(stages=page_pipeline().getStages()[:-1]).fit(ordered)
    train = features.transform(ordered).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    test = features.transform(test).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    n_train, n_test = train.count(), test.count()
    out = []
    for impurity in impurities:
        for max_depth in depths:
            for max_bins in bins:
                tree = page_pipeline(impurity, max_depth, max_bins, seed).getStages()[-1].fit(train)
                model = PipelineModel(stages=[tree])
                area = auc_small(score_pages(model, test), "score").first()["auc"]
                out.append((impurity, max_depth, max_bins, n_train, n_test, leaf_count(model), area))
    train.unpersist()
    test.unpersist()
    schema = ("impurity string, max_depth int, max_bins int, n_train bigint, n_test bigint, "
              "n_leaves int, auc double")
    return write_table(spark.createDataFrame(out, schema), f"{out_dir}/sweep")


def auc_by_score_kind(spark: SparkSession, run: PageRun) -> DataFrame:
    """Holdout AUC of one fitted tree ranked by leaf positive count, probability and hard label."""
    test = spark.read.parquet(f"{run.out_dir}/rows").where(F.col("side") == "test")
    scored = score_pages(run.model, test).select("label", "score", "probability", "prediction")
    scored = write_table(scored, f"{run.out_dir}/score_kinds")
    parts = {kind: auc_small(scored, col) for kind, col in
             (("raw", "score"), ("probability", "probability"), ("hard", "prediction"))}
    raw = parts["raw"]
    return (raw.select("n_pos", "n_neg", F.col("auc").alias("auc_raw"))
            .crossJoin(parts["probability"].select(F.col("auc").alias("auc_probability")))
            .crossJoin(parts["hard"].select(F.col("auc").alias("auc_hard"))))


def auc_interval(spark: SparkSession, run: PageRun) -> DataFrame:
    """Holdout AUC of the tree and of every single measure, with the range random resamples of the holdout give."""
    test = spark.read.parquet(f"{run.out_dir}/rows").where(F.col("side") == "test")
    scored = write_table(score_pages(run.model, test).select(F.col("score").alias("tree"), *PAGE_NUMERIC, "label"), f"{run.out_dir}/scores")
    return write_table(auc_intervals(scored, ["tree", *PAGE_NUMERIC]), f"{run.out_dir}/intervals")


def calibration(spark: SparkSession, run: PageRun) -> DataFrame:
    """Per decile of the leaf probability over the holdout: pages, positives, their rate and the range
    of probabilities. Pages with equal probability share a decile."""
    test = spark.read.parquet(f"{run.out_dir}/rows").where(F.col("side") == "test")
    leaves = write_table(score_pages(run.model, test).groupBy("probability").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("positives")), f"{run.out_dir}/leaves")
    # One row per distinct leaf probability, at most 2^depth.
    below = F.coalesce(F.sum("n").over(Window.orderBy("probability").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    decile = (1 + F.floor(10 * below / F.sum("n").over(Window.partitionBy()))).cast("int")
    return leaves.withColumn("decile", decile).groupBy("decile").agg(
        F.sum("n").alias("n_pages"), F.sum("positives").alias("positives"), (F.sum("positives") / F.sum("n")).alias("rate"),
        F.min("probability").alias("min_probability"), F.max("probability").alias("max_probability"),
        (F.sum(F.col("probability") * F.col("n")) / F.sum("n")).alias("mean_probability"))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Holdout counts for each (label, prediction) pair of 0 and 1, empty pairs included."""
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, b) for a in (0.0, 1.0) for b in (0.0, 1.0)], "label double, prediction double")
    counts = scored.groupBy("label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    return (cells.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def save_and_score(spark: SparkSession, site_pages: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """Fit the gini tree on every judged current page, save it, load it back and score every
    current page, judged or not."""
    current = write_table(current_pages(site_pages, PAGE_MODEL_COLUMNS), f"{out_dir}/current")
    train = page_model_rows(current, ["urlid"])
    fit_pages(train, seed=seed).write().save(f"{out_dir}/model")
    model = PipelineModel.load(f"{out_dir}/model")
    rows = current.select("urlid", "alchemy_category", *zero_filled(PAGE_NUMERIC), "label")
    out = score_pages(model, rows).select("urlid", "label", "prediction", "probability")
    return write_table(out, f"{out_dir}/scored")


def score_lines(spark: SparkSession, lines: DataFrame, model_path: str, out_dir: str) -> DataFrame:
    """Score crawl lines with a saved page model: one row per good data line, judged or not.

    Writes bad lines to <out_dir>/quarantine and the scored pages (file, urlid, url, label, prediction, probability) to
    <out_dir>/scored. A missing number counts as 0.0, and a category that the model doesn't know goes to its extra slot.
    """
    typed, quarantine = page_lines.ingest(lines)
    write_table(quarantine, f"{out_dir}/quarantine")
    rows = typed.select("file", "urlid", "url", "alchemy_category", *zero_filled(PAGE_NUMERIC), "label")
    scored = score_pages(PipelineModel.load(model_path), rows)
    return write_table(scored.select("file", "urlid", "url", "label", "prediction", "probability"), f"{out_dir}/scored")


def leaf_reasons(nodes: list[dict], names: list[str]) -> list[tuple[int, str, float]]:
    """(leaf, feature, effect) for a fitted 0/1 tree, leaves numbered from left to right.

    On the way to a leaf, each split moves the share of label 1 from its node's to the next one's. That change is credited to the
    feature it tests. The root's share is the effect of the feature `base`.
    """
    by_id = {n["heap_id"]: n for n in nodes}
    share = lambda n: n["impurity_stats"][1] / sum(n["impurity_stats"])
    found, leaf = [], 0
    stack = [(1, {"base": share(by_id[1])})]
    while stack:
        at, effects = stack.pop()
        node = by_id[at]
        if node["is_leaf"]:
            found += [(leaf, feature, effect) for feature, effect in effects.items()]
            leaf += 1
            continue
        feature = names[node["feature"]]
        for child in (2 * at + 1, 2 * at):  # the left one is taken next
            effect = effects.get(feature, 0.0) + share(by_id[child]) - share(node)
            stack.append((child, {**effects, feature: effect}))
    return found


def prediction_reasons(spark: SparkSession, site_pages: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """How much each feature raised or lowered every current page's probability: urlid, feature, effect.

    The model is the one of save_and_score. A page's effects, `base` included, add up to its probability. All
    category slots count as alchemy_category. Pages only get the number of their leaf; reasons are listed per leaf, of
    which a tree of depth 10 has 1,024 at most.
    """
    save_and_score(spark, site_pages, out_dir, seed)
    model = PipelineModel.load(f"{out_dir}/model")
    tree = model.stages[-1].setLeafCol("leaf")
    n_categories = len(slot_names(model)) - len(PAGE_NUMERIC)
    names = ["alchemy_category"] * n_categories + PAGE_NUMERIC
    reasons = spark.createDataFrame(leaf_reasons(heap_numbered(saved_nodes(spark, f"{out_dir}/model", model)), names),
                                    "leaf int, feature string, effect double")
    rows = spark.read.parquet(f"{out_dir}/current").select("urlid", "alchemy_category", *zero_filled(PAGE_NUMERIC))
    for stage in [*model.stages[:-1], tree]:
        rows = stage.transform(rows)
    placed = rows.select("urlid", F.col("leaf").cast("int").alias("leaf"))
    return write_table(placed.join(F.broadcast(reasons), "leaf").select("urlid", "feature", "effect"), f"{out_dir}/reasons")


def slot_names(model: PipelineModel, category_prefix: str = "", unseen: str = "unseen") -> list[str]:
    """Names of the tree's feature slots: the K train categories in index order, the extra
    slot, then the 22 measures."""
    indexer = model.stages[0]
    return [category_prefix + c for c in indexer.labels] + [category_prefix + unseen] + list(PAGE_NUMERIC)


def page_nodes(spark: SparkSession, run: PageRun) -> DataFrame:
    """The fitted gini tree as one row per node, with class counts, beside the saved model.

    A split on a 0/1 one-hot slot reads "value at most 0.5 goes left"; numeric splits keep
    their threshold.
    """
    names = slot_names(run.model)
    nodes = heap_numbered(saved_nodes(spark, f"{run.out_dir}/model", run.model), swap_binary_left_one=True)
    rows = []
    for n in nodes:
        stats = n["impurity_stats"]
        total = int(round(sum(stats)))
        positives = int(round(stats[1])) if len(stats) > 1 else 0
        rows.append((n["heap_id"], n["depth"], total, positives, 1.0 if positives > total / 2 else 0.0,
                     n["feature"], None if n["feature"] is None else names[n["feature"]],
                     n["threshold"], n["is_leaf"], n["gain"]))
    schema = ("node_id bigint, depth int, n_train bigint, positives bigint, prediction double, slot int, "
              "slot_name string, threshold double, is_leaf boolean, gain double")
    return write_table(spark.createDataFrame(rows, schema), f"{run.out_dir}/nodes")
