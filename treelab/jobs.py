"""Ready-made jobs over a folder of Parquet tables, one function per report.

Each function takes a SparkSession and the folder holding the feed tables (bike_hours,
bike_hour_lines, site_pages, page_lines as <name>.parquet), writes its tables under a new
run folder inside the session's spark.checkpoint.dir, and returns its main result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from treelab.functions.schemas import (
    HOUR_FEATURES,
    HOUR_RECORD_COLUMNS,
    PAGE_MODEL_COLUMNS,
    PAGE_NUMERIC,
    PAGE_RECORD_COLUMNS,
)
from treelab.functions.split import split_rows, split_side
from treelab.operators import current as cur
from treelab.operators import features as feat
from treelab.operators import drift, greedy, ranking, stats, validate
from treelab.plans import demand, model_choice, page_words, pages, pruning, recent_demand, station_models
from treelab.plans.workspace import run_dir, write_table
from treelab.sources import hour_lines, page_lines
from treelab.sources.files import read_blocks, read_lines
from treelab.sources.quoted_records import quoted_records


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _hours(spark, folder):
    return read_table(spark, folder, "bike_hours")


def _hour_lines(spark, folder):
    return read_table(spark, folder, "bike_hour_lines")


def _pages(spark, folder):
    return read_table(spark, folder, "site_pages")


def _page_lines(spark, folder):
    return read_table(spark, folder, "page_lines")


# Hourly demand: trees


def demand_tree_header_read(spark: SparkSession, folder: str) -> DataFrame:
    """Scored holdout of the limit-24 demand tree on current hourly records."""
    return demand.demand_tree_header_read(spark, _hours(spark, folder), run_dir(spark, "demand_tree_header_read")).scored


def demand_tree_recent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every current hourly record scored by the demand tree that also sees the station's recent demand."""
    return recent_demand.recent_history_tree(spark, _hours(spark, folder), run_dir(spark, "demand_tree_recent_history"))


def page_word_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Current pages not yet judged, scored by the words of their title and body."""
    return page_words.score_unjudged(spark, _pages(spark, folder), run_dir(spark, "page_word_scoring"))


def demand_tree_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Scored holdout of the all-continuous demand tree on parsed export lines."""
    return demand.demand_tree_from_lines(spark, _hour_lines(spark, folder), run_dir(spark, "demand_tree_from_lines")).scored


def demand_tree_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Scored holdout of the limit-20 demand tree on export lines under the declared schema."""
    return demand.demand_tree_declared_schema(spark, _hour_lines(spark, folder),
                                              run_dir(spark, "demand_tree_declared_schema")).scored


def demand_tree_param_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return demand.param_sweep(spark, _hours(spark, folder), run_dir(spark, "demand_tree_param_sweep"))


def demand_category_limit_compare(spark: SparkSession, folder: str) -> DataFrame:
    return demand.category_limit_compare(spark, _hours(spark, folder), run_dir(spark, "demand_category_limit_compare"))


def demand_model_select_and_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error of each depth and bin setting; the best one is saved and tested."""
    return model_choice.select_and_publish(spark, _hours(spark, folder), run_dir(spark, "demand_model_select_and_publish"))


def demand_tree_pruned(spark: SparkSession, folder: str) -> DataFrame:
    """Every size of the demand tree as it is cut back, with its errors; the best one is saved."""
    return pruning.pruned_tree(spark, _hours(spark, folder), run_dir(spark, "demand_tree_pruned"))


def demand_monthly_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error of each month's predictions by a tree fitted on what was known before it."""
    return model_choice.monthly_backtest(spark, _hours(spark, folder), run_dir(spark, "demand_monthly_backtest"))


def demand_tree_ensembles_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Error of the single demand tree, a random forest and boosted trees on one split."""
    return model_choice.ensembles_compare(spark, _hours(spark, folder), run_dir(spark, "demand_tree_ensembles_compare"))


def demand_error_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    run = demand.demand_tree_header_read(spark, _hours(spark, folder), run_dir(spark, "demand_error_by_hour"))
    return write_table(demand.error_by_hour(run.scored), f"{run.out_dir}/by_hour")


def demand_model_save_and_score(spark: SparkSession, folder: str) -> DataFrame:
    return demand.save_and_score(spark, _hours(spark, folder), run_dir(spark, "demand_model_save_and_score"))


def demand_tree_structure(spark: SparkSession, folder: str) -> DataFrame:
    run = demand.demand_tree_header_read(spark, _hours(spark, folder), run_dir(spark, "demand_tree_structure"))
    return demand.demand_nodes(spark, run).drop("gain")


def demand_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    run = demand.demand_tree_header_read(spark, _hours(spark, folder), run_dir(spark, "demand_feature_importance"))
    imp = demand.importance_from_nodes(demand.demand_nodes(spark, run), HOUR_FEATURES)
    # One row per feature: eleven rows.
    rank = F.row_number().over(Window.orderBy(F.col("importance").desc(), F.col("slot")))
    return imp.select(F.col("name").alias("feature"), "slot", "importance", rank.cast("int").alias("rank"))


# Pages: trees


def demand_tree_holdout_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout error per station of one demand tree for all stations of a city."""
    rows = demand.current_model_rows(read_table(spark, folder, "city_hours"))
    run = demand.run_demand_tree(spark, rows, run_dir(spark, "demand_tree_holdout_by_station"), ["instant"],
                                 ["instant", "station_id"], 24)
    return demand.error_by_station(spark.read.parquet(f"{run.out_dir}/rows"), run.scored)


def demand_station_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per station of a city, whether its own demand tree or the shared one predicts better; the better one is saved."""
    return station_models.station_models(spark, read_table(spark, folder, "city_hours"), run_dir(spark, "demand_station_models"))


def page_tree_gini_header_read(spark: SparkSession, folder: str) -> DataFrame:
    return pages.gini_header_read(spark, _pages(spark, folder), run_dir(spark, "page_tree_gini_header_read")).scored


def page_tree_gini_declared_schema(spark: SparkSession, folder: str) -> DataFrame:
    return pages.gini_declared_schema(spark, _page_lines(spark, folder),
                                      run_dir(spark, "page_tree_gini_declared_schema")).scored


def page_tree_entropy_lines(spark: SparkSession, folder: str) -> DataFrame:
    return pages.entropy_lines(spark, _page_lines(spark, folder), run_dir(spark, "page_tree_entropy_lines")).scored


def page_tree_param_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return pages.param_sweep(spark, _pages(spark, folder), run_dir(spark, "page_tree_param_sweep"))


def page_tree_missing_values_compare(spark: SparkSession, folder: str) -> DataFrame:
    return pages.missing_values_compare(spark, _pages(spark, folder), run_dir(spark, "page_tree_missing_values_compare"))


def page_auc_by_score_kind(spark: SparkSession, folder: str) -> DataFrame:
    run = pages.gini_header_read(spark, _pages(spark, folder), run_dir(spark, "page_auc_by_score_kind"))
    return pages.auc_by_score_kind(spark, run)


def page_prediction_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feature raised or lowered every page's predicted probability."""
    return pages.prediction_reasons(spark, _pages(spark, folder), run_dir(spark, "page_prediction_reasons"))


def page_auc_interval(spark: SparkSession, folder: str) -> DataFrame:
    """How sure the gini tree's holdout AUC is, beside that of every single measure."""
    run = pages.gini_header_read(spark, _pages(spark, folder), run_dir(spark, "page_auc_interval"))
    return pages.auc_interval(spark, run)


def page_crawl_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each feature of newly crawled pages has moved from the judged pages that models learn from."""
    judged = feat.judged_pages(cur.current_pages(_pages(spark, folder), PAGE_MODEL_COLUMNS))
    crawled = page_lines.classify_lines(_page_lines(spark, folder)).where("kind = 'good'")
    return drift.feature_drift(judged, crawled, ["alchemy_category"], PAGE_NUMERIC, run_dir(spark, "page_crawl_drift_report"))


def page_confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    run = pages.gini_header_read(spark, _pages(spark, folder), run_dir(spark, "page_confusion_counts"))
    return pages.confusion_counts(run.scored)


def page_tree_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of lasting pages per decile of the gini tree's leaf probability."""
    return pages.calibration(spark, pages.gini_header_read(spark, _pages(spark, folder), run_dir(spark, "page_tree_calibration")))


def page_model_save_and_score(spark: SparkSession, folder: str) -> DataFrame:
    return pages.save_and_score(spark, _pages(spark, folder), run_dir(spark, "page_model_save_and_score"))


def page_tree_structure(spark: SparkSession, folder: str) -> DataFrame:
    run = pages.gini_header_read(spark, _pages(spark, folder), run_dir(spark, "page_tree_structure"))
    return pages.page_nodes(spark, run).drop("gain")


def page_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    run = pages.gini_header_read(spark, _pages(spark, folder), run_dir(spark, "page_feature_importance"))
    imp = demand.importance_from_nodes(pages.page_nodes(spark, run), pages.slot_names(run.model, "category="),
                                       feature_col="slot")
    return imp.select("slot", F.col("name").alias("slot_name"), "importance")


# Ingest, merge and checks


def _ingest(classified: DataFrame, columns: list[str], out: str) -> DataFrame:
    """Write the good lines' typed columns, the bad lines and the counts per file; return the first."""
    classified = write_table(classified, f"{out}/classified")
    write_table(classified.where(F.col("kind") == "bad").select("file", "line_no", "line", "reason"), f"{out}/quarantine")
    write_table(hour_lines.line_counts(classified), f"{out}/counts")
    return write_table(classified.where(F.col("kind") == "good").select("file", "line_no", *columns), f"{out}/typed")


def ingest_hour_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(hour_lines.classify_lines(_hour_lines(spark, folder)), hour_lines.HOUR_EXPORT_COLUMNS,
                   run_dir(spark, "ingest_hour_lines"))


def ingest_hour_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed records of the hourly export files at any depth under the folder path."""
    return _ingest(hour_lines.classify_lines(read_lines(spark, path)), hour_lines.HOUR_EXPORT_COLUMNS,
                   run_dir(spark, "ingest_hour_files"))


def page_records_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Typed pages of the crawl files under the folder path, whose quoted text may run over many lines."""
    records = page_lines.typed_records(quoted_records(read_blocks(spark, path))).select("file", *page_lines.PAGE_LINE_COLUMNS)
    return write_table(records, f"{run_dir(spark, 'page_records_from_files')}/typed")


def score_page_files(spark: SparkSession, path: str, model_path: str) -> DataFrame:
    """Every readable page of the crawl files under the folder path, scored with a saved page model."""
    return pages.score_lines(spark, read_lines(spark, path), model_path, run_dir(spark, "score_page_files"))


def demand_tree_from_files(spark: SparkSession, path: str) -> DataFrame:
    """Scored holdout of the limit-24 demand tree on comma-separated export files under the folder path."""
    return demand.demand_tree_from_files(spark, path, run_dir(spark, "demand_tree_from_files")).scored


def ingest_page_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(page_lines.classify_lines(_page_lines(spark, folder)), page_lines.PAGE_LINE_COLUMNS,
                   run_dir(spark, "ingest_page_lines"))


def hour_lines_drop_headers(spark: SparkSession, folder: str) -> DataFrame:
    return hour_lines.drop_header_lines(_hour_lines(spark, folder))


def hour_lines_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return hour_lines.file_summary(_hour_lines(spark, folder))


def hour_lines_parse_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return hour_lines.parse_disagreement(_hour_lines(spark, folder))


def hour_labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    return hour_lines.labeled_points(_hour_lines(spark, folder))


def page_lines_file_summary(spark: SparkSession, folder: str) -> DataFrame:
    return page_lines.file_summary(_page_lines(spark, folder))


def page_lines_split_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    return page_lines.split_disagreement(_page_lines(spark, folder))


def page_lines_strip_split(spark: SparkSession, folder: str) -> DataFrame:
    return page_lines.strip_split(_page_lines(spark, folder))


def _two_deliveries(df: DataFrame, time: str) -> tuple[DataFrame, DataFrame]:
    """df as it arrives: what came up to the middle of its time span, and what came later."""
    middle = df.agg(F.min(time).alias("a"), F.max(time).alias("b")).select((F.col("a") + (F.col("b") - F.col("a")) / 2).alias("m")).first()["m"]
    early = F.coalesce(F.col(time) <= F.lit(middle), F.lit(True))
    return df.where(early), df.where(~early)


def upsert_hour_records(spark: SparkSession, folder: str) -> DataFrame:
    """Current hourly records, merged into their table in two deliveries."""
    table = f"{run_dir(spark, 'upsert_hour_records')}/current"
    first, second = _two_deliveries(_hours(spark, folder), "loaded_at")
    cur.merge_hour_records(spark, first, table)
    return cur.merge_hour_records(spark, second, table).select(*HOUR_RECORD_COLUMNS)


def upsert_page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Current pages, merged into their table in two deliveries."""
    table = f"{run_dir(spark, 'upsert_page_records')}/current"
    first, second = _two_deliveries(_pages(spark, folder), "fetched_at")
    cur.merge_pages(spark, first, table)
    return cur.merge_pages(spark, second, table).select(*PAGE_RECORD_COLUMNS)


# Feature tables, dictionaries and splits


def hour_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "hour_feature_table")
    return write_table(feat.hour_feature_table(cur.current_hour_records(_hours(spark, folder))), f"{out}/features")


def demand_daily_table(spark: SparkSession, folder: str) -> DataFrame:
    """Rentals, weather and hours covered per station and day."""
    return write_table(demand.daily_demand(cur.current_hour_records(_hours(spark, folder))), f"{run_dir(spark, 'demand_daily_table')}/days")


def hour_rows_seeded_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row, repeats included, with the side it draws."""
    return split_rows(_hours(spark, folder).select(*HOUR_RECORD_COLUMNS), 42)


def hour_keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    ids = _hours(spark, folder).select("instant").distinct()
    return ids.select("instant", split_side(42, ["instant"]).alias("side"))


def page_keyed_split(spark: SparkSession, folder: str) -> DataFrame:
    ids = _pages(spark, folder).select("urlid").distinct()
    return ids.select("urlid", split_side(42, ["urlid"]).alias("side"))


def page_category_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return feat.category_dictionary(_pages(spark, folder))


def page_category_onehot_array(spark: SparkSession, folder: str) -> DataFrame:
    site = _pages(spark, folder)
    return feat.category_onehot(cur.current_pages(site, ["alchemy_category"]), feat.category_dictionary(site))


def page_category_frequency_index(spark: SparkSession, folder: str) -> DataFrame:
    return feat.frequency_index(feat.judged_pages(cur.current_pages(_pages(spark, folder), ["alchemy_category", "label"])))


def page_frequent_hosts_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index of the hosts with at least 0.1% of all current pages."""
    return feat.frequent_hosts(cur.current_pages(_pages(spark, folder), ["url"]))


def page_assembled_features(spark: SparkSession, folder: str) -> DataFrame:
    site = _pages(spark, folder)
    return feat.assembled_page_features(feat.judged_pages(cur.current_pages(site, PAGE_MODEL_COLUMNS)), feat.category_dictionary(site))


# Split statistics, ranking and exact trees


def _hour_long(spark: SparkSession, folder: str, out: str) -> DataFrame:
    table = write_table(feat.hour_feature_table(cur.current_hour_records(_hours(spark, folder))), f"{out}/features")
    return feat.long_features(table, "features", HOUR_FEATURES, ["cnt"])


def demand_best_stump(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "demand_best_stump")
    best = stats.best_threshold_splits(_hour_long(spark, folder, out), "cnt")
    rank = F.row_number().over(Window.orderBy(F.col("gain").desc_nulls_last(), F.col("slot")))
    # eleven rows, one per feature
    return write_table(best.select("feature", "threshold", "n_left", "n_right", "mean_left", "mean_right", "gain",
                                   rank.cast("int").alias("rank")), f"{out}/stumps")


def demand_categorical_stump(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "demand_categorical_stump")
    best = stats.categorical_splits(_hour_long(spark, folder, out), "cnt", 24)
    return best.select("feature", "left_values", "n_left", "n_right", "gain")


def hour_slot_label_means(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "hour_slot_label_means")
    means = stats.label_means(_hour_long(spark, folder, out), "cnt", 24)
    return means.select("feature", "value", "n", F.col("mean").alias("mean_cnt"), "rank")


def hour_slot_category_maps(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "hour_slot_category_maps")
    return stats.category_maps(_hour_long(spark, folder, out), 24).select(
        "feature", "slot", "n_distinct", "value", "index")


def hour_feature_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "hour_feature_bin_edges")
    return stats.bin_edges(_hour_long(spark, folder, out), 100).select("feature", "k", "edge")


def _page_numeric_long(spark: SparkSession, folder: str, out: str) -> DataFrame:
    site = _pages(spark, folder)
    judged = feat.judged_pages(cur.current_pages(site, PAGE_MODEL_COLUMNS))
    rows = write_table(judged.select("urlid", F.array(*[F.coalesce(F.col(c), F.lit(0.0)) for c in PAGE_NUMERIC])
                                     .alias("numbers"), "label"), f"{out}/numbers")
    return feat.long_features(rows, "numbers", PAGE_NUMERIC, ["label"])


def page_feature_bin_edges(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "page_feature_bin_edges")
    long = _page_numeric_long(spark, folder, out)
    parts = [stats.bin_edges(long, b).select(F.lit(b).alias("bins"), "feature", "k", "edge") for b in (14, 200)]
    return parts[0].unionByName(parts[1])


def _judged_long_raw(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """(feature, score, label) for the 22 measures of current judged pages, nulls left out."""
    judged = write_table(feat.judged_pages(cur.current_pages(_pages(spark, folder), PAGE_MODEL_COLUMNS)).select(*PAGE_NUMERIC, "label"),
                         f"{out}/judged")
    stacked = F.explode(F.array(*[F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"),
                                           F.col(c).alias("score")) for i, c in enumerate(PAGE_NUMERIC)]))
    return judged.select(stacked.alias("m"), "label").select("m.*", "label").where(F.col("score").isNotNull())


def page_feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "page_feature_auc")
    return ranking.auc(_judged_long_raw(spark, folder, out), "score", groups=["slot", "feature"]).select(
        "feature", "n", "n_pos", "n_neg", "auc")


def page_feature_auc_binned(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "page_feature_auc_binned")
    judged = write_table(feat.judged_pages(cur.current_pages(_pages(spark, folder), PAGE_MODEL_COLUMNS)).select(*PAGE_NUMERIC, "label"),
                         f"{out}/judged")
    return ranking.binned_auc(judged, PAGE_NUMERIC, bins=1000).select("feature", "n", "n_pos", "n_neg", "auc")


def page_score_roc_curve(spark: SparkSession, folder: str, score: str = "alchemy_category_score") -> DataFrame:
    judged = feat.judged_pages(cur.current_pages(_pages(spark, folder), [score, "label"]))
    return ranking.roc_points(judged, score)


def page_category_label_rates(spark: SparkSession, folder: str) -> DataFrame:
    judged = feat.judged_pages(cur.current_pages(_pages(spark, folder), ["alchemy_category", "label"]))
    return feat.category_label_rates(judged)


def page_category_index_unseen(spark: SparkSession, folder: str) -> DataFrame:
    judged = feat.judged_pages(cur.current_pages(_pages(spark, folder), ["alchemy_category", "label"]))
    side = split_side(42, ["urlid"])
    return feat.index_with_unseen(judged.where(side == "train"), judged.where(side == "test"))


def demand_profile_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    current = cur.current_hour_records(_hours(spark, folder))
    return demand.profile_baseline(current)


def demand_greedy_tree_depth3(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "demand_greedy_tree_depth3")
    table = write_table(feat.hour_feature_table(cur.current_hour_records(_hours(spark, folder))), f"{out}/features")
    nodes = greedy.greedy_tree(table, "cnt", "variance", 3, f"{out}/grow")
    return write_table(nodes.select("node_id", "depth", "n", (F.col("a") / F.col("n")).alias("mean_cnt"),
                                    F.col("slot").alias("feature"), "threshold", "is_leaf"), f"{out}/nodes")


def _page_greedy(spark: SparkSession, folder: str, kind: str, name: str) -> DataFrame:
    out = run_dir(spark, name)
    site = _pages(spark, folder)
    rows = write_table(feat.assembled_page_features(feat.judged_pages(cur.current_pages(site, PAGE_MODEL_COLUMNS)),
                                                    feat.category_dictionary(site)), f"{out}/features")
    nodes = greedy.greedy_tree(rows, "label", kind, 3, f"{out}/grow")
    positives = F.round(F.col("a")).cast("bigint")
    return write_table(nodes.select("node_id", "depth", "n", positives.alias("positives"), "slot", "threshold",
                                    "is_leaf", F.when(positives > F.col("n") / 2.0, 1.0).otherwise(0.0)
                                    .alias("prediction")), f"{out}/nodes")


def page_greedy_tree_gini_depth3(spark: SparkSession, folder: str) -> DataFrame:
    return _page_greedy(spark, folder, "gini", "page_greedy_tree_gini_depth3")


def page_greedy_tree_entropy_depth3(spark: SparkSession, folder: str) -> DataFrame:
    return _page_greedy(spark, folder, "entropy", "page_greedy_tree_entropy_depth3")


def validate_hour_records(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "validate_hour_records")
    found = write_table(validate.hour_violations(_hours(spark, folder)), f"{out}/violations")
    write_table(validate.counts_by_rule(found), f"{out}/counts")
    return found


def validate_page_records(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "validate_page_records")
    found = write_table(validate.page_violations(_pages(spark, folder)), f"{out}/violations")
    write_table(validate.counts_by_rule(found), f"{out}/counts")
    return found
