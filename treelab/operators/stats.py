"""Split statistics per feature: best stumps, category orders, label means and bin edges.

Inputs are long tables with one row per (row, feature slot): slot, feature, value and the
label. Everything starts with a grouped count per (slot, value), combined on the map side,
so a feature with few values costs a handful of rows after the first aggregate whatever the
table size. Threshold searches over all distinct values use the range-partitioned running
totals, so one feature's distinct values never have to sit in one task; searches over at
most `limit` categories use a window over those few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelab.operators.prefix import running_totals


def variance_gain(n: Column, s: Column, left_n: Column, left_s: Column) -> Column:
    """Drop in squared error when n rows with label sum s split into left_n rows with sum left_s and
    the rest. It needs no sum of squares and no mean, so one split reached through two features gives
    the same number to the last bit while the sums are whole."""
    apart = left_s * n - s * left_n
    return apart * apart / (n.cast("double") * left_n * (n - left_n))


def value_stats(long: DataFrame, label: str) -> DataFrame:
    """(slot, feature, value) -> count n and sum s of the label."""
    return long.groupBy("slot", "feature", "value").agg(F.count(F.lit(1)).alias("n"), F.sum(label).alias("s"))


def best_threshold_splits(long: DataFrame, label: str) -> DataFrame:
    """Best threshold per feature by reduction in squared error of the label.

    Candidates are midpoints between adjacent distinct values; value at most the threshold
    goes left; ties go to the lowest threshold. One row per feature: slot, feature,
    threshold, n_left, n_right, mean_left, mean_right, gain (null threshold, means and gain
    for a feature with one distinct value).
    """
    stats = value_stats(long, label)
    totals = stats.groupBy("slot", "feature").agg(F.sum("n").alias("tn"), F.sum("s").alias("ts"))
    cum = running_totals(stats, ["slot", "feature"], "value", ["n", "s"], next_value=True)
    cand = cum.where(F.col("next_value").isNotNull()).join(totals, ["slot", "feature"])
    ln, ls = F.col("cum_n"), F.col("cum_s")
    rn, rs = F.col("tn") - ln, F.col("ts") - ls
    cand = cand.select(
        "slot", "feature", ((F.col("value") + F.col("next_value")) / 2.0).alias("threshold"),
        ln.alias("n_left"), rn.alias("n_right"), (ls / ln).alias("mean_left"), (rs / rn).alias("mean_right"),
        variance_gain(F.col("tn"), F.col("ts"), ln, ls).alias("gain"))
    best = cand.groupBy("slot", "feature").agg(
        F.max_by(F.struct(*[F.col(c) for c in ("threshold", "n_left", "n_right", "mean_left", "mean_right", "gain")]),
                 F.struct(F.col("gain"), -F.col("threshold"))).alias("b"))
    out = totals.join(best, ["slot", "feature"], "left")
    return out.select("slot", "feature", F.col("b.threshold").alias("threshold"),
                      F.coalesce(F.col("b.n_left"), F.col("tn")).cast("bigint").alias("n_left"),
                      F.coalesce(F.col("b.n_right"), F.lit(0)).cast("bigint").alias("n_right"),
                      F.col("b.mean_left").alias("mean_left"), F.col("b.mean_right").alias("mean_right"),
                      F.col("b.gain").alias("gain"))


def distinct_counts(long: DataFrame) -> DataFrame:
    """(slot, feature, n_distinct) over the long table."""
    values = long.groupBy("slot", "feature", "value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("slot", "feature").agg(F.count(F.lit(1)).alias("n_distinct"))


def label_means(long: DataFrame, label: str, limit: int = 24) -> DataFrame:
    """Mean label per value of each feature with at most `limit` distinct values, ranked from
    the smallest mean (ties by ascending value) within the feature."""
    per_value = long.groupBy("slot", "feature", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg(label).alias("mean"))
    small = per_value.join(distinct_counts(long).where(F.col("n_distinct") <= limit), ["slot", "feature"])
    # At most `limit` rows per feature.
    order = Window.partitionBy("feature").orderBy("mean", "value")
    return small.select("slot", "feature", "value", "n", "mean", F.row_number().over(order).cast("int").alias("rank"))


def categorical_splits(long: DataFrame, label: str, limit: int = 24) -> DataFrame:
    """Best two-group split of each feature with at most `limit` values, as a regression tree
    splits a categorical feature: values ordered by mean label (ties by value), each proper
    prefix a candidate left group; ties go to the shorter prefix."""
    stats = value_stats(long, label)
    small = stats.join(distinct_counts(long).where(F.col("n_distinct") <= limit), ["slot", "feature"])
    # At most `limit` rows per feature.
    order = Window.partitionBy("feature").orderBy(F.col("s") / F.col("n"), "value")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy("feature")
    cum = small.select(
        "slot", "feature", "value", "n_distinct",
        F.row_number().over(order).alias("pos"),
        F.sum("n").over(upto).alias("ln"), F.sum("s").over(upto).alias("ls"),
        F.sum("n").over(everything).alias("tn"), F.sum("s").over(everything).alias("ts"),
        F.array_sort(F.collect_list("value").over(upto)).alias("left_values"))
    cand = cum.where(F.col("pos") < F.col("n_distinct"))
    rn = F.col("tn") - F.col("ln")
    gain = variance_gain(F.col("tn"), F.col("ts"), F.col("ln"), F.col("ls"))
    cand = cand.select("slot", "feature", "left_values", F.col("ln").alias("n_left"), rn.alias("n_right"),
                       gain.alias("gain"), "pos")
    best = cand.groupBy("slot", "feature").agg(
        F.max_by(F.struct("left_values", "n_left", "n_right", "gain"), F.struct(F.col("gain"), -F.col("pos"))).alias("b"))
    return best.select("slot", "feature", "b.left_values", F.col("b.n_left").cast("bigint").alias("n_left"),
                       F.col("b.n_right").cast("bigint").alias("n_right"), "b.gain")


def category_maps(long: DataFrame, limit: int = 24) -> DataFrame:
    """Distinct value counts per feature and, for features with at most `limit` values, each
    value's category index: 0.0 first when present, then ascending values. Continuous
    features give one row with null value and index."""
    counts = distinct_counts(long)
    values = long.select("slot", "feature", "value").distinct()
    small = values.join(counts.where(F.col("n_distinct") <= limit), ["slot", "feature"])
    # At most `limit` rows per feature.
    order = Window.partitionBy("feature").orderBy(F.col("value") != 0.0, "value")
    cat = small.select("feature", "slot", "n_distinct", "value",
                       (F.row_number().over(order) - 1).cast("int").alias("index"))
    cont = counts.where(F.col("n_distinct") > limit).select(
        "feature", "slot", "n_distinct", F.lit(None).cast("double").alias("value"), F.lit(None).cast("int").alias("index"))
    return cat.unionByName(cont)


def bin_edges(long: DataFrame, bins: int, accuracy: int = 100_000, error: float = 0.01) -> DataFrame:
    """Split candidates per feature for a tree with `bins` bins.

    A feature with at most `bins` distinct values gets the exact midpoints between adjacent
    values. Otherwise the candidates are the k/bins quantiles from Spark's mergeable quantile
    sketch. An edge's k comes from the share of values it really covers, and it is kept if that share
    is within `error` of k/bins: where one value holds many rows, the k that fall inside it have no edge.
    """
    counts = distinct_counts(long)
    values = long.select("slot", "feature", "value").distinct()
    few = values.join(counts.where(F.col("n_distinct") <= bins), ["slot", "feature"])
    # At most `bins` rows per feature.
    order = Window.partitionBy("feature").orderBy("value")
    mids = (few.select("slot", "feature", "value", F.lead("value").over(order).alias("next"),
                       F.row_number().over(order).alias("k"))
            .where(F.col("next").isNotNull())
            .select("slot", "feature", F.col("k").cast("int").alias("k"),
                    ((F.col("value") + F.col("next")) / 2.0).alias("edge")))
    many_features = counts.where(F.col("n_distinct") > bins).select("slot", "feature")
    probs = [k / bins for k in range(1, bins)]
    quant = (long.join(F.broadcast(many_features), ["slot", "feature"])
             .groupBy("slot", "feature").agg(F.percentile_approx("value", probs, accuracy).alias("_q")))
    # One row per feature slot, with at most `bins` edges.
    edges = quant.select("slot", "feature", F.array_distinct("_q").alias("edges"))
    covered = (long.join(F.broadcast(edges), ["slot", "feature"])
               .withColumn("pos", F.size(F.filter("edges", lambda e: e < F.col("value"))))
               .groupBy("slot", "feature", "edges", "pos").agg(F.count(F.lit(1)).alias("n")))
    by_feature = Window.partitionBy("slot", "feature")
    upto = by_feature.orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    share = F.sum("n").over(upto) / F.sum("n").over(by_feature)
    placed = (covered.select("slot", "feature", F.get("edges", F.col("pos")).alias("edge"), share.alias("share"))
              .withColumn("k", F.round(F.col("share") * bins).cast("int"))
              .withColumn("off", F.abs(F.col("share") - F.col("k") / bins))
              .where(F.col("edge").isNotNull() & F.col("k").between(1, bins - 1) & (F.col("off") <= error)))
    nearest = placed.groupBy("slot", "feature", "k").agg(F.min_by("edge", F.struct("off", "edge")).alias("edge"))
    return mids.unionByName(nearest.select("slot", "feature", "k", "edge"))
