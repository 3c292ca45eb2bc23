"""Area under the ROC curve and ROC points, exact or from at most B score bins.

AUC is the chance that a random positive scores above a random negative, a tie counting one
half. Rows are first reduced to (group, score) -> positives, negatives with a map-side
combined aggregate; for each distinct score with p positives and n negatives, and c the
running count of negatives up to and including it, the area is sum(p * (c - n / 2)) / (P * N).
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from treelab.operators.prefix import running_totals


def score_counts(df: DataFrame, score: str, label: str = "label",
                 groups: Sequence[str] = ()) -> DataFrame:
    """(groups, score) -> pos, neg over rows with a non-null score and label 0 or 1."""
    rows = df.where(F.col(score).isNotNull() & F.col(label).isin(0.0, 1.0))
    return rows.groupBy(*groups, F.col(score).alias("score")).agg(
        F.sum(F.when(F.col(label) == 1.0, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col(label) == 0.0, 1).otherwise(0)).cast("bigint").alias("neg"))


def auc_from_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """One row per group: n, n_pos, n_neg, auc (null when a class is absent)."""
    cum = running_totals(counts, list(groups), "score", ["neg"])
    area = F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0)
    out = cum.groupBy(*groups).agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                   F.sum(area).alias("_area"))
    denom = F.col("n_pos") * F.col("n_neg")
    return out.select(*groups, (F.col("n_pos") + F.col("n_neg")).alias("n"),
                      F.col("n_pos").cast("bigint").alias("n_pos"), F.col("n_neg").cast("bigint").alias("n_neg"),
                      F.when(denom > 0, F.col("_area") / denom).alias("auc"))


def auc(df: DataFrame, score: str, label: str = "label", groups: Sequence[str] = ()) -> DataFrame:
    """Exact AUC of `score` against a 0/1 label, per group."""
    return auc_from_counts(score_counts(df, score, label, groups), groups)


def auc_small(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """Exact AUC for a score with few distinct values, such as a tree's leaf scores.

    A depth-10 tree has at most 1,024 leaves, so the per-score table is tiny and a single
    ordered window over it is cheap.
    """
    from pyspark.sql import Window
    counts = score_counts(df, score, label)
    w = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    cum = counts.withColumn("cum_neg", F.sum("neg").over(w))
    area = F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0)
    out = cum.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), F.sum(area).alias("_area"))
    denom = F.col("n_pos") * F.col("n_neg")
    return out.select(F.coalesce(F.col("n_pos"), F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce(F.col("n_neg"), F.lit(0)).cast("bigint").alias("n_neg"),
                      F.when(denom > 0, F.col("_area") / denom).alias("auc"))


def roc_points(df: DataFrame, score: str, label: str = "label") -> DataFrame:
    """One row per distinct score t: tp and fp (rows scoring at least t), tpr and fpr."""
    counts = score_counts(df, score, label)
    cum = running_totals(counts, [], "score", ["pos", "neg"], descending=True)
    totals = counts.agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    # totals is a single row.
    return cum.crossJoin(F.broadcast(totals)).select(
        F.col("score").alias("threshold"),
        F.col("cum_pos").cast("bigint").alias("tp"), F.col("cum_neg").cast("bigint").alias("fp"),
        F.when(F.col("_P") > 0, F.col("cum_pos") / F.col("_P")).alias("tpr"),
        F.when(F.col("_N") > 0, F.col("cum_neg") / F.col("_N")).alias("fpr"))


def binned_auc(df: DataFrame, columns: Sequence[str], label: str = "label", bins: int = 1000,
               relative_error: float = 1e-4) -> DataFrame:
    """Approximate AUC of each column used alone as a score, from at most `bins` groups of
    adjacent score values per column.

    One QuantileDiscretizer pass computes every column's quantile sketch (a mergeable
    aggregate, so no values move), and its Bucketizer finds each value's bin by binary
    search. Rows are then reduced to (column, bin) -> positives, negatives and the exact
    formula is applied to the bins; counts stay exact, only ties inside a bin are approximate.
    One row per column: slot, feature, n, n_pos, n_neg, auc. Nulls are left out per column.
    """
    from pyspark.ml.feature import QuantileDiscretizer

    rows = df.where(F.col(label).isin(0.0, 1.0)).select(*columns, label)
    binned_cols = [f"_bin_{i}" for i in range(len(columns))]
    model = QuantileDiscretizer(numBuckets=bins, inputCols=list(columns), outputCols=binned_cols,
                                relativeError=relative_error, handleInvalid="keep").fit(rows)
    binned = model.transform(rows)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(i).alias("slot"), F.lit(c).alias("feature"), F.col(c).alias("value"),
                 F.col(b).alias("score"))
        for i, (c, b) in enumerate(zip(columns, binned_cols))]))
    long = binned.select(stacked.alias("m"), label).select("m.*", label).where(F.col("value").isNotNull())
    counts = score_counts(long, "score", label, ["slot", "feature"])
    return auc_from_counts(counts, ["slot", "feature"])


def cells_auc(pos: np.ndarray, neg: np.ndarray) -> np.ndarray:
    """AUC of counts per cell, with cells in ascending order of score along the last axis; NaN without a class."""
    pos, neg = pos.astype(float), neg.astype(float)
    area = (pos * (neg.cumsum(-1) - neg / 2)).sum(-1)
    with np.errstate(invalid="ignore", divide="ignore"):
        return area / (pos.sum(-1) * neg.sum(-1))


def auc_intervals(df: DataFrame, scores: Sequence[str], label: str = "label", resamples: int = 1000, cells: int = 2000,
                  seed: int = 42) -> DataFrame:
    """Exact AUC of each score column, and the range that holds 95% of its AUCs over random resamples of the rows.

    One row per column: score, n_pos, n_neg, auc, low and high, the last three null if a class is absent. A
    resample draws as many rows as there are, with replacement, and is skipped if it lacks a class. How often it draws
    rows of equal score and label follows from their number, so resamples are drawn from counts, never from rows:
    neighbouring scores are put into about `cells` cells of equally many rows, which a task holds at any size of df. Null scores are left out.
    """
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("value")) for c in scores]))
    counts = score_counts(df.select(rows.alias("x"), label).select("x.*", label), "value", label, ["name"])
    cum = running_totals(counts, ["name"], "score", ["pos", "neg"])
    area = F.sum(F.col("pos") * (F.col("cum_neg") - F.col("neg") / 2.0))
    exact = cum.groupBy("name").agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                                    F.try_divide(area, F.sum("pos") * F.sum("neg")).alias("auc"))
    place = (F.col("cum_pos") + F.col("cum_neg") - F.col("pos") - F.col("neg")) / (F.col("n_pos") + F.col("n_neg"))
    # exact has one row per column.
    dealt = cum.join(F.broadcast(exact), "name").groupBy("name", F.floor(place * cells).alias("cell")).agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))

    def spread(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("cell")
        both = np.concatenate([group["pos"], group["neg"]])
        rng = np.random.default_rng([seed, zlib.crc32(group["name"].iloc[0].encode())])
        drawn = rng.multinomial(both.sum(), both / both.sum(), size=resamples)
        found = cells_auc(drawn[:, :len(group)], drawn[:, len(group):])
        found = found[~np.isnan(found)] - cells_auc(both[:len(group)], both[len(group):])
        below, above = np.quantile(found, [0.025, 0.975]) if len(found) else (None, None)
        return pd.DataFrame({"name": group["name"].iloc[:1], "below": [below], "above": [above]})

    spreads = dealt.groupBy("name").applyInPandas(spread, "name string, below double, above double")
    bounded = lambda side: F.when(F.col("auc").isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("auc") + F.col(side))))
    return exact.join(spreads, "name").select(F.col("name").alias("score"), "n_pos", "n_neg", "auc", bounded("below").alias("low"),
                                              bounded("above").alias("high"))


def _judged_measures_sql() -> str:
    from treelab.functions.schemas import PAGE_NUMERIC
    from treelab.operators.features import _judged_pages_sql
    rows = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {c} AS score, label FROM judged WHERE {c} IS NOT NULL" for c in PAGE_NUMERIC)
    return f"WITH {_judged_pages_sql()}, long AS ({rows})"


# Exact AUC of each numeric page measure used alone as a score, in SQL.
FEATURE_AUC_SQL = f"""
{_judged_measures_sql()},
counts AS (SELECT feature, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
                  sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg FROM long GROUP BY 1, 2),
cum AS (SELECT *, sum(neg) OVER (PARTITION BY feature ORDER BY score
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cneg FROM counts)
SELECT feature, CAST(sum(pos) + sum(neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_pos,
       CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) * sum(neg) > 0
            THEN sum(pos * (cneg - neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM cum GROUP BY feature
"""

# ROC points of alchemy_category_score against the label on current judged pages, in SQL.
ROC_CURVE_SQL = f"""
{_judged_measures_sql()},
counts AS (SELECT score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
                  sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
           FROM long WHERE feature = 'alchemy_category_score' GROUP BY 1),
cum AS (SELECT score, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, sum(pos) OVER () AS P, sum(neg) OVER () AS N
        FROM counts WINDOW w AS (ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT score AS threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CASE WHEN P > 0 THEN tp / P END AS tpr, CASE WHEN N > 0 THEN fp / N END AS fpr
FROM cum
"""
