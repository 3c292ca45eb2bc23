"""Reject documents whose statistics are outliers among those of their language and source.

Centre and spread of each group come from its minimum covariance determinant: the half of the
documents whose covariance is tightest. Starting from the documents nearest to the median, each
concentration step takes the half with the smallest Mahalanobis distances and estimates again,
which never widens the covariance. A last step estimates from all documents near that core.
Junk below half of a group can't move the estimates, and documents far from the core are rejected.

Everything is grouped sums and joins with one row per group; no group has to fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.llm.words import as_text, blank_words, let
from treelab.plans.workspace import run_dir, write_table

LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of the words
SYMBOLS = "[#*$%&|<>]+"

#: Transformed statistics, each with the deviation that counts as ordinary at least. Many statistics
#: are zero for most documents, and a group's covariance alone would then reject any other value.
FLOORS = {"word_length": 0.06, "symbols": 0.04, "line_copies": 0.2, "word_copies": 0.15}
STEPS = 3
#: Squared distance that one in a million points of a four-dimensional normal distribution exceeds.
CUTOFF = 33.4
#: The covariance of the nearest half, and of the points up to NEAR, understate that of a normal
#: distribution by these factors.
HALF_FACTOR, NEAR, NEAR_FACTOR = 2.11, 11.14, 1.065

GROUP = ("lang", "source")


def repeated_words(words: str, size: int = 5) -> Column:
    """Number of words inside windows of `size` words that occur twice or more in the array column."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(0), F.size(words) - size)).otherwise(F.array().cast("array<int>"))
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(F.col(words), i + k) for k in range(size)]))

    def covered(h: Column) -> Column:
        order = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        twins = let(order, lambda o: F.filter(o, lambda x, k: (
            F.coalesce(F.get(o, k + 1)["hash"] == x["hash"], F.lit(False))
            | F.when(k > 0, F.get(o, k - 1)["hash"] == x["hash"]).otherwise(False))))
        places = F.sort_array(F.transform(twins, lambda x: x["at"]))
        start = F.struct(F.lit(-size).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(places, start, lambda s, at: F.struct(
            at.alias("last"), (s["n"] + F.least(F.lit(size), at - s["last"])).alias("n")), lambda s: s["n"])

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_lines (with a word), n_dup_lines and n_repeat_words."""
    words = docs.withColumn("_words", blank_words(text))
    lines = F.filter(F.split(as_text(text), "\n"), lambda line: line.rlike(r"[^ \t\n\x0B\f\r]"))
    counted = words.withColumns({"_lines": lines, "n_words": F.size("_words").cast("bigint"),
                                 "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
                                 "n_symbols": (F.length(as_text(text)) - F.length(F.regexp_replace(as_text(text), SYMBOLS, ""))).cast("bigint"),
                                 "n_repeat_words": repeated_words("_words").cast("bigint")})
    return counted.withColumns({"n_lines": F.size("_lines").cast("bigint"),
                                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint")}).drop("_words", "_lines")


def _vector() -> dict[str, Column]:
    """The statistics, drawn towards an ordinary text of 50 words so that short texts don't stand out."""
    return {"word_length": F.log((F.col("word_chars") + 250) / (F.col("n_words") + 50)),
            "symbols": F.sqrt(F.col("n_symbols") / (F.col("word_chars") + 250)),
            "line_copies": F.sqrt(F.col("n_dup_lines") / (F.col("n_lines") + 10)),
            "word_copies": F.sqrt(F.col("n_repeat_words") / (F.col("n_words") + 50))}


def _estimate(rows: DataFrame, factor: float) -> DataFrame:
    """Per group the mean of each statistic and the Cholesky factor of the covariance."""
    names = list(FLOORS)
    pairs = [(i, j) for i in range(len(names)) for j in range(i + 1)]
    found = rows.groupBy(*GROUP).agg(*[F.avg(x).alias(f"mean_{x}") for x in names],
                                     *[F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i, j in pairs])
    for i, j in pairs:  # row by row; each entry uses those before it
        value = F.col(f"c{i}{j}") * factor + (FLOORS[names[i]] ** 2 if i == j else 0.0)
        for k in range(j):
            value = value - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
        found = found.withColumn(f"l{i}{j}", F.sqrt(F.greatest(value, F.lit(1e-9))) if i == j else value / F.col(f"l{j}{j}"))
    return found.drop(*[f"c{i}{j}" for i, j in pairs])


def _with_distance(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """rows with their squared Mahalanobis distance from their group."""
    groups = estimate.withColumnsRenamed({g: f"of_{g}" for g in GROUP})
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    found, names = rows.join(groups, same), list(FLOORS)
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{name}")
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * F.col(f"y{j}")
        found = found.withColumn(f"y{i}", rest / F.col(f"l{i}{i}"))
    distance = sum((F.col(f"y{i}") * F.col(f"y{i}") for i in range(len(names))), F.lit(0.0))
    return found.select(*rows.columns, distance.alias("distance"))


def _nearest_half(rows: DataFrame) -> DataFrame:
    """The half of each group with the smallest distances. Distances are rounded to a hundredth of
    their logarithm, so a group's median is exact over a bounded number of values."""
    rough = rows.withColumn("rough", F.round(F.log(F.col("distance") + 1e-6), 2))
    half = rough.groupBy(*[F.col(g).alias(f"of_{g}") for g in GROUP]).agg(F.percentile("rough", F.lit(0.5)).alias("half"))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return rough.join(half, same).where("rough <= half").select(*rows.columns)


def robust_estimates(rows: DataFrame, folder: str, steps: int = STEPS) -> DataFrame:
    """Minimum covariance determinant estimates of each group of a written table of statistics."""
    names = list(FLOORS)
    middle = rows.groupBy(*[F.col(g).alias(f"of_{g}") for g in GROUP]).agg(
        *[F.percentile(F.round(x, 3), F.lit(0.5)).alias(f"mid_{x}") for x in names])
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    first = sum((F.pow((F.col(x) - F.col(f"mid_{x}")) / FLOORS[x], F.lit(2)) for x in names), F.lit(0.0))
    near = rows.join(middle, same).select(*rows.columns, first.alias("distance"))
    for step in range(steps):
        estimate = write_table(_estimate(_nearest_half(near), HALF_FACTOR), f"{folder}/step{step}")
        near = _with_distance(rows, estimate)
    return write_table(_estimate(near.where(F.col("distance") <= NEAR), NEAR_FACTOR), f"{folder}/estimate")


def judge_documents(docs: DataFrame, text: str = "text", keep_text: bool = True) -> DataFrame:
    """docs with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words, base_failed,
    distance and kept.

    base_failed: under ten words, or over 20 percent of the words in repeated windows of five. Others
    are kept if their squared distance is within CUTOFF. docs needs text, lang and source; null counts
    as a value of its own for both, and as an empty text. Groups of a few documents judge by the floors
    alone. Repeated rows are judged alike. Columns of docs with a result's name are replaced; with
    keep_text off, the text is left out. An empty table stays empty.
    """
    folder = run_dir(docs.sparkSession, "quality")
    found = with_text_statistics(docs, text)
    found = found.withColumn("base_failed", (F.col("n_words") < LEAST_WORDS)
                             | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))).withColumns(_vector())
    rows = write_table(found if keep_text else found.drop(text), f"{folder}/statistics")
    judged = rows.where("not base_failed").select(*GROUP, *FLOORS)
    estimate = robust_estimates(judged, folder)
    groups = rows.select(*GROUP).distinct()
    blank = groups.join(estimate.select(*[F.col(g).alias(f"of_{g}") for g in GROUP]),
                        F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left_anti")
    every = estimate.unionByName(blank, allowMissingColumns=True)
    kept = ~F.col("base_failed") & (F.col("distance") <= CUTOFF)
    return _with_distance(rows, every).withColumn("kept", F.coalesce(kept, F.lit(False))).drop(*FLOORS)


def drop_outliers(docs: DataFrame) -> DataFrame:
    """The documents that are kept, with their own columns."""
    plain = docs.select(F.struct(*docs.columns).alias("doc"), "lang", "source", "text")
    judged = judge_documents(plain, keep_text=False)
    return judged.where("kept").select("doc.*")
