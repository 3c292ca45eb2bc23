"""Which words mark lasting pages, learned from judged pages and applied to pages not yet judged.

A word's weight is the log of how much more often it occurs on lasting pages than on short-lived ones, each word
counting one occurrence more than it has (multinomial naive Bayes). Texts are read once, into lists of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from treelab.functions.split import split_side
from treelab.operators.current import CURRENT_PAGES_SQL, current_pages
from treelab.operators.ranking import auc
from treelab.plans.workspace import write_table

#: Words that hold at least this share of all occurrences are matched without moving the texts.
FREQUENT_SHARE = 0.0001


def page_words(boilerplate: Column) -> Column:
    """The words of title and body in a page's JSON, lower-cased, in order; none for a missing part or unreadable JSON."""
    parts = F.from_json(boilerplate, "title string, body string", {"allowUnquotedControlChars": "true"})
    return F.array_remove(F.split(F.lower(F.concat_ws(" ", parts["title"], parts["body"])), r"[ \t\r\n]+"), "")


def count_words(pages: DataFrame) -> DataFrame:
    """(word, lasting, other, frequent) over pages (words, label): how often each word occurs on pages with label 1 and 0, and
    whether it holds FREQUENT_SHARE of the occurrences on all pages, whatever their label."""
    on = lambda label: F.count_if(F.col("label") == label)
    counts = pages.select("label", F.explode("words").alias("word")).groupBy("word").agg(
        on(1.0).alias("lasting"), on(0.0).alias("other"), F.count("*").alias("_n"))
    # A single row.
    total = pages.agg(F.sum(F.size("words")).alias("_all"))
    return counts.crossJoin(F.broadcast(total)).select("word", "lasting", "other", (F.col("_n") >= F.col("_all") * FREQUENT_SHARE).alias("frequent"))


def word_weights(counts: DataFrame) -> DataFrame:
    """(word, weight, frequent): weight is null for words that no judged page has."""
    learned = F.col("lasting") + F.col("other") > 0
    # A single row.
    totals = counts.where(learned).agg(F.count("*").alias("_v"), F.sum("lasting").alias("_a"), F.sum("other").alias("_b"))
    share = lambda count, total: F.log((F.col(count) + 1) / (F.col(total) + F.col("_v")))
    return counts.crossJoin(F.broadcast(totals)).select(
        "word", F.when(learned, share("lasting", "_a") - share("other", "_b")).alias("weight"), "frequent")


def label_odds(pages: DataFrame) -> DataFrame:
    """One row, odds: the log of lasting pages per short-lived one, null if either kind is missing."""
    lasting, other = F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == 0.0)
    return pages.agg(F.when((lasting > 0) & (other > 0), F.log(lasting / F.nullif(other, F.lit(0)))).alias("odds"))


def score_words(pages: DataFrame, weights: DataFrame, odds: DataFrame) -> DataFrame:
    """(urlid, n_words, score) per row of pages (urlid, words): occurrences of words with a weight, and odds plus their weights.

    Frequent words, at most 1 / FREQUENT_SHARE, are broadcast, so that no task has to hold all pages that have a common word.
    """
    said = pages.select("urlid", F.explode("words").alias("word"))
    marked = said.join(F.broadcast(weights.where("frequent")), "word", "left")
    rare = marked.where("frequent is null").select("urlid", "word").join(weights.where("not frequent"), "word")
    sums = (marked.where("frequent").select("urlid", "weight").unionByName(rare.select("urlid", "weight"))
            .groupBy(F.col("urlid").alias("_of")).agg(F.count("weight").alias("_n"), F.sum("weight").alias("_sum")))
    # odds is a single row.
    return pages.select("urlid").join(sums, F.col("urlid").eqNullSafe(F.col("_of")), "left").crossJoin(F.broadcast(odds)).select(
        "urlid", F.coalesce("_n", F.lit(0)).alias("n_words"), (F.col("odds") + F.coalesce("_sum", F.lit(0.0))).alias("score"))


def score_unjudged(spark: SparkSession, site_pages: DataFrame, out_dir: str, seed: int = 42) -> DataFrame:
    """urlid, n_words, score and prediction (1 if score exceeds 0, else 0) of every current page without a label.

    Also writes <out_dir>/weights and /odds, with which score_words scores later pages, and /metrics: the AUC on the judged
    pages of the split's holdout, with weights learned from its train side alone.
    """
    pages = write_table(current_pages(site_pages, ["boilerplate", "label"]).select(
        "urlid", "label", page_words(F.col("boilerplate")).alias("words"), split_side(seed, ["urlid"]).alias("side")), f"{out_dir}/pages")
    weights = write_table(word_weights(count_words(pages)), f"{out_dir}/weights")
    odds = write_table(label_odds(pages), f"{out_dir}/odds")

    train, test = (pages.where((F.col("side") == side) & F.col("label").isin(0.0, 1.0)) for side in ("train", "test"))
    tried = score_words(test, write_table(word_weights(count_words(train)), f"{out_dir}/train_weights"), label_odds(train))
    judged = write_table(tried.join(test.select("urlid", "label"), "urlid"), f"{out_dir}/holdout")
    write_table(auc(judged, "score"), f"{out_dir}/metrics")

    scored = score_words(pages.where("label is null"), weights, odds)
    return write_table(scored.withColumn("prediction", F.when(F.col("score").isNotNull(), (F.col("score") > 0).cast("double"))), f"{out_dir}/scored")


# Scores of current pages without a label by the words of judged ones, in SQL. Raw line breaks and tabs, which JSON texts
# may not hold, are read as blanks.
WORD_SCORES_SQL = f"""
WITH read AS (SELECT urlid, label, translate(boilerplate, chr(9) || chr(10) || chr(13), '   ') AS json FROM ({CURRENT_PAGES_SQL})),
parts AS (SELECT urlid, label, CASE WHEN json_valid(json) THEN json END AS json FROM read),
pages AS (SELECT urlid, label, regexp_split_to_array(lower(concat_ws(' ', json ->> '$.title', json ->> '$.body')), '[ \\t\\r\\n]+') AS words FROM parts),
said AS (SELECT * FROM (SELECT urlid, label, unnest(words) AS word FROM pages) WHERE word <> ''),
counts AS (SELECT word, count(*) FILTER (label = 1) AS a, count(*) FILTER (label = 0) AS b FROM said WHERE label IN (0, 1) GROUP BY word),
weights AS (SELECT word, ln((a + 1) / (sum(a) OVER () + count(*) OVER ())) - ln((b + 1) / (sum(b) OVER () + count(*) OVER ())) AS weight FROM counts),
sums AS (SELECT urlid, count(*) AS n, sum(weight) AS total FROM said JOIN weights USING (word) WHERE label IS NULL GROUP BY urlid),
judged AS (SELECT count(*) FILTER (label = 1) AS lasting, count(*) FILTER (label = 0) AS other FROM pages),
scored AS (SELECT urlid, coalesce(n, 0) AS n_words,
                  CASE WHEN lasting > 0 AND other > 0 THEN ln(lasting / other) + coalesce(total, 0) END AS score
           FROM (SELECT urlid FROM pages WHERE label IS NULL) LEFT JOIN sums USING (urlid) CROSS JOIN judged)
SELECT urlid, n_words, score, CASE WHEN score > 0 THEN 1.0::DOUBLE WHEN score <= 0 THEN 0.0::DOUBLE END AS prediction FROM scored
"""
