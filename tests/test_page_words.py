"""Scores of pages by their words, on made-up pages."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from treelab.plans import page_words


def _pages(spark, rows):
    return spark.createDataFrame([(k, text, label, "2012-01-01 00:00:00") for k, (text, label) in enumerate(rows)],
                                 "urlid bigint, boilerplate string, label double, fetched_at string")


def test_scores_by_hand(spark, scratch_dir):
    rows = [(json.dumps({"title": "Soup soup", "body": "recipe"}), 1.0), (json.dumps({"title": None, "body": "score soup"}), 0.0),
            ('{"title": "SOUP\tnew", "body": "recipe\nrecipe"}', None), ("{broken", None), (None, None), (json.dumps({"url": "x"}), None),
            (json.dumps({"body": "recipe soup recipe"}), None)]
    found = {r["urlid"]: r for r in page_words.score_unjudged(spark, _pages(spark, rows), scratch_dir).collect()}
    # Three words are known: 3 occurrences on the lasting page, 2 on the other.
    soup, recipe = math.log(3 / 6) - math.log(2 / 5), math.log(2 / 6) - math.log(1 / 5)
    assert {k: r["n_words"] for k, r in found.items()} == {2: 3, 3: 0, 4: 0, 5: 0, 6: 3}
    assert math.isclose(found[2]["score"], soup + 2 * recipe) and math.isclose(found[6]["score"], found[2]["score"])
    assert (found[2]["prediction"], found[3]["score"], found[3]["prediction"]) == (1.0, 0.0, 0.0)
    assert spark.read.parquet(f"{scratch_dir}/weights").where("weight is not null").count() == 3


def test_one_label_alone_gives_no_score(spark, scratch_dir):
    rows = [(json.dumps({"body": "soup"}), 1.0), (json.dumps({"body": "soup"}), None)]
    found = page_words.score_unjudged(spark, _pages(spark, rows), scratch_dir).first()
    assert (found["n_words"], found["score"], found["prediction"]) == (1, None, None)


def test_rare_and_frequent_words_score_alike(spark, scratch_dir):
    rows = [(json.dumps({"body": f"w{k % 7} w{k % 3} only{k}"}), (None, 1.0, 0.0)[k % 3]) for k in range(60)]
    pages = _pages(spark, rows).withColumn("words", page_words.page_words(F.col("boilerplate")))
    weights, odds = page_words.word_weights(page_words.count_words(pages)), page_words.label_odds(pages)
    scores = [{r["urlid"]: (r["n_words"], round(r["score"], 9)) for r in page_words.score_words(pages, w, odds).collect()}
              for w in (weights, weights.withColumn("frequent", F.lit(False)), weights.withColumn("frequent", F.col("word") < "w3"))]
    assert scores[0] == scores[1] == scores[2]
