"""Typed projections and report helpers."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from treelab.functions.schemas import HOUR_FEATURES
from treelab.operators.reports import cast_double, conform, demand_report_lines, page_report, preview


def test_cast_double_lenient_and_strict(spark):
    df = spark.createDataFrame([("1.5", "a"), ("?", "b")], "x string, y string")
    assert [r["x"] for r in cast_double(df, ["x"]).collect()] == [1.5, None]
    with pytest.raises(Exception):
        cast_double(df, ["x"], strict=True).collect()


def test_conform_and_reports(spark):
    row = {c: float(i) for i, c in enumerate(HOUR_FEATURES)}
    row.update(instant=1, cnt=5.0, prediction=4.5)
    df = spark.createDataFrame([row])
    line = demand_report_lines(df).first()
    assert line["instant"] == 1 and line["report"].startswith("season: 0.0 mnth: 1.0") and "prediction: 4.5" in line["report"]
    narrow = conform(df, T.StructType([T.StructField("instant", T.LongType()), T.StructField("cnt", T.DoubleType())]))
    assert narrow.columns == ["instant", "cnt"]
    pages = spark.createDataFrame([(2, "https://www.example.org/long/path", 1.0), (1, "http://a.example/", 0.0)],
                                  "urlid bigint, url string, prediction double")
    first = preview(page_report(pages), ["urlid"], 1).collect()
    assert len(first) == 1 and first[0]["urlid"] == 1 and first[0]["url_prefix"] == "http://a.example/"
    assert page_report(pages).where("urlid = 2").first()["url_prefix"] == "https://www.example."
