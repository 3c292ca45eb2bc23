"""Crawl lines: literal and quote-aware readings, ingest counts, declared read."""

from __future__ import annotations

from pyspark.sql import functions as F

from treelab.functions.schemas import PAGE_LINE_COLUMNS
from treelab.sources import page_lines


def _quoted(values):
    return "\t".join('"' + v.replace('"', '""') + '"' for v in values)


def _lines(spark, rows):
    return spark.createDataFrame([("c.tsv", i + 1, s) for i, s in enumerate(rows)], "file string, line_no bigint, line string")


def _page(urlid, body, category="news", label="1"):
    # A made-up crawl record for the test.
    return [f"http://h{urlid}.example/x", str(urlid), body, category] + ["0.5"] * 22 + [label]


def test_ingest_honours_quotes_and_counts(spark):
    rows = [_quoted(PAGE_LINE_COLUMNS), _quoted(_page(1, '{"body": "tab\tinside"}')), "",
            _quoted(_page(2, "b")[:24]), _quoted(_page(3, "c")[:5] + ["n/a"] + _page(3, "c")[6:]),
            _quoted(_page(4, "d", label="?"))]
    df = _lines(spark, rows)
    classified = page_lines.classify_lines(df)
    kinds = {r["line_no"]: (r["kind"], r["reason"]) for r in classified.collect()}
    assert kinds == {1: ("header", None), 2: ("good", None), 3: ("blank", None), 4: ("bad", "field_count"),
                     5: ("bad", "bad_avglinksize"), 6: ("good", None)}
    typed, _ = page_lines.ingest(df)
    first = typed.where(F.col("urlid") == 1).first()
    assert first["boilerplate"] == '{"body": "tab\tinside"}'
    assert typed.where(F.col("urlid") == 4).first()["label"] is None
    summary = page_lines.file_summary(df).first()
    assert (summary["n_header"], summary["n_blank"], summary["n_good"], summary["n_bad"]) == (1, 1, 2, 2)
    assert summary["n_inner_tab"] == 1 and summary["n_labeled"] == 1


def test_strip_split_and_disagreement(spark):
    rows = [_quoted(PAGE_LINE_COLUMNS), _quoted(_page(1, 'say ""hi""\tthere'))]
    df = _lines(spark, rows)
    split = page_lines.strip_split(df).first()
    assert split["n_fields"] == 28
    assert "\t".join(split["fields"]) == rows[1].replace('"', "")
    diff = page_lines.split_disagreement(df).first()
    assert diff["literal_fields"] == 28 and diff["aware_fields"] == 27 and diff["first_diff"] == 2


def test_declared_read(spark):
    rows = [_quoted(PAGE_LINE_COLUMNS), _quoted(_page(5, "x\ty")), _quoted(_page(6, "short")[:20])]
    got = page_lines.read_declared(_lines(spark, rows)).collect()
    assert len(got) == 1 and got[0]["urlid"] == 5 and got[0]["boilerplate"] == "x\ty" and got[0]["label"] == 1.0
