"""Line-level parsing: quote-aware splitting, literal splitting, numbers and dates."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from treelab.functions import text
from treelab.functions.text import is_number, is_valid_date, split_literal, split_outside_quotes


def _split_all(spark, lines, fn):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    return [r["f"] for r in df.select("i", fn(F.col("line")).alias("f")).orderBy("i").collect()]


def test_quote_aware_split_matches_python_csv(spark):
    # Made-up crawl-style lines: quoted fields, doubled quotes, tabs inside quotes, empty fields.
    lines = [
        '"a"\t"b"\t"c"',
        '"x""y\tz"\t""\t"3"',
        '\t\t',
        '',
        'plain\t"quoted\twith tab"\t',
        '"{""t"":""p\tq""}"\t"1"',
        '"café 日本"\t"\U0001F600"',
    ]
    got = _split_all(spark, lines, lambda c: split_outside_quotes(c, "\t"))
    want = [next(csv.reader([s], delimiter="\t", quotechar='"', doublequote=True)) if s else [""] for s in lines]
    assert got == want


def test_quoted_tab_literal_parse_gives_two_fields(spark):
    line = '"{""t"":""p\tq""}"'
    literal = _split_all(spark, [line], lambda c: split_literal(F.regexp_replace(c, '"', ""), "\t"))[0]
    aware = _split_all(spark, [line], lambda c: split_outside_quotes(c, "\t"))[0]
    assert len(literal) == 2
    assert aware == ['{"t":"p\tq"}']


def test_literal_split_keeps_empty_fields(spark):
    assert _split_all(spark, ["a,,"], lambda c: split_literal(c, ","))[0] == ["a", "", ""]


def test_number_and_date_rules(spark):
    df = spark.createDataFrame([("1",), ("-0.25",), (".5",), ("8.5e-05",), ("1d",), ("?",), ("",), (" 1",),
                                ("NaN",), ("1.2.3",)], "s string")
    got = {r["s"]: r["ok"] for r in df.select("s", is_number(F.col("s")).alias("ok")).collect()}
    assert got == {"1": True, "-0.25": True, ".5": True, "8.5e-05": True, "1d": False, "?": False, "": False,
                   " 1": False, "NaN": False, "1.2.3": False}
    dates = spark.createDataFrame([("2011-01-01",), ("2011-02-30",), (" 2011-01-01",), ("2011-1-1",)], "s string")
    ok = {r["s"]: r["ok"] for r in dates.select("s", is_valid_date(F.col("s")).alias("ok")).collect()}
    assert ok == {"2011-01-01": True, "2011-02-30": False, " 2011-01-01": False, "2011-1-1": False}


def test_one_carriage_return_goes_and_numbers_end_where_they_end(spark):
    row = spark.createDataFrame([("a\r\r", "12\n", "2012-01-01\r")], "line string, number string, day string").select(
        text.strip_one_cr(F.col("line")), text.is_number(F.col("number")), text.is_integer(F.col("number")), text.is_valid_date(F.col("day"))).first()
    assert tuple(row) == ("a\r", False, False, False)
