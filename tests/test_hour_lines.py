"""Hourly export lines: headers, typed ingest with quarantine, positional points, declared read."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from treelab.sources import hour_lines
from treelab.sources.files import read_delimited, read_lines
from treelab.functions.schemas import hour_export_schema

HEADER = ",".join(hour_lines.HOUR_EXPORT_COLUMNS)


def _lines(spark, rows):
    return spark.createDataFrame([("f.csv", i + 1, s) for i, s in enumerate(rows)], "file string, line_no bigint, line string")


def test_repeated_header_is_dropped_everywhere(spark):
    row = "1,2011-01-01,1,0,1,0,0,6,0,1,0.24,0.28,0.81,0,3,13,16"
    lines = _lines(spark, [HEADER, row, HEADER, row])
    assert hour_lines.drop_header_lines(lines).count() == 2
    kinds = [r["kind"] for r in hour_lines.classify_lines(lines).orderBy("line_no").collect()]
    assert kinds == ["header", "good", "header", "good"]


def test_ingest_rules(spark):
    rows = [
        HEADER + "\r",
        "1,2011-01-01,1,0,1,0,0,6,0,1,0.24,0.28,0.81,0,3,13,16\r",
        '2,"2011-01-02",1,0,1,5,0,0,0,1, 0.2,?,NA,,1,2,3',
        "\r",
        "3,2011-01-03,1,0,1,5,0,1,1,1,0.2,0.2,0.5,0.1,1,2",
        "4,2011-02-30,1,0,2,5,0,1,1,1,0.2,0.2,0.5,0.1,1,2,3",
        "5,2011-01-04,1,0,1,5,0,2,1,1,0.2,0.2,0.5,0.1,x,2,3",
        "6.5,2011-01-04,1,0,1,5,0,2,1,1,0.2,0.2,0.5,0.1,1,2,3",
    ]
    classified = hour_lines.classify_lines(_lines(spark, rows))
    got = {r["line_no"]: (r["kind"], r["reason"]) for r in classified.collect()}
    assert got == {1: ("header", None), 2: ("good", None), 3: ("good", None), 4: ("blank", None),
                   5: ("bad", "field_count"), 6: ("bad", "bad_date"), 7: ("bad", "bad_casual"),
                   8: ("bad", "bad_instant")}
    typed, quarantine = hour_lines.ingest(_lines(spark, rows))
    second = typed.where(F.col("line_no") == 3).first()
    assert second["dteday"] == "2011-01-02" and second["temp"] == 0.2
    assert second["atemp"] is None and second["hum"] is None and second["windspeed"] is None
    assert quarantine.count() == 4


def test_file_summary_counts_add_up(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/bike_hour_lines.parquet")
    summary = hour_lines.file_summary(lines)
    for r in summary.collect():
        assert r["n_header"] + r["n_blank"] + r["n_good"] + r["n_bad"] == r["n_lines"]
    typed, _ = hour_lines.ingest(lines)
    assert summary.agg(F.sum("n_good")).first()[0] == typed.count()


def test_labeled_points_read_whole_fields(spark):
    rows = [HEADER, "1,2011-01-01,10,0,1,0,0,6,0,1,0.24,0.28,0.81,0,3,13,16", "2,2011-01-01,1,0,1,?,0,6,0,1,0.24,0.28,0.81,0,3,13,16"]
    points = hour_lines.labeled_points(_lines(spark, rows)).collect()
    assert len(points) == 1
    assert points[0]["label"] == 16.0
    assert points[0]["features"] == [10.0, 1.0, 0.0, 0.0, 6.0, 0.0, 1.0, 0.24, 0.28, 0.81, 0.0]


def test_declared_read_binds_by_position(spark):
    rows = [HEADER, '7,"2011-01-05",1,0,1,3,0,3,1,1,0.1,?,0.5,0.2,1,2,3', "8,2011-01-05,1,0,1,3,0,3,1,1,0.1"]
    got = hour_lines.read_declared(_lines(spark, rows)).collect()
    assert len(got) == 1
    assert got[0]["instant"] == 7 and got[0]["dteday"] == "2011-01-05" and got[0]["atemp"] is None


def test_file_readers_round_trip(spark, tmp_path):
    folder = tmp_path / "export"
    os.makedirs(folder)
    (folder / "a.csv").write_text(HEADER + "\n1,2011-01-01,1,0,1,0,0,6,0,1,0.24,0.28,0.81,0,3,13,16\n" + HEADER + "\n")
    lines = read_lines(spark, str(folder))
    assert lines.count() == 3
    as_strings = read_delimited(spark, str(folder))
    assert as_strings.count() == 2
    typed = read_delimited(spark, str(folder), schema=hour_export_schema())
    assert typed.where(F.col("instant") == 1).first()["cnt"] == 16.0


def test_line_numbers_do_not_depend_on_how_files_are_read(spark, tmp_path):
    texts = {"a b+c%.csv": "one\r\n\ntwo\n" * 40, "deep/er/x.csv": "\n".join(f"line {k}" for k in range(90)), "none.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    want = sorted((name, k, line) for name, text in texts.items()
                  for k, line in enumerate(text.removesuffix("\n").split("\n") if text else [], 1))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("100", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            assert sorted(tuple(r) for r in read_lines(spark, str(tmp_path)).collect()) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
