"""Crawl files with text over many lines, scoring of files, and reasons of predictions."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from treelab.plans import pages
from treelab.plans.workspace import absolute_path
from treelab.sources import page_lines
from treelab.sources.files import read_blocks, read_lines
from treelab.sources.quoted_records import join_quoted_lines, quoted_records


def _split_records(text_lines):
    """Records of one file by walking over its lines."""
    found, start, held = [], 1, []
    for number, line in enumerate(text_lines, 1):
        held.append(line)
        if "\n".join(held).count('"') % 2 == 0:
            found.append((start, "\n".join(held)))
            start, held = number + 1, []
    return found + ([(start, "\n".join(held))] if held else [])


@pytest.mark.parametrize("block_lines", [1, 3, 1024])
def test_records_survive_any_cut(spark, block_lines):
    rng = random.Random(2)
    files = {f"f{k}": ["".join(rng.choices(['"', "a", "\t", "é", '""', " "], [2, 5, 1, 1, 1, 1], k=rng.randrange(7))) for _ in range(60)] for k in range(5)}
    files["all quoted"] = ['"', *["text"] * 40, '"', "next"]
    lines = spark.createDataFrame([(f, k, x) for f, rows in files.items() for k, x in enumerate(rows, 1)], "file string, line_no bigint, line string")
    found = sorted(tuple(r) for r in join_quoted_lines(lines.repartition(7), block_lines).collect())
    assert found == sorted((f, *r) for f, rows in files.items() for r in _split_records(rows))


def test_typed_records_keep_every_character(spark):
    header = "\t".join(f'"{c}"' for c in page_lines.PAGE_LINE_COLUMNS)
    text = 'say ""hi""\n\n\ttab\r\n"" end'
    record = "\t".join(['"http://a.example/"', '"7"', f'"{text}"', '""', *['"1.0E-5"'] * 22, '""'])
    lines = f"{header}\n{record}\n{record}".split("\n")
    rows = page_lines.read_records(spark.createDataFrame([("x", k, line) for k, line in enumerate(lines, 1)], "file string, line_no bigint, line string")).collect()
    assert [(r["boilerplate"], r["alchemy_category"], r["html_ratio"], r["label"]) for r in rows] == [
        ('say "hi"\n\n\ttab\r\n" end', None, 1e-5, None)] * 2


def test_files_score_alike_one_by_one(spark, small_dir, scratch_dir):
    pages.save_and_score(spark, spark.read.parquet(f"{small_dir}/site_pages.parquet"), f"{scratch_dir}/fit")
    lines = spark.read.parquet(f"{small_dir}/page_lines.parquet")
    scored = pages.score_lines(spark, lines, f"{scratch_dir}/fit/model", f"{scratch_dir}/all")
    assert scored.count() == page_lines.ingest(lines)[0].count()
    assert scored.where((F.col("prediction") == 1) != (F.col("probability") > 0.5)).count() == 0
    name = lines.agg(F.min("file")).first()[0]
    alone = pages.score_lines(spark, lines.where(F.col("file") == name), f"{scratch_dir}/fit/model", f"{scratch_dir}/one")
    assert sorted(map(str, alone.collect())) == sorted(map(str, scored.where(F.col("file") == name).collect()))


def test_reasons_add_up_to_the_probability(spark, small_dir, scratch_dir):
    reasons = pages.prediction_reasons(spark, spark.read.parquet(f"{small_dir}/site_pages.parquet"), scratch_dir)
    sums = reasons.groupBy("urlid").agg(F.sum("effect").alias("sum"), F.count("*").alias("n"), F.countDistinct("feature").alias("features"))
    scored = spark.read.parquet(f"{scratch_dir}/scored")
    joined = scored.join(sums, "urlid", "left")
    assert joined.where(F.col("sum").isNull() | (F.abs(F.col("sum") - F.col("probability")) > 1e-9) | (F.col("n") > 11) | (F.col("n") != F.col("features"))).count() == 0
    base = reasons.where("feature = 'base'").select("effect").distinct().collect()
    assert len(base) == 1 and abs(base[0][0] - scored.where("label is not null").agg(F.avg("label")).first()[0]) < 1e-9


def test_reasons_follow_the_path():
    """A tree made by hand: the first split tests a, its left child a again, its right child b."""
    node = lambda at, negative, positive, feature=None: {"heap_id": at, "impurity_stats": [negative, positive], "feature": feature, "is_leaf": feature is None}
    nodes = [node(1, 5, 5, 0), node(2, 4, 0 + 1, 0), node(3, 1, 4, 1), node(4, 4, 0), node(5, 0, 1), node(6, 1, 0), node(7, 0, 4)]
    found = {}
    for leaf, feature, effect in pages.leaf_reasons(nodes, ["a", "b"]):
        found.setdefault(leaf, {})[feature] = round(effect, 9)
    assert found == {0: {"base": 0.5, "a": -0.5}, 1: {"base": 0.5, "a": 0.5}, 2: {"base": 0.5, "a": 0.3, "b": -0.8}, 3: {"base": 0.5, "a": 0.3, "b": 0.2}}


def test_records_are_cut_out_of_blocks_of_files(spark, scratch_dir):
    """Text made up for the test, in files that are read in several parts, by way of their blocks and of their lines."""
    rng = random.Random(3)
    texts = {f"{k} a+b.tsv": "\n".join("".join(rng.choices(['"', "a", "\t", "é", '""', "\r"], [1, 5, 1, 1, 1, 1], k=rng.randrange(9))) for _ in range(30_000)) for k in range(3)}
    texts["deep/one.tsv"] = '"' + "never closed\n" * 20_000
    texts["end.tsv"] = '"a\nb"\nlast'
    folder = absolute_path(spark, scratch_dir)
    for name, text in texts.items():
        path = Path(folder, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        blocks = read_blocks(spark, scratch_dir)
        assert len(texts) < blocks.count() < 100
        found = sorted(tuple(r) for r in quoted_records(blocks).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == sorted(tuple(r) for r in join_quoted_lines(read_lines(spark, scratch_dir)).collect())
    joined = {}
    for name, _, line in found:
        joined[name] = joined.get(name, "") + line + "\n"
    assert joined == {name: text.removesuffix("\n") + "\n" for name, text in texts.items()}
