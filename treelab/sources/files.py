"""Readers for delivery files on disk: text lines and delimited files with a header.

These are the file-side counterparts of the line tables the jobs take: `read_lines` gives
one row per text line with its file and line number, and `read_delimited` reads comma- or
tab-separated files with a header, either all as strings or under a declared schema whose
names replace the header's. Types are never inferred.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treelab.plans.workspace import absolute_path, run_dir, write_table

#: Size that blocks of neighbouring lines have on average.
BLOCK_BYTES = 1 << 16


def _relative(spark: SparkSession, file_path: str, folder: str) -> Column:
    """The path in column file_path, as Spark names files, relative to folder."""
    full = F.url_decode(F.regexp_replace(F.regexp_replace(file_path, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), r"\+", "%2B"))
    return F.substring(full, len(absolute_path(spark, folder)) + 2, 1 << 30)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line): one row per text line of the files at any depth under the folder path.

    file is relative to path. Lines end at a newline only, so a carriage return before it stays in the
    line. Large files are read in blocks: lines are counted per block, and a line's number is its place
    in its block after the lines of the file's earlier blocks. Files whose names start with `_` or `.`
    are skipped.
    """
    raw = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
           .select(_relative(spark, "_metadata.file_path", path).alias("file"), F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    # Places hold for one reading only, so the lines are written before they are counted.
    raw = write_table(raw, f"{run_dir(spark, 'read_lines')}/lines")
    earlier = F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = (raw.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .select("file", "block", (F.coalesce(earlier, F.lit(0)) - F.col("first") + 1).alias("shift")))
    return raw.join(blocks, ["file", "block"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def _join_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join (path, start, line) rows, which come in the order of their file, to (path, place, text)."""
    part, place = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        paths, starts, lines = batch.columns
        ends = {end for keys in (paths, starts) for end in pc.run_end_encode(keys).run_ends.to_pylist()}
        found = []
        for first, last in pairwise(sorted({0, *ends})):
            if (paths[first].as_py(), starts[first].as_py()) != part:
                part = paths[first].as_py(), starts[first].as_py()
                place = part[1]
            rows = lines[first:last].to_pylist()
            step = max(1, len(rows) * BLOCK_BYTES // (sum(map(len, rows)) + len(rows)))
            for k in range(0, len(rows), step):
                found.append((part[0], place, b"\n".join(rows[k:k + step]) + b"\n"))
                place += 1
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*found), (pa.string(), pa.int64(), pa.binary()))],
                                         ["path", "place", "text"])


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """(file, place, text): the files that read_lines reads, as blocks of whole lines, each line with its newline.

    place orders the blocks of a file. Lines are joined where they are read, so short lines cost no row each later on.
    """
    raw = (spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(path)
           .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("start"),
                   F.col("value").cast("binary").alias("line")))
    # A part of a file has at least a byte for each of its blocks, so places never reach the next part's.
    blocks = raw.mapInArrow(_join_neighbours, "path string, place bigint, text binary")
    return blocks.select(_relative(spark, "path", path).alias("file"), "place", F.col("text").cast("string").alias("text"))


def read_delimited(spark: SparkSession, path: str, sep: str = ",",
                   schema: T.StructType | None = None) -> DataFrame:
    """Delimited files at any depth under path, with a header line; quotes honoured, a doubled quote stands for one.

    Without a schema every column is a string named by the header; with one, its fields are
    bound by position and a value that does not parse becomes null.
    """
    reader = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
              .option("escape", '"').option("mode", "PERMISSIVE").option("recursiveFileLookup", True))
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", True)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)
