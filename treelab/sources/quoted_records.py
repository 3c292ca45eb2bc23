"""Records whose quoted fields run over several text lines.

Whether a line end closes a record depends on the number of quotes before it in the file. Lines are therefore taken in
blocks. A running total over the few numbers of each block tells whether it begins inside quotes, so a file is never
read as a whole. Records are then cut out of their blocks where these are; only those that run over the end of a block
have to be put together.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from treelab.plans.workspace import run_dir, write_table

BLOCK_LINES = 1024


def join_quoted_lines(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """(file, line_no, line) with one row per record: the number of its first line, and its lines joined
    by newlines.

    lines: file, line_no (from 1, without gaps) and line. A record ends at a line end outside double quotes, or with
    its file. A quote that is never closed makes the rest of its file one record.
    """
    rows = F.sort_array(F.collect_list(F.struct("line_no", "line")))
    blocks = lines.groupBy("file", F.floor(F.col("line_no") / block_lines).alias("place")).agg(rows.alias("rows"))
    return quoted_records(blocks.select("file", "place", F.concat(F.array_join("rows.line", "\n"), F.lit("\n")).alias("text")))


def quoted_records(blocks: DataFrame) -> DataFrame:
    """The records of join_quoted_lines from blocks of lines: file, place (their order in the file) and text, in which
    every line has its newline."""
    pieces = F.split("text", '"', -1)
    # As a block ends with a line, a record begins with each block that begins outside quotes.
    closes = F.exists(F.filter(pieces, lambda piece, k: k % 2 == 1), lambda piece: F.contains(piece, F.lit("\n")))
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit("")))
    out = run_dir(blocks.sparkSession, "quoted_records")
    blocks = write_table(blocks.select("*", (F.size(pieces) - 1).alias("quotes"), closes.alias("closes"), n_lines.alias("n_lines")), f"{out}/blocks")

    earlier = Window.partitionBy("file").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    before = lambda column: F.coalesce(F.sum(column).over(earlier), F.lit(0))
    marks = blocks.select("file", "place", "closes", (before("quotes") % 2 == 1).alias("inside"), (before("n_lines") + 1).alias("line_no"))
    begins = F.when(~F.col("inside") | F.col("closes"), F.col("place"))
    # The few numbers are written first, so their size is known when they are joined, and the texts stay where they are.
    marks = write_table(marks.select("file", "place", "inside", "line_no", F.last(begins, ignorenulls=True).over(earlier).alias("open")), f"{out}/marks")

    parts = (blocks.select("file", "place", F.col("text").cast("binary").alias("text")).join(marks, ["file", "place"])
             .select("file", "place", "text", "inside", "line_no", "open")
             .mapInArrow(_cut_blocks, "file string, line_no bigint, line binary, place bigint, open bigint")
             .withColumn("line", F.col("line").cast("string")))
    over_ends = (parts.where(F.col("open").isNotNull()).groupBy("file", "open")
                 .agg(F.min("line_no").alias("line_no"), F.sort_array(F.collect_list(F.struct("place", "line"))).alias("parts"))
                 .select("file", "line_no", F.array_join("parts.line", "").alias("line")))
    records = parts.where(F.col("open").isNull()).select("file", "line_no", "line").unionByName(over_ends)
    return records.withColumn("line", F.expr("left(line, length(line) - 1)"))


def _cut(text: bytes, inside: bool) -> Iterator[bytes]:
    """text cut after each newline outside quotes; inside tells whether it begins within quotes."""
    start = at = 0
    for k, piece in enumerate(text.split(b'"')):
        if (k % 2 == 1) == inside:
            end = piece.find(b"\n")
            while end >= 0:
                yield text[start:at + end + 1]
                start = at + end + 1
                end = piece.find(b"\n", end + 1)
        at += len(piece) + 1
    if start < len(text):
        yield text[start:]


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts of records in each block. open is null for whole records, else the place of the block where the record begins."""
    types = {"file": pa.string(), "line_no": pa.int64(), "line": pa.binary(), "place": pa.int64(), "open": pa.int64()}
    for batch in batches:
        for file, place, text, inside, line_no, begun in zip(*(column.to_pylist() for column in batch.columns)):
            parts = list(_cut(text, inside))
            opens = [None] * len(parts)
            if (text.count(b'"') + inside) % 2 == 1:
                opens[-1] = place
            if inside:
                opens[0] = begun
            numbers = []
            for part in parts:
                numbers.append(line_no)
                line_no += part.count(b"\n")
            columns = [[file] * len(parts), numbers, parts, [place] * len(parts), opens]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types.values())], list(types))
