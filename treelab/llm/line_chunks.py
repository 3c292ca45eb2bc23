"""Remove passages of two lines or more that repeat across a corpus, with column expressions only.

Every line of text forms a chunk with the next one, so each passage of two lines or more, wherever
it starts, is covered by chunks. Chunks whose hashes occur more than once are candidates. They are
grouped by their whole text, so only equal bytes count as repeats; the earliest of each group
stays. Neighbouring repeats are joined and taken out as one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.llm.lookups import likely_in
from treelab.llm.words import as_text, let
from treelab.plans.workspace import run_dir, write_table

#: A line with more than ASCII white space.
NOT_BLANK = r"[^ \t\n\x0B\f\r]"


def line_pairs(text: str | Column) -> Column:
    """Array of (first, last, block): each line that isn't blank with the next such line and the blank
    ones between them, by line number from 0."""
    def pairs(lines: Column) -> Column:
        filled = F.filter(F.transform(lines, lambda line, i: F.when(line.rlike(NOT_BLANK), i)), lambda i: i.isNotNull())
        return let(filled, lambda at: F.transform(F.slice(at, 1, F.greatest(F.size(at) - 1, F.lit(0))), lambda first, k: let(
            F.get(at, k + 1), lambda last: F.struct(first.alias("first"), last.alias("last"), F.array_join(
                F.slice(lines, first + 1, last - first + 1), "\n").alias("block")))))
    return let(F.split(as_text(text), "\n"), pairs)


def joined(spans: Column) -> Column:
    """Sorted spans (first, last) with those that overlap or touch made one."""
    starts = F.filter(spans, lambda s, k: (k == 0) | (F.get(spans, k - 1)["last"] + 1 < s["first"]))
    ends = F.filter(spans, lambda s, k: (k == F.size(spans) - 1) | (F.get(spans, k + 1)["first"] > s["last"] + 1))
    return F.zip_with(starts, ends, lambda a, b: F.struct(a["first"].alias("first"), b["last"].alias("last")))


def remove_repeated_blocks(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, removed) per row of docs (doc_id, text): the text without its repeated
    blocks, its lines before, and the (first, last) lines taken out.

    A block is a run of lines, at least two of them not blank, of which each two neighbours occur in a
    document with a smaller doc_id, or before in the same one. Every line stays where it occurs first. Null
    counts as an empty text, which is one line. Lines that repeat alone are not removed. Rows without a doc_id are left out, and rows that repeat one are the same document. Other
    columns are ignored.
    """
    folder = run_dir(docs.sparkSession, "line_blocks")
    texts = docs.where("doc_id is not null").select("doc_id", as_text("text").alias("text"))
    blocks = texts.select("doc_id", F.explode(line_pairs("text")).alias("x")).select(
        "doc_id", "x.*", F.xxhash64("x.block").alias("hash"))
    often = write_table(blocks.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), f"{folder}/often")
    # The few others that pass are alone with their text below, so no join has to move all blocks.
    candidates = write_table(likely_in(blocks, "hash", often), f"{folder}/candidates")
    earliest = candidates.groupBy("hash", "block").agg(F.min(F.struct("doc_id", "first")).alias("earliest"))
    repeated = (candidates.join(earliest, ["hash", "block"]).where(F.struct("doc_id", "first") != F.col("earliest"))
                .groupBy(F.col("doc_id").alias("of")).agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("spans"))
                .select("of", let(F.col("spans"), joined).alias("removed")))
    found = texts.join(repeated, texts["doc_id"] == repeated["of"], "left")
    removed = F.coalesce("removed", F.array().cast("array<struct<first:int,last:int>>"))
    lines = F.split("text", "\n")
    rest = F.filter(lines, lambda line, i: ~F.exists("removed", lambda r: (r["first"] <= i) & (i <= r["last"])))
    return found.select("doc_id", F.when(F.size("removed") > 0, F.array_join(rest, "\n")).otherwise(F.col("text")).alias("text"),
                        F.size(lines).alias("n_lines"), removed.alias("removed"))
