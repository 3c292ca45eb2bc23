"""Raw crawl lines: tab-separated, every field in double quotes, a quote inside written twice.

Two readings are offered, as the page jobs use both: the literal one (delete every quote,
split on every tab) and the quote-aware one, where a tab inside quotes belongs to its field.
Input is a table of lines, (file, line_no, line).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.functions.schemas import PAGE_LINE_COLUMNS, PAGE_NUMERIC, ddl, page_line_schema
from treelab.functions.text import (
    delete_quotes,
    first_false,
    is_integer,
    is_number,
    split_literal,
    split_outside_quotes,
)
from treelab.sources.hour_lines import with_header
from treelab.sources.quoted_records import join_quoted_lines

MISSING_MARKERS = ["", "?"]
N_FIELDS = len(PAGE_LINE_COLUMNS)
NUMERIC_FIELDS = PAGE_NUMERIC + ["label"]


def strip_split(lines: DataFrame) -> DataFrame:
    """Literal parse: drop lines equal to their file's first line, delete every double quote,
    split on every tab keeping empty fields. Output: file, line_no, n_fields, fields."""
    df = with_header(lines).where(F.col("line") != F.col("header"))
    fields = split_literal(delete_quotes(F.col("line")), "\t")
    return df.select("file", "line_no", F.size(fields).cast("int").alias("n_fields"), fields.alias("fields"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every crawl line with its kind (header, blank, good or bad), the reason a bad line
    fails, whether a field holds a tab, and, for good lines, the 27 typed page columns."""
    df = lines.select("file", "line_no", "line", split_outside_quotes(F.col("line"), "\t").alias("_f"))
    f = F.col("_f")
    numbers = F.slice(f, 5, len(NUMERIC_FIELDS))
    ok = F.transform(numbers, lambda x: x.isin(*MISSING_MARKERS) | is_number(x))
    values = F.transform(numbers, lambda x: F.when(is_number(x), x.try_cast("double")))
    bad_at = first_false(ok)
    reason = (F.when(F.size(f) != N_FIELDS, F.lit("field_count"))
              .when(~is_integer(F.get(f, 1)), F.lit("bad_urlid"))
              .when(bad_at > 0, F.concat(F.lit("bad_"),
                                         F.element_at(F.array(*[F.lit(c) for c in NUMERIC_FIELDS]), bad_at))))
    kind = (F.when(F.col("line") == "", "blank")
            .when(F.get(f, 0) == "url", "header")
            .when(reason.isNull(), "good")
            .otherwise("bad"))
    inner_tab = F.exists(f, lambda x: F.instr(x, "\t") > 0)
    df = df.select("file", "line_no", "line", kind.alias("kind"), F.when(kind == "bad", reason).alias("reason"),
                   F.get(f, 0).alias("url"), F.get(f, 1).try_cast("bigint").alias("urlid"),
                   F.get(f, 2).alias("boilerplate"), F.get(f, 3).alias("alchemy_category"), values.alias("_v"),
                   inner_tab.alias("inner_tab"))
    return df.select("file", "line_no", "line", "kind", "reason", "url", "urlid", "boilerplate",
                     "alchemy_category", *[F.get(F.col("_v"), i).alias(c) for i, c in enumerate(NUMERIC_FIELDS)],
                     "inner_tab")


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed pages, quarantine) of crawl lines, parsed with quotes honoured."""
    classified = classify_lines(lines)
    typed = classified.where(F.col("kind") == "good").select("file", "line_no", *PAGE_LINE_COLUMNS)
    quarantine = classified.where(F.col("kind") == "bad").select("file", "line_no", "line", "reason")
    return typed, quarantine


def read_records(lines: DataFrame) -> DataFrame:
    """Typed pages of crawl files whose quoted fields may run over several lines: file, line_no (where the
    record begins) and the 27 page columns. An empty category is null."""
    return typed_records(join_quoted_lines(lines))


def typed_records(records: DataFrame) -> DataFrame:
    """Typed pages of whole records (file, line_no, line). An empty category is null."""
    typed, _ = ingest(records)
    return typed.withColumn("alchemy_category", F.nullif("alchemy_category", F.lit("")))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per crawl file: line counts by kind, good lines with a tab inside quotes, labelled lines."""
    classified = classify_lines(lines)

    def count(cond: Column, name: str) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint").alias(name)

    good = F.col("kind") == "good"
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[count(F.col("kind") == k, f"n_{k}") for k in ("header", "blank", "good", "bad")],
        count(good & F.col("inner_tab"), "n_inner_tab"),
        count(good & F.col("label").isin(0.0, 1.0), "n_labeled"),
    )


def split_disagreement(lines: DataFrame) -> DataFrame:
    """Lines where the literal and the quote-aware parse differ in field count or any field."""
    df = with_header(lines).where((F.col("line") != "") & (F.col("line") != F.col("header")))
    lit = split_literal(delete_quotes(F.col("line")), "\t")
    aware = split_outside_quotes(F.col("line"), "\t")
    df = df.select("file", "line_no", lit.alias("_l"), aware.alias("_a"))
    common = F.least(F.size("_l"), F.size("_a"))
    diffs = F.filter(F.sequence(F.lit(0), common - 1),
                     lambda i: F.get(F.col("_l"), i) != F.get(F.col("_a"), i))
    first_diff = F.when(common > 0, F.array_min(diffs))
    return (df.select("file", "line_no", F.size("_l").cast("int").alias("literal_fields"),
                      F.size("_a").cast("int").alias("aware_fields"), first_diff.cast("int").alias("first_diff"))
            .where((F.col("literal_fields") != F.col("aware_fields")) | F.col("first_diff").isNotNull()))


def read_declared(lines: DataFrame) -> DataFrame:
    """Crawl lines read with Spark's CSV parser under the declared 27-column schema.

    Tab-separated, quote-aware (two quotes stand for one), values bound by position with no
    type inference; a numeric field that is not a number is null. Header lines and lines
    with fewer than 27 fields are left out. Output: file, line_no and the 27 page columns.
    """
    aware = split_outside_quotes(F.col("line"), "\t")
    df = lines.where(F.col("line") != "").withColumn("_a", aware)
    df = df.where((F.size("_a") >= N_FIELDS) & (F.get(F.col("_a"), 0) != "url"))
    parsed = F.from_csv(F.col("line"), ddl(page_line_schema()),
                        {"sep": "\t", "quote": '"', "escape": '"', "mode": "PERMISSIVE"})
    return df.select("file", "line_no", parsed.alias("_r")).select("file", "line_no", "_r.*")
