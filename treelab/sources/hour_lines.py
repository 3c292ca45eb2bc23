"""Raw hourly export lines: headers, typed parsing with quarantine, positional reads.

Input is a table of lines, (file, line_no, line), one row per text line of an export file.
Each file starts with the header `instant,dteday,...,cnt`. All work is column expressions plus
one small per-file aggregate for the header text, so lines of one file never need to meet in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_EXPORT_COLUMNS, HOUR_FEATURES, ddl, hour_export_schema
from treelab.functions.text import (
    PLAIN_NUMBER_PATTERN,
    first_false,
    is_integer,
    is_number,
    is_valid_date,
    split_literal,
    strip_one_cr,
)
from treelab.plans.workspace import run_dir, write_table

MISSING_MARKERS = ["", "?", "NA"]
N_FIELDS = len(HOUR_EXPORT_COLUMNS)


def file_headers(lines: DataFrame, text: str = "line") -> DataFrame:
    """(file, header): the text of each file's first line, written as a small table of its own.

    Only file names and line numbers are grouped. Both small tables are written first, so their sizes
    are known when they are joined with the lines, and the lines stay where they are."""
    out = run_dir(lines.sparkSession, "file_headers")
    first = write_table(lines.groupBy("file").agg(F.min("line_no").alias("line_no")), f"{out}/first")
    return write_table(lines.join(first, ["file", "line_no"]).select("file", F.col(text).alias("header")), f"{out}/headers")


def with_header(lines: DataFrame, text: str = "line") -> DataFrame:
    """Lines with their file's header text beside them.

    Spark broadcasts the header table while it is small, and joins by file when it isn't.
    """
    return lines.join(file_headers(lines, text), "file", "left")


def drop_header_lines(lines: DataFrame) -> DataFrame:
    """Every line whose exact text differs from its file's first line."""
    return (with_header(lines).where(F.col("line") != F.col("header"))
            .select("file", "line_no", "line"))


def _unquote_date(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


NUMERIC_COLUMNS = HOUR_EXPORT_COLUMNS[2:]


def _names(names: list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names])


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its kind (header, blank, good or bad), the reason a bad line fails,
    and the 17 typed export columns for good lines.

    A trailing carriage return is removed first. Fields are split on every comma and trimmed;
    dteday may carry one pair of quotes and must be a real YYYY-MM-DD date; instant must be
    an integer; the other fields are numbers, or empty, ? or NA for null.
    """
    text = strip_one_cr(F.col("line"))
    df = lines.select("file", "line_no", "line", text.alias("text"))
    df = with_header(df, "text")
    df = df.withColumn("_t", F.transform(split_literal(F.col("text"), ","), lambda x: F.trim(x)))
    t = F.col("_t")
    numbers = F.slice(t, 3, N_FIELDS - 2)
    ok = F.transform(numbers, lambda x: x.isin(*MISSING_MARKERS) | is_number(x))
    values = F.transform(numbers, lambda x: F.when(is_number(x), x.try_cast("double")))
    date = _unquote_date(F.get(t, 1))
    bad_at = first_false(ok)
    reason = (F.when(F.size(t) != N_FIELDS, F.lit("field_count"))
              .when(~is_integer(F.get(t, 0)), F.lit("bad_instant"))
              .when(~is_valid_date(date), F.lit("bad_date"))
              .when(bad_at > 0, F.concat(F.lit("bad_"), F.element_at(_names(NUMERIC_COLUMNS), bad_at))))
    kind = (F.when(F.col("text") == "", "blank")
            .when(F.col("text") == F.col("header"), "header")
            .when(reason.isNull(), "good")
            .otherwise("bad"))
    df = df.select("file", "line_no", "line", "text", kind.alias("kind"),
                   F.when(kind == "bad", reason).alias("reason"),
                   F.get(t, 0).try_cast("bigint").alias("instant"), date.alias("dteday"), values.alias("_v"),
                   F.size(t).alias("n_fields"))
    return df.select("file", "line_no", "line", "text", "kind", "reason", "instant", "dteday",
                     *[F.get(F.col("_v"), i).alias(c) for i, c in enumerate(NUMERIC_COLUMNS)], "n_fields")


def ingest(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed records, quarantine) of an hourly export.

    typed: file, line_no and the 17 export columns for every good data line.
    quarantine: file, line_no, line and reason for every line that can't be parsed.
    """
    classified = classify_lines(lines)
    typed = classified.where(F.col("kind") == "good").select("file", "line_no", *HOUR_EXPORT_COLUMNS)
    quarantine = classified.where(F.col("kind") == "bad").select("file", "line_no", "line", "reason")
    return typed, quarantine


def line_counts(classified: DataFrame) -> DataFrame:
    """Per file: header, blank, good and bad line counts of a classified export."""
    return classified.groupBy("file").agg(*[F.sum(F.when(F.col("kind") == k, 1).otherwise(0)).cast("bigint").alias(f"n_{k}")
                            for k in ("header", "blank", "good", "bad")])


def file_summary(lines: DataFrame) -> DataFrame:
    """Per export file: line counts by kind, whether it uses CR line ends, and its instant range."""
    classified = classify_lines(lines)

    def count(kind: str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, 1).otherwise(0)).cast("bigint").alias(f"n_{kind}")

    good_instant = F.when(F.col("kind") == "good", F.col("instant"))
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("n_lines"),
        count("header"), count("blank"), count("good"), count("bad"),
        F.max(F.col("line").endswith("\r")).alias("crlf"),
        F.min(good_instant).alias("first_instant"),
        F.max(good_instant).alias("last_instant"),
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines with one CR removed, without blank lines and lines equal to the file's first line."""
    df = lines.select("file", "line_no", strip_one_cr(F.col("line")).alias("text"))
    df = with_header(df, "text")
    return df.where((F.col("text") != "") & (F.col("text") != F.col("header"))).drop("header")


def labeled_points(lines: DataFrame) -> DataFrame:
    """(file, line_no, label, features) read by position from every 17-field data line.

    label is the last field; features are field 2, then fields 4 to 13, each trimmed and read
    whole. A line where any of these 12 fields is not a number is left out.
    """
    df = data_lines(lines).withColumn("_f", split_literal(F.col("text"), ","))
    df = df.where(F.size("_f") == N_FIELDS)
    positions = [2] + list(range(4, 14))
    values = [F.trim(F.get(F.col("_f"), i)) for i in positions]
    label = F.trim(F.get(F.col("_f"), N_FIELDS - 1))
    ok = is_number(label)
    for v in values:
        ok = ok & is_number(v)
    return df.where(ok).select(
        "file", "line_no",
        label.cast("double").alias("label"),
        F.array(*[v.cast("double") for v in values]).alias("features"),
    )


def read_declared(lines: DataFrame) -> DataFrame:
    """Data lines read with Spark's CSV parser under the declared 17-column export schema.

    Values are bound by position, with no type inference; a field that is not a number is
    null. Only lines with exactly 17 comma-separated fields are kept. Output: file, line_no
    and the 17 export columns.
    """
    df = data_lines(lines).where(F.size(split_literal(F.col("text"), ",")) == N_FIELDS)
    parsed = F.from_csv(F.col("text"), ddl(hour_export_schema()),
                        {"sep": ",", "quote": '"', "mode": "PERMISSIVE"})
    return df.select("file", "line_no", parsed.alias("_r")).select("file", "line_no", "_r.*")


def literal_reading(lines: DataFrame) -> DataFrame:
    """Literal comma parse of each data line next to the typed parse, for comparing the two.

    A literal field is readable when it is a plain decimal number with no blanks, or for
    dteday an unquoted YYYY-MM-DD date. reason names the first export column whose literal
    field is unreadable or reads to another value than the typed parse; it is field_count
    when the line has not 17 fields and quarantined when the typed parse rejects it.
    """
    classified = classify_lines(lines).where(F.col("kind").isin("good", "bad"))
    df = classified.select("file", "line_no", "kind", "instant", "dteday",
                           F.array(*[F.col(c) for c in NUMERIC_COLUMNS]).alias("_typed"),
                           split_literal(F.col("text"), ",").alias("_lit"))
    lit = F.col("_lit")
    same_numbers = F.zip_with(F.slice(lit, 3, N_FIELDS - 2), F.col("_typed"),
                              lambda raw, v: F.coalesce(raw.rlike(PLAIN_NUMBER_PATTERN)
                                                        & (raw.cast("double") == v), F.lit(False)))
    same_instant = F.coalesce(F.get(lit, 0).rlike(PLAIN_NUMBER_PATTERN)
                              & (F.get(lit, 0).cast("double") == F.col("instant").cast("double")), F.lit(False))
    same_date = F.coalesce(is_valid_date(F.get(lit, 1)) & (F.get(lit, 1) == F.col("dteday")), F.lit(False))
    bad_at = first_false(same_numbers)
    reason = (F.when(F.size(lit) != N_FIELDS, F.lit("field_count"))
              .when(F.col("kind") == "bad", F.lit("quarantined"))
              .when(~same_instant, F.lit("instant"))
              .when(~same_date, F.lit("dteday"))
              .when(bad_at > 0, F.element_at(_names(NUMERIC_COLUMNS), bad_at)))
    return df.select("file", "line_no", F.size(lit).cast("int").alias("n_fields"), reason.alias("reason"))


def parse_disagreement(lines: DataFrame) -> DataFrame:
    """Lines that the literal comma parse and the typed parse read differently or not at all."""
    return literal_reading(lines).where(F.col("reason").isNotNull())


# Lines that differ from their file's first line, in SQL.
DROP_HEADER_LINES_SQL = """
SELECT l.file, l.line_no, l.line
FROM bike_hour_lines l
JOIN (SELECT file, arg_min(line, line_no) AS header FROM bike_hour_lines GROUP BY file) h USING (file)
WHERE l.line <> h.header
"""


def _classified_lines_sql() -> str:
    numbers = ", ".join(f"CASE WHEN regexp_full_match(f[{i + 1}], '{_NUM}') THEN CAST(f[{i + 1}] AS DOUBLE) END"
                        f" AS {c}" for i, c in enumerate(HOUR_EXPORT_COLUMNS) if i >= 2)
    return f"""
lines AS (SELECT file, line_no, line, regexp_replace(line, '\\r$', '') AS text FROM bike_hour_lines),
hdr AS (SELECT file, arg_min(text, line_no) AS header FROM lines GROUP BY file),
split AS (SELECT l.*, h.header, list_transform(string_split(l.text, ','), lambda x: trim(x)) AS f,
                 regexp_replace(trim(string_split(l.text, ',')[2]), '^"(.*)"$', '\\1') AS d
          FROM lines l JOIN hdr h USING (file)),
classified AS (
    SELECT file, line_no, line,
           CASE WHEN text = '' THEN 'blank'
                WHEN text = header THEN 'header'
                WHEN len(f) = {N_FIELDS} AND regexp_full_match(f[1], '[+-]?[0-9]+')
                     AND regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(d, '%Y-%m-%d') IS NOT NULL
                     AND list_bool_and(list_transform(f[3:{N_FIELDS}],
                                       lambda x: x IN ('', '?', 'NA') OR regexp_full_match(x, '{_NUM}')))
                THEN 'good' ELSE 'bad' END AS kind,
           TRY_CAST(f[1] AS BIGINT) AS instant, d AS dteday, {numbers}
    FROM split)"""


_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# The typed records of the good data lines of an hourly export, in SQL.
INGEST_HOUR_LINES_SQL = f"""
WITH {_classified_lines_sql()}
SELECT file, line_no, {", ".join(HOUR_EXPORT_COLUMNS)} FROM classified WHERE kind = 'good'
"""

# Per export file line counts by kind, CR line ends and instant range, in SQL.
HOUR_LINES_FILE_SUMMARY_SQL = f"""
WITH {_classified_lines_sql()}
SELECT file, count(*) AS n_lines,
       CAST(sum(CASE WHEN kind = 'header' THEN 1 ELSE 0 END) AS BIGINT) AS n_header,
       CAST(sum(CASE WHEN kind = 'blank' THEN 1 ELSE 0 END) AS BIGINT) AS n_blank,
       CAST(sum(CASE WHEN kind = 'good' THEN 1 ELSE 0 END) AS BIGINT) AS n_good,
       CAST(sum(CASE WHEN kind = 'bad' THEN 1 ELSE 0 END) AS BIGINT) AS n_bad,
       bool_or(suffix(line, chr(13))) AS crlf,
       min(CASE WHEN kind = 'good' THEN instant END) AS first_instant,
       max(CASE WHEN kind = 'good' THEN instant END) AS last_instant
FROM classified GROUP BY file
"""
