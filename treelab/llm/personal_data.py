"""Find personal data in texts: fixed patterns first, then contexts learned from what they found.

Mail addresses, IP addresses, card and phone numbers have patterns of their own; their matches are
the seeds. Texts also name values: by a label ("Kontakt: ...", "id = ..."), by the words before them ("call me
at ...") or by those after them ("... is my number"). Such contexts and their values form a graph. A context is
trusted by the share of its values that are trusted, a value by the best context it occurs in, and seeds always; a
few rounds of joins spread that trust. In contexts trusted enough, values that look like identifiers are personal
data too, whatever they are.

A match's position is the length of everything before it. Matches and the gaps between them leave
the text as rows, and a running sum within the document turns their lengths into positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelab.llm.ranks import with_row_ids
from treelab.llm.words import as_text, let
from treelab.plans.workspace import run_dir, write_table

#: In the order in which spans that start together are listed. Quantifiers are possessive and a match
#: starts where its run of characters does, or where the last match ended, so that long texts without
#: a match take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "id"]
#: A value runs up to the next blank, quote or separator. A blank between groups of digits, or around a group of
#: four capitals as in account numbers, doesn't end it.
VALUE = r"[^\s\"',;<>|]++(?:(?<=[0-9)]) (?:[A-Z]{4} (?=[0-9]))?\(?[0-9][^\s\"',;<>|]*+)*+"
#: In running text, only words that hold a digit or @ are looked at as values.
MARKED_VALUE = r"(?=[^\s\"',;<>|0-9@]*+[0-9@])" + VALUE
WORD = r"[\p{L}'’-]++"
#: Kinds of contexts, each with what its matches hold before the value and after it. A value before words starts
#: where its run of numbers does, so that long tables of numbers take linear time.
LEAD = {"label": r"^[\p{L}_-]+ ?[:=#] ?[\"']?", "before": rf"^(?:{WORD} ){{2,3}}", "after": "^"}
TRAIL = {"label": r"\z", "before": r"\z", "after": rf"(?: {WORD}){{2,3}}\z"}
CONTEXTS = {
    "label": r"(?<![\p{L}_-])[\p{L}_-]{2,30}+ ?[:=#] ?[\"']?" + VALUE,
    "before": rf"(?<![\p{{L}}'’-])(?:{WORD} ){{2,3}}{MARKED_VALUE}",
    "after": rf"(?<![^\s\"'(])(?<![0-9)] )(?<![A-Z]{{4}} ){MARKED_VALUE}(?: {WORD}){{2,3}}",
}
CLOSING_SIGNS = r"(?<![^\p{L}\p{N}])[^\p{L}\p{N}]++\z"
IDENTIFIER = r"^(?=.*[0-9@])(?:[^\s] ?){5,}+$"

LEAST_SEEDS = 3
TRUST = 0.7
ROUNDS = 3


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Array of (kind, k, gap, match): the matches of a pattern in order, each with the length of the
    text between it and the one before."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast("array<struct<kind:string,k:int,gap:int,match:string>>")
    return let(found, lambda m: F.when(F.size(m) == 0, none).otherwise(
        let(F.split(text, pattern, -1), lambda gaps: F.transform(m, lambda x, k: F.struct(
            F.lit(kind).alias("kind"), k.alias("k"), F.length(F.get(gaps, k)).alias("gap"), x.alias("match"))))))


def _valid(kind: Column, match: Column) -> Column:
    """Whether a match passes the checks that a pattern can't state."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    parts = F.forall(F.split(match, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "ip", parts)
            .when(kind == "card", F.length(digits).between(12, 19) & F.call_function("luhn_check", digits))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(True))


def find_matches(rows: DataFrame) -> DataFrame:
    """(row_id, kind, start, end, match) of all patterns and contexts in rows (row_id, text)."""
    has_digit = F.col("text").rlike("[0-9]")
    some = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+")), "ip": has_digit, "card": has_digit,
            "label": F.col("text").rlike("[:=#]"), "before": F.col("text").rlike("[0-9@]"), "after": F.col("text").rlike("[0-9@]")}
    none = F.array().cast("array<struct<kind:string,k:int,gap:int,match:string>>")
    every = F.concat(*[F.when(some[kind], _matches(F.col("text"), kind, p)).otherwise(none)
                       for kind, p in {**PATTERNS, **CONTEXTS}.items()])
    found = rows.select("row_id", F.explode(every).alias("x")).select("row_id", "x.*")
    upto = Window.partitionBy("row_id", "kind").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end = F.sum(F.col("gap") + F.length("match")).over(upto)
    return found.withColumn("end", end).select("row_id", "kind", (F.col("end") - F.length("match")).alias("start"), "end", "match")


def values_in_context(found: DataFrame) -> DataFrame:
    """(row_id, context, start, value) of the matches of CONTEXTS. Running text holds many numbers, so values that
    can't be identifiers are left out there."""
    def part(of: dict[str, str]) -> Column:
        return F.coalesce(*[F.when(F.col("kind") == kind, F.regexp_extract("match", pattern, 0)) for kind, pattern in of.items()])

    parts = found.where(F.col("kind").isin(*CONTEXTS)).withColumns({"lead": part(LEAD), "trail": part(TRAIL)})
    length = F.length("match") - F.length("lead") - F.length("trail")
    name = F.when(F.col("kind") == "label", F.regexp_extract("lead", r"^[\p{L}_-]+", 0)).otherwise(F.concat("lead", "trail"))
    values = parts.select(
        "row_id", "kind", F.concat_ws(":", "kind", F.lower(name)).alias("context"), (F.col("start") + F.length("lead")).alias("start"),
        F.regexp_replace(F.substring("match", F.length("lead") + 1, length), CLOSING_SIGNS, "").alias("value"))
    return values.where((F.col("kind") == "label") | F.col("value").rlike(IDENTIFIER)).drop("kind")


def learn_contexts(values: DataFrame, folder: str) -> DataFrame:
    """Trusted contexts, from rows (context, value, seed)."""
    edges = write_table(values.groupBy("context", "value").agg(F.max("seed").alias("seed")), f"{folder}/edges")
    trusted = edges.groupBy("value").agg(F.max(F.col("seed").cast("double")).alias("trust"))
    contexts = None
    for step in range(ROUNDS):
        contexts = write_table(edges.join(trusted, "value").groupBy("context").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("trust"), F.count_if("seed").alias("seeds")), f"{folder}/contexts{step}")
        best = edges.join(contexts.where(F.col("seeds") >= LEAST_SEEDS).select("context", "trust"), "context", "left")
        trusted = best.groupBy("value").agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0)))).alias("trust"))
    return contexts.where((F.col("seeds") >= LEAST_SEEDS) & (F.col("trust") >= TRUST)).select("context")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs without the text, with base and spans: arrays of (start, kind_no, end, kind) in code points,
    end exclusive, by start and then kind. base holds what the patterns find, spans also the values
    (kind id) in learned contexts.

    Matches of one kind don't overlap; of different kinds they may. Null and empty texts have none.
    Repeated rows are searched alike, each for itself. Columns of docs named base or spans are replaced.
    """
    folder = run_dir(docs.sparkSession, "personal_data")
    others = [c for c in docs.columns if c not in (text, "base", "spans", "row_id")]
    rows = with_row_ids(docs.select(*others, as_text(text).alias("text")), "searched_rows")
    found = write_table(find_matches(rows.select("row_id", "text")).where(_valid(F.col("kind"), F.col("match"))), f"{folder}/matches")
    base = found.where(F.col("kind").isin(*PATTERNS))

    seeds = base.groupBy("row_id", "start").agg(F.max_by("match", "end").alias("seed"))
    values = write_table(values_in_context(found).join(seeds, ["row_id", "start"], "left").withColumns(
        {"value": F.coalesce("seed", "value"), "seed": F.col("seed").isNotNull()}), f"{folder}/values")
    new = (values.where(~F.col("seed") & F.col("value").rlike(IDENTIFIER)).join(learn_contexts(values, folder), "context", "left_semi")
           .select("row_id", F.lit("id").alias("kind"), "start", (F.col("start") + F.length("value")).alias("end")).distinct())

    kind_no = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct("start", kind_no.alias("kind_no"), "end", "kind")
    spans = base.select("row_id", "kind", "start", "end").unionByName(new).groupBy("row_id").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    none = F.array().cast("array<struct<start:bigint,kind_no:int,end:bigint,kind:string>>")
    joined = rows.select("row_id", *others).join(spans, "row_id", "left").withColumn("spans", F.coalesce("spans", none))
    return joined.select(*others, F.filter("spans", lambda s: s["kind"] != "id").alias("base"), "spans")
