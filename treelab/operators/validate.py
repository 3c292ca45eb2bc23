"""Rule checks on delivered records: one row per distinct violation.

Each rule is a column expression that yields the violated column name or null; the rules of
a row are collected into one array and exploded, so a record is read once, and the final
distinct removes exact repeats (combined on the map side).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_EXPORT_COLUMNS
from treelab.functions.text import is_valid_date


def _violation(cond: Column, rule: str, column: str) -> Column:
    return F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(column).alias("column")))


def _explode_rules(df: DataFrame, keys: list[str], checks: list[Column]) -> DataFrame:
    found = F.filter(F.array(*checks), lambda v: v.isNotNull())
    return (df.select(*keys, F.explode(found).alias("v"))
            .select(*keys, F.col("v.rule").alias("rule"), F.col("v.column").alias("column"))
            .distinct())


def _whole(c: Column) -> Column:
    return c == F.floor(c)


# Integer ranges of the hourly calendar and weather fields.
HOUR_INT_RANGES = {"season": (1, 4), "yr": (0, 1), "mnth": (1, 12), "hr": (0, 23), "holiday": (0, 1),
                   "weekday": (0, 6), "workingday": (0, 1), "weathersit": (1, 4)}
HOUR_UNIT_SHARES = ["temp", "atemp", "hum", "windspeed"]
HOUR_COUNTS = ["casual", "registered", "cnt"]


def hour_violations(records: DataFrame) -> DataFrame:
    """(instant, station_id, rule, column) for every rule a delivered hourly record breaks.

    missing: a null export column. bad_date: dteday not exactly YYYY-MM-DD. out_of_range:
    integer fields outside their range or not whole, shares outside 0..1, negative counts.
    bad_total: cnt is not casual + registered. calendar: yr, mnth or weekday (Sunday 0)
    disagree with a valid date. A null value only breaks the missing rule.
    """
    checks = [_violation(F.col(c).isNull(), "missing", c) for c in HOUR_EXPORT_COLUMNS]
    checks.append(_violation(F.col("dteday").isNotNull() & ~F.coalesce(is_valid_date(F.col("dteday")), F.lit(False)),
                             "bad_date", "dteday"))
    for c, (lo, hi) in HOUR_INT_RANGES.items():
        x = F.col(c)
        checks.append(_violation(x.isNotNull() & ((x < lo) | (x > hi) | ~_whole(x)), "out_of_range", c))
    for c in HOUR_UNIT_SHARES:
        x = F.col(c)
        checks.append(_violation(x.isNotNull() & ((x < 0) | (x > 1)), "out_of_range", c))
    for c in HOUR_COUNTS:
        x = F.col(c)
        checks.append(_violation(x.isNotNull() & ((x < 0) | ~_whole(x)), "out_of_range", c))
    total = F.col("casual") + F.col("registered")
    checks.append(_violation(F.coalesce(F.col("cnt") != total, F.lit(False)), "bad_total", "cnt"))
    date = F.when(F.coalesce(is_valid_date(F.col("dteday")), F.lit(False)), F.to_date("dteday", "yyyy-MM-dd"))
    calendar = {"yr": F.year(date) - 2011, "mnth": F.month(date), "weekday": F.dayofweek(date) - 1}
    for c, expected in calendar.items():
        checks.append(_violation(date.isNotNull() & F.col(c).isNotNull() & (F.col(c) != expected), "calendar", c))
    return _explode_rules(records, ["instant", "station_id"], checks)


PAGE_FLAGS = ["has_domain_link", "lengthy_link_domain", "framebased", "news_front_page"]
PAGE_SHARES = ["commonlinkratio_1", "commonlinkratio_2", "commonlinkratio_3", "commonlinkratio_4",
               "html_ratio", "frame_tag_ratio", "parametrized_link_ratio", "spelling_errors_ratio",
               "alchemy_category_score"]
PAGE_SHARES_OR_MINUS_ONE = ["embed_ratio", "image_ratio"]
PAGE_COUNTS = ["avglinksize", "linkwordscore", "non_markup_alphanum_characters", "number_of_links",
               "numwords_in_url"]
# Count columns that must be whole numbers.
PAGE_WHOLE_COUNTS = ["non_markup_alphanum_characters", "number_of_links", "numwords_in_url"]


def page_violations(records: DataFrame) -> DataFrame:
    """(urlid, fetched_at, rule, column) for every rule a delivered page record breaks."""
    checks = [_violation(F.col("label").isNotNull() & ~F.col("label").isin(0.0, 1.0), "bad_label", "label")]
    for c in PAGE_FLAGS:
        checks.append(_violation(F.col(c).isNotNull() & ~F.col(c).isin(0.0, 1.0), "bad_flag", c))
    checks.append(_violation(F.col("is_news").isNotNull() & (F.col("is_news") != 1.0), "bad_flag", "is_news"))
    for c in PAGE_SHARES:
        x = F.col(c)
        checks.append(_violation(x.isNotNull() & ((x < 0) | (x > 1)), "bad_share", c))
    for c in PAGE_SHARES_OR_MINUS_ONE:
        x = F.col(c)
        checks.append(_violation(x.isNotNull() & (x != -1.0) & ((x < 0) | (x > 1)), "bad_share", c))
    for c in PAGE_COUNTS:
        x = F.col(c)
        bad = (x < 0) | ~_whole(x) if c in PAGE_WHOLE_COUNTS else (x < 0)
        checks.append(_violation(x.isNotNull() & bad, "bad_count", c))
    checks.append(_violation(F.col("alchemy_category").isNull(), "missing_category", "alchemy_category"))
    cat, score = F.col("alchemy_category"), F.col("alchemy_category_score")
    unknown = cat.eqNullSafe(F.lit("?"))
    checks.append(_violation(score.isNull() != unknown, "score_mismatch", "alchemy_category_score"))
    url_ok = F.col("url").rlike(r"^https?://[^/?#\s]+")
    checks.append(_violation(~F.coalesce(url_ok, F.lit(False)), "bad_url", "url"))
    return _explode_rules(records, ["urlid", "fetched_at"], checks)


def counts_by_rule(violations: DataFrame) -> DataFrame:
    return violations.groupBy("rule", "column").agg(F.count(F.lit(1)).alias("n"))


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _hour_violations_sql() -> str:
    def row(rule: str, column: str, cond: str) -> str:
        return f"SELECT instant, station_id, '{rule}' AS rule, '{column}' AS \"column\" FROM bike_hours WHERE {cond}"

    valid = "(regexp_full_match(dteday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(dteday, '%Y-%m-%d') IS NOT NULL)"
    parts = [row("missing", c, f"{c} IS NULL") for c in HOUR_EXPORT_COLUMNS]
    parts.append(row("bad_date", "dteday", f"dteday IS NOT NULL AND NOT coalesce({valid}, false)"))
    for c, (lo, hi) in HOUR_INT_RANGES.items():
        parts.append(row("out_of_range", c, f"{c} IS NOT NULL AND ({c} < {lo} OR {c} > {hi} OR {c} <> floor({c}))"))
    for c in HOUR_UNIT_SHARES:
        parts.append(row("out_of_range", c, f"{c} IS NOT NULL AND ({c} < 0 OR {c} > 1)"))
    for c in HOUR_COUNTS:
        parts.append(row("out_of_range", c, f"{c} IS NOT NULL AND ({c} < 0 OR {c} <> floor({c}))"))
    parts.append(row("bad_total", "cnt", "coalesce(cnt <> casual + registered, false)"))
    day = f"CASE WHEN coalesce({valid}, false) THEN CAST(strptime(dteday, '%Y-%m-%d') AS DATE) END"
    for c, expected in (("yr", f"year({day}) - 2011"), ("mnth", f"month({day})"), ("weekday", f"dayofweek({day})")):
        parts.append(row("calendar", c, f"{day} IS NOT NULL AND {c} IS NOT NULL AND {c} <> {expected}"))
    return f"SELECT DISTINCT * FROM (\n{_union(parts)}\n)"


def _page_violations_sql() -> str:
    def row(rule: str, column: str, cond: str) -> str:
        return f"SELECT urlid, fetched_at, '{rule}' AS rule, '{column}' AS \"column\" FROM site_pages WHERE {cond}"

    parts = [row("bad_label", "label", "label IS NOT NULL AND label NOT IN (0, 1)")]
    parts += [row("bad_flag", c, f"{c} IS NOT NULL AND {c} NOT IN (0, 1)") for c in PAGE_FLAGS]
    parts.append(row("bad_flag", "is_news", "is_news IS NOT NULL AND is_news <> 1"))
    parts += [row("bad_share", c, f"{c} IS NOT NULL AND ({c} < 0 OR {c} > 1)") for c in PAGE_SHARES]
    parts += [row("bad_share", c, f"{c} IS NOT NULL AND {c} <> -1 AND ({c} < 0 OR {c} > 1)")
              for c in PAGE_SHARES_OR_MINUS_ONE]
    for c in PAGE_COUNTS:
        bad = f"({c} < 0 OR {c} <> floor({c}))" if c in PAGE_WHOLE_COUNTS else f"{c} < 0"
        parts.append(row("bad_count", c, f"{c} IS NOT NULL AND {bad}"))
    parts.append(row("missing_category", "alchemy_category", "alchemy_category IS NULL"))
    parts.append(row("score_mismatch", "alchemy_category_score",
                     "(alchemy_category_score IS NULL) <> (alchemy_category IS NOT DISTINCT FROM '?')"))
    parts.append(row("bad_url", "url", "NOT coalesce(regexp_matches(url, '^https?://[^/?#\\s]+'), false)"))
    return f"SELECT DISTINCT * FROM (\n{_union(parts)}\n)"


# Every rule violation of the delivered hourly records, in SQL.
HOUR_VIOLATIONS_SQL = _hour_violations_sql()

# Every rule violation of the delivered page records, in SQL.
PAGE_VIOLATIONS_SQL = _page_violations_sql()
