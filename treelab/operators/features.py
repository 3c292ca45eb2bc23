"""Feature tables: hourly feature lists, category dictionaries, one-hot lists, assembled page rows.

Dictionaries are built with a grouped count (map-side combined, so a hot category costs one
partial row per task) and then numbered with a window over the small dictionary itself. The
lookup back onto the rows is an ordinary join, which adaptive execution turns into a
broadcast because the dictionary is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from treelab.functions.schemas import HOUR_FEATURES, HOUR_LABEL, PAGE_NUMERIC
from treelab.operators.current import CURRENT_PAGES_SQL


def zero_filled(columns: list[str]) -> list[Column]:
    """The columns with null read as 0.0, under their own names."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns]


def known_count(current: DataFrame) -> DataFrame:
    """Current hourly records whose count is known, with null features read as 0.0."""
    others = [c for c in current.columns if c not in HOUR_FEATURES]
    return current.where(F.col(HOUR_LABEL).isNotNull()).select(*others, *zero_filled(HOUR_FEATURES))


def hour_feature_table(current: DataFrame) -> DataFrame:
    """instant, station_id, the 11 features as one ordered list, and cnt."""
    rows = known_count(current)
    return rows.select("instant", "station_id", F.array(*[F.col(c) for c in HOUR_FEATURES]).alias("features"),
                       HOUR_LABEL)


def long_features(df: DataFrame, array_col: str, names: list[str], keep: list[str]) -> DataFrame:
    """One row per (row, feature slot): slot, feature name and value, plus the `keep` columns."""
    name_arr = F.array(*[F.lit(n) for n in names])
    return (df.select(*keep, F.posexplode(array_col).alias("slot", "value"))
            .withColumn("feature", F.element_at(name_arr, F.col("slot") + 1))
            .withColumn("slot", F.col("slot").cast("int")))


def judged_pages(current: DataFrame) -> DataFrame:
    """Current pages with label 0 or 1."""
    return current.where(F.col("label").isin(0.0, 1.0))


def category_dictionary(df: DataFrame, column: str = "alchemy_category") -> DataFrame:
    """(category, id, n_rows): ids 0 to K-1 in ascending text order; nulls left out."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("category")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    # The dictionary holds one row per distinct category, so the window runs over K rows.
    order = Window.orderBy(F.col("category").cast("binary"))
    return counts.select("category", (F.row_number().over(order) - 1).cast("int").alias("id"), "n_rows")


def frequency_index(df: DataFrame, column: str = "alchemy_category") -> DataFrame:
    """(category, n_pages, index): index 0 for the most frequent, ties by ascending text."""
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("category")).agg(
        F.count(F.lit(1)).alias("n_pages"))
    order = Window.orderBy(F.col("n_pages").desc(), F.col("category").cast("binary"))
    return counts.select("category", "n_pages", (F.row_number().over(order) - 1).cast("int").alias("index"))


def page_host(url: Column) -> Column:
    """The part of a url between :// and the next /, ?, # or its end, in lower case; null where there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, "://([^/?#]*)", 1)), F.lit(""))


def frequent_hosts(pages: DataFrame, least_share: float = 0.001) -> DataFrame:
    """(host, n_pages, host_index) for every host with at least that share of all pages, the most frequent first.

    A model gives all other hosts, and pages without one, one more index. Pages are counted per host before they move, so a
    host with very many pages costs one row per task, and at most 1 / least_share hosts are numbered.
    """
    counts = pages.groupBy(page_host(F.col("url")).alias("host")).agg(F.count(F.lit(1)).alias("n_pages"))
    total = pages.agg(F.count(F.lit(1)).alias("_total"))
    # total is a single row.
    often = counts.crossJoin(F.broadcast(total)).where(F.col("host").isNotNull() & (F.col("n_pages") >= F.col("_total") * least_share))
    order = Window.orderBy(F.col("n_pages").desc(), F.col("host").cast("binary"))
    return often.select("host", "n_pages", (F.row_number().over(order) - 1).cast("int").alias("host_index"))


def onehot(index: Column, size: Column | int) -> Column:
    """Dense list of `size` doubles with 1.0 at `index` (all zeros for a null index)."""
    size_col = F.lit(size) if isinstance(size, int) else size
    return F.transform(F.sequence(F.lit(0), size_col - 1),
                       lambda i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0)))


def with_category_id(df: DataFrame, dictionary: DataFrame, column: str = "alchemy_category") -> DataFrame:
    """df with category_id from the dictionary (null for null or unknown categories)."""
    lookup = dictionary.select(F.col("category").alias("_cat"), F.col("id").alias("category_id"))
    return df.join(lookup, df[column] == lookup["_cat"], "left").drop("_cat")


def category_onehot(current: DataFrame, dictionary: DataFrame) -> DataFrame:
    """urlid, category_id and the length-K one-hot list of each current page."""
    k = dictionary.agg(F.count(F.lit(1)).alias("k"))
    rows = with_category_id(current, dictionary).crossJoin(F.broadcast(k))
    return rows.select("urlid", "category_id", onehot(F.col("category_id"), F.col("k")).alias("onehot"))


def assembled_page_features(judged: DataFrame, dictionary: DataFrame) -> DataFrame:
    """urlid, features (K one-hot entries in dictionary order, then the 22 measures, null as
    0.0) and label for judged pages."""
    k = dictionary.agg(F.count(F.lit(1)).alias("k"))
    rows = with_category_id(judged, dictionary).crossJoin(F.broadcast(k))
    numbers = [F.coalesce(F.col(c), F.lit(0.0)) for c in PAGE_NUMERIC]
    features = F.concat(onehot(F.col("category_id"), F.col("k")), F.array(*numbers))
    return rows.select("urlid", features.alias("features"), "label")


def category_label_rates(judged: DataFrame, column: str = "alchemy_category") -> DataFrame:
    """Per category (null forms its own row): n, positives, rate = positives / n and the
    share of all rows."""
    counts = judged.groupBy(F.col(column).alias("category")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(F.col("label") == 1.0, 1).otherwise(0)).cast("bigint").alias("positives"))
    total = counts.agg(F.sum("n").alias("_total"))
    # total is a single row.
    return counts.crossJoin(F.broadcast(total)).select(
        "category", "n", "positives", (F.col("positives") / F.col("n")).alias("rate"),
        (F.col("n") / F.col("_total")).alias("share"))


def index_with_unseen(train: DataFrame, test: DataFrame, column: str = "alchemy_category") -> DataFrame:
    """Frequency index fitted on train pages, applied to test pages: urlid, category, index
    (K for a null category or one not seen in train) and a one-hot list of K + 1 slots."""
    index = frequency_index(train, column)
    k = index.agg(F.count(F.lit(1)).alias("k"))
    lookup = index.select(F.col("category").alias("_c"), F.col("index").alias("_i"))
    rows = test.join(lookup, test[column] == lookup["_c"], "left").crossJoin(F.broadcast(k))
    idx = F.coalesce(F.col("_i"), F.col("k")).cast("int")
    return rows.select("urlid", F.col(column).alias("category"), idx.alias("index"),
                       onehot(idx, F.col("k") + 1).alias("onehot"))


def _judged_pages_sql() -> str:
    return f"judged AS (SELECT * FROM ({CURRENT_PAGES_SQL}) WHERE label IN (0, 1))"


# The category dictionary in SQL: ids in ascending text order over all rows.
CATEGORY_DICTIONARY_SQL = """
SELECT category, CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS id, n_rows
FROM (SELECT alchemy_category AS category, count(*) AS n_rows
      FROM site_pages WHERE alchemy_category IS NOT NULL GROUP BY 1)
"""

# The frequency index of categories among current judged pages, in SQL.
FREQUENCY_INDEX_SQL = f"""
WITH {_judged_pages_sql()}
SELECT category, n_pages, CAST(row_number() OVER (ORDER BY n_pages DESC, category) - 1 AS INTEGER) AS "index"
FROM (SELECT alchemy_category AS category, count(*) AS n_pages
      FROM judged WHERE alchemy_category IS NOT NULL GROUP BY 1)
"""

# Share of lasting pages per category among current judged pages, in SQL.
CATEGORY_LABEL_RATES_SQL = f"""
WITH {_judged_pages_sql()}
SELECT category, n, positives, CAST(positives AS DOUBLE) / n AS rate, CAST(n AS DOUBLE) / sum(n) OVER () AS share
FROM (SELECT alchemy_category AS category, count(*) AS n,
             CAST(sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives
      FROM judged GROUP BY 1)
"""

# Hosts with at least 0.1% of all current pages, in SQL.
FREQUENT_HOSTS_SQL = f"""
WITH pages AS (SELECT nullif(lower(regexp_extract(url, '://([^/?#]*)', 1)), '') AS host FROM ({CURRENT_PAGES_SQL})),
counts AS (SELECT host, count(*) AS n_pages FROM pages WHERE host IS NOT NULL GROUP BY host)
SELECT host, n_pages, CAST(row_number() OVER (ORDER BY n_pages DESC, host) - 1 AS INTEGER) AS host_index
FROM counts WHERE n_pages >= 0.001 * (SELECT count(*) FROM pages)
"""
