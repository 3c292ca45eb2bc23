"""Current records: the latest delivery per natural key, and merging deliveries into a table.

The reduction is a grouped `max_by` over a struct of the whole row, ordered by (load time, id).
It is an aggregate, not a window: Spark combines rows on the map side before the shuffle, so a
key delivered many times, or a block of exact copies, shrinks to one row per task before it
moves. Ties in the ordering only happen between exact copies, so any winner is the same row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from treelab.functions.schemas import HOUR_RECORD_COLUMNS, PAGE_RECORD_COLUMNS
from treelab.functions.text import is_valid_date
from treelab.plans.workspace import list_children, path_exists


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest `order` tuple, columns kept in order."""
    columns = list(columns or df.columns)
    rest = [c for c in columns if c not in key] or [order[0]]
    best = F.max_by(F.struct(*[F.col(c) for c in rest]), F.struct(*[F.col(c) for c in order]))
    # The keys come from the grouping itself, so filters on them reach the scan.
    return df.groupBy(*key).agg(best.alias("_row")).select(*[F.col(c) if c in key else F.col("_row")[c].alias(c) for c in columns])


def keyed_hour_records(deliveries: DataFrame) -> DataFrame:
    """Hourly deliveries with dteday trimmed and rows without an hour left out."""
    return (deliveries.select(*HOUR_RECORD_COLUMNS)
            .withColumn("dteday", F.trim("dteday"))
            .where(F.col("hr").isNotNull()))


def current_hour_records(deliveries: DataFrame) -> DataFrame:
    """Latest delivery per (station_id, trimmed dteday, hr); ties go to the greater instant."""
    return latest_per_key(keyed_hour_records(deliveries), ["station_id", "dteday", "hr"],
                          ["loaded_at", "instant"], HOUR_RECORD_COLUMNS)


def current_pages(deliveries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Latest crawl per urlid, with all 28 columns as delivered or just `columns`.

    Rows equal in (urlid, fetched_at) are copies, so reducing a projection gives the same
    rows as projecting the reduction; jobs that need no page text pass a narrower list and
    the large text columns are never read or shuffled.
    """
    cols = list(columns or PAGE_RECORD_COLUMNS)
    cols += [c for c in ("urlid", "fetched_at") if c not in cols]
    return latest_per_key(deliveries.select(*cols), ["urlid"], ["fetched_at"], cols)


VERSION_PREFIX = "version="
BUCKET_PREFIX = "bucket="
#: Pages that a bucket holds on average before the table is dealt into twice as many.
PAGES_PER_BUCKET = 2_000_000


def _versions(spark: SparkSession, table_path: str) -> list[str]:
    return [name for name in list_children(spark, table_path) if name.startswith(VERSION_PREFIX)]


def _layout(bucket: str) -> int:
    return int(bucket.partition(".")[0])


def current_buckets(spark: SparkSession, table_path: str) -> dict[str, str]:
    """Newest folder of each bucket of a merged table, by the bucket's name "<layout>.<part>".

    Versions that were not finished don't count, nor do buckets of a layout that a greater one has replaced.
    """
    found: dict[str, str] = {}
    for version in _versions(spark, table_path):
        if path_exists(spark, f"{table_path}/{version}/_SUCCESS"):
            for name in list_children(spark, f"{table_path}/{version}"):
                if name.startswith(BUCKET_PREFIX):
                    found[name.removeprefix(BUCKET_PREFIX)] = f"{table_path}/{version}/{name}"
    newest = max(map(_layout, found), default=0)
    return {bucket: path for bucket, path in found.items() if _layout(bucket) == newest}


def read_current(spark: SparkSession, table_path: str, schema: StructType) -> DataFrame:
    """All rows of a merged table; none, if nothing was merged into it yet."""
    parts = added_parts(spark, table_path)
    if parts:
        rows = spark.read.schema(StructType([*schema.fields, StructField("replaces", schema["fetched_at"].dataType)])).parquet(*parts)
        replaced = rows.where(F.col("replaces").isNotNull()).select("urlid", F.col("replaces").alias("fetched_at"))
        if replaced.count() <= LOOKED_UP_ROWS:
            replaced = F.broadcast(replaced)
        return rows.join(replaced, ["urlid", "fetched_at"], "left_anti").select(*schema.names)
    now = current_buckets(spark, table_path)
    return spark.read.schema(schema).parquet(*now.values()) if now else spark.createDataFrame([], schema)


def merge_into_table(spark: SparkSession, batch: DataFrame, table_path: str, layout: int, part: Column,
                     reduce_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge a batch of deliveries into a persistent current table and return the new table.

    The table is kept in buckets, one per value of `part`, which depends on the natural key only. A merge reads the
    buckets that the batch touches, reduces them with the batch, and writes just those as the next version. A new
    layout, which has to be greater than the one before, rewrites all of them. Readers take the newest finished
    version of each bucket, so a merge that stopped halfway changes nothing and the next one goes on. The reduction
    is idempotent and order-free: merging deliveries twice, or in any batching, gives the same table.
    """
    bucket = F.concat_ws(".", F.lit(layout), part)
    before = current_buckets(spark, table_path)
    old = list(before.values())
    if any(_layout(name) == layout for name in before):
        touched = {r["bucket"] for r in batch.select(bucket.alias("bucket")).distinct().collect()}  # names of buckets only
        old = [path for name, path in before.items() if name in touched]
    merged = spark.read.schema(batch.schema).parquet(*old).unionByName(batch) if old else batch
    number = 1 + max((int(v.removeprefix(VERSION_PREFIX)) for v in _versions(spark, table_path)), default=0)
    # Rebalancing writes a small bucket as one file and spreads a large one over several tasks.
    reduced = reduce_fn(merged).withColumn("bucket", bucket).hint("rebalance", "bucket")
    reduced.write.partitionBy("bucket").parquet(f"{table_path}/{VERSION_PREFIX}{number:06d}")
    return read_current(spark, table_path, batch.schema)


def merge_hour_records(spark: SparkSession, deliveries: DataFrame, table_path: str) -> DataFrame:
    """Merge into a table with one bucket per month, since a delivery holds few months. Days that are no valid date
    share one."""
    month = F.when(is_valid_date(F.col("dteday")), F.substring("dteday", 1, 7)).otherwise("other")
    return merge_into_table(spark, keyed_hour_records(deliveries), table_path, 1, month, current_hour_records)


def _part_of_urlid(layout: int) -> Column:
    return F.pmod(F.xxhash64("urlid"), F.lit(layout)).cast("string")


def merge_pages(spark: SparkSession, deliveries: DataFrame, table_path: str) -> DataFrame:
    """Merge into a table with buckets by a hash of urlid, as many as its size calls for."""
    batch = deliveries.select(*PAGE_RECORD_COLUMNS)
    layout = max(map(_layout, current_buckets(spark, table_path)), default=1)
    n_rows = read_current(spark, table_path, batch.schema).count() + batch.count()
    while n_rows > layout * PAGES_PER_BUCKET:
        layout *= 2
    return merge_into_table(spark, batch, table_path, layout, _part_of_urlid(layout), current_pages)


ADDED_PREFIX = "added="
#: Replaced rows that readers look up in memory. More of them are joined like any table.
LOOKED_UP_ROWS = 1_000_000


def added_parts(spark: SparkSession, table_path: str) -> list[str]:
    """Folders that make up a table written by add_pages: the finished ones since it was last written as a whole."""
    done = [name for name in list_children(spark, table_path)
            if name.startswith(ADDED_PREFIX) and path_exists(spark, f"{table_path}/{name}/_SUCCESS")]
    newest = max((name.partition(".")[0] for name in done), default="")
    return [f"{table_path}/{name}" for name in done if name.partition(".")[0] == newest]


def last_fetched(deliveries: DataFrame, table_path: str) -> DataFrame:
    """(urlid, seen): when the crawl that a table written by add_pages holds of each page was fetched."""
    parts = added_parts(deliveries.sparkSession, table_path)
    keys = deliveries.select("urlid", "fetched_at")
    stored = deliveries.sparkSession.read.schema(keys.schema).parquet(*parts) if parts else keys.where(F.lit(False))
    return stored.groupBy("urlid").agg(F.max("fetched_at").alias("seen"))


def add_pages(spark: SparkSession, deliveries: DataFrame, table_path: str) -> None:
    """Merge into a table that takes many small deliveries, such as a stream's.

    Only crawls newer than their page's current one are written, each with the time of the crawl it replaces, which
    readers then leave out. Nothing else is rewritten until more than half of the stored rows are replaced ones. So
    what is written grows with the deliveries, not with their number times the table. Merging deliveries twice, or
    going on after a merge that stopped halfway, gives the same table.
    """
    rows = deliveries.select(*PAGE_RECORD_COLUMNS)
    names = [name.removeprefix(ADDED_PREFIX) for name in list_children(spark, table_path) if name.startswith(ADDED_PREFIX)]
    whole, number = map(int, max(names, default="000000.000000").split("."))
    parts = added_parts(spark, table_path)
    if parts:
        stored = spark.read.parquet(*parts).agg(F.count("*").alias("n"), F.count("replaces").alias("replaced")).first()
        if 2 * stored["replaced"] > stored["n"]:
            whole, number = whole + 1, 0
            now = read_current(spark, table_path, rows.schema)
            now = now.withColumn("replaces", F.lit(None).cast(rows.schema["fetched_at"].dataType))
            now.write.parquet(f"{table_path}/{ADDED_PREFIX}{whole:06d}.{number:06d}")
    seen = last_fetched(rows, table_path).withColumnRenamed("seen", "replaces")
    new = current_pages(rows).join(seen, "urlid", "left").where(F.col("replaces").isNull() | (F.col("fetched_at") > F.col("replaces")))
    new.write.parquet(f"{table_path}/{ADDED_PREFIX}{whole:06d}.{number + 1:06d}")


# The current hourly records in SQL: latest loaded_at per (station_id, trimmed dteday, hr),
# ties by greater instant, rows without an hour left out.
CURRENT_HOUR_RECORDS_SQL = """
SELECT instant, dteday, season, yr, mnth, hr, holiday, weekday, workingday, weathersit, temp, atemp,
       hum, windspeed, casual, registered, cnt, station_id, loaded_at
FROM (
    SELECT * REPLACE (trim(dteday) AS dteday),
           row_number() OVER (PARTITION BY station_id, trim(dteday), hr
                              ORDER BY loaded_at DESC, instant DESC) AS rn
    FROM bike_hours WHERE hr IS NOT NULL
) WHERE rn = 1
"""

# The current pages in SQL: the crawl with the greatest fetched_at per urlid.
CURRENT_PAGES_SQL = """
SELECT url, urlid, boilerplate, alchemy_category, alchemy_category_score, avglinksize,
       commonlinkratio_1, commonlinkratio_2, commonlinkratio_3, commonlinkratio_4, compression_ratio,
       embed_ratio, framebased, frame_tag_ratio, has_domain_link, html_ratio, image_ratio, is_news,
       lengthy_link_domain, linkwordscore, news_front_page, non_markup_alphanum_characters,
       number_of_links, numwords_in_url, parametrized_link_ratio, spelling_errors_ratio, label, fetched_at
FROM (
    SELECT *, row_number() OVER (PARTITION BY urlid ORDER BY fetched_at DESC) AS rn FROM site_pages
) WHERE rn = 1
"""
