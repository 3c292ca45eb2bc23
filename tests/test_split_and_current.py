"""Keyed split and current-record merges."""

from __future__ import annotations

from pyspark.sql import functions as F

from treelab.functions.split import split_rows, split_side
from treelab.operators import current
from treelab.operators.current import (
    current_buckets,
    current_hour_records,
    current_pages,
    merge_hour_records,
    merge_pages,
    read_current,
)
from treelab.plans.workspace import list_children


def test_split_is_stable_across_partitionings(spark):
    ids = spark.range(0, 20000).withColumnRenamed("id", "instant")
    a = ids.repartition(2).select("instant", split_side(42, ["instant"]).alias("side"))
    b = ids.repartition(5).select("instant", split_side(42, ["instant"]).alias("side"))
    assert a.exceptAll(b).count() == 0
    share = a.where(F.col("side") == "test").count() / 20000
    assert abs(share - 0.3) < 0.01
    other = ids.select("instant", split_side(7, ["instant"]).alias("side"))
    assert other.exceptAll(a).count() > 0


def test_rows_without_a_key_draw_one_by_one(spark):
    rows = spark.range(25_000).selectExpr("1.5D as x", "cast(null as string) as y").union(spark.sql("select 2.5D, 'b'"))
    a, b = split_rows(rows, 42), split_rows(rows.repartition(7), 42)
    assert a.drop("side").exceptAll(rows).count() == 0 and rows.exceptAll(a.drop("side")).count() == 0
    assert a.exceptAll(b).count() == 0 and a.exceptAll(split_rows(rows, 7)).count() > 0
    assert abs(a.where("side = 'test'").count() / 25_001 - 0.3) < 0.02
    assert split_rows(rows.limit(0), 42).count() == 0


def _brute_current(rows):
    best = {}
    for r in rows:
        if r["hr"] is None:
            continue
        key = (r["station_id"], r["dteday"].strip(), r["hr"])
        rank = (r["loaded_at"], r["instant"])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return best


def test_current_hours_match_brute_force(spark, odd_dir):
    hours = spark.read.parquet(f"{odd_dir}/bike_hours.parquet")
    got = {(r["station_id"], r["dteday"], r["hr"]): r["instant"] for r in current_hour_records(hours).collect()}
    want = {k: v[1]["instant"] for k, v in _brute_current(hours.collect()).items()}
    assert got == want


def test_merge_is_idempotent_and_order_free(spark, odd_dir, scratch_dir):
    hours = spark.read.parquet(f"{odd_dir}/bike_hours.parquet")
    whole = merge_hour_records(spark, hours, f"{scratch_dir}/whole")
    again = merge_hour_records(spark, hours, f"{scratch_dir}/whole")
    assert whole.count() == again.count() and whole.exceptAll(again).count() == 0
    late_first = hours.where(F.col("loaded_at") >= "2012-01-01")
    early = hours.where((F.col("loaded_at") < "2012-01-01") | F.col("loaded_at").isNull())
    merge_hour_records(spark, late_first, f"{scratch_dir}/batches")
    batched = merge_hour_records(spark, early, f"{scratch_dir}/batches")
    assert batched.exceptAll(whole).count() == 0 and whole.exceptAll(batched).count() == 0


def test_pages_one_row_per_urlid(spark, odd_dir, scratch_dir):
    site = spark.read.parquet(f"{odd_dir}/site_pages.parquet")
    latest_pages = current_pages(site)
    assert latest_pages.count() == site.select("urlid").distinct().count()
    latest = site.groupBy("urlid").agg(F.max("fetched_at").alias("m"))
    assert latest_pages.join(latest, "urlid").where(F.col("fetched_at") != F.col("m")).count() == 0
    merged = merge_pages(spark, site, f"{scratch_dir}/pages")
    assert merged.exceptAll(latest_pages).count() == 0


def test_merge_goes_on_after_a_halfway_write_and_rewrites_only_touched_buckets(spark, odd_dir, scratch_dir):
    table = f"{scratch_dir}/hours"
    hours = spark.read.parquet(f"{odd_dir}/bike_hours.parquet")
    whole = merge_hour_records(spark, hours, table)
    before = current_buckets(spark, table)
    # A version without Spark's _SUCCESS marker, as a merge that was stopped leaves it; made up for the test.
    spark.createDataFrame([(1,)], "x int").write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table}/version=000002/bucket=0")
    one = hours.where(F.col("hr").isNotNull()).limit(1)
    again = merge_hour_records(spark, one, table)
    after = current_buckets(spark, table)
    assert again.exceptAll(whole).count() == 0 and whole.exceptAll(again).count() == 0
    assert sum(before[b] != after[b] for b in after) == 1


def test_a_delivery_of_one_month_rewrites_only_that_month(spark, small_dir, scratch_dir):
    hours = spark.read.parquet(f"{small_dir}/bike_hours.parquet")
    merge_hour_records(spark, hours, f"{scratch_dir}/hours")
    before = current_buckets(spark, f"{scratch_dir}/hours")
    month = hours.where(F.trim("dteday").like("2012-03-%"))
    assert month.count() > 0 and len(before) > 12
    merge_hour_records(spark, month, f"{scratch_dir}/hours")
    after = current_buckets(spark, f"{scratch_dir}/hours")
    assert {name for name in after if after[name] != before.get(name)} == {"1.2012-03"}
    assert all(sum(f.endswith(".parquet") for f in list_children(spark, path)) == 1 for path in after.values())


def test_pages_are_dealt_into_more_buckets_as_their_table_grows(spark, odd_dir, scratch_dir, monkeypatch):
    site = spark.read.parquet(f"{odd_dir}/site_pages.parquet")
    middle = site.agg(F.expr("percentile_approx(urlid, 0.1)")).first()[0]
    monkeypatch.setattr(current, "PAGES_PER_BUCKET", site.count() // 3)
    merge_pages(spark, site.where(F.col("urlid") < middle), f"{scratch_dir}/pages")
    assert set(current_buckets(spark, f"{scratch_dir}/pages")) == {"1.0"}
    merged = merge_pages(spark, site.where(F.col("urlid") >= middle), f"{scratch_dir}/pages")
    assert set(current_buckets(spark, f"{scratch_dir}/pages")) == {f"4.{k}" for k in range(4)}
    whole = current_pages(site)
    assert merged.exceptAll(whole).count() == 0 and whole.exceptAll(merged).count() == 0
    assert read_current(spark, f"{scratch_dir}/none", site.schema).count() == 0


def test_added_pages_replace_older_ones(spark, odd_dir, scratch_dir, monkeypatch):
    site = spark.read.parquet(f"{odd_dir}/site_pages.parquet")
    table = f"{scratch_dir}/pages"
    # Every page is fetched again three times, which is made up for the test, so replaced rows soon outnumber the others.
    crawls = [site.withColumn("fetched_at", F.col("fetched_at") + F.make_dt_interval(F.lit(1000 * k))) for k in (0, 2, 1, 3, 4)]
    parts = []
    for k, delivery in enumerate(crawls):
        monkeypatch.setattr(current, "LOOKED_UP_ROWS", 0 if k % 2 else 1_000_000)
        current.add_pages(spark, delivery, table)
        current.add_pages(spark, delivery, table)
        whole, found = current_pages(crawls[1 if k == 2 else k]), read_current(spark, table, site.schema)
        assert found.exceptAll(whole).count() == 0 and whole.exceptAll(found).count() == 0
        parts.append(current.added_parts(spark, table))
    assert set(parts[0]) < set(parts[1]) and not set(parts[0]) & set(parts[-1])
