"""Streams over landing files, against the batch jobs and plain Python."""

from __future__ import annotations

from pyspark.sql import functions as F

from treelab.functions.schemas import PAGE_RECORD_COLUMNS
from treelab.operators.current import current_hour_records, current_pages, read_current
from treelab.streaming.feeds import follow_page_changes, ingest_hours_late, ingest_pages_dedup, split_late


def _land(df, time, folder, parts=3):
    """One landing file per span of time, oldest first."""
    df.repartitionByRange(parts, time).write.parquet(folder)


def test_page_stream_keeps_its_table_and_counts_what_it_drops(spark, odd_dir, scratch_dir):
    site = spark.read.parquet(f"{odd_dir}/site_pages.parquet")
    _land(site, "fetched_at", f"{scratch_dir}/landing")
    out = f"{scratch_dir}/out"
    found = ingest_pages_dedup(spark, f"{scratch_dir}/landing", site.schema, out)
    whole = current_pages(site)
    assert found.exceptAll(whole).count() == 0 and whole.exceptAll(found).count() == 0
    assert read_current(spark, f"{out}/current", found.schema).exceptAll(whole).count() == 0

    # Whatever the order of the batches, a row is either a repeat in its batch, older than what its table
    # holds after the batch, or written to the table.
    counts = spark.read.parquet(f"{out}/counts/*").orderBy("epoch").collect()
    files = {}
    for r in spark.read.parquet(f"{scratch_dir}/landing").select("urlid", "fetched_at", F.input_file_name().alias("file")).collect():
        files.setdefault(r["file"], []).append((r["urlid"], r["fetched_at"]))
    assert sorted((c["n_rows"], c["n_repeats"]) for c in counts) == sorted((len(rows), len(rows) - len(set(rows))) for rows in files.values())
    n_written = sum(c["n_rows"] - c["n_repeats"] - c["n_older"] for c in counts)
    assert whole.count() <= n_written <= sum(len({urlid for urlid, _ in rows}) for rows in files.values())

    ingest_pages_dedup(spark, f"{scratch_dir}/landing", site.schema, out)
    assert spark.read.parquet(f"{out}/counts/*").count() == len(counts)


def test_page_stream_stores_a_crawl_once(spark, odd_dir, scratch_dir):
    site = spark.read.parquet(f"{odd_dir}/site_pages.parquet")
    _land(site, "fetched_at", f"{scratch_dir}/landing", 6)
    out = f"{scratch_dir}/out"
    ingest_pages_dedup(spark, f"{scratch_dir}/landing", site.schema, out)
    stored = spark.read.option("recursiveFileLookup", True).schema(site.schema).parquet(f"{out}/current")
    assert stored.count() == stored.select("urlid", "fetched_at").distinct().count()


def test_hour_stream_merges_on_time_rows_only(spark, odd_dir, scratch_dir):
    hours = spark.read.parquet(f"{odd_dir}/bike_hours.parquet")
    _land(hours, "loaded_at", f"{scratch_dir}/landing")
    found = ingest_hours_late(spark, f"{scratch_dir}/landing", hours.schema, f"{scratch_dir}/out")
    on_time, late = split_late(hours)
    whole = current_hour_records(on_time)
    assert found.exceptAll(whole).count() == 0 and whole.exceptAll(found).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/out/late/*").count() == late.count() > 0


def test_page_changes_equal_a_walk_over_all_crawls(spark, odd_dir, scratch_dir):
    site = spark.read.parquet(f"{odd_dir}/site_pages.parquet")
    # Crawls made up for the test: one page fetched five times, with copies, an unchanged crawl and two changes.
    one = site.orderBy("urlid", "fetched_at").limit(1).withColumns({"urlid": F.lit(-1).cast("bigint"), "boilerplate": F.lit("x")})
    later = lambda days: one.withColumn("fetched_at", F.col("fetched_at") + F.make_dt_interval(F.lit(days)))
    extra = (one.union(one).union(later(900)).union(later(901).withColumn("boilerplate", F.lit("X")))
             .union(later(902).withColumns({"boilerplate": F.lit("X"), "url": F.lit("u"), "label": F.lit(None).cast("double")})))
    crawls = site.select(*one.columns).union(extra)
    # Ties in time land in one file. Only the order of files by age matters, which their times of writing keep.
    _land(crawls, "fetched_at", f"{scratch_dir}/unordered", 4)
    for k, path in enumerate(r["f"] for r in spark.read.parquet(f"{scratch_dir}/unordered").groupBy(F.input_file_name().alias("f")).agg(
            F.min("fetched_at").alias("t")).orderBy("t").collect()):
        spark.read.parquet(path).coalesce(1).write.parquet(f"{scratch_dir}/landing/{k}")
    run = lambda: follow_page_changes(spark, f"{scratch_dir}/landing/*", crawls.schema, f"{scratch_dir}/out")
    found = {(r["urlid"], r["fetched_at"]): (r["previous_fetched_at"], r["changed"]) for r in run().collect()}

    want, last = {}, {}
    for r in sorted({(r["urlid"], r["fetched_at"]): r for r in crawls.collect()}.values(), key=lambda r: r["fetched_at"]):
        before = last.get(r["urlid"])
        changed = [c for c in PAGE_RECORD_COLUMNS if before and c != "fetched_at" and r[c] != before[c]]
        if before is None or changed:
            want[r["urlid"], r["fetched_at"]] = (before and before["fetched_at"], changed)
        last[r["urlid"]] = r
    assert found == want and sorted(c for (u, _), (_, c) in found.items() if u == -1) == [[], ["boilerplate"], ["url", "label"]]
    assert run().count() == len(want)
    stored = spark.read.option("recursiveFileLookup", True).schema(crawls.schema).parquet(f"{scratch_dir}/out/current")
    assert stored.count() == stored.select("urlid", "fetched_at").distinct().count()
