"""Streaming ingest and scoring of the hourly and page feeds.

Sources are folders where delivery files land (Parquet with a fixed schema); each stream
reads them with Structured Streaming, one landing file per micro-batch, and hands every
micro-batch to a function that reduces, parses or scores it and writes it as an epoch
(see epochs.py) or merges it into a current table. Progress lives in a checkpoint folder, so a
stopped stream picks up where it left off. Streams and batches share the same reduction to the
latest row per key, so the streamed result equals the batch one whatever the batch sizes or the
arrival order within equal timestamps.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from treelab.functions.schemas import (
    HOUR_EXPORT_COLUMNS,
    HOUR_FEATURES,
    HOUR_RECORD_COLUMNS,
    PAGE_MODEL_COLUMNS,
    PAGE_NUMERIC,
    PAGE_RECORD_COLUMNS,
)
from treelab.functions.text import is_valid_date
from treelab.operators.current import (
    add_pages,
    current_hour_records,
    current_pages,
    last_fetched,
    latest_per_key,
    merge_hour_records,
    read_current,
)
from treelab.operators.features import zero_filled
from treelab.operators.trees import score_pages
from treelab.sources import hour_lines
from treelab.streaming.epochs import read_epochs, write_epoch

LATE_AFTER_HOURS = 48
PAGE_TEXTS = ["url", "boilerplate", "alchemy_category"]


def run_stream(spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint: str,
               handle: Callable[[DataFrame, int], None], files_per_batch: int = 1) -> None:
    """Process every file in source_dir that this checkpoint has not seen, then stop."""
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# Hourly deliveries


def hour_end(df: DataFrame) -> F.Column:
    """End of a record's hour: trimmed dteday plus hr plus one hour (null when invalid)."""
    day = F.trim(F.col("dteday"))
    start = F.when(F.coalesce(is_valid_date(day), F.lit(False)) & F.col("hr").between(0, 23),
                   F.to_timestamp_ntz(day, F.lit("yyyy-MM-dd")))
    return start + F.make_dt_interval(F.lit(0), (F.col("hr") + 1).cast("int"))


def split_late(batch: DataFrame, hours: int = LATE_AFTER_HOURS) -> tuple[DataFrame, DataFrame]:
    """(on_time, late): late rows arrive more than `hours` after their hour ends, or have no
    valid date or hour."""
    end = hour_end(batch)
    limit = end + F.make_dt_interval(F.lit(0), F.lit(hours))
    late = end.isNull() | (F.col("loaded_at") > limit)
    flagged = batch.withColumn("_late", late)
    return flagged.where(~F.col("_late")).drop("_late"), flagged.where(F.col("_late")).drop("_late")


def ingest_hours_late(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream hourly deliveries: divert late and invalid rows to <out>/late, merge on-time rows
    into the table <out>/current (latest loaded_at per station, day and hour, ties by instant), which is up to date
    after every micro-batch. Merging a batch again after a restart changes nothing."""
    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = batch.select(*HOUR_RECORD_COLUMNS)
        on_time, late = split_late(rows)
        write_epoch(late, f"{out_dir}/late", epoch_id)
        merge_hour_records(spark, on_time, f"{out_dir}/current")

    run_stream(spark, source_dir, schema, f"{out_dir}/checkpoint", handle, files_per_batch)
    return read_current(spark, f"{out_dir}/current", _records_schema(schema, HOUR_RECORD_COLUMNS))


def _records_schema(schema: T.StructType, columns: list[str]) -> T.StructType:
    by_name = {f.name: f for f in schema.fields}
    return T.StructType([by_name[c] for c in columns])


def ingest_hour_files(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream landing files of export lines (file, line_no, line): parse each as the batch
    ingest does, append typed rows to <out>/typed and bad lines to <out>/quarantine. The names of
    ingested files are kept in <out>/files, and a file that lands again is passed over."""
    names = T.StructType([T.StructField("file", T.StringType())])

    def handle(batch: DataFrame, epoch_id: int) -> None:
        seen = read_epochs(spark, f"{out_dir}/files", names, before=epoch_id).distinct()
        new = batch.join(seen, "file", "left_anti").dropDuplicates(["file", "line_no"]).persist()
        classified = hour_lines.classify_lines(new).persist()
        write_epoch(classified.where(F.col("kind") == "good").select("file", "line_no", *HOUR_EXPORT_COLUMNS),
                    f"{out_dir}/typed", epoch_id)
        write_epoch(classified.where(F.col("kind") == "bad").select("file", "line_no", "line", "reason"),
                    f"{out_dir}/quarantine", epoch_id)
        write_epoch(new.select("file").distinct(), f"{out_dir}/files", epoch_id)
        classified.unpersist()
        new.unpersist()

    run_stream(spark, source_dir, schema, f"{out_dir}/checkpoint", handle, files_per_batch)
    typed_schema = T.StructType([T.StructField("file", T.StringType()), T.StructField("line_no", T.LongType())]
                                + list(hour_lines.hour_export_schema().fields))
    return read_epochs(spark, f"{out_dir}/typed", typed_schema)


def score_hours(spark: SparkSession, source_dir: str, schema: T.StructType, model_dir: str,
                out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream hourly deliveries and score each with a saved demand model (loaded once),
    keeping per natural key the prediction of the delivery the merge keeps."""
    model = PipelineModel.load(model_dir)
    cols = ["station_id", "dteday", "hr", "loaded_at", "instant", "cnt"]

    def handle(batch: DataFrame, epoch_id: int) -> None:
        latest = current_hour_records(batch.select(*HOUR_RECORD_COLUMNS))
        keys = [c for c in cols if c != "hr"]
        scored = model.transform(latest.select(*keys, *zero_filled(HOUR_FEATURES)))
        write_epoch(scored.select(*cols, "prediction"), f"{out_dir}/updates", epoch_id)

    run_stream(spark, source_dir, schema, f"{out_dir}/checkpoint", handle, files_per_batch)
    out_schema = T.StructType([T.StructField("station_id", T.LongType()), T.StructField("dteday", T.StringType()),
                               T.StructField("hr", T.DoubleType()), T.StructField("loaded_at", T.TimestampNTZType()),
                               T.StructField("instant", T.LongType()), T.StructField("cnt", T.DoubleType()),
                               T.StructField("prediction", T.DoubleType())])
    updates = read_epochs(spark, f"{out_dir}/updates", out_schema)
    best = latest_per_key(updates, ["station_id", "dteday", "hr"], ["loaded_at", "instant"], updates.columns)
    return best.select("station_id", "dteday", "hr", "loaded_at", "cnt", "prediction")


# Page deliveries


def ingest_pages_dedup(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream page deliveries into the table <out>/current: one row per urlid (greatest fetched_at), up to date after
    every micro-batch.

    Each micro-batch also records how many of its rows were exact repeats (same urlid and
    fetched_at as another row) and how many were older than, or as old as, the urlid's
    current crawl, in <out>/counts. They are written before the batch is merged, so a restart between the two counts
    nothing twice."""
    record_schema = _records_schema(schema, PAGE_RECORD_COLUMNS)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        by_page = batch.groupBy("urlid").agg(F.count("*").alias("n"), F.count_distinct("fetched_at").alias("n_distinct"),
                                             F.max("fetched_at").alias("newest"))
        written = F.col("seen").isNull() | (F.col("newest") > F.col("seen"))
        counts = by_page.join(last_fetched(batch, f"{out_dir}/current"), "urlid", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"), F.coalesce(F.sum(F.col("n") - F.col("n_distinct")), F.lit(0)).alias("n_repeats"),
            F.coalesce(F.sum(F.col("n_distinct") - written.cast("bigint")), F.lit(0)).alias("n_older"))
        write_epoch(counts.select(F.lit(epoch_id).cast("bigint").alias("epoch"), "*"), f"{out_dir}/counts", epoch_id)
        add_pages(spark, batch, f"{out_dir}/current")

    run_stream(spark, source_dir, schema, f"{out_dir}/checkpoint", handle, files_per_batch)
    return read_current(spark, f"{out_dir}/current", record_schema)


def with_text_digests(crawls: DataFrame) -> DataFrame:
    """Page records with every text replaced by its SHA-256 digest, which is equal just where the text is."""
    return crawls.select(*[F.sha2(c, 256).alias(c) if c in PAGE_TEXTS else c for c in PAGE_RECORD_COLUMNS])


def page_changes(crawls: DataFrame, known: DataFrame) -> DataFrame:
    """The crawls that changed their page: urlid, fetched_at, previous_fetched_at and changed, the names of the columns
    that differ from the crawl just before.

    known has each page's last crawl before these. A page's first crawl has no previous_fetched_at and an empty list.
    Rows equal in urlid and fetched_at are one crawl, and crawls older than the known one give no row.
    """
    one_each = latest_per_key(crawls, ["urlid", "fetched_at"], ["fetched_at"], PAGE_RECORD_COLUMNS)
    rows = one_each.withColumn("_known", F.lit(False)).unionByName(known.select(*PAGE_RECORD_COLUMNS, F.lit(True).alias("_known")))
    page = Window.partitionBy("urlid")
    in_time = page.orderBy("fetched_at", F.col("_known").desc())
    content = [c for c in PAGE_RECORD_COLUMNS if c not in ("urlid", "fetched_at")]
    found = rows.withColumns({"_before": F.lag(F.struct("fetched_at", *content)).over(in_time),
                              "_seen": F.max(F.when(F.col("_known"), F.col("fetched_at"))).over(page)})
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col("_before")[c]), F.lit(c)) for c in content]))
    first = F.col("_before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(differing)
    return (found.where(~F.col("_known") & (F.col("_seen").isNull() | (F.col("fetched_at") > F.col("_seen"))))
            .select("urlid", "fetched_at", F.col("_before")["fetched_at"].alias("previous_fetched_at"), changed.alias("changed"))
            .where(F.col("previous_fetched_at").isNull() | (F.size("changed") > 0)))


def follow_page_changes(spark: SparkSession, source_dir: str, schema: T.StructType, out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream page crawls in the order of fetched_at and report those that changed their page, in <out>/changes.

    The last crawl of each page is kept in the table <out>/current. A batch's changes are written before it is merged
    there, and are written once, so a restart at any point repeats and loses none."""
    record_schema = _records_schema(schema, PAGE_RECORD_COLUMNS)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        # Long texts are only moved to be stored; crawls are compared by digests.
        current = with_text_digests(read_current(spark, f"{out_dir}/current", record_schema))
        known = current.join(batch.select("urlid").distinct(), "urlid")
        write_epoch(page_changes(with_text_digests(batch), known), f"{out_dir}/changes", epoch_id)
        add_pages(spark, batch, f"{out_dir}/current")

    run_stream(spark, source_dir, schema, f"{out_dir}/checkpoint", handle, files_per_batch)
    fetched = schema["fetched_at"].dataType
    changes = T.StructType([T.StructField("urlid", schema["urlid"].dataType), T.StructField("fetched_at", fetched),
                            T.StructField("previous_fetched_at", fetched), T.StructField("changed", T.ArrayType(T.StringType()))])
    return read_epochs(spark, f"{out_dir}/changes", changes)


def score_pages_stream(spark: SparkSession, source_dir: str, schema: T.StructType, model_dir: str,
                       out_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Stream page deliveries and score each with a saved page model (loaded once), keeping
    per urlid the scores of its latest crawl."""
    model = PipelineModel.load(model_dir)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        latest = current_pages(batch, PAGE_MODEL_COLUMNS)
        rows = latest.select("urlid", "fetched_at", "alchemy_category", *zero_filled(PAGE_NUMERIC), "label")
        scored = score_pages(model, rows).select("urlid", "fetched_at", "label", "prediction", "probability")
        write_epoch(scored, f"{out_dir}/updates", epoch_id)

    run_stream(spark, source_dir, schema, f"{out_dir}/checkpoint", handle, files_per_batch)
    out_schema = T.StructType([T.StructField("urlid", T.LongType()), T.StructField("fetched_at", T.TimestampNTZType()),
                               T.StructField("label", T.DoubleType()), T.StructField("prediction", T.DoubleType()),
                               T.StructField("probability", T.DoubleType())])
    updates = read_epochs(spark, f"{out_dir}/updates", out_schema)
    return latest_per_key(updates, ["urlid"], ["fetched_at"], updates.columns)
