"""Turn a table of raw documents into training shards.

Each stage takes (spark, docs, folder) and returns a table that has to be written and read back before
the next one starts, so a lost machine costs one stage at most. When a stage starts, it removes the working tables
of the one before. All but the last return the columns of documents.

Every stage takes an empty table, nulls in any column and repeated rows; what becomes of them is said at each stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from treelab.llm.decontaminate import decontaminate
from treelab.llm.mixing import mixed_documents
from treelab.llm.near_duplicates import drop_near_duplicates
from treelab.llm.quality import drop_outliers
from treelab.llm.sharding import shard_documents
from treelab.plans.workspace import made_folders, remove_made, run_dir, write_table

_working_tables: list[str] = []


def _stage(spark: SparkSession, work: Callable[[], DataFrame]) -> DataFrame:
    """Do a stage's work, after removing the working tables of the stage before, whose result is written."""
    remove_made(spark, _working_tables)
    with made_folders() as made:
        result = work()
    _working_tables.extend(made)
    return result


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the plain rules or are outliers of their language and source. A null text has no
    words and fails; a null language or source is a group of its own."""
    return _stage(spark, lambda: drop_outliers(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Repeated rows are near duplicates; rows with a null or shared
    doc_id but different texts are not."""
    return _stage(spark, lambda: drop_near_duplicates(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a passage of <folder>/benchmark.parquet. Null texts contain none."""
    return _stage(spark, lambda: decontaminate(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words. A null source is a source of its own, and
    texts without words are never taken."""
    return _stage(spark, lambda: mixed_documents(docs))


def deal_into_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and its slot there. Repeated rows each get a slot, in one shard if it has room."""
    return _stage(spark, lambda: shard_documents(docs))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", deal_into_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over <folder>/documents.parquet."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    scratch = run_dir(spark, "corpus_pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, folder), f"{scratch}/{k}")
    return docs
