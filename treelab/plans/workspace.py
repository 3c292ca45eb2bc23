"""Where jobs write their tables, models and stream progress.

Every job writes under the shared folder the cluster names in `spark.checkpoint.dir`, in a
fresh sub-folder per run, so reruns never collide and nothing has to be deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a folder every executor can reach")
    return root.rstrip("/")


_watchers: list[list[str]] = []


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job."""
    path = f"{shared_root(spark)}/treelab/{job}/{uuid.uuid4().hex}"
    for made in _watchers:
        made.append(path)
    return path


@contextmanager
def made_folders() -> Iterator[list[str]]:
    """A list that gathers the folders run_dir names while the block runs."""
    made: list[str] = []
    _watchers.append(made)
    try:
        yield made
    finally:
        _watchers[:] = [one for one in _watchers if one is not made]


def remove_made(spark: SparkSession, made: list[str]) -> None:
    """Remove folders gathered by made_folders, and empty the list."""
    while made:
        fs, path = _fs(spark, made.pop())
        fs.delete(path, True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write df as Parquet and return it read back, which also cuts its lineage."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_split_table(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows carrying a `side` column partitioned by side and return (train, test) read
    back, so each half is read by partition pruning instead of a filter over all rows."""
    df.write.mode("errorifexists").partitionBy("side").parquet(path)
    both = df.sparkSession.read.parquet(path)
    return both.where(both["side"] == "train"), both.where(both["side"] == "test")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def absolute_path(spark: SparkSession, path: str) -> str:
    """The full path of a folder without scheme and host."""
    fs, jpath = _fs(spark, path)
    return fs.makeQualified(jpath).toUri().getPath().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))
