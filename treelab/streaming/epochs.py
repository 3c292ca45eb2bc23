"""Exactly-once micro-batch output without deleting anything.

A micro-batch writes its rows to a new folder `epoch=<id>-<uuid>` under a table folder;
Spark's _SUCCESS marker says the write finished. When a batch is replayed after a restart,
a finished folder for its epoch already exists and the batch writes nothing, so restarts
never repeat rows; an unfinished folder is simply ignored by readers. Readers take one
finished folder per epoch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from treelab.plans.workspace import list_children, path_exists

PREFIX = "epoch="


def _finished(spark: SparkSession, base: str, only: int | None = None) -> dict[int, str]:
    """Finished folder of every epoch, or of one. Just the folders asked for are looked into."""
    done: dict[int, str] = {}
    for name in list_children(spark, base):
        if not name.startswith(PREFIX):
            continue
        epoch = int(name[len(PREFIX):].split("-", 1)[0])
        if only in (None, epoch) and epoch not in done and path_exists(spark, f"{base}/{name}/_SUCCESS"):
            done[epoch] = f"{base}/{name}"
    return done


def write_epoch(df: DataFrame, base: str, epoch_id: int) -> bool:
    """Write one micro-batch's rows unless this epoch is already written; True if written."""
    spark = df.sparkSession
    if _finished(spark, base, epoch_id):
        return False
    df.write.parquet(f"{base}/{PREFIX}{epoch_id:010d}-{uuid.uuid4().hex}")
    return True


def read_epochs(spark: SparkSession, base: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """All finished epochs of a table folder, or those before one, as one DataFrame (empty with
    `schema` if none)."""
    paths = [p for epoch, p in sorted(_finished(spark, base).items()) if before is None or epoch < before]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
