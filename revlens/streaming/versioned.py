"""Batch-versioned tables: one folder per micro-batch id.

A micro-batch writes its rows to a new folder
``<root>/batch=<id>/attempt=<time-id>``; nothing is ever overwritten or
deleted.  Only committed attempts (those with Spark's ``_SUCCESS`` marker)
count, and per batch id the newest one wins, so re-running a batch after a
failure supersedes what the failed attempt wrote.  Readers take the batches
up to an id, which makes every batch's view of the past exactly the
committed history.  Folders are found by listing, so an empty snapshot is
still a snapshot.  A batch looks for its predecessor's snapshot and its own
rows by name, so what it lists does not grow with the number of batches.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FINAL_BATCH = 2_000_000_000


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


class BatchTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        (df.select(*self.schema.fieldNames()).write.mode("errorifexists")
         .parquet(f"{self.root}/batch={batch_id}/attempt={attempt}"))

    def committed_attempt(self, batch_id: int) -> dict[int, str]:
        """``batch_id`` -> folder of its newest committed attempt; empty if it has none."""
        folder, fs = _fs(self.spark, f"{self.root}/batch={batch_id}")
        if not fs.exists(folder):
            return {}
        attempts = sorted(
            a.getPath().getName() for a in fs.listStatus(folder)
            if a.isDirectory() and a.getPath().getName().startswith("attempt=")
            and fs.exists(a.getPath().suffix("/_SUCCESS"))
        )
        return {batch_id: f"{self.root}/batch={batch_id}/{attempts[-1]}"} if attempts else {}

    def committed(self) -> dict[int, str]:
        """Batch id -> folder of its newest committed attempt."""
        root, fs = _fs(self.spark, self.root)
        if not fs.exists(root):
            return {}
        names = [b.getPath().getName() for b in fs.listStatus(root) if b.isDirectory()]
        found = [self.committed_attempt(int(name[len("batch="):])) for name in names if name.startswith("batch=")]
        return {batch_id: folder for one in found for batch_id, folder in one.items()}

    def _newest(self, before: int | None) -> dict[int, str]:
        """The newest committed batch below ``before``; a stream numbers its batches one by one, so mostly the one before."""
        if before is not None and (previous := self.committed_attempt(before - 1)):
            return previous
        if before == 0:
            return {}
        folders = {i: f for i, f in self.committed().items() if before is None or i < before}
        return {max(folders): folders[max(folders)]} if folders else {}

    def _load(self, ids: list[int], folders: dict[int, str]) -> DataFrame:
        full = T.StructType(self.schema.fields + [T.StructField("batch", T.LongType(), True)])
        if not ids:
            return self.spark.createDataFrame([], full)
        paths = [folders[i] for i in ids]
        df = self.spark.read.schema(self.schema).parquet(*paths)
        return df.withColumn("batch", F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(\d+)/", 1).cast("long"))

    def read(self, upto: int | None = None, before: int | None = None) -> DataFrame:
        """Rows of the newest committed attempt of each batch, with ``batch``."""
        folders = self.committed()
        ids = sorted(i for i in folders
                     if (upto is None or i <= upto) and (before is None or i < before))
        return self._load(ids, folders)

    def latest_id(self, before: int | None = None) -> int | None:
        return next(iter(self._newest(before)), None)

    def latest(self, before: int | None = None) -> DataFrame:
        """Rows of the newest batch (below ``before``): for snapshot tables."""
        folder = self._newest(before)
        return self._load(list(folder), folder).drop("batch")

    def batch(self, batch_id: int) -> DataFrame:
        """Rows written by one batch."""
        folder = self.committed_attempt(batch_id)
        return self._load(list(folder), folder).drop("batch")
