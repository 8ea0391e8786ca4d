"""Streaming validation and routing of crawl requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators import requests as rq
from revlens.session import scratch_path
from revlens.streaming.sources import run_available, stream_table
from revlens.streaming.versioned import BatchTable

DISPATCH = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("shape", T.StringType()),
    T.StructField("endpoint", T.StringType()), T.StructField("body", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
])


class RequestRouter:
    """Route each batch once: crawler calls to the outbox, rejects aside."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.outbox = BatchTable(spark, f"{work_dir}/outbox", DISPATCH)
        self.rejects = BatchTable(spark, f"{work_dir}/rejects", DISPATCH)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        routed = rq.routed_requests(batch).persist()
        try:
            self.outbox.write(routed.where(F.col("reject_reason").isNull()), batch_id)
            self.rejects.write(routed.where(F.col("reject_reason").isNotNull()), batch_id)
        finally:
            routed.unpersist()

    def result(self) -> DataFrame:
        return self.outbox.read().unionByName(self.rejects.read()).drop("batch")


def run_request_stream(spark: SparkSession, source_folder: str, work_dir: str | None = None,
                       max_files: int | None = None) -> RequestRouter:
    work_dir = work_dir or scratch_path(spark, "request-stream")
    router = RequestRouter(spark, work_dir)
    run_available(stream_table(spark, source_folder, "crawl_requests", max_files), router,
                  f"{work_dir}/checkpoint")
    return router
