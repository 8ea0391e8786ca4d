"""Streaming review ingestion and continuously maintained statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators import ingest, stats
from revlens.schemas import JOB_STATS_DOC, REVIEW, REVIEW_COLUMNS
from revlens.session import scratch_path
from revlens.streaming.sources import run_available, stream_table
from revlens.streaming.versioned import BatchTable

PARSED = T.StructType(
    REVIEW.fields
    + [T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()),
       T.StructField("reason", T.StringType()), T.StructField("column", T.StringType())]
)
REJECTS = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("reason", T.StringType()), T.StructField("column", T.StringType()),
])
ACCEPTED = T.StructType(PARSED.fields[:-2])
DAILY = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("yyyymmdd", T.StringType()),
    T.StructField("total_reviews", T.LongType()), T.StructField("avg_rating", T.DoubleType()),
    T.StructField("positive_reviews", T.LongType()), T.StructField("negative_reviews", T.LongType()),
    T.StructField("neutral_reviews", T.LongType()),
])
GRAIN_STATS = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("grain", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("total_reviews", T.LongType()),
    T.StructField("avg_rating", T.DoubleType()), T.StructField("positive_reviews", T.LongType()),
    T.StructField("negative_reviews", T.LongType()), T.StructField("neutral_reviews", T.LongType()),
])


# ------------------------------------------------------------ ingestion

class IngestHandler:
    """Parse each batch once; append accepted rows and quarantine rejects."""

    def __init__(self, spark: SparkSession, work_dir: str):
        self.staged = BatchTable(spark, f"{work_dir}/staged", PARSED)
        self.accepted = BatchTable(spark, f"{work_dir}/reviews", ACCEPTED)
        self.rejects = BatchTable(spark, f"{work_dir}/quarantine", REJECTS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.staged.write(ingest.parse_review_lines(batch), batch_id)
        staged = self.staged.read(upto=batch_id).where(F.col("batch") == batch_id)
        self.accepted.write(staged.where(F.col("reason").isNull()), batch_id)
        self.rejects.write(staged.where(F.col("reason").isNotNull()), batch_id)


def run_review_ingest(spark: SparkSession, source_folder: str, work_dir: str | None = None,
                      max_files: int | None = None, prefix: str = ingest.LANDING_PREFIX) -> IngestHandler:
    work_dir = work_dir or scratch_path(spark, "review-ingest")
    handler = IngestHandler(spark, work_dir)
    stream = ingest.day_lines(stream_table(spark, source_folder, "review_lines", max_files), prefix)
    run_available(stream, handler, f"{work_dir}/checkpoint")
    return handler


# ------------------------------------------------------ daily statistics

class UpsertLog:
    """An upsert sink kept as a log: each micro-batch appends the rows it
    updated, and the current table is the newest row per key.

    Per batch the work is proportional to the updated rows; the latest-row
    view is one ``max_by`` aggregate (null keys group like any value).
    """

    def __init__(self, table: BatchTable, keys: list[str]):
        self.table = table
        self.keys = keys

    def append(self, updated: DataFrame, batch_id: int) -> None:
        self.table.write(updated, batch_id)

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        self.append(updated, batch_id)

    def current(self, upto: int | None = None, only: DataFrame | None = None) -> DataFrame:
        """The newest row per key (optionally only for keys matching ``only``)."""
        log = self.table.read(upto=upto)
        if only is not None:
            log = log.join(only, list(only.columns), "left_semi")
        values = [c for c in self.table.schema.fieldNames() if c not in self.keys]
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "batch").alias("_r"))
        return latest.select(*self.keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def run_daily_stats_stream(spark: SparkSession, source_folder: str, work_dir: str | None = None,
                           max_files: int | None = None) -> UpsertLog:
    """Per-job daily statistics kept current from the review table as a stream.

    Spark's stateful aggregation holds (count, sum, ...) per group in the
    checkpoint; each micro-batch appends the groups it updated to the sink.
    """
    work_dir = work_dir or scratch_path(spark, "daily-stats")
    sink = UpsertLog(BatchTable(spark, f"{work_dir}/daily", DAILY), ["job_id", "yyyymmdd"])
    stream = stream_table(spark, source_folder, "reviews", max_files)
    agg = stats.review_stats_daily(stream)
    q = (agg.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return sink


# ------------------------------------------------------- document upsert

class DocumentUpsert:
    """Per batch: log the updated period statistics, rebuild the documents of
    the jobs they touch and log those documents as upserts."""

    def __init__(self, spark: SparkSession, work_dir: str, initial_docs: DataFrame):
        self.stats = UpsertLog(BatchTable(spark, f"{work_dir}/stats", GRAIN_STATS), ["job_id", "grain", "period"])
        self.docs = UpsertLog(BatchTable(spark, f"{work_dir}/docs", JOB_STATS_DOC), ["job_id"])
        self.initial = initial_docs

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        self.stats.append(updated, batch_id)
        touched = self.stats.table.batch(batch_id).select("job_id").distinct()
        job_stats = self.stats.current(upto=batch_id, only=touched)
        fresh = stats.storable(stats.documents_from_stats(job_stats, F.current_timestamp()))
        self.docs.append(fresh, batch_id)

    def result(self) -> DataFrame:
        """The document store after every upsert so far."""
        upserted = self.docs.current()
        kept = self.initial.join(upserted.select("job_id"), "job_id", "left_anti")
        return stats.upsert_documents(kept, upserted)


def run_document_stream(spark: SparkSession, source_folder: str, stored_docs: DataFrame,
                        work_dir: str | None = None, max_files: int | None = None,
                        prefix: str = ingest.LANDING_PREFIX) -> DocumentUpsert:
    """Job documents kept current while landing lines stream in."""
    work_dir = work_dir or scratch_path(spark, "doc-stream")
    lines = ingest.day_lines(stream_table(spark, source_folder, "review_lines", max_files), prefix)
    accepted = ingest.parse_review_lines(lines).where(F.col("reason").isNull()).select(*REVIEW_COLUMNS)
    grain_stats = stats.both_grain_stats(accepted)
    handler = DocumentUpsert(spark, work_dir, stored_docs)
    q = (grain_stats.writeStream.outputMode("update").foreachBatch(handler)
         .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return handler
