"""Streaming jobs run over everything available, returning their final tables.

Each call starts a fresh run in a new folder under the shared checkpoint
root; pass the same ``work_dir`` to the ``run_*`` functions to resume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.sources.tables import Tables
from revlens.streaming.monitor import run_monitor
from revlens.streaming.requests import run_request_stream
from revlens.streaming.reviews import run_daily_stats_stream, run_document_stream, run_review_ingest


def stage_outcomes_stream(spark: SparkSession, root: str) -> DataFrame:
    return run_monitor(spark, root, Tables(spark, root).job_runs, finalize=True, outputs=frozenset()).outcomes()


def job_status_stream(spark: SparkSession, root: str) -> DataFrame:
    return run_monitor(spark, root, Tables(spark, root).job_runs, finalize=True, outputs=frozenset({"board"})).board()


def summary_await_stream(spark: SparkSession, root: str) -> DataFrame:
    runs = Tables(spark, root).job_runs
    return run_monitor(spark, root, runs, finalize=True, outputs=frozenset({"summary"})).summary_outcomes()


def monitor_to_handoffs_stream(spark: SparkSession, root: str) -> DataFrame:
    runs = Tables(spark, root).job_runs
    return run_monitor(spark, root, runs, finalize=True, outputs=frozenset({"handoffs"})).handoff_rows()


def crawl_request_stream(spark: SparkSession, root: str) -> DataFrame:
    return run_request_stream(spark, root).result()


def review_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    return run_review_ingest(spark, root).accepted.read().drop("batch")


def review_stats_daily_stream(spark: SparkSession, root: str) -> DataFrame:
    return run_daily_stats_stream(spark, root).current()


def job_stats_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    return run_document_stream(spark, root, Tables(spark, root).job_stats_docs).result()
