"""Crawl request and crawler reply jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from revlens.operators import recrawl
from revlens.operators import requests as rq
from revlens.plans.snapshots import publish
from revlens.sources.tables import Tables


def crawl_request_classify(spark: SparkSession, root: str) -> DataFrame:
    return rq.crawl_request_classify(Tables(spark, root).crawl_requests)


def crawl_request_build(spark: SparkSession, root: str) -> DataFrame:
    return rq.crawl_request_build(Tables(spark, root).crawl_requests)


def crawl_request_dispatch(spark: SparkSession, root: str) -> DataFrame:
    """Route every request; crawler calls go to an outbox, rejects (with their
    reason) to a reject table."""
    routed = rq.crawl_request_dispatch(Tables(spark, root).crawl_requests)
    calls = publish(routed.where(F.col("reject_reason").isNull()), "crawl-calls")
    rejects = publish(routed.where(F.col("reject_reason").isNotNull()), "crawl-rejects")
    return calls.unionByName(rejects)


def crawl_response_classify(spark: SparkSession, root: str) -> DataFrame:
    return rq.crawl_response_classify(Tables(spark, root).crawl_responses)


def crawl_start_register(spark: SparkSession, root: str) -> DataFrame:
    return rq.crawl_start_register(Tables(spark, root).crawl_responses)


def recrawl_requests(spark: SparkSession, root: str) -> DataFrame:
    """Write the requests that have to be sent again to an outbox for the crawler's client."""
    t = Tables(spark, root)
    return publish(recrawl.recrawl_requests(t.crawl_requests, t.job_runs, t.control_messages, t.reviews), "recrawl-requests")
