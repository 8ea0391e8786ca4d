"""Crawl requests that did not bring what they asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions import jsonx
from revlens.functions.plan import computed
from revlens.functions.text import trim_spaces
from revlens.operators.control import jobs_released
from revlens.operators.requests import SINGLE_ENDPOINT, crawl_request_build


def recrawl_requests(requests: DataFrame, job_runs: DataFrame, messages: DataFrame, reviews: DataFrame) -> DataFrame:
    """Valid requests to send again, with the first reason that holds.

    ``not_started``: no run has the request's job.  ``not_released``: no run of
    it was released.  ``short``: fewer different reviews are stored than the
    request for one product asks for; a job without any stored row may still
    be loading and is left alone.  A request without a job matches no run.
    """
    built = computed(crawl_request_build(requests), "_v", jsonx.parse_json_exact(F.col("body")))
    v = F.col("_v")
    counted = jsonx.json_kind(v, "$.review_cnt").rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    asked = built.select(
        "request_id", jsonx.get_string(v, "$.job_id").alias("job_id"), "endpoint", "body",
        F.when((F.col("endpoint") == SINGLE_ENDPOINT) & counted, F.try_variant_get(v, "$.review_cnt", "double")).alias("wanted"))
    started = job_runs.select("job_id", F.lit(True).alias("started")).distinct()
    released = jobs_released(job_runs, messages).select("job_id", F.lit(True).alias("released")).distinct()
    stored = reviews.groupBy(trim_spaces(F.col("job_id")).alias("job_id")).agg(F.count_distinct("review_id").alias("stored"))
    found = asked.join(started, "job_id", "left").join(released, "job_id", "left").join(stored, "job_id", "left")
    reason = (F.when(F.col("started").isNull(), "not_started").when(F.col("released").isNull(), "not_released")
              .when(F.col("wanted") > F.col("stored"), "short"))
    return found.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "request_id", "job_id", "reason", F.coalesce("stored", F.lit(0)).cast("long").alias("delivered"), "endpoint", "body")
