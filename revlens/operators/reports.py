"""Cross-workflow reports for operating the pipeline."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.timefmt import date_key
from revlens.operators import control, ingest, requests, stats


def job_run_report(job_runs: DataFrame, messages: DataFrame, responses: DataFrame, reviews: DataFrame,
                   stored_docs: DataFrame) -> DataFrame:
    """One row per job run: did the crawler accept the job, how did each
    stage end, was it released, how many review rows were loaded and is a
    statistics document stored.

    Every input is first reduced to one row per job (or run), so the joins
    are between small aggregates.
    """
    board = control.job_status_board(job_runs, messages)
    crawl = requests.crawl_start_register(responses).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("crawl_replies"),
        F.max("first_start").alias("crawl_accepted"),
    )
    rows = stats.keyed_reviews(reviews).groupBy(F.col("job_key").alias("job_id")).agg(
        F.count(F.lit(1)).alias("review_rows"))
    docs = stored_docs.select("job_id").distinct().withColumn("has_document", F.lit(True))
    out = board.join(crawl, "job_id", "left").join(rows, "job_id", "left").join(docs, "job_id", "left")
    return out.select(
        "job_id", "run_id", "started_at",
        F.coalesce("crawl_accepted", F.lit(False)).alias("crawl_accepted"),
        F.coalesce("crawl_replies", F.lit(0)).cast("long").alias("crawl_replies"),
        *control.STAGES, "released",
        F.coalesce("review_rows", F.lit(0)).cast("long").alias("review_rows"),
        F.coalesce("has_document", F.lit(False)).alias("has_document"),
    )


def monitoring_daily(crawl_requests: DataFrame, responses: DataFrame, job_runs: DataFrame, messages: DataFrame,
                     lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Daily numbers of the whole pipeline, by Seoul date; days on which nothing happened are left out.

    A run's stage outcomes belong to the day it started, lines and loaded rows to
    the day their landing folder is named after.  Every input is counted per day
    before the counts are put side by side.
    """
    def per_day(df: DataFrame, day: Column, **counts: Column | bool) -> DataFrame:
        counted = df.groupBy(day.alias("day")).agg(*(F.count_if(F.lit(c) if c is True else c).alias(n) for n, c in counts.items()))
        return counted.where(F.col("day").isNotNull())

    def folder_day(folder: Column) -> Column:
        return F.when(folder.rlike(r"^\d{8}$") & F.try_to_date(folder, "yyyyMMdd").isNotNull(), folder)

    outcome, first_stage = F.col("outcome"), F.col("step") == control.STAGES[0]
    path = F.col("path")
    parts = [
        per_day(crawl_requests, date_key(F.col("requested_at"), 9), requests=True),
        per_day(requests.crawl_response_classify(responses), date_key(F.col("responded_at"), 9),
                crawl_failures=F.col("result") == "failed"),
        per_day(control.stage_outcomes_full(job_runs, messages), date_key(F.col("started_at"), 9), runs=first_stage,
                stages_done=outcome == "done", stages_failed=outcome == "failed", stages_timed_out=outcome == "timed_out",
                released=(F.col("step") == "aggregation") & (outcome == "done")),
        per_day(ingest.day_lines(lines), folder_day(ingest.folder_of(path)), lines_landed=True),
        per_day(reviews, folder_day(F.col("load_date")), rows_loaded=True),
    ]
    names = [n for part in parts for n in part.columns if n != "day"]
    together = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    total = together.groupBy("day").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))
    return total.where(F.greatest(*names) > 0)
