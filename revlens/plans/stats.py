"""Review statistics and analytics jobs over the loaded review table."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import analytics, calendar, current, fraud, ingest, overview, products, stats, tableread
from revlens.operators.search import ReviewIndex
from revlens.plans.snapshots import publish
from revlens.session import scratch_path
from revlens.sources.history import DocumentHistory
from revlens.sources.tables import Tables, table_path

log = logging.getLogger(__name__)

# Job selected when the single-job filter runs without one.
DEFAULT_JOB = "job-20240215-xl-0001"
# Run time of a kept refresh that is started without one: 2024-04-01, 00:00 UTC.
DEFAULT_REFRESH = 1711929600
# Searched for without other texts: late delivery, loud noise, bought again as a gift.
DEFAULT_SEARCHES = ("배송이 늦어요", "소음이 커요", "선물용 재구매")


def _reviews(spark, root):
    return Tables(spark, root).reviews


def review_stats_monthly(spark: SparkSession, root: str) -> DataFrame:
    return stats.review_stats_monthly(_reviews(spark, root))


def review_stats_daily(spark: SparkSession, root: str) -> DataFrame:
    return stats.review_stats_daily(_reviews(spark, root))


def review_stats_by_category(spark: SparkSession, root: str) -> DataFrame:
    return stats.review_stats_by_category(_reviews(spark, root))


def review_stats_ordered(spark: SparkSession, root: str) -> DataFrame:
    return stats.review_stats_ordered(_reviews(spark, root))


def job_stats_document(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    return stats.job_stats_document(_reviews(spark, root), as_of)


def review_count_by_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stats.review_count_by_job(t.job_runs, t.reviews)


def review_filter_job(spark: SparkSession, root: str, job: str = DEFAULT_JOB) -> DataFrame:
    return stats.review_filter_job(_reviews(spark, root), job)


def job_stats_validate(spark: SparkSession, root: str) -> DataFrame:
    """Decide per started job whether its document may be stored; the
    refused jobs are reported."""
    from revlens.plans.snapshots import write_snapshot

    t = Tables(spark, root)
    path = write_snapshot(stats.job_stats_validate(t.job_runs, t.reviews), "job-validation")
    out = spark.read.parquet(path)
    n_refused = out.where(~F.col("accepted")).count()
    log.info("statistics documents refused (no review rows): %d, listed in %s", n_refused, path)
    return out


def job_stats_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stats.job_stats_lookup(t.job_runs, t.job_stats_docs)


def job_stats_audit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stats.job_stats_audit(t.reviews, t.job_stats_docs)


def job_stats_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return stats.job_stats_orphans(t.job_stats_docs, t.reviews, t.job_runs)


def review_blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    return ingest.review_blank_to_null(_reviews(spark, root))


def review_table_read(spark: SparkSession, root: str) -> DataFrame:
    """Read the review table with its declared schema and report per-column
    null counts (one pass) before statistics run."""
    df = tableread.review_table_read(spark, table_path(root, "reviews"))
    log.info("review table null counts: %s", tableread.null_counts(df).first().asDict())
    return df


def review_rating_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.review_rating_quantiles_approx(_reviews(spark, root))


def job_distinct_products_approx(spark: SparkSession, root: str) -> DataFrame:
    return analytics.job_distinct_products_approx(_reviews(spark, root))


def review_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    return analytics.review_duplicates_report(_reviews(spark, root))


def review_keyword_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.review_keyword_counts(_reviews(spark, root))


def rating_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.rating_trend_monthly(_reviews(spark, root))


def sentiment_label_audit(spark: SparkSession, root: str) -> DataFrame:
    return analytics.sentiment_label_audit(_reviews(spark, root))


def review_sentiment_model(spark: SparkSession, root: str) -> DataFrame:
    """Train on stored labels, report held-out accuracy, save the model and
    label every review that has text."""
    from revlens.operators import sentiment
    from revlens.session import scratch_path

    from revlens.plans.snapshots import write_snapshot

    model_path = scratch_path(spark, "sentiment-model")
    result = sentiment.review_sentiment_model(_reviews(spark, root), model_path)
    report = spark.createDataFrame([(result.held_out_accuracy, model_path)],
                                   "held_out_accuracy double, model_path string")
    report_path = write_snapshot(report, "sentiment-report")
    log.warning("sentiment model held-out accuracy %.4f (model %s, report %s)",
                result.held_out_accuracy or float("nan"), model_path, report_path)
    return result.predictions


def review_current(spark: SparkSession, root: str) -> DataFrame:
    """Write the review table without reloads and re-crawls beside the stored one."""
    return publish(current.review_current(_reviews(spark, root)), "reviews-current")


def job_overall_summary(spark: SparkSession, root: str) -> DataFrame:
    """One overall summary per job, the work that a summary request asks for."""
    return overview.job_overall_summary(_reviews(spark, root))


def job_stats_history(spark: SparkSession, root: str, as_of: Column | None = None, path: str | None = None) -> DataFrame:
    """Refresh every job's document and keep it beside all earlier ones.

    ``path`` is the folder of a history that earlier runs wrote; without it a new
    one begins with the stored documents.
    """
    history = DocumentHistory(spark, path or scratch_path(spark, "job-stats-history"), table_path(root, "job_stats_docs"))
    run_time = as_of if as_of is not None else F.timestamp_seconds(F.lit(DEFAULT_REFRESH))
    history.add(stats.job_stats_document(_reviews(spark, root), run_time))
    return history.rows()


def product_history(spark: SparkSession, root: str) -> DataFrame:
    return products.product_history(_reviews(spark, root))


def review_calendar_repair(spark: SparkSession, root: str) -> DataFrame:
    """Write the review table with repaired calendar columns beside the stored one."""
    return publish(calendar.review_calendar_repair(_reviews(spark, root)), "reviews-calendar")


def review_search(spark: SparkSession, root: str, searches: list[str] = DEFAULT_SEARCHES, k: int = 10,
                  index: str | None = None) -> DataFrame:
    """The reviews that match each of ``searches`` best.

    ``index`` is the folder of an index that an earlier run wrote; without it a
    new one is built from the review table.
    """
    found = ReviewIndex(spark, index) if index else ReviewIndex(spark, scratch_path(spark, "review-index")).build(_reviews(spark, root))
    return found.search(searches, k)


def review_fraud_flags(spark: SparkSession, root: str) -> DataFrame:
    """Reviews that look copied, rewarded or posted in a campaign, to be left out of statistics."""
    return fraud.review_fraud_flags(_reviews(spark, root))
