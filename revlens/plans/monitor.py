"""Monitor workflow jobs: control topic, stage outcomes, releases, alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from pyspark.sql import functions as F

from revlens.operators import control, handoffs, pool, reports, waits
from revlens.plans.snapshots import publish
from revlens.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def control_decode(spark: SparkSession, root: str) -> DataFrame:
    return control.control_decode(_t(spark, root).control_messages)


def parse_event_time(spark: SparkSession, root: str) -> DataFrame:
    return control.parse_event_time(_t(spark, root).control_messages)


def control_any_message(spark: SparkSession, root: str) -> DataFrame:
    return control.control_any_message(_t(spark, root).control_messages)


def control_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return control.control_quarantine(_t(spark, root).control_messages)


def _runs_and_messages(spark, root):
    t = _t(spark, root)
    return t.job_runs, t.control_messages


def control_match_expected(spark: SparkSession, root: str) -> DataFrame:
    return control.control_match_expected(*_runs_and_messages(spark, root))


def control_step_done(spark: SparkSession, root: str) -> DataFrame:
    return control.control_step_done(*_runs_and_messages(spark, root))


def control_step_failed(spark: SparkSession, root: str) -> DataFrame:
    return control.control_step_failed(*_runs_and_messages(spark, root))


def control_freshness(spark: SparkSession, root: str) -> DataFrame:
    return control.control_freshness(*_runs_and_messages(spark, root))


def control_job_done(spark: SparkSession, root: str) -> DataFrame:
    return control.control_job_done(*_runs_and_messages(spark, root))


def stage_first_outcome(spark: SparkSession, root: str) -> DataFrame:
    return control.stage_first_outcome(*_runs_and_messages(spark, root))


def await_first_match(spark: SparkSession, root: str, predicate: Column | None = None) -> DataFrame:
    return waits.await_first_match(*_runs_and_messages(spark, root), predicate)


def first_message_after_start(spark: SparkSession, root: str, accept: Column | None = None) -> DataFrame:
    """Is the control topic alive?  The first message after every job start, or the first that ``accept`` takes."""
    return waits.first_message_after_start(*_runs_and_messages(spark, root), accept)


def stage_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return control.stage_outcomes(*_runs_and_messages(spark, root))


def job_status_board(spark: SparkSession, root: str) -> DataFrame:
    return control.job_status_board(*_runs_and_messages(spark, root))


def stage_outcome_summary(spark: SparkSession, root: str) -> DataFrame:
    return control.stage_outcome_summary(*_runs_and_messages(spark, root))


def stage_latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return control.stage_latency_quantiles_approx(*_runs_and_messages(spark, root))


def stage_timing(spark: SparkSession, root: str) -> DataFrame:
    return control.stage_timing(*_runs_and_messages(spark, root))


def job_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per job run: crawler verdict, stage outcomes, release, loaded review
    rows and whether a statistics document is stored."""
    t = _t(spark, root)
    return reports.job_run_report(t.job_runs, t.control_messages, t.crawl_responses, t.reviews, t.job_stats_docs)


def jobs_released(spark: SparkSession, root: str) -> DataFrame:
    return control.jobs_released(*_runs_and_messages(spark, root))


def stage_await_with_retry(spark: SparkSession, root: str) -> DataFrame:
    return control.stage_await_with_retry(*_runs_and_messages(spark, root))


def wait_pool_usage(spark: SparkSession, root: str) -> DataFrame:
    return pool.wait_pool_usage(*_runs_and_messages(spark, root))


def summary_await(spark: SparkSession, root: str) -> DataFrame:
    return control.summary_await(*_runs_and_messages(spark, root))


def job_release_handoffs(spark: SparkSession, root: str) -> DataFrame:
    """Build the hand-offs and write the load and summary outboxes."""
    rows = handoffs.job_release_handoffs(*_runs_and_messages(spark, root))
    load = publish(rows.where(F.col("kind") == "load"), "load-handoffs")
    summary = publish(rows.where(F.col("kind") == "summary"), "summary-handoffs")
    return load.unionByName(summary)


def summary_request_outbox(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    """Append one request per released run to the summary request outbox."""
    return publish(handoffs.summary_request_outbox(*_runs_and_messages(spark, root), as_of), "summary-requests")


def failure_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Write one alert per finally failed or timed-out stage to the alert outbox."""
    return publish(handoffs.failure_alerts(*_runs_and_messages(spark, root)), "alerts")


def seoul_time(spark: SparkSession, root: str) -> DataFrame:
    from pyspark.sql import functions as F

    from revlens.functions.timefmt import seoul_iso

    runs = _t(spark, root).job_runs
    return runs.select("job_id", "run_id", seoul_iso(F.col("started_at")).alias("started_kst"),
                       seoul_iso(F.col("interval_start")).alias("interval_kst"))


def load_trigger_build(spark: SparkSession, root: str) -> DataFrame:
    return handoffs.load_trigger_build(_t(spark, root).job_runs)


def summary_trigger_build(spark: SparkSession, root: str) -> DataFrame:
    return handoffs.summary_trigger_build(_t(spark, root).job_runs)


def summary_request_build(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    return handoffs.summary_requests_for_runs(_t(spark, root).job_runs, as_of)


def summary_request_audit(spark: SparkSession, root: str) -> DataFrame:
    """Check the summary hand-over; messages that are no valid request are set aside with a reason."""
    t = _t(spark, root)
    found = publish(handoffs.read_summary_requests(t.summary_requests), "summary-requests-read")
    publish(found.where(F.col("reason").isNotNull()), "summary-requests-set-aside")
    return handoffs.summary_request_audit(t.job_runs, t.control_messages, found)


def monitoring_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reports.monitoring_daily(t.crawl_requests, t.crawl_responses, t.job_runs, t.control_messages, t.review_lines, t.reviews)
