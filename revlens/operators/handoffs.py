"""Hand-offs between workflows: load triggers, summary requests, alerts.

When a job's aggregation stage is done, the monitor hands the job to the
load workflow and to the summary workflow.  The load workflow reads its
trigger to pick the landing day; the summary workflow publishes an
overall-summary request.  Failed stage waits raise an alert.  All of these
are per-row projections over small tables (one row per run or trigger).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import jsonx
from revlens.functions.plan import computed
from revlens.functions.text import decode_utf8
from revlens.functions.timefmt import date_key, iso_text, iso_wall_date_key, parse_iso_instant, seoul_iso, \
    utc_iso_naive
from revlens.operators import control
from revlens.operators.ingest import LANDING_PREFIX
from revlens.operators.landing import load_guard_for

# Names and markers carried in hand-off records, as the workflows expect them.
MONITOR_NAME = "realtime_pipeline_monitor"
LOAD_TRIGGER_POINT = "call_crawler"
SUMMARY_TRIGGER_POINT = "pipeline_completed"
SUMMARY_REQUEST_TYPE = "overall_summary"
SUMMARY_REQUEST_STATUS = "requested"
SUMMARY_TOPIC = "overall-summary-request-topic"
UNKNOWN = "unknown"
_JSON_OPTS = {"ignoreNullFields": "false"}


# ------------------------------------------------------------- monitor side

def load_trigger_build(job_runs: DataFrame) -> DataFrame:
    """The load hand-off of each job run: its crawl start in Seoul time."""
    return job_runs.select(
        "job_id", seoul_iso(F.col("started_at")).alias("execution_time"),
        F.col("run_id").alias("dag_run_id"), F.lit(MONITOR_NAME).alias("source_dag"),
        F.lit(LOAD_TRIGGER_POINT).alias("trigger_point"),
    )


def summary_trigger_build(job_runs: DataFrame) -> DataFrame:
    """The summary hand-off of each job run."""
    return job_runs.select(
        "job_id", "run_id",
        seoul_iso(F.col("interval_start")).alias("execution_time"),
        seoul_iso(F.col("started_at")).alias("copy_completion_time"),
        F.lit(MONITOR_NAME).alias("source_dag"),
        F.lit(SUMMARY_TRIGGER_POINT).alias("trigger_point"),
        F.lit(False).alias("redshift_copy_completed"),
    )


def job_release_handoffs(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Load and summary hand-offs of every released run (aggregation done)."""
    rel = control.jobs_released(job_runs, messages)
    load = rel.select(
        "job_id", "run_id", F.lit("load").alias("kind"),
        seoul_iso(F.col("started_at")).alias("execution_time"),
        F.lit(None).cast("string").alias("copy_completion_time"),
        F.lit(None).cast("boolean").alias("copy_completed"),
        F.lit(LOAD_TRIGGER_POINT).alias("trigger_point"),
        F.lit(MONITOR_NAME).alias("source_dag"),
    )
    summary = rel.select(
        "job_id", "run_id", F.lit("summary").alias("kind"),
        seoul_iso(F.col("interval_start")).alias("execution_time"),
        seoul_iso(F.col("started_at")).alias("copy_completion_time"),
        F.lit(False).alias("copy_completed"),
        F.lit(SUMMARY_TRIGGER_POINT).alias("trigger_point"),
        F.lit(MONITOR_NAME).alias("source_dag"),
    )
    return load.unionByName(summary)


# ----------------------------------------------------------- load workflow

def _conf(triggers: DataFrame) -> DataFrame:
    """Triggers with ``_v``: their conf when it is a JSON object, else ``{}``."""
    df = computed(triggers, "_p", jsonx.parse_json_exact(F.col("conf")))
    v = F.col("_p")
    obj = jsonx.text_is_object(F.col("conf"), v)
    return computed(df, "_v", F.when(obj, v).otherwise(F.parse_json(F.lit("{}")))).drop("_p")


def _with_default(v: Column, path: str, default: str) -> Column:
    """Absent gives ``default``; an explicit null stays null; else the text."""
    return F.when(jsonx.has_key(v, path), jsonx.get_text(v, path)).otherwise(F.lit(default))


def trigger_normalize(triggers: DataFrame) -> DataFrame:
    """Load-run settings with defaults; execution time parsed with a fallback
    to the run's logical date."""
    df = _conf(triggers)
    v = F.col("_v")
    et_str = F.when(jsonx.has_key(v, "$.execution_time"), jsonx.get_text(v, "$.execution_time")).otherwise(
        iso_text(F.col("logical_date"), 0, "+00:00"))
    parsed = parse_iso_instant(jsonx.get_string(v, "$.execution_time"))
    return df.select(
        "run_id",
        _with_default(v, "$.job_id", UNKNOWN).alias("job_id"),
        _with_default(v, "$.source_dag", UNKNOWN).alias("source_dag"),
        et_str.alias("execution_time_str"),
        F.coalesce(parsed, F.col("logical_date")).alias("execution_time"),
    )


def _run_date(v: Column) -> Column:
    """YYYYMMDD to load: the execution time's own wall-clock date; the
    logical date's UTC date when the time is absent, null or empty; null
    when it cannot be read (the run is rejected)."""
    et = jsonx.get_string(v, "$.execution_time")
    missing = ~jsonx.has_key(v, "$.execution_time") | jsonx.is_json_null(v, "$.execution_time") | (
        F.coalesce(et == "", F.lit(False)))
    return F.when(missing, date_key(F.col("logical_date"), 0)).otherwise(iso_wall_date_key(et))


def run_date_key(triggers: DataFrame) -> DataFrame:
    df = _conf(triggers)
    return df.select("run_id", _run_date(F.col("_v")).alias("run_date"))


def load_run_resolve(triggers: DataFrame) -> DataFrame:
    """Normalised load runs with the run date they load, or a reject reason."""
    df = _conf(triggers)
    v = F.col("_v")
    rd = _run_date(v)
    return df.select(
        "run_id",
        _with_default(v, "$.job_id", UNKNOWN).alias("job_id"),
        _with_default(v, "$.source_dag", UNKNOWN).alias("source_dag"),
        jsonx.get_string(v, "$.execution_time").alias("execution_time_text"),
        rd.alias("run_date"),
        F.when(rd.isNull(), "bad_execution_time").alias("reject_reason"),
    )


def load_guard(triggers: DataFrame, files: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Whether each load run's delete-and-load may run: a non-empty data file
    exists directly in its day folder."""
    runs = run_date_key(triggers)
    return load_guard_for(runs, files, prefix).select("run_id", "run_date", "load", "n_files")


# -------------------------------------------------------- summary workflow

SUMMARY_FIELDS = ("job_id", "execution_time", "copy_completion_time", "source_dag", "trigger_point",
                  "redshift_copy_completed")


def summary_request_build(handoffs: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Overall-summary request messages from summary hand-offs.

    A field missing from the hand-off defaults to 'unknown' (the copy flag to
    false, times to ``as_of``); a present null stays null.
    """
    as_of = as_of if as_of is not None else F.current_timestamp()
    now = utc_iso_naive(as_of)
    defaults = {
        "job_id": F.lit(UNKNOWN), "execution_time": now, "copy_completion_time": now,
        "source_dag": F.lit(UNKNOWN), "trigger_point": F.lit(UNKNOWN),
        "redshift_copy_completed": F.lit(False),
    }
    cols = [F.col(f) if f in handoffs.columns else defaults[f].alias(f) for f in SUMMARY_FIELDS]
    return handoffs.select(
        *cols,
        F.lit(SUMMARY_REQUEST_TYPE).alias("request_type"),
        now.alias("timestamp"),
        F.lit(SUMMARY_REQUEST_STATUS).alias("status"),
    )


def summary_request_from_conf(handoffs: DataFrame, conf_col: str = "conf", as_of: Column | None = None
                              ) -> DataFrame:
    """Summary request messages from hand-offs given as JSON text.

    A key absent from the JSON gets its default ('unknown', false for the
    copy flag, ``as_of`` for times); a key present with JSON null stays null.
    """
    as_of = as_of if as_of is not None else F.current_timestamp()
    now = utc_iso_naive(as_of)
    df = computed(handoffs, "_v", jsonx.parse_json_exact(F.col(conf_col)))
    v = F.col("_v")

    def field(name: str, default: Column) -> Column:
        return F.when(jsonx.has_key(v, f"$.{name}"), jsonx.get_text(v, f"$.{name}")).otherwise(default)

    flag = F.when(jsonx.has_key(v, "$.redshift_copy_completed"),
                  F.try_variant_get(v, "$.redshift_copy_completed", "boolean")).otherwise(F.lit(False))
    return df.select(
        field("job_id", F.lit(UNKNOWN)).alias("job_id"),
        field("execution_time", now).alias("execution_time"),
        field("copy_completion_time", now).alias("copy_completion_time"),
        field("source_dag", F.lit(UNKNOWN)).alias("source_dag"),
        field("trigger_point", F.lit(UNKNOWN)).alias("trigger_point"),
        flag.alias("redshift_copy_completed"),
        F.lit(SUMMARY_REQUEST_TYPE).alias("request_type"),
        now.alias("timestamp"),
        F.lit(SUMMARY_REQUEST_STATUS).alias("status"),
    )


def summary_requests_for_runs(job_runs: DataFrame, as_of: Column | None = None) -> DataFrame:
    return summary_request_build(summary_trigger_build(job_runs), as_of)


def summary_request_outbox(job_runs: DataFrame, messages: DataFrame, as_of: Column | None = None,
                           topic: str = SUMMARY_TOPIC) -> DataFrame:
    """One request message per released run, keyed by job_id (Kafka-sink shape)."""
    released = control.jobs_released(job_runs, messages)
    req = summary_requests_for_runs(released, as_of)
    value = F.to_json(F.struct(*[F.col(c) for c in req.columns]), _JSON_OPTS)
    return req.select(F.col("job_id").alias("key"), value.alias("value"), F.lit(topic).alias("topic"))


# ------------------------------------------------------------------ alerts

def failure_alerts(job_runs: DataFrame, messages: DataFrame, dag_id: str = MONITOR_NAME,
                   log_base: str = "/log") -> DataFrame:
    """One alert per job stage whose wait finally failed or timed out."""
    final = control.stage_await_with_retry(job_runs, messages).where(
        F.col("outcome").isin("failed", "timed_out"))
    task_id = F.concat(F.lit("wait_"), F.col("step"))
    failed_at = F.when(F.col("outcome") == "failed", F.col("decided_at")).otherwise(F.col("deadline"))
    df = final.select(
        "job_id", "run_id", "step", task_id.alias("task_id"), F.col("attempts").cast("int").alias("try_number"),
        failed_at.alias("failed_at"), F.lit(dag_id).alias("dag_id"),
    )
    log_url = F.concat(F.lit(log_base), F.lit("?dag_id="), F.col("dag_id"), F.lit("&task_id="), F.col("task_id"),
                       F.lit("&run_id="), F.col("run_id"))
    df = df.withColumn("log_url", log_url)
    content = F.concat_ws(
        "\n",
        F.lit("🚨 *** Task Failure"),
        F.concat(F.lit("• DAG: "), F.col("dag_id")),
        F.concat(F.lit("• Task: "), F.col("task_id")),
        F.concat(F.lit("• Step: "), F.col("step")),
        F.concat(F.lit("• Job ID: "), F.col("job_id")),
        F.concat(F.lit("• Run ID: "), F.col("run_id")),
        F.concat(F.lit("• Try: "), F.col("try_number").cast("string")),
        F.concat(F.lit("• When: "), iso_text(F.col("failed_at"), 0, "+00:00")),
        F.concat(F.lit("• Logs: "), F.col("log_url")),
    )
    return df.withColumn("content", content).withColumn(
        "payload", F.to_json(F.struct(F.col("content")), _JSON_OPTS))


# ----------------------------------------------------------- request audit

def read_summary_requests(topic: DataFrame) -> DataFrame:
    """Messages of the request topic with ``job_id`` and ``reason``, null for an overall-summary request.

    Redelivered messages, equal in key and value, are one, received when the first was.
    """
    once = topic.groupBy("key", "value").agg(F.min("timestamp").alias("received_at"))
    df = computed(once, "text", decode_utf8(F.col("value")))
    df = computed(df, "_v", jsonx.parse_json_exact(F.col("text")))
    v = F.col("_v")
    job_id = jsonx.get_string(v, "$.job_id")
    reason = (F.when(F.col("value").isNull(), "null_value").when(v.isNull(), "invalid_json")
              .when(~jsonx.text_is_object(F.col("text"), v), "not_object").when(job_id.isNull(), "bad_job_id")
              .when(~jsonx.get_string(v, "$.request_type").eqNullSafe(F.lit(SUMMARY_REQUEST_TYPE)), "other_type"))
    return df.select("key", "text", "received_at", job_id.alias("job_id"), reason.alias("reason"))


def summary_request_audit(job_runs: DataFrame, messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Per job: released runs against summary requests, and how the first request was answered.

    ``requests`` comes from ``read_summary_requests``.  ``verdict`` is 'missing'
    if runs lack a request, 'extra' if there are more requests than runs.
    """
    released = control.jobs_released(job_runs, messages).groupBy("job_id").agg(F.count(F.lit(1)).alias("released"))
    asked = requests.where(F.col("reason").isNull()).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("requested"), F.min("received_at").alias("requested_at"))
    answers = control.summary_answers(asked.select("job_id", "requested_at"), messages, ["job_id"]).drop("requested_at")
    both = released.join(asked, "job_id", "full").join(answers, "job_id", "left").fillna(0, ["released", "requested"])
    verdict = (F.when(F.col("requested") < F.col("released"), "missing")
               .when(F.col("requested") > F.col("released"), "extra").otherwise("ok"))
    return both.select("job_id", "released", "requested", F.col("requested_at").alias("first_requested_at"),
                       verdict.alias("verdict"), F.col("outcome").alias("answer"))
