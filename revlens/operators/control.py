"""The control topic: decoding stage reports and deciding stage outcomes.

Workers report each stage of a job (collection, transform, analysis,
aggregation, and later summary) as JSON messages on a control topic.  These
operators decide, for every started job run and stage at once, whether the
stage finished, failed or timed out.

Plan shape: the topic is decoded once and routed to job runs by an equi-join on
``job_id`` and a share of the topic, so that the reports of one busy job are
joined in many tasks.  The winning message per job stage is picked with a
``min(struct(...))`` aggregate, first within each share and then over all, so a
job that owns a third of all messages ships only one row per share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions import jsonx
from revlens.functions.plan import computed
from revlens.functions.text import decode_utf8
from revlens.functions.timefmt import parse_iso_instant
from revlens.session import checkpoint_root

# Wait limits per monitored stage, in seconds.
STAGE_LIMITS: dict[str, int] = {
    "collection": 180,
    "transform": 180,
    "analysis": 300,
    "aggregation": 300,
}
STAGES = tuple(STAGE_LIMITS)
SUMMARY_STEP = "summary"
SUMMARY_LIMIT_S = 1800
# Lower-cased statuses that report a failed stage.
FAILURE_STATUSES = ("fail", "failed", "error")
DONE = "done"
# A "done" stamped before the job started is still accepted within this grace.
GRACE_S = 300
RETRY_DELAY_S = 300
PREVIEW_CHARS = 1000
# Shares that the reports of every job are split into when they meet its runs.
JOB_SHARES = 16

_MICROS = 1_000_000


def plus_seconds(ts: Column, seconds) -> Column:
    """``ts`` shifted by a number of seconds (a literal or a column)."""
    return F.timestamp_micros(F.unix_micros(ts) + (F.lit(seconds) if isinstance(seconds, int) else seconds) * _MICROS)


def seconds_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS))


# ---------------------------------------------------------------- decoding

def decode_control(messages: DataFrame) -> DataFrame:
    """Decode raw topic rows into stage-report fields.

    ``text`` is the value as UTF-8 (invalid bytes become U+FFFD); a value
    that is exactly one JSON object yields ``job_id``/``step`` (JSON strings
    only), the lower-cased untrimmed ``status``, ``event_time`` (payload
    time, ISO 8601, no offset meaning UTC) and ``error_message``.
    """
    df = messages.select(
        "topic", "partition", "offset", F.col("timestamp").alias("received_at"),
        F.col("value").isNull().alias("value_is_null"), "value",
    )
    df = computed(df, "text", decode_utf8(F.col("value"))).drop("value")
    df = computed(df, "_v", jsonx.parse_json_exact(F.col("text")))
    vv = F.col("_v")
    obj = jsonx.text_is_object(F.col("text"), vv)
    ts_text = jsonx.get_string(vv, "$.timestamp")
    out = df.select(
        "topic", "partition", "offset", "received_at", "value_is_null", "text",
        F.col("_v").isNotNull().alias("is_json"),
        obj.alias("is_object"),
        F.when(obj, jsonx.get_string(vv, "$.job_id")).alias("job_id"),
        F.when(obj, jsonx.get_string(vv, "$.step")).alias("step"),
        F.when(obj, F.lower(jsonx.get_string(vv, "$.status"))).alias("status"),
        F.when(obj, ts_text).alias("ts_text"),
        F.when(obj, parse_iso_instant(ts_text)).alias("event_time"),
        F.when(obj, jsonx.get_string(vv, "$.error_message")).alias("error_message"),
        F.when(obj, F.lower(jsonx.get_text(vv, "$.status"))).alias("status_text"),
    )
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def control_decode(messages: DataFrame) -> DataFrame:
    return decode_control(messages).select(
        "partition", "offset", "received_at", "text", "is_object", "job_id", "step",
        "status", "event_time", "error_message",
    )


def parse_event_time(messages: DataFrame) -> DataFrame:
    """Payload times of stage reports: the text and the parsed instant."""
    return (
        decode_control(messages)
        .where(F.col("is_object") & F.col("ts_text").isNotNull())
        .select("partition", "offset", "ts_text", "event_time")
    )


def control_any_message(messages: DataFrame) -> DataFrame:
    """Accept every message, readable or not, with a text preview."""
    return messages.select(
        "partition", "offset", F.col("timestamp").alias("received_at"),
        F.substring(decode_utf8(F.col("value")), 1, PREVIEW_CHARS).alias("preview"),
        F.lit(True).alias("accepted"),
    )


def control_quarantine(messages: DataFrame) -> DataFrame:
    """Messages that cannot be read as a stage report, with the first reason."""
    return quarantine_from_decoded(decode_control(messages))


def quarantine_from_decoded(d: DataFrame) -> DataFrame:
    reason = (
        F.when(F.col("value_is_null"), "null_value")
        .when(~F.col("is_json"), "invalid_json")
        .when(~F.col("is_object"), "not_object")
        .when(F.col("job_id").isNull(), "bad_job_id")
        .when(F.col("step").isNull(), "bad_step")
    )
    return (
        d.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "received_at", "reason",
                F.substring("text", 1, PREVIEW_CHARS).alias("preview"))
    )


def readable_reports(decoded: DataFrame) -> DataFrame:
    """Decoded messages that address a job and step."""
    return decoded.where(F.col("is_object") & F.col("job_id").isNotNull() & F.col("step").isNotNull())


# ----------------------------------------------------------------- routing

def _stage_array(limits: dict[str, int]) -> Column:
    return F.array(*[F.struct(F.lit(s).alias("step"), F.lit(n).alias("limit_s")) for s, n in limits.items()])


def expected_stages(job_runs: DataFrame, limits: dict[str, int] | None = None) -> DataFrame:
    """Every job run paired with every monitored stage and its deadline.

    The stage list is a literal array exploded per run: no join is needed.
    """
    limits = limits or STAGE_LIMITS
    return (
        job_runs.select("job_id", "run_id", "started_at", "interval_start",
                        F.explode(_stage_array(limits)).alias("_s"))
        .select("job_id", "run_id", "started_at", "interval_start", "_s.step", "_s.limit_s")
        .withColumn("deadline", plus_seconds(F.col("started_at"), F.col("limit_s")))
    )


def route_reports(decoded: DataFrame, job_runs: DataFrame, steps: tuple[str, ...] = STAGES) -> DataFrame:
    """Stage reports joined to the job runs they address (exact job_id and step).

    Each report belongs to one share of its job, and each run meets all shares.
    """
    share = F.pmod(F.xxhash64("partition", "offset"), F.lit(JOB_SHARES)).cast("int")
    reports = readable_reports(decoded).where(F.col("step").isin(*steps)).withColumn("_share", share)
    runs = job_runs.select("job_id", "run_id", "started_at", "interval_start",
                           F.explode(F.sequence(F.lit(0), F.lit(JOB_SHARES - 1))).alias("_share"))
    return reports.join(runs, ["job_id", "_share"]).drop("_share")


def control_match_expected(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    return route_reports(decode_control(messages), job_runs).select(
        "job_id", "run_id", "step", "partition", "offset", "received_at", "status", "event_time",
    )


# --------------------------------------------------------------- freshness

def freshness_reason(start: Column) -> Column:
    """Why a ``done`` is kept or dropped relative to the wait's start.

    Dropped ('stale') only when the payload time is known, precedes the start
    and is more than the grace older than the earliest moment the wait could
    have seen it: ``greatest(received_at, start)``.
    """
    et = F.col("event_time")
    age = F.unix_micros(F.greatest(F.col("received_at"), start)) - F.unix_micros(et)
    return (
        F.when(et.isNull() | start.isNull(), "no_time")
        .when(et >= start, "on_time")
        .when(age <= GRACE_S * _MICROS, "grace")
        .otherwise("stale")
    )


def with_outcome_kind(routed: DataFrame, start: Column) -> DataFrame:
    """Tag accepted reports: 'done' (fresh) or 'failed' (any time); others null."""
    status = F.col("status")
    reason = freshness_reason(start)
    kind = (
        F.when((status == DONE) & (reason != "stale"), "done")
        .when(status.isin(*FAILURE_STATUSES), "failed")
    )
    detail = F.when(
        status.isin(*FAILURE_STATUSES),
        F.when(F.coalesce(F.length("error_message"), F.lit(0)) > 0, F.col("error_message")).otherwise(F.col("text")),
    )
    return routed.withColumn("kind", kind).withColumn("detail", detail)


def control_freshness(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    routed = route_reports(decode_control(messages).where(F.col("status") == DONE), job_runs)
    reason = freshness_reason(F.col("started_at"))
    return routed.select(
        "job_id", "run_id", "step", "partition", "offset",
        (reason != "stale").alias("kept"), reason.alias("reason"),
    )


def control_step_done(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    routed = with_outcome_kind(route_reports(decisive(decode_control(messages)), job_runs), F.col("started_at"))
    return routed.where(F.col("kind") == "done").select(
        "job_id", "run_id", "step", "partition", "offset", "received_at", "status", "event_time",
    )


def control_step_failed(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    routed = with_outcome_kind(route_reports(decisive(decode_control(messages)), job_runs), F.col("started_at"))
    return routed.where(F.col("kind") == "failed").select(
        "job_id", "run_id", "step", "partition", "offset", "received_at", "status", "event_time", "detail",
    )


def control_job_done(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages reporting ``done`` for a started job, for any step at any time."""
    d = decode_control(messages).where(
        F.col("is_object") & F.col("job_id").isNotNull() & (F.col("status_text") == DONE))
    jobs = job_runs.select("job_id").distinct()
    return d.join(jobs, "job_id", "left_semi").select(
        "job_id", "partition", "offset", "received_at", F.col("text").alias("payload"),
    )


# ----------------------------------------------------------- first outcome

_ORDER = ["received_at", "partition", "offset"]


def first_by_arrival(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """The earliest row per key by (received_at, partition, offset).

    ``min(struct)`` is a partial (map-side) aggregate, so hot keys are
    combined before the shuffle instead of being sorted in one task.
    """
    best = F.min(F.struct(*[F.col(c) for c in _ORDER + payload])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in _ORDER + payload])


def decisive(decoded: DataFrame) -> DataFrame:
    """Reports that could decide a stage: status done or a failure.

    Filtering before the join to job runs keeps the (usually dominant)
    progress messages out of the shuffle."""
    return decoded.where((F.col("status") == DONE) | F.col("status").isin(*FAILURE_STATUSES))


def first_accepted(job_runs: DataFrame, messages: DataFrame, steps: tuple[str, ...] = STAGES) -> DataFrame:
    routed = with_outcome_kind(route_reports(decisive(decode_control(messages)), job_runs, steps),
                               F.col("started_at"))
    accepted = routed.where(F.col("kind").isNotNull())
    return first_by_arrival(accepted, ["job_id", "run_id", "step"], ["kind", "text", "detail"])


def stage_first_outcome(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    return first_accepted(job_runs, messages).select(
        "job_id", "run_id", "step", "kind", "received_at", "partition", "offset",
        F.col("text").alias("payload"),
    )


def judge(expected: DataFrame, first: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Outcome per expected stage from its first accepted report.

    A report received by the deadline decides 'done' or 'failed'; otherwise
    'timed_out'.  With ``as_of`` an undecided stage whose deadline is still
    ahead is 'pending'; without it every deadline is taken as passed.
    """
    j = expected.join(first, ["job_id", "run_id", "step"], "left")
    in_time = F.col("received_at").isNotNull() & (F.col("received_at") <= F.col("deadline"))
    outcome = F.when(in_time, F.col("kind"))
    if as_of is not None:
        outcome = outcome.when(as_of < F.col("deadline"), "pending")
    outcome = outcome.otherwise("timed_out")
    return j.select(
        "job_id", "run_id", "step", outcome.alias("outcome"), "deadline",
        F.when(in_time, F.col("received_at")).alias("decided_at"),
        F.when(in_time & (F.col("kind") == "failed"), F.col("detail")).alias("detail"),
        "started_at", "interval_start",
    )


def stage_outcomes_full(job_runs: DataFrame, messages: DataFrame, as_of: Column | None = None) -> DataFrame:
    return judge(expected_stages(job_runs), first_accepted(job_runs, messages), as_of)


def stage_outcomes(job_runs: DataFrame, messages: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Per job run and stage: done, failed or timed_out, with deadline and detail."""
    return stage_outcomes_full(job_runs, messages, as_of).select(
        "job_id", "run_id", "step", "outcome", "deadline", "decided_at", "detail",
    )


def job_status_board(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per job run with its four stage outcomes side by side."""
    o = stage_outcomes_full(job_runs, messages)
    cols = [F.max(F.when(F.col("step") == s, F.col("outcome"))).alias(s) for s in STAGES]
    board = o.groupBy("job_id", "run_id", "started_at").agg(*cols)
    return board.withColumn("released", F.col("aggregation") == "done")


def stage_outcome_summary(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    o = stage_outcomes(job_runs, messages)
    return o.groupBy("step").agg(
        F.count(F.when(F.col("outcome") == "done", 1)).alias("n_done"),
        F.count(F.when(F.col("outcome") == "failed", 1)).alias("n_failed"),
        F.count(F.when(F.col("outcome") == "timed_out", 1)).alias("n_timed_out"),
    )


def stage_latency_quantiles_approx(job_runs: DataFrame, messages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and p95 of seconds from job start to a decided outcome.

    A step that no run has decided has ``n`` 0 and null quantiles.
    """
    decided = F.col("outcome").isin("done", "failed")
    lat = F.when(decided, seconds_between(F.col("decided_at"), F.col("started_at")))
    per_step = stage_outcomes_full(job_runs, messages).groupBy("step").agg(
        F.count(F.when(decided, 1)).alias("n"), F.percentile_approx(lat, [0.5, 0.95], accuracy).alias("_q"))
    return per_step.select("step", "n", F.get("_q", F.lit(0)).alias("p50"), F.get("_q", F.lit(1)).alias("p95"))


def stage_timing(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Per job run and stage: seconds from the job's start to the stage's
    first report of any status (its first sign of life), to its decision,
    and the number of reports it sent; spots slow or silent workers."""
    routed = route_reports(decode_control(messages), job_runs)
    first_seen = routed.groupBy("job_id", "run_id", "step").agg(
        F.min("received_at").alias("first_report_at"), F.count(F.lit(1)).alias("n_reports"))
    o = stage_outcomes_full(job_runs, messages)
    j = o.join(first_seen, ["job_id", "run_id", "step"], "left")
    return j.select(
        "job_id", "run_id", "step", "outcome",
        seconds_between(F.col("first_report_at"), F.col("started_at")).alias("first_report_s"),
        seconds_between(F.col("decided_at"), F.col("started_at")).alias("decision_s"),
        F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"),
    )


# ------------------------------------------------------------------ release

def jobs_released(job_runs: DataFrame, messages: DataFrame,
                  required_steps: tuple[str, ...] = ("aggregation",)) -> DataFrame:
    """Job runs whose required stages (by default only aggregation, as the
    monitor gates hand-offs) finished in time; other stages don't gate.

    ``released_at`` is the latest decision among the required stages.
    """
    limits = {s: STAGE_LIMITS[s] for s in required_steps}
    first = first_accepted(job_runs, messages, tuple(required_steps))
    o = judge(expected_stages(job_runs, limits), first)
    done = o.groupBy("job_id", "run_id", "started_at", "interval_start").agg(
        F.count(F.when(F.col("outcome") == "done", 1)).alias("_n_done"),
        F.max("decided_at").alias("released_at"),
    )
    return done.where(F.col("_n_done") == len(required_steps)).select(
        "job_id", "run_id", "started_at", "interval_start", "released_at")


# ---------------------------------------------------------------- retrying

def wait_attempts(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Every wait for a stage, from ``started_at``; ``attempts`` is 1 or 2.

    A failed or timed-out first wait restarts ``RETRY_DELAY_S`` after it ended
    and sees only messages received after that end; its start also drives the
    deadline and the freshness rule."""
    decoded = decisive(decode_control(messages))
    # Both attempts read the decisive reports; checkpoint them once (a small
    # slice of the topic) to the shared checkpoint folder.
    checkpoint_root(job_runs.sparkSession)
    routed = route_reports(decoded, job_runs).checkpoint(eager=True)
    first1 = first_by_arrival(
        with_outcome_kind(routed, F.col("started_at")).where(F.col("kind").isNotNull()),
        ["job_id", "run_id", "step"], ["kind", "text", "detail"],
    )
    a1 = judge(expected_stages(job_runs), first1)
    ended = F.coalesce(F.col("decided_at"), F.col("deadline"))
    retry = (
        a1.where(F.col("outcome") != "done")
        .select("job_id", "run_id", "step", ended.alias("ended_at"))
        .withColumn("retry_start", plus_seconds(F.col("ended_at"), RETRY_DELAY_S))
    )
    limit = F.element_at(F.create_map(*[x for s, n in STAGE_LIMITS.items() for x in (F.lit(s), F.lit(n))]),
                         F.col("step"))
    retry = retry.withColumn("deadline", plus_seconds(F.col("retry_start"), limit))
    cand2 = (
        routed.join(retry.select("job_id", "run_id", "step", "ended_at", "retry_start"),
                    ["job_id", "run_id", "step"])
        .where(F.col("received_at") > F.col("ended_at"))
    )
    cand2 = with_outcome_kind(cand2, F.col("retry_start")).where(F.col("kind").isNotNull())
    first2 = first_by_arrival(cand2, ["job_id", "run_id", "step"], ["kind", "text", "detail"])
    a2 = judge(
        retry.select("job_id", "run_id", "step", "deadline", F.col("retry_start").alias("started_at"),
                     F.lit(None).cast("timestamp").alias("interval_start")),
        first2,
    )
    return a1.withColumn("attempts", F.lit(1)).unionByName(a2.withColumn("attempts", F.lit(2)))


def stage_await_with_retry(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Stage outcomes with one retry: that of the first wait if it is done, else that of the second."""
    return wait_attempts(job_runs, messages).where((F.col("outcome") == "done") | (F.col("attempts") == 2)).select(
        "job_id", "run_id", "step", "outcome", "deadline", "decided_at", "detail", "attempts")


# ------------------------------------------------------------------ summary

def summary_answers(requests: DataFrame, messages: DataFrame, keys: list[str]) -> DataFrame:
    """``outcome`` and ``decided_at`` of each of ``requests`` (``keys``, among them ``job_id``, and ``requested_at``).

    The first summary report of the job from the request on decides, if it
    comes within 30 minutes.  No freshness rule applies.
    """
    reports = readable_reports(decisive(decode_control(messages))).where(F.col("step") == SUMMARY_STEP).withColumn(
        "kind", F.when(F.col("status") == DONE, "done").otherwise("failed"))
    cand = reports.join(requests, "job_id").where(F.col("received_at") >= F.col("requested_at"))
    j = requests.join(first_by_arrival(cand, keys, ["kind"]), keys, "left")
    in_time = F.col("received_at").isNotNull() & (
        F.col("received_at") <= plus_seconds(F.col("requested_at"), SUMMARY_LIMIT_S))
    return j.select(
        *keys, "requested_at",
        F.when(in_time, F.col("kind")).otherwise("timed_out").alias("outcome"),
        F.when(in_time, F.col("received_at")).alias("decided_at"),
    )


def summary_await(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Per released run: did the summary step finish within 30 minutes of the
    request (the aggregation's done)?"""
    released = jobs_released(job_runs, messages).select(
        "job_id", "run_id", F.col("released_at").alias("requested_at"))
    return summary_answers(released, messages, ["job_id", "run_id"])


# ------------------------------------------------------------ generic wait

def await_addressed(job_runs: DataFrame, decoded: DataFrame, steps: tuple[str, ...] = STAGES) -> DataFrame:
    """First of the ``decoded`` messages addressed to each expected job stage (exact ``job_id`` and ``step``)."""
    first = first_by_arrival(route_reports(decoded, job_runs, steps), ["job_id", "run_id", "step"], ["text"])
    return first.select("job_id", "run_id", "step", "partition", "offset", "received_at",
                        F.col("text").alias("payload"))
