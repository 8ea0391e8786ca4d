"""Waits for the first message after a moment, whatever the message says.

Neither wait has a key to join on: any message may answer any job run.

* ``next_message`` takes every message as an answer.  The topic is reduced to
  its first message per second, per 256 seconds and so on, and a run meets only
  what follows it within its own period of each length, at most 255 rows each.
* ``first_accepted_by`` asks a caller's test of message and run.  Runs walk
  forward through the topic hour by hour, with ever longer strides, and leave as
  soon as they have an answer, so a run is compared with few messages beyond it.

If the test reads the message alone, filter the messages and use the former.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import decode_utf8
from revlens.operators.control import (
    DONE, JOB_SHARES, PREVIEW_CHARS, STAGE_LIMITS, STAGES, await_addressed, decode_control, expected_stages)
from revlens.plans.snapshots import publish

#: Each period holds so many of the next shorter one; four lengths reach from one second to 136 years.
BRANCHES, LENGTHS = 256, 4
#: Seconds of the topic that a run meets in its first stride.
FIRST_STRIDE_S = 3600
ORDER = ["timestamp", "topic", "partition", "offset"]


def next_message(runs: DataFrame, messages: DataFrame, start: str, keys: list[str], payload: list[str]) -> DataFrame:
    """For each of ``runs``, its first message at or after ``start``; runs without one are left out.

    ``messages`` has the columns of ``ORDER``, which also rank them, and of
    ``payload``.  Repeated keys give one row, with the earliest of their answers.
    """
    second = F.unix_seconds("timestamp")
    row = F.struct(*ORDER, *payload).alias("row")
    waiting = runs.where(F.col(start).isNotNull()).select(*keys, F.col(start).alias("_start"),
                                                          F.unix_seconds(start).alias("_second"))
    same = messages.select(second.alias("_second"), row).join(waiting, "_second").where(F.col("row.timestamp") >= F.col("_start"))
    found = [same.select(*keys, "row")]
    firsts = messages.groupBy(second.alias("_at")).agg(F.min(row).alias("row"))
    firsts = publish(firsts, "first-messages")
    for length in range(LENGTHS):
        width = BRANCHES ** length
        at = F.floor(F.col("_at") / width)
        period = firsts.groupBy(at.alias("_at")).agg(F.min("row").alias("row")) if length else firsts
        period = period.withColumn("_within", F.floor(F.col("_at") / BRANCHES))
        own = waiting.withColumn("_own", F.floor(F.col("_second") / width)).withColumn("_within", F.floor(F.col("_own") / BRANCHES))
        found.append(period.join(own, "_within").where(F.col("_at") > F.col("_own")).select(*keys, "row"))
    return reduce(DataFrame.unionByName, found).groupBy(*keys).agg(F.min("row").alias("row")).select(*keys, "row.*")


def first_accepted_by(waits: DataFrame, messages: DataFrame, accept: Column, keys: list[str], order: list[str],
                      payload: list[str], start: str | None = None) -> DataFrame:
    """For each of ``waits``, the first message, by ``order``, that ``accept`` holds for; others are left out.

    ``accept`` reads the columns of both tables; null does not accept.  The
    first column of ``order`` is the message's time.  With ``start``, a column of
    ``waits``, earlier messages do not count, and waits without one find nothing.
    Each time span of the topic is dealt to several tasks, so a burst of
    messages never meets all waits in one.  A wait that nothing answers is
    compared with all messages after its start.
    """
    hour = F.floor(F.unix_seconds(order[0]) / FIRST_STRIDE_S)
    stored = messages.withColumn("_hour", hour).withColumn(
        "_share", F.pmod(F.xxhash64(*order), F.lit(JOB_SHARES)).cast("int"))
    first, last = stored.agg(F.min("_hour"), F.max("_hour")).first()
    begin = F.floor(F.unix_seconds(start) / FIRST_STRIDE_S) if start else F.lit(first)
    left = waits.withColumn("_begin", F.greatest(begin, F.lit(first)))
    if start:
        left = left.where(F.col(start).isNotNull())
        accept = accept & (F.col(order[0]) >= F.col(start))
    answers, walked, stride = [], 0, 1
    while last is not None:
        begin, end = F.col("_begin") + walked, F.least(F.col("_begin") + walked + stride - 1, F.lit(last))
        near = left.where(begin <= end).withColumn("_hour", F.explode(F.sequence(begin, end))).withColumn(
            "_share", F.explode(F.sequence(F.lit(0), F.lit(JOB_SHARES - 1))))
        hits = near.join(stored, ["_hour", "_share"]).where(accept)
        row = F.min(F.struct(*order, *payload)).alias("row")
        answers.append(publish(hits.groupBy(*keys).agg(row), "answers"))
        left = left.join(answers[-1], keys, "left_anti")
        walked, stride = walked + stride, 2 * stride
        if left.where(F.col("_begin") + walked <= last).isEmpty():
            break
    if not answers:
        row = F.struct(*order, *payload).alias("row")
        answers = [waits.join(messages, F.lit(False)).select(*keys, row)]
    return reduce(DataFrame.unionByName, answers).select(*keys, "row.*")


def first_message_after_start(job_runs: DataFrame, messages: DataFrame, accept: Column | None = None) -> DataFrame:
    """For every job run, the first message on the control topic at or after its start, to see that the topic is alive.

    Any message will do, also one without a readable value, unless ``accept``
    tells otherwise: a test of the raw message (``key``, ``value``, ``topic``,
    ``partition``, ``offset``, ``timestamp``) and of the run, a struct ``run``
    with all columns of ``job_runs``.  Runs without such a message have nulls.
    """
    keys = ["job_id", "run_id"]
    if accept is None:
        raw = messages.select(*ORDER, F.substring(decode_utf8(F.col("value")), 1, PREVIEW_CHARS).alias("preview"))
        first = next_message(job_runs, raw, "started_at", keys, ["preview"])
    else:
        runs = job_runs.select(F.struct("*").alias("run"), F.col("job_id").alias("_job"), F.col("run_id").alias("_run"),
                               F.col("started_at").alias("_started_at"))
        first = first_accepted_by(runs, messages, accept, ["_job", "_run"], ORDER, ["value"], "_started_at").select(
            F.col("_job").alias("job_id"), F.col("_run").alias("run_id"), *ORDER,
            F.substring(decode_utf8(F.col("value")), 1, PREVIEW_CHARS).alias("preview"))
    return job_runs.select(*keys).join(first, keys, "left").select(
        *keys, "topic", "partition", "offset", F.col("timestamp").alias("received_at"), "preview")


def await_first_match(job_runs: DataFrame, messages: DataFrame, predicate: Column | None = None,
                      steps: tuple[str, ...] = STAGES) -> DataFrame:
    """First message per expected job stage that satisfies ``predicate``, at any time.

    The predicate reads the decoded message (``text``, ``is_object``, ``job_id``,
    ``step``, ``status``, ``event_time``, ``received_at``) and the stage waited
    for, a struct ``expected`` (``job_id``, ``run_id``, ``step``, ``started_at``,
    ``interval_start``, ``limit_s``, ``deadline``).  Nothing else is asked of a
    message, not even that it names the job.  By default it must report the very
    job and stage as done, which is a plain join.  Messages that fail the test
    are skipped, never errors.
    """
    decoded = decode_control(messages)
    if predicate is None:
        return await_addressed(job_runs, decoded.where(F.col("status") == DONE), steps)
    stages = expected_stages(job_runs, {s: STAGE_LIMITS.get(s, 0) for s in steps})
    waits = stages.select(F.struct("*").alias("expected"), F.col("job_id").alias("_job"), F.col("run_id").alias("_run"),
                          F.col("step").alias("_step"))
    first = first_accepted_by(waits, decoded, predicate, ["_job", "_run", "_step"], ["received_at", "partition", "offset"],
                              ["text"])
    return first.select(F.col("_job").alias("job_id"), F.col("_run").alias("run_id"), F.col("_step").alias("step"),
                        "partition", "offset", "received_at", F.col("text").alias("payload"))
