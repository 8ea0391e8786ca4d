"""Waits without a key, against a search through all messages."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from revlens.operators import waits
from revlens.schemas import CONTROL_MESSAGES, JOB_RUNS
from revlens.sources.tables import Tables
from tests.conftest import table_dirs
from tests.helpers import rows

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _made_up(spark):
    """Messages and runs made up for the test: bursts, long silences, equal times and values that are no text."""
    random.seed(11)
    near = [random.choice([0, 0, 5, 40_000, 3_000_000]) + random.random() * 3 for _ in range(200)]
    when = [START + dt.timedelta(seconds=round(s, 1)) for s in near]
    values = [None, b"{", b"\xff ok", b'{"job_id": "job-3"}', b"plain"]
    messages = [(None, random.choice(values), random.choice("ab"), random.randrange(3), i, t) for i, t in enumerate(when)]
    runs = [(f"job-{i}", f"run-{i}", START + dt.timedelta(seconds=s), None)
            for i, s in enumerate([-90_000_000, -1, 0, 0.3, 2.9, 3.2, 39_999, 40_003, 2_999_999.5, 3_000_002, 3_000_004, 9e7])]
    runs += [("job-x", "no start", None, None)]
    return runs, messages, spark.createDataFrame(runs, JOB_RUNS), spark.createDataFrame(messages, CONTROL_MESSAGES).repartition(3)


def _search(runs, messages, accept):
    found = {}
    for job_id, run_id, started_at, _ in runs:
        hits = [(t, topic, partition, offset) for _, value, topic, partition, offset, t in messages
                if started_at and t >= started_at and accept(value, offset, job_id)]
        found[run_id] = min(hits)[1:] if hits else (None, None, None)
    return found


@pytest.mark.parametrize("column, plain", [
    (None, lambda value, offset, job_id: True),
    ("true", lambda value, offset, job_id: True),
    ("contains(cast(value as string), run.job_id)", lambda value, offset, job_id: job_id.encode() in (value or b"")),
    ("offset % 50 = length(run.job_id)", lambda value, offset, job_id: offset % 50 == len(job_id)),
    ("null", lambda value, offset, job_id: False),
])
def test_first_message_after_start(spark, column, plain):
    runs, messages, runs_df, messages_df = _made_up(spark)
    got = rows(waits.first_message_after_start(runs_df, messages_df, column and F.expr(column)))
    assert {r["run_id"]: (r["topic"], r["partition"], r["offset"]) for r in got} == _search(runs, messages, plain)
    value = {m[4]: m[1] for m in messages}
    assert all(r["preview"] == (value[r["offset"]].decode("utf-8", "replace") if value[r["offset"]] is not None else None)
               for r in got if r["offset"] is not None)


@pytest.mark.parametrize("accept", [None, "true"])
def test_empty_topic_and_no_runs(spark, accept):
    _, _, runs, messages = _made_up(spark)
    silent = rows(waits.first_message_after_start(runs, messages.limit(0), accept and F.expr(accept)))
    assert len(silent) == 13 and all(r["received_at"] is None for r in silent)
    assert rows(waits.first_message_after_start(runs.limit(0), messages, accept and F.expr(accept))) == []


def test_wait_takes_any_predicate(spark, data_dir):
    t = Tables(spark, table_dirs(data_dir)[0])
    done = F.col("is_object") & (F.col("status") == "done")
    addressed = (F.col("job_id") == F.col("expected.job_id")) & (F.col("step") == F.col("expected.step"))
    default = waits.await_first_match(t.job_runs, t.control_messages)
    free = waits.await_first_match(t.job_runs, t.control_messages, done & addressed)
    assert free.exceptAll(default).count() == 0 and default.exceptAll(free).count() == 0 and free.count() > 0
    any_job = waits.await_first_match(t.job_runs, t.control_messages, ~F.col("is_object"))
    first = t.control_messages.where("value is not null").count()
    assert first and any_job.count() == 4 * t.job_runs.count()
    assert any_job.select("partition", "offset").distinct().count() == 1
