import datetime as dt
import json

import pandas as pd
import pytest

from revlens.operators import control, handoffs, ingest
from revlens.sources.tables import Tables
from tests import rules
from tests.conftest import table_dirs
from tests.helpers import rows

KST = dt.timezone(dt.timedelta(hours=9))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    dirs = {d.rsplit("/", 1)[-1]: d for d in table_dirs(data_dir)}
    if request.param not in dirs:
        pytest.skip("table folder missing")
    return dirs[request.param]


def _kst(ts):
    return pd.Timestamp(ts).to_pydatetime().astimezone(KST).isoformat()


def test_handoff_texts_match_python_isoformat(spark, root):
    t = Tables(spark, root)
    runs = pd.read_parquet(f"{root}/job_runs.parquet")
    want = {(r.job_id, r.run_id): (_kst(r.started_at), _kst(r.interval_start)) for r in runs.itertuples()}
    load = {(r["job_id"], r["dag_run_id"]): r["execution_time"] for r in rows(handoffs.load_trigger_build(t.job_runs))}
    summ = {(r["job_id"], r["run_id"]): (r["execution_time"], r["copy_completion_time"])
            for r in rows(handoffs.summary_trigger_build(t.job_runs))}
    for k, (started, interval) in want.items():
        assert load[k] == started
        assert summ[k] == (interval, started)


def test_release_handoffs_and_outbox(spark, root):
    t = Tables(spark, root)
    released = {(r["job_id"], r["run_id"]) for r in rows(control.jobs_released(t.job_runs, t.control_messages))}
    hand = rows(handoffs.job_release_handoffs(t.job_runs, t.control_messages))
    assert {(r["job_id"], r["run_id"], r["kind"]) for r in hand} == {
        (j, r, k) for j, r in released for k in ("load", "summary")}
    out = rows(handoffs.summary_request_outbox(t.job_runs, t.control_messages))
    assert len(out) == len(released)
    for o in out:
        v = json.loads(o["value"])
        assert v["job_id"] == o["key"] and v["request_type"] == "overall_summary" and v["status"] == "requested"
        assert v["redshift_copy_completed"] is False and v["trigger_point"] == "pipeline_completed"


def test_event_times_and_review_dates_match_rules(spark, root):
    t = Tables(spark, root)
    msgs = rules.decoded_messages(pd.read_parquet(f"{root}/control_messages.parquet"))
    got = {(r["partition"], r["offset"]): r["event_time"] for r in rows(control.parse_event_time(t.control_messages))}
    want = {(m["partition"], m["offset"]): rules.parse_iso(m["v"]["timestamp"])
            for m in msgs if m["is_object"] and isinstance(m["v"].get("timestamp"), str)}
    assert got == want
    lines = pd.read_parquet(f"{root}/review_lines.parquet")
    got = {(r["path"], r["line_no"]): (r["review_date"], r["crawled_at"])
           for r in rows(ingest.review_parse_dates(t.review_lines))}
    want = {}
    for r in lines.itertuples(index=False):
        v = rules.loads(rules.repair(r.value))
        if isinstance(v, dict):
            rd, ca = v.get("review_date"), v.get("crawled_at")
            want[(r.path, r.line_no)] = (rules.review_date(rd), rules.parse_iso(ca) if isinstance(ca, str) else None)
    assert got == want


def test_blank_to_null_and_reconcile(spark, root):
    t = Tables(spark, root)
    pdf = pd.read_parquet(f"{root}/reviews.parquet")
    got = rows(ingest.review_blank_to_null(t.reviews))
    assert len(got) == len(pdf)
    blank_titles = sum(1 for x in pdf.title if x is not None and not x.strip(" \t\n\r\f\v"))
    assert sum(1 for r in got if r["title"] is None) == int(pdf.title.isna().sum()) + blank_titles
    rec = {r["load_date"]: r for r in rows(ingest.load_reconcile(t.review_lines, t.reviews))}
    lines = pd.read_parquet(f"{root}/review_lines.parquet")
    for day, r in rec.items():
        sel = lines[lines.path.str.match(rf"^/landing/review-rows/{day}/[^/]+\.json\.gz$")]
        parsed = [rules.parse_line(v) for v in sel.value]
        assert r["n_lines"] == len(sel)
        assert r["n_accepted"] == sum(1 for p in parsed if p is not None and p[1] is None)
        assert r["n_table"] == int((pdf.load_date == day).sum())
        assert r["diff"] == r["n_table"] - r["n_accepted"]


def _normalize(conf, logical_date):
    """Python statement of trigger normalisation."""
    v = rules.loads(conf)
    if not isinstance(v, dict):
        v = {}
    ld = pd.Timestamp(logical_date).to_pydatetime()

    def text(x):
        return x if isinstance(x, str) or x is None else json.dumps(x)

    job = text(v["job_id"]) if "job_id" in v else "unknown"
    src = text(v["source_dag"]) if "source_dag" in v else "unknown"
    et_str = text(v["execution_time"]) if "execution_time" in v else ld.isoformat()
    et = v.get("execution_time")
    parsed = rules.parse_iso(et) if isinstance(et, str) else None
    return job, src, et_str, parsed if parsed is not None else rules.micros(ld)


def test_trigger_normalize_matches_python(spark, root):
    t = Tables(spark, root)
    src = pd.read_parquet(f"{root}/run_triggers.parquet")
    got = {r["run_id"]: (r["job_id"], r["source_dag"], r["execution_time_str"], r["execution_time"])
           for r in rows(handoffs.trigger_normalize(t.run_triggers))}
    assert got == {r.run_id: _normalize(r.conf, r.logical_date) for r in src.itertuples(index=False)}


def test_failure_alerts_follow_retry_outcomes(spark, root):
    t = Tables(spark, root)
    runs = pd.read_parquet(f"{root}/job_runs.parquet")
    msgs = rules.decoded_messages(pd.read_parquet(f"{root}/control_messages.parquet"))
    final = rules.stage_with_retry(runs, msgs)
    alerts = {(r["job_id"], r["run_id"], r["step"]): r for r in rows(handoffs.failure_alerts(t.job_runs,
                                                                                              t.control_messages))}
    want = {k: v for k, v in final.items() if v[0] in ("failed", "timed_out")}
    assert set(alerts) == set(want)
    for k, a in alerts.items():
        outcome, deadline, decided, _, attempts = want[k]
        assert a["task_id"] == "wait_" + k[2] and a["try_number"] == attempts
        assert a["failed_at"] == (decided if outcome == "failed" else deadline)
        lines = a["content"].split("\n")
        assert len(lines) == 9 and lines[3] == f"• Step: {k[2]}" and lines[4] == f"• Job ID: {k[0]}"
        assert json.loads(a["payload"]) == {"content": a["content"]}
