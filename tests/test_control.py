import json

import pandas as pd
import pytest

from revlens.operators import control
from revlens.operators.waits import await_first_match
from revlens.sources.tables import Tables
from tests import rules
from tests.conftest import table_dirs
from tests.helpers import rows


def _inputs(spark, root):
    t = Tables(spark, root)
    runs = pd.read_parquet(f"{root}/job_runs.parquet")
    msgs = rules.decoded_messages(pd.read_parquet(f"{root}/control_messages.parquet"))
    return t, runs, msgs


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def tables(request, spark, data_dir):
    dirs = {d.rsplit("/", 1)[-1]: d for d in table_dirs(data_dir)}
    if request.param not in dirs:
        pytest.skip("table folder missing")
    return _inputs(spark, dirs[request.param])


def test_decode_matches_rules(tables):
    t, _, msgs = tables
    got = {(r["partition"], r["offset"]): r for r in rows(control.control_decode(t.control_messages))}
    assert len(got) == len(msgs)
    for m in msgs:
        g = got[(m["partition"], m["offset"])]
        assert g["text"] == m["text"]
        assert g["is_object"] == m["is_object"]
        for k in ("job_id", "step", "status", "event_time", "error_message"):
            assert g[k] == m[k], (k, m["text"])


def test_stage_outcomes_match_rules(tables):
    t, runs, msgs = tables
    expected = rules.stage_outcomes(runs, msgs)
    got = rows(control.stage_outcomes(t.job_runs, t.control_messages))
    assert len(got) == len(expected) == 4 * len(runs)
    for g in got:
        e = expected[(g["job_id"], g["run_id"], g["step"])]
        assert (g["outcome"], g["deadline"], g["decided_at"], g["detail"]) == e


def test_board_and_release_agree_with_outcomes(tables):
    t, runs, msgs = tables
    expected = rules.stage_outcomes(runs, msgs)
    board = rows(control.job_status_board(t.job_runs, t.control_messages))
    assert len(board) == len(runs)
    for b in board:
        for step in rules.STAGE_LIMITS:
            assert b[step] == expected[(b["job_id"], b["run_id"], step)][0]
        assert b["released"] == (b["aggregation"] == "done")
    released = {(r["job_id"], r["run_id"]) for r in rows(control.jobs_released(t.job_runs, t.control_messages))}
    assert released == {(b["job_id"], b["run_id"]) for b in board if b["released"]}


def test_summary_counts_add_up(tables):
    t, runs, _ = tables
    for r in rows(control.stage_outcome_summary(t.job_runs, t.control_messages)):
        assert r["n_done"] + r["n_failed"] + r["n_timed_out"] == len(runs)


def test_retry_matches_rules(tables):
    t, runs, msgs = tables
    expected = rules.stage_with_retry(runs, msgs)
    got = rows(control.stage_await_with_retry(t.job_runs, t.control_messages))
    assert len(got) == len(expected)
    for g in got:
        e = expected[(g["job_id"], g["run_id"], g["step"])]
        assert (g["outcome"], g["deadline"], g["decided_at"], g["detail"], g["attempts"]) == e


def test_summary_await_matches_rules(tables):
    t, runs, msgs = tables
    expected = rules.summary_await(runs, msgs)
    got = rows(control.summary_await(t.job_runs, t.control_messages))
    assert {(g["job_id"], g["run_id"]): (g["requested_at"], g["outcome"], g["decided_at"]) for g in got} == expected


# Hand-built messages for one job stage, as in the design notes; the job ids
# and payloads are made up for the test.
START = "2024-01-15 12:00:00"


def _case(spark, payloads, received="2024-01-15 12:01:00"):
    runs = spark.createDataFrame(
        [("j1", "r1", pd.Timestamp(START, tz="UTC").to_pydatetime(), pd.Timestamp(START, tz="UTC").to_pydatetime())],
        "job_id string, run_id string, started_at timestamp, interval_start timestamp")
    data = []
    for i, p in enumerate(payloads):
        if isinstance(p, tuple):
            p, rec = p
        else:
            rec = received
        value = p if isinstance(p, (bytes, type(None))) else json.dumps(p).encode()
        data.append((b"k", value, "control", 0, i, pd.Timestamp(rec, tz="UTC").to_pydatetime()))
    msgs = spark.createDataFrame(data, "key binary, value binary, topic string, partition int, offset bigint, "
                                       "timestamp timestamp")
    out = {r["step"]: r for r in rows(control.stage_outcomes(runs, msgs))}
    return out["analysis"]


def _msg(status="done", ts="2024-01-15T12:00:30Z", **kw):
    d = {"job_id": "j1", "step": "analysis", "status": status}
    if ts is not None:
        d["timestamp"] = ts
    d.update(kw)
    return d


@pytest.mark.parametrize("payload,outcome", [
    (_msg("DONE"), "done"),
    (_msg(ts="2024-01-15T21:00:30+09:00"), "done"),
    (_msg(ts="2024-01-15T11:56:00Z"), "done"),
    (_msg(ts="2024-01-15T11:55:59Z"), "timed_out"),
    (_msg(ts=None), "done"),
    (_msg(ts="yesterday"), "done"),
    (_msg(ts="2024-01-15T12:00:30"), "done"),
    (_msg(" done"), "timed_out"),
    (_msg("running"), "timed_out"),
    (_msg(job_id="J1"), "timed_out"),
    (_msg(step="Analysis"), "timed_out"),
    (b'{bad', "timed_out"),
    (None, "timed_out"),
    (b"[1]", "timed_out"),
    (_msg(job_id=1), "timed_out"),
])
def test_single_message_cases(spark, payload, outcome):
    assert _case(spark, [payload])["outcome"] == outcome


def test_old_failure_still_fails_and_first_wins(spark):
    r = _case(spark, [(_msg("FAILED", ts="2024-01-15T09:00:00Z", error_message="x"), "2024-01-15 12:00:40"),
                      _msg("done")])
    assert (r["outcome"], r["detail"]) == ("failed", "x")
    r = _case(spark, [(_msg("done"), "2024-01-15 12:00:40"), _msg("failed")])
    assert r["outcome"] == "done"


def test_failure_detail_falls_back_to_payload(spark):
    p = _msg("error", error_message="")
    r = _case(spark, [p])
    assert r["outcome"] == "failed" and json.loads(r["detail"]) == p


def test_earlier_run_done_is_stale(spark):
    r = _case(spark, [(_msg(ts="2024-01-15T11:00:00Z"), "2024-01-15 11:00:00")])
    assert r["outcome"] == "timed_out"


def test_report_after_deadline_times_out(spark):
    r = _case(spark, [(_msg(), "2024-01-15 12:05:01")])
    assert r["outcome"] == "timed_out" and r["decided_at"] is None
    r = _case(spark, [(_msg(), "2024-01-15 12:05:00")])
    assert r["outcome"] == "done"


def test_stage_timing(tables):
    t, runs, msgs = tables
    expected = rules.stage_outcomes(runs, msgs)
    starts = {(r.job_id, r.run_id): rules.micros(r.started_at) for r in runs.itertuples(index=False)}
    got = rows(control.stage_timing(t.job_runs, t.control_messages))
    assert len(got) == 4 * len(runs)
    for g in got:
        key = (g["job_id"], g["run_id"], g["step"])
        seen = [m["received_at"] for m in msgs if m["job_id"] == g["job_id"] and m["step"] == g["step"]]
        assert g["n_reports"] == len(seen)
        start = starts[(g["job_id"], g["run_id"])]
        if seen:
            assert abs(g["first_report_s"] - (min(seen) - start) / 1e6) < 1e-6
        dec = expected[key][2]
        assert (g["decision_s"] is None) == (dec is None)


def test_job_run_report_agrees_with_parts(tables, spark):
    from revlens.operators import reports, requests, stats
    t, runs, _ = tables
    rep = {(r["job_id"], r["run_id"]): r for r in rows(reports.job_run_report(
        t.job_runs, t.control_messages, t.crawl_responses, t.reviews, t.job_stats_docs))}
    assert len(rep) == len(runs)
    board = rows(control.job_status_board(t.job_runs, t.control_messages))
    counts = {r["job_id"]: r["cnt"] for r in rows(stats.review_count_by_job(t.job_runs, t.reviews))}
    accepted = {r["job_id"] for r in rows(requests.crawl_start_register(t.crawl_responses)) if r["first_start"]}
    stored = {r["job_id"] for r in rows(t.job_stats_docs.select("job_id"))}
    for b in board:
        r = rep[(b["job_id"], b["run_id"])]
        assert all(r[s] == b[s] for s in rules.STAGE_LIMITS) and r["released"] == b["released"]
        assert r["review_rows"] == counts[b["job_id"]]
        assert r["crawl_accepted"] == (b["job_id"] in accepted)
        assert r["has_document"] == (b["job_id"] in stored)


def test_quarantine_and_any_message_match_rules(tables):
    t, _, msgs = tables
    expected = {}
    for m in msgs:
        if m["text"] is None:
            reason = "null_value"
        elif not m["is_json"]:
            reason = "invalid_json"
        elif not m["is_object"]:
            reason = "not_object"
        elif m["job_id"] is None:
            reason = "bad_job_id"
        elif m["step"] is None:
            reason = "bad_step"
        else:
            continue
        expected[(m["partition"], m["offset"])] = (reason, None if m["text"] is None else m["text"][:1000])
    got = {(r["partition"], r["offset"]): (r["reason"], r["preview"])
           for r in rows(control.control_quarantine(t.control_messages))}
    assert got == expected
    anym = rows(control.control_any_message(t.control_messages))
    assert len(anym) == len(msgs) and all(r["accepted"] for r in anym)


def test_job_done_matches_rules(tables):
    t, runs, msgs = tables
    jobs = set(runs.job_id)
    expected = set()
    for m in msgs:
        v = m["v"]
        if v is None or not isinstance(v.get("job_id"), str) or v["job_id"] not in jobs:
            continue
        status = v.get("status")
        text = None if status is None else (status if isinstance(status, str) else json.dumps(status))
        if text is not None and text.lower() == "done":
            expected.add((v["job_id"], m["partition"], m["offset"]))
    got = {(r["job_id"], r["partition"], r["offset"]) for r in rows(control.control_job_done(t.job_runs,
                                                                                              t.control_messages))}
    assert got == expected


def _matched(runs, msgs):
    out = []
    for r in runs.itertuples(index=False):
        for m in msgs:
            if m["job_id"] == r.job_id and m["step"] in rules.STAGE_LIMITS:
                out.append((r, m))
    return out


def test_match_freshness_and_lists(tables):
    t, runs, msgs = tables
    pairs = _matched(runs, msgs)
    got = {(r["job_id"], r["run_id"], r["step"], r["partition"], r["offset"])
           for r in rows(control.control_match_expected(t.job_runs, t.control_messages))}
    assert got == {(r.job_id, r.run_id, m["step"], m["partition"], m["offset"]) for r, m in pairs}

    fresh = {(r["job_id"], r["run_id"], r["step"], r["partition"], r["offset"]): (r["kept"], r["reason"])
             for r in rows(control.control_freshness(t.job_runs, t.control_messages))}
    want = {}
    for r, m in pairs:
        if m["status"] != "done":
            continue
        start, et = rules.micros(r.started_at), m["event_time"]
        if et is None:
            reason = "no_time"
        elif et >= start:
            reason = "on_time"
        elif max(m["received_at"], start) - et <= 300_000_000:
            reason = "grace"
        else:
            reason = "stale"
        want[(r.job_id, r.run_id, m["step"], m["partition"], m["offset"])] = (reason != "stale", reason)
    assert fresh == want

    done = {(r["job_id"], r["run_id"], r["step"], r["partition"], r["offset"])
            for r in rows(control.control_step_done(t.job_runs, t.control_messages))}
    assert done == {k for k, (kept, _) in want.items() if kept}
    failed = {(r["job_id"], r["run_id"], r["step"], r["partition"], r["offset"]): r["detail"]
              for r in rows(control.control_step_failed(t.job_runs, t.control_messages))}
    assert failed == {(r.job_id, r.run_id, m["step"], m["partition"], m["offset"]):
                      (m["error_message"] if m["error_message"] else m["text"])
                      for r, m in pairs if m["status"] in rules.FAILS}


def test_first_outcome_and_generic_wait(tables):
    t, runs, msgs = tables
    got = {(r["job_id"], r["run_id"], r["step"]): (r["kind"], r["received_at"], r["offset"])
           for r in rows(control.stage_first_outcome(t.job_runs, t.control_messages))}
    want = {}
    for r in runs.itertuples(index=False):
        for step in rules.STAGE_LIMITS:
            b = rules.first_accepted(msgs, r.job_id, step, rules.micros(r.started_at))
            if b:
                want[(r.job_id, r.run_id, step)] = (b[1], b[0][0], b[0][2])
    assert got == want
    waits = {(r["job_id"], r["run_id"], r["step"]): r["offset"]
             for r in rows(await_first_match(t.job_runs, t.control_messages))}
    want_w = {}
    for r, m in _matched(runs, msgs):
        if m["is_object"] and m["status"] == "done":
            k = (r.job_id, r.run_id, m["step"])
            cand = (m["received_at"], m["partition"], m["offset"])
            if k not in want_w or cand < want_w[k]:
                want_w[k] = cand
    assert waits == {k: v[2] for k, v in want_w.items()}


def test_latency_quantiles_within_rank_tolerance(tables):
    import math
    t, runs, msgs = tables
    oc = rules.stage_outcomes(runs, msgs)
    starts = {(r.job_id, r.run_id): rules.micros(r.started_at) for r in runs.itertuples(index=False)}
    got = {r["step"]: r for r in rows(control.stage_latency_quantiles_approx(t.job_runs, t.control_messages))}
    for step in rules.STAGE_LIMITS:
        lat = sorted((v[2] - starts[(j, run)]) / 1e6 for (j, run, s), v in oc.items()
                     if s == step and v[0] in ("done", "failed"))
        g = got[step]
        assert g["n"] == len(lat)
        for q, col in ((0.5, "p50"), (0.95, "p95")):
            exact = math.ceil(q * len(lat))
            ranks = [i + 1 for i, x in enumerate(lat) if abs(x - g[col]) < 1e-9]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= 0.01 * len(lat) + 1e-9


def test_busy_job_is_combined_before_its_shuffle(spark, data_dir):
    t = Tables(spark, table_dirs(data_dir)[-1])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = control.stage_first_outcome(t.job_runs, t.control_messages)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    final, between, partial = plan.partition("partial_min")[0], "Exchange hashpartitioning(job_id", "partial_min"
    assert partial in plan and between in final
