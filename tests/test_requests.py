import json

import pandas as pd
import pytest

from revlens.operators import handoffs
from revlens.operators import requests as rq
from revlens.sources.tables import Tables
from tests import rules
from tests.conftest import table_dirs
from tests.helpers import rows

# Request configurations made up for the test, covering each routing rule.
CONFS = [
    '{"url": "u"}',
    '{"url": "u", "review_cnt": null, "product_id": ""}',
    '{"url": "u", "url_list": ["a", "b"]}',
    '{"url": "u", "url_list": []}',
    '{"url": "u", "url_list": "a"}',
    '{}',
    '{"url": ""}',
    '{"url": 5}',
    '{job_id: broken',
    '[1]',
    '{"job_id": 7, "url": "u", "review_cnt": "12", "product_id": "P1"}',
    '{"a": 1}{"b": 2}',
    '{"job_id": "j", "url_list": [1, null]}',
]


def test_dispatch_rules(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(CONFS)], "request_id bigint, conf string")
    got = {r["request_id"]: r for r in rows(rq.crawl_request_dispatch(df))}
    for i, conf in enumerate(CONFS):
        shape, endpoint, body, reason = rules.dispatch(conf)
        g = got[i]
        assert (g["shape"], g["endpoint"], g["reject_reason"]) == (shape, endpoint, reason), conf
        assert (json.loads(g["body"]) if g["body"] else None) == body, conf


def test_dispatch_matches_rules_on_tables(spark, data_dir):
    for root in table_dirs(data_dir):
        src = pd.read_parquet(f"{root}/crawl_requests.parquet")
        got = {r["request_id"]: r for r in rows(rq.crawl_request_dispatch(Tables(spark, root).crawl_requests))}
        assert len(got) == len(src)
        for r in src.itertuples(index=False):
            shape, endpoint, body, reason = rules.dispatch(r.conf)
            g = got[r.request_id]
            assert (g["shape"], g["endpoint"], g["reject_reason"]) == (shape, endpoint, reason)
            assert (json.loads(g["body"]) if g["body"] else None) == body


@pytest.mark.parametrize("status,body,result,message", [
    (200, '{"status": "processing"}', "failed", "작업이 이미 실행 중입니다."),
    (200, '{"status": "processing", "message": "busy"}', "failed", "busy"),
    (200, '{"status": "PROCESSING"}', "success", None),
    (200, "accepted", "success", None),
    (200, "", "success", None),
    (200, "[1]", "failed", None),
    (500, '{"status": "accepted"}', "failed", None),
    (404, "<html></html>", "failed", None),
])
def test_response_rules(spark, status, body, result, message):
    df = spark.createDataFrame([("j", status, body, None)],
                               "job_id string, http_status int, body string, responded_at timestamp")
    g = rows(rq.crawl_response_classify(df))[0]
    assert (g["result"], g["message"]) == (result, message)


def test_first_start_per_job(spark):
    import datetime as dt
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([
        ("j", 200, '{"status": "accepted"}', t0 + dt.timedelta(seconds=5)),
        ("j", 200, '{"status": "accepted"}', t0 + dt.timedelta(seconds=9)),
        ("j", 500, "", t0),
    ], "job_id string, http_status int, body string, responded_at timestamp")
    got = sorted(rows(rq.crawl_start_register(df)), key=lambda r: r["responded_at"])
    assert [g["first_start"] for g in got] == [False, True, False]
    assert got[0]["started_at"] is None and got[1]["started_at"] == got[1]["responded_at"]


def test_run_dates_match_rules(spark, data_dir):
    import datetime as dt
    ld = dt.datetime(2024, 1, 14, 20, 0, tzinfo=dt.timezone.utc)
    confs = ['{"execution_time": "2024-01-15T03:00:00+09:00"}', '{"execution_time": "2024-01-14T18:00:00Z"}',
             '{"execution_time": ""}', "{}", '{"execution_time": null}', '{"execution_time": "garbage"}',
             "not json", '{"execution_time": "2024-02-30T00:00:00Z"}', '{"execution_time": 5}']
    df = spark.createDataFrame([(str(i), ld, c) for i, c in enumerate(confs)],
                               "run_id string, logical_date timestamp, conf string")
    got = {r["run_id"]: r["run_date"] for r in rows(handoffs.run_date_key(df))}
    assert got == {str(i): rules.run_date(c, ld) for i, c in enumerate(confs)}
    assert got["0"] == "20240115" and got["1"] == "20240114" and got["2"] == "20240114" and got["5"] is None
    res = {r["run_id"]: r for r in rows(handoffs.load_run_resolve(df))}
    assert res["5"]["reject_reason"] == "bad_execution_time" and res["0"]["reject_reason"] is None
    norm = {r["run_id"]: r for r in rows(handoffs.trigger_normalize(df))}
    assert norm["3"]["job_id"] == "unknown" and norm["3"]["execution_time_str"] == "2024-01-14T20:00:00+00:00"
    assert norm["4"]["execution_time_str"] is None
    for root in table_dirs(data_dir):
        src = pd.read_parquet(f"{root}/run_triggers.parquet")
        got = {r["run_id"]: r["run_date"] for r in rows(handoffs.run_date_key(Tables(spark, root).run_triggers))}
        assert got == {r.run_id: rules.run_date(r.conf, r.logical_date) for r in src.itertuples(index=False)}


def test_seoul_text(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from revlens.functions.timefmt import seoul_iso
    df = spark.createDataFrame([(dt.datetime(2024, 2, 15, 1, 12, 7, 481000, tzinfo=dt.timezone.utc),),
                                (dt.datetime(2024, 2, 15, 20, 0, 0, tzinfo=dt.timezone.utc),)], "t timestamp")
    got = [r[0] for r in df.select(seoul_iso(F.col("t"))).collect()]
    assert got == ["2024-02-15T10:12:07.481000+09:00", "2024-02-16T05:00:00+09:00"]


def test_summary_request_from_conf_defaults(spark):
    import datetime as dt

    from pyspark.sql import functions as F
    as_of = F.lit(dt.datetime(2024, 5, 1, 3, 4, 5, tzinfo=dt.timezone.utc)).cast("timestamp")
    # Hand-off configurations made up for the test.
    df = spark.createDataFrame([('{"job_id": "j1", "execution_time": null}',), ("{}",), ("broken",)], "conf string")
    got = rows(handoffs.summary_request_from_conf(df, as_of=as_of))
    assert got[0]["job_id"] == "j1" and got[0]["execution_time"] is None
    assert got[0]["copy_completion_time"] == "2024-05-01T03:04:05" and got[0]["redshift_copy_completed"] is False
    assert got[1]["job_id"] == "unknown" and got[1]["source_dag"] == "unknown"
    assert got[1]["request_type"] == "overall_summary" and got[1]["status"] == "requested"


def test_release_requires_all_given_steps(spark, data_dir):
    from revlens.operators import control
    root = table_dirs(data_dir)[0]
    t = Tables(spark, root)
    agg_only = {(r["job_id"], r["run_id"]) for r in rows(control.jobs_released(t.job_runs, t.control_messages))}
    board = rows(control.job_status_board(t.job_runs, t.control_messages))
    both = {(r["job_id"], r["run_id"]) for r in rows(
        control.jobs_released(t.job_runs, t.control_messages, ("transform", "aggregation")))}
    assert both == {(b["job_id"], b["run_id"]) for b in board if b["aggregation"] == "done" and b["transform"] == "done"}
    assert both <= agg_only
