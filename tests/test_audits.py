"""The summary hand-over audit and the daily numbers, against loops over the rows."""

import datetime as dt
from collections import Counter, defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens.operators import handoffs, reports
from revlens.operators import requests as request_ops
from revlens.sources.tables import Tables
from tests import rules
from tests.conftest import table_dirs
from tests.helpers import rows


@pytest.fixture(scope="module", params=[0, -1])
def root(request, data_dir):
    return table_dirs(data_dir)[request.param]


def test_summary_requests_are_matched_to_releases(spark, root):
    t = Tables(spark, root)
    msgs = rules.decoded_messages(pd.read_parquet(f"{root}/control_messages.parquet"))
    outcomes = rules.stage_outcomes(pd.read_parquet(f"{root}/job_runs.parquet"), msgs)
    released = Counter(job for (job, _, step), o in outcomes.items() if step == "aggregation" and o[0] == "done")
    first, asked = {}, defaultdict(list)
    for r in pd.read_parquet(f"{root}/summary_requests.parquet").itertuples(index=False):
        v = rules.loads(rules.decode(r.value))
        if isinstance(v, dict) and isinstance(v.get("job_id"), str) and v.get("request_type") == "overall_summary":
            k = (v["job_id"], r.key and bytes(r.key), bytes(r.value))
            first[k] = min(first.get(k, float("inf")), rules.micros(r.timestamp))
    for (job, _, _), at in first.items():
        asked[job].append(at)
    want = {}
    for job in set(released) | set(asked):
        since, answer = min(asked[job], default=None), None
        if since is not None:
            reports_of = sorted((m["received_at"], m["partition"], m["offset"], m["status"]) for m in msgs
                                if m["job_id"] == job and m["step"] == "summary" and m["received_at"] >= since
                                and m["status"] in rules.FAILS | {"done"})
            in_time = reports_of and reports_of[0][0] <= since + 1_800_000_000
            answer = ("done" if reports_of[0][3] == "done" else "failed") if in_time else "timed_out"
        n, m = released[job], len(asked[job])
        want[job] = (n, m, since, "missing" if m < n else "extra" if m > n else "ok", answer)

    def audit(requests):
        got = rows(handoffs.summary_request_audit(t.job_runs, t.control_messages, handoffs.read_summary_requests(requests)))
        assert len({r["job_id"] for r in got}) == len(got)
        return {r["job_id"]: (r["released"], r["requested"], r["first_requested_at"], r["verdict"], r["answer"]) for r in got}

    again = t.summary_requests.withColumns({"timestamp": F.col("timestamp") + F.expr("interval 1 day"), "offset": F.col("offset") + 10**6})
    assert audit(t.summary_requests) == want == audit(t.summary_requests.unionByName(again))
    read = handoffs.read_summary_requests(t.summary_requests)
    assert read.where("reason is null").count() == len(first) and read.where("reason is not null").count() > 0


def test_daily_numbers(spark, root):
    t = Tables(spark, root)
    want = defaultdict(Counter)

    def day(time):
        return (pd.Timestamp(time).tz_localize(None) + dt.timedelta(hours=9)).strftime("%Y%m%d")

    def is_day(text):
        return text is not None and len(text) == 8 and text.isdigit() and not pd.isna(pd.to_datetime(text, format="%Y%m%d", errors="coerce"))

    for r in pd.read_parquet(f"{root}/crawl_requests.parquet").itertuples():
        want[day(r.requested_at)]["requests"] += 1
    for r in request_ops.crawl_response_classify(t.crawl_responses).where("result = 'failed'").select(
            F.unix_micros("responded_at").alias("at")).collect():
        want[day(pd.Timestamp(r.at, unit="us"))]["crawl_failures"] += 1
    runs = pd.read_parquet(f"{root}/job_runs.parquet")
    outcomes = rules.stage_outcomes(runs, rules.decoded_messages(pd.read_parquet(f"{root}/control_messages.parquet")))
    for r in runs.itertuples():
        counts = want[day(r.started_at)]
        counts["runs"] += 1
        for step in rules.STAGE_LIMITS:
            outcome = outcomes[r.job_id, r.run_id, step][0]
            counts[f"stages_{outcome}"] += 1
            counts["released"] += step == "aggregation" and outcome == "done"
    for path in pd.read_parquet(f"{root}/review_lines.parquet").path:
        parts = path.split("/")
        if path.startswith("/landing/review-rows/") and len(parts) == 5 and path.endswith(".json.gz") and is_day(parts[3]):
            want[parts[3]]["lines_landed"] += 1
    for load_date in pd.read_parquet(f"{root}/reviews.parquet").load_date:
        if is_day(load_date):
            want[load_date]["rows_loaded"] += 1
    got = rows(reports.monitoring_daily(t.crawl_requests, t.crawl_responses, t.job_runs, t.control_messages, t.review_lines, t.reviews))
    names = [n for n in got[0] if n != "day"]
    assert {r["day"]: tuple(r[n] for n in names) for r in got} == {d: tuple(c[n] for n in names) for d, c in want.items() if c.total()}
