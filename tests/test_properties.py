"""Laws of the statistics and of repeated writes, over generated review tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revlens.operators import ingest, stats
from revlens.schemas import REVIEW
from tests.helpers import rows

# Generated rows are made up for the test: padded job ids, odd labels,
# missing ratings and missing periods.
JOBS = st.sampled_from(["j1", " j1", "j1 ", "j2", "J2", None])
LABELS = st.sampled_from(["긍정", "부정", "중립", "긍정 ", "unknown", "positive", None])
MONTHS = st.sampled_from(["202401", "202402", "202312", None])
RATINGS = st.one_of(st.none(), st.integers(1, 5).map(float))
REVIEW_ROW = st.tuples(JOBS, LABELS, MONTHS, st.integers(1, 28), RATINGS,
                       st.sampled_from(["20240320", "20240321", None]))


def _frame(spark, data):
    out = []
    for i, (job, label, month, day, rating, load_date) in enumerate(data):
        row = {f.name: None for f in REVIEW.fields}
        row.update(review_id=f"r{i % 7}", job_id=job, sentiment=label, yyyymm=month, rating=rating,
                   yyyymmdd=None if month is None else f"{month}{day:02d}", load_date=load_date)
        out.append(tuple(row[f.name] for f in REVIEW.fields))
    return spark.createDataFrame(out, REVIEW)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=st.lists(REVIEW_ROW, min_size=0, max_size=30))
def test_statistics_laws(spark, data):
    df = _frame(spark, data)
    monthly = rows(stats.review_stats_monthly(df))
    daily = rows(stats.review_stats_daily(df))
    for r in monthly + daily:
        assert r["positive_reviews"] + r["negative_reviews"] + r["neutral_reviews"] <= r["total_reviews"]
    per_job = {}
    for job, *_ in data:
        if job is not None:
            per_job[job.strip(" ")] = per_job.get(job.strip(" "), 0) + 1
    for grain in (monthly, daily):
        totals = {}
        for r in grain:
            totals[r["job_id"]] = totals.get(r["job_id"], 0) + r["total_reviews"]
        assert totals == per_job
    docs = rows(stats.job_stats_document(df))
    assert {d["job_id"] for d in docs} == set(per_job)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(data=st.lists(REVIEW_ROW, min_size=0, max_size=20), new=st.lists(REVIEW_ROW, min_size=0, max_size=10))
def test_repeated_writes_change_nothing(spark, data, new):
    stored = stats.job_stats_document(_frame(spark, data), F.lit("2024-01-01").cast("timestamp"))
    fresh = stats.storable(stats.job_stats_document(_frame(spark, new), F.lit("2024-02-01").cast("timestamp")))
    once = stats.upsert_documents(stored, fresh)
    twice = stats.upsert_documents(once, fresh)
    assert sorted(map(str, rows(once))) == sorted(map(str, rows(twice)))

    table = _frame(spark, data)
    batch = _frame(spark, new).withColumn("load_date", F.lit("20240320"))
    one = ingest.replace_day(table, batch, "20240320", key_column="load_date")
    two = ingest.replace_day(one, batch, "20240320", key_column="load_date")
    assert sorted(map(str, rows(one))) == sorted(map(str, rows(two)))


# Messages made up for the test: random statuses, payload times and arrival
# times around one job's start and deadline.
STATUS = st.sampled_from(["done", "DONE", " done", "running", "fail", "FAILED", "error", "Done"])
MESSAGE = st.tuples(
    st.sampled_from(["j1", "j2", "J1"]), st.sampled_from(["analysis", "aggregation", "Analysis"]), STATUS,
    st.integers(-900, 700), st.one_of(st.none(), st.integers(-1200, 700)), st.booleans(),
)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(msgs=st.lists(MESSAGE, min_size=0, max_size=12))
def test_stage_outcomes_match_rules_on_generated_messages(spark, msgs):
    import datetime as dt
    import json

    import pandas as pd

    from revlens.operators import control
    from tests import rules

    start = dt.datetime(2024, 1, 15, 12, 0, tzinfo=dt.timezone.utc)
    runs_pd = pd.DataFrame({"job_id": ["j1"], "run_id": ["r1"], "started_at": [start], "interval_start": [start]})
    runs = spark.createDataFrame(runs_pd)
    data = []
    for i, (job, step, status, recv_s, event_s, with_error) in enumerate(msgs):
        payload = {"job_id": job, "step": step, "status": status}
        if event_s is not None:
            payload["timestamp"] = (start + dt.timedelta(seconds=event_s)).isoformat()
        if with_error:
            payload["error_message"] = "boom"
        data.append((b"k", json.dumps(payload).encode(), "control", i % 2, i,
                     start + dt.timedelta(seconds=recv_s)))
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages = spark.createDataFrame(data, schema)
    pdm = pd.DataFrame(data, columns=["key", "value", "topic", "partition", "offset", "timestamp"])
    expected = rules.stage_outcomes(runs_pd, rules.decoded_messages(pdm))
    got = rows(control.stage_outcomes(runs, messages))
    assert {(g["job_id"], g["run_id"], g["step"]): (g["outcome"], g["deadline"], g["decided_at"], g["detail"])
            for g in got} == expected


# Raw lines made up for the test: values of every kind in numeric, boolean,
# text and date fields, invalid bytes and broken shapes.
VALUE = st.one_of(
    st.none(), st.booleans(), st.integers(-5, 300000), st.floats(-10, 10, allow_nan=False).map(lambda x: round(x, 2)),
    st.sampled_from(["4", " 5 ", "4.0", "2.5", "다섯", "278,400", "", "  ", "true", "FALSE", "1e2", "abc",
                     "2024-03-01", "2024.03.01", "20240301 10:00", "2024-02-30", "2024-03-01T10:00:00+09:00"]),
    st.lists(st.sampled_from(["a", 1]), max_size=2),
)
FIELDS = st.sampled_from(["review_id", "rating", "year", "final_price", "has_content", "title", "review_date",
                          "crawled_at", "keywords", "day", "is_trial", "job_id"])


@st.composite
def raw_line(draw):
    import json
    obj = draw(st.dictionaries(FIELDS, VALUE, max_size=6))
    text = json.dumps(obj, ensure_ascii=False).encode()
    shape = draw(st.sampled_from(["ok", "ok", "ok", "bad_byte", "two", "array", "cut", "blank"]))
    if shape == "bad_byte":
        text = text[:-1] + b"\xff" + text[-1:]
    elif shape == "two":
        text = text + text
    elif shape == "array":
        text = b"[" + text + b"]"
    elif shape == "cut":
        text = text[: max(1, len(text) // 2)]
    elif shape == "blank":
        text = b"  "
    return text


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(raw_line(), min_size=1, max_size=15))
def test_line_parse_matches_rules_on_generated_lines(spark, lines):
    import pandas as pd

    from tests.test_ingest import P, _compare, _lines
    pdf = pd.DataFrame({"path": P, "line_no": range(1, len(lines) + 1), "value": lines})
    _compare(spark, pdf, _lines(spark, lines))
