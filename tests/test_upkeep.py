"""Calendar repair, open waits, requests to send again and the search index, against plain-Python statements of the rules."""

import datetime as dt
import json
import math
import random
import re
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from revlens.operators.calendar import REVIEW_CALENDAR_REPAIR_SQL, review_calendar_repair
from revlens.operators.control import wait_attempts
from revlens.operators.fraud import review_fraud_flags
from revlens.operators.pool import open_by_hour
from revlens.operators.search import ReviewIndex
from revlens.plans import monitor, requests, stats
from revlens.schemas import REVIEW, REVIEW_COLUMNS
from revlens.sources.tables import Tables
from tests.conftest import table_dirs
from tests.helpers import rows


def _reviews(spark, given):
    """Reviews made up for the test, columns that are not given null."""
    return spark.createDataFrame([tuple(r.get(c) for c in REVIEW_COLUMNS) for r in given], REVIEW)


def test_first_real_date_sets_the_calendar(spark):
    d = dt.date
    given = [
        ({"review_date": d(2024, 2, 29), "yyyymmdd": "20230101", "month": 7}, d(2024, 2, 29)),
        ({"yyyymmdd": "20240331", "year": 1999, "weekday": "3"}, d(2024, 3, 31)),
        ({"yyyymmdd": "20230229", "year": 2023, "month": 3, "day": 1}, d(2023, 3, 1)),
        ({"yyyymmdd": "20240101\n", "year": 7, "month": 12, "day": 31}, d(7, 12, 31)),
        ({"yyyymmdd": "00000101"}, None), ({"year": 2024, "month": 13, "day": 1}, None), ({"year": 10000, "month": 1, "day": 1}, None),
        ({"yyyymmdd": "2024-1-1", "weekday": "x", "quarter": 9}, None), ({}, None)]
    df = _reviews(spark, [{**r, "review_id": str(i)} for i, (r, _) in enumerate(given)])
    once = review_calendar_repair(df)
    found = {int(r.review_id): r for r in once.collect()}
    for i, (before, date) in enumerate(given):
        after = found[i]
        if date is None:
            assert all(after[c] == before.get(c) for c in REVIEW_COLUMNS if c != "review_id")
        else:
            want = (date, date.year, (date.month + 2) // 3, date.month, date.day, f"{date.year:04}{date.month:02}",
                    f"{date.year:04}{date.month:02}{date.day:02}", date.strftime("%A"))
            assert tuple(after[c] for c in ("review_date", "year", "quarter", "month", "day", "yyyymm", "yyyymmdd", "weekday")) == want
    assert once.columns == REVIEW_COLUMNS and sorted(review_calendar_repair(once).collect(), key=str) == sorted(once.collect(), key=str)


def test_calendar_equals_its_sql(spark, data_dir):
    columns = ["review_id", "job_id", "review_date", "year", "quarter", "month", "day", "yyyymm", "yyyymmdd", "weekday"]
    for root in table_dirs(data_dir):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW reviews AS SELECT * FROM '{root}/reviews.parquet'")
        want = con.execute(f"SELECT {', '.join(columns)} FROM ({REVIEW_CALENDAR_REPAIR_SQL})").fetchall()
        assert Counter(map(tuple, stats.review_calendar_repair(spark, root).select(*columns).collect())) == Counter(want)


def test_open_waits_by_hour(spark):
    random.seed(4)
    zero, second = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), 1_000_000
    waits = []
    for _ in range(300):
        start = random.randrange(0, 5 * 3600, 20)
        waits.append((start, start + random.choice([-20, 0, 20, 60, 3600, 9000])))
    at = lambda s: zero + dt.timedelta(seconds=s)
    df = spark.createDataFrame([(at(a), at(b)) for a, b in waits], "start timestamp, end timestamp")
    base, want = int(zero.timestamp()), {}
    for hour in range(0, 10 * 3600, 3600):
        inside = [(max(a, hour), min(b, hour + 3600)) for a, b in waits if a < b and a < hour + 3600 and b > hour]
        if inside:
            n, back = max((sum(a <= t < b for a, b in inside), -t) for t in range(hour, hour + 3600, 20))
            want[(base + hour) * second] = (len(inside), n, (base - back) * second, sum(b - a for a, b in inside))
    found = {r["hour"]: (r["waits"], r["peak"], r["peak_at"], r["open_seconds"]) for r in rows(open_by_hour(df))}
    assert len(want) > 6 and found == want
    assert open_by_hour(df.limit(0)).collect() == []


def test_open_seconds_add_up(spark, data_dir):
    for root in table_dirs(data_dir):
        t = Tables(spark, root)
        total = sum(max(0, (r["decided_at"] or r["deadline"]) - r["started_at"]) for r in rows(wait_attempts(t.job_runs, t.control_messages)))
        assert math.isclose(sum(r.open_seconds for r in monitor.wait_pool_usage(spark, root).collect()), total / 1e6, abs_tol=1e-3)


def test_requests_to_send_again(spark, data_dir):
    for root in table_dirs(data_dir):
        t = Tables(spark, root)
        started = {r.job_id for r in t.job_runs.collect()}
        released = {r.job_id for r in monitor.jobs_released(spark, root).collect()}
        stored = {}
        for r in t.reviews.select("job_id", "review_id").collect():
            if r.job_id is not None:
                stored.setdefault(r.job_id.strip(" "), set()).update({r.review_id} - {None})
        want = {}
        for r in requests.crawl_request_build(spark, root).collect():
            body = json.loads(r.body)
            job = body["job_id"] if isinstance(body.get("job_id"), str) else None
            n, asked = len(stored.get(job, ())), body.get("review_cnt")
            short = "url_list" not in body and type(asked) in (int, float) and job in stored and asked > n
            reason = "not_started" if job not in started else "not_released" if job not in released else "short" if short else None
            if reason:
                want[r.request_id] = (job, reason, n, r.endpoint, body)
        found = {r.request_id: (r.job_id, r.reason, r.delivered, r.endpoint, json.loads(r.body))
                 for r in requests.recrawl_requests(spark, root).collect()}
        assert found == want and want


def _terms(text):
    runs = re.findall(r"[^\W_]+", text.lower())
    return [run[i:i + 2] for run in runs for i in range(max(1, len(run) - 1))]


def test_search_equals_scoring_every_text(spark, data_dir):
    searches = ["배송이 늦어요", "소음이 커요", "x", "배송이 늦어요", "", "재구매"]
    for root in table_dirs(data_dir):
        n_rows = Counter(r.review_text for r in Tables(spark, root).reviews.select("review_text").collect() if r.review_text)
        docs = {text: Counter(terms) for text in n_rows if (terms := _terms(text))}
        mean = sum(sum(d.values()) for d in docs.values()) / len(docs)
        df = Counter(term for d in docs.values() for term in d)
        want = []
        for search in dict.fromkeys(searches):
            scored = []
            for text, d in docs.items():
                hit = [t for t in set(_terms(search)) if t in d]
                if hit:
                    scored.append((-round(sum(math.log(1 + (len(docs) - df[t] + 0.5) / (df[t] + 0.5)) * 2.2 * d[t] / (
                        d[t] + 1.2 * (0.25 + 0.75 * sum(d.values()) / mean)) for t in hit), 6), text))
            want += [(search, i + 1, text, -score, n_rows[text]) for i, (score, text) in enumerate(sorted(scored)[:10])]
        assert sorted(map(tuple, stats.review_search(spark, root, searches).collect())) == sorted(want) and len(want) > 20


def test_an_index_is_searched_again(spark, tmp_path):
    # Texts made up for the test, two of them with letters outside the basic plane.
    texts = ["𠀀𠀁 a", "𠀀", "Ab-ab", "ab", "ab", None, " !", "b" * 20_000]
    path = str(tmp_path / "index")
    ReviewIndex(spark, path).build(_reviews(spark, [{"review_text": t} for t in texts]))
    found = ReviewIndex(spark, path).search(["AB", "𠀀𠀁", "𠀀"]).collect()
    assert {(r.search, r.review_text, r.n_rows) for r in found} == {("AB", "Ab-ab", 1), ("AB", "ab", 2), ("𠀀𠀁", "𠀀𠀁 a", 1), ("𠀀", "𠀀", 1)}
    empty = ReviewIndex(spark, str(tmp_path / "empty")).build(_reviews(spark, []))
    assert empty.search(["ab"]).collect() == []


def test_a_frequent_pair_is_written_by_many_tasks(spark, tmp_path):
    # Texts made up for the test, all with one pair in common; tasks are kept small so that few texts are many tasks' work.
    n, small = 10_000, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k", "spark.sql.files.maxPartitionBytes": "64k"}
    reviews = _reviews(spark, [{"review_text": "ab"}]).drop("review_text").crossJoin(
        spark.range(n).select(F.concat(F.lit("ab "), F.col("id").cast("string")).alias("review_text")))
    before = {key: spark.conf.get(key) for key in small}
    try:
        for key, value in small.items():
            spark.conf.set(key, value)
        ReviewIndex(spark, str(tmp_path)).build(reviews)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    in_files = spark.read.parquet(f"{tmp_path}/postings").where("term = 'ab'").groupBy(F.input_file_name()).count().collect()
    assert sum(r["count"] for r in in_files) == n and max(r["count"] for r in in_files) < n / 16


def test_suspicious_reviews_are_flagged(spark):
    # Reviews made up for the test: 120 quiet days, a campaign on one of them, copies and a rewarded review.
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    one = lambda i, **more: {"review_id": f"r{i}", "product_id": "p", "rating": 5.0, "review_text": f"아주 좋은 물건입니다 정말 {i}", **more}
    given = [one(n, review_date=day(n)) for n in range(120)] + [one(200 + n, review_date=day(60)) for n in range(12)]
    given += [one(300, product_id="q", review_text="Works well, would buy this again!"), one(301, product_id="s", review_text="works well would buy this AGAIN")]
    given += [one(400, product_id="q", is_trial=True), one(401, product_id="q", review_text="업체에서 제품을 제공받아 작성했습니다")]
    given += [one(500, product_id="q", review_text="good"), one(501, product_id="q", review_text="good"), {}, {"review_id": "r600"}]
    found = {r.review_id: r.reasons for r in review_fraud_flags(_reviews(spark, given * 2)).collect()}
    want = {f"r{200 + n}": ["campaign"] for n in range(12)} | {"r60": ["campaign"], "r300": ["copied"], "r301": ["copied"],
                                                             "r400": ["rewarded"], "r401": ["rewarded"]}
    assert found == want
    assert review_fraud_flags(_reviews(spark, [])).collect() == []
