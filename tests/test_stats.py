import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens.operators import stats
from revlens.schemas import REVIEW
from revlens.sources.tables import Tables
from tests import rules
from tests.conftest import table_dirs
from tests.helpers import close, rows


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_dir):
    dirs = {d.rsplit("/", 1)[-1]: d for d in table_dirs(data_dir)}
    if request.param not in dirs:
        pytest.skip("table folder missing")
    return dirs[request.param]


@pytest.mark.parametrize("grain,key", [("month", "yyyymm"), ("day", "yyyymmdd")])
def test_period_stats_match_rules(spark, root, grain, key):
    expected = rules.period_stats(pd.read_parquet(f"{root}/reviews.parquet"), key)
    got = rows(stats.period_stats(Tables(spark, root).reviews, grain))
    assert len(got) == len(expected)
    for g in got:
        e = expected[(g["job_id"], g[key])]
        assert g["total_reviews"] == e[0] and close(g["avg_rating"], e[1])
        assert (g["positive_reviews"], g["negative_reviews"], g["neutral_reviews"]) == e[2:]


def test_documents_ordered_null_last_and_complete(spark, root):
    reviews = Tables(spark, root).reviews
    docs = rows(stats.job_stats_document(reviews, F.lit(dt.datetime(2024, 4, 1))))
    monthly = rules.period_stats(pd.read_parquet(f"{root}/reviews.parquet"), "yyyymm")
    for d in docs:
        keys = [m["yyyymm"] for m in d["monthly_stats"]]
        nonnull = [k for k in keys if k is not None]
        assert nonnull == sorted(nonnull)
        assert keys[len(nonnull):] == [None] * (len(keys) - len(nonnull))
        assert len(keys) == sum(1 for (j, _) in monthly if j == d["job_id"])
        assert sum(m["total_reviews"] for m in d["monthly_stats"]) == sum(m["total_reviews"] for m in d["daily_stats"])


def _reviews(spark, data):
    """Small review rows built here; ids and texts are made up for the test."""
    full = []
    for job, rating, sentiment, month in data:
        row = {f.name: None for f in REVIEW.fields}
        row.update(job_id=job, rating=rating, sentiment=sentiment, yyyymm=month,
                   yyyymmdd=None if month is None else month + "01")
        full.append(tuple(row[f.name] for f in REVIEW.fields))
    return spark.createDataFrame(full, REVIEW)


def test_trimmed_job_and_label_rules(spark):
    df = _reviews(spark, [("j1", 5.0, "긍정", "202401"), (" j1 ", 4.0, "부정", "202401"),
                          ("j1", None, "other", "202401"), ("j1", 3.0, "긍정 ", None), (None, 1.0, "긍정", "202401")])
    got = {r["yyyymm"]: r for r in rows(stats.review_stats_monthly(df))}
    assert set(got) == {"202401", None}
    m = got["202401"]
    assert (m["job_id"], m["total_reviews"], m["avg_rating"], m["positive_reviews"], m["negative_reviews"],
            m["neutral_reviews"]) == ("j1", 3, 4.5, 1, 1, 0)
    assert got[None]["positive_reviews"] == 0


def test_upsert_replaces_whole_and_audits(spark):
    fresh_reviews = _reviews(spark, [("b", 5.0, "긍정", "202401"), ("c", 1.0, "부정", "202402")])
    fresh = stats.job_stats_document(fresh_reviews, F.lit(dt.datetime(2024, 4, 1)))
    old_reviews = _reviews(spark, [("a", 2.0, "중립", "202312"), ("b", 3.0, "중립", "202311")])
    stored = stats.job_stats_document(old_reviews, F.lit(dt.datetime(2024, 1, 1)))
    out = {r["job_id"]: r for r in rows(stats.upsert_documents(stored, fresh))}
    assert set(out) == {"a", "b", "c"}
    assert out["a"]["query_timestamp"] == "2024-01-01T00:00:00"
    assert [m["yyyymm"] for m in out["b"]["monthly_stats"]] == ["202401"]
    audit = rows(stats.upsert_audit(stored, fresh))[0]
    assert audit == {"matched": 1, "modified": 1, "inserted": 1, "total": 3}
    again = rows(stats.upsert_audit(stats.upsert_documents(stored, fresh), fresh))[0]
    assert again == {"matched": 2, "modified": 0, "inserted": 0, "total": 3}
    twice = stats.upsert_documents(stats.upsert_documents(stored, fresh), fresh)
    assert twice.count() == 3


def test_filter_job_prefilter_is_exact(spark):
    df = _reviews(spark, [("job-1", 1.0, None, "202401"), (" job-1  ", 1.0, None, "202401"),
                          ("job-1\t", 1.0, None, "202401"), ("job-10", 1.0, None, "202401"),
                          ("Job-1", 1.0, None, "202401")])
    got = sorted(r["job_id"] for r in rows(stats.review_filter_job(df, "job-1")))
    assert got == [" job-1  ", "job-1"]


def test_count_by_job_and_validate(spark):
    runs = spark.createDataFrame([("j1", "r1"), ("j1", "r2"), ("j9", "r3")], "job_id string, run_id string")
    df = _reviews(spark, [("j1", 5.0, "긍정", "202401"), (" j1", 4.0, "부정", None)])
    counts = {r["job_id"]: r["cnt"] for r in rows(stats.review_count_by_job(runs, df))}
    assert counts == {"j1": 2, "j9": 0}
    v = {r["job_id"]: r for r in rows(stats.job_stats_validate(runs, df))}
    assert (v["j1"]["n_monthly"], v["j1"]["accepted"]) == (2, True)
    assert (v["j9"]["n_monthly"], v["j9"]["n_daily"], v["j9"]["accepted"]) == (0, 0, False)


def test_category_stats_sum_to_monthly(spark, root):
    reviews = Tables(spark, root).reviews
    cat = stats.review_stats_by_category(reviews).groupBy("job_id", "yyyymm").agg(
        F.sum("total_reviews").alias("t"), F.sum("positive_reviews").alias("p"))
    monthly = stats.review_stats_monthly(reviews).select("job_id", "yyyymm", F.col("total_reviews").alias("t"),
                                                         F.col("positive_reviews").alias("p"))
    assert cat.exceptAll(monthly).count() == 0 and monthly.exceptAll(cat).count() == 0


def test_approximate_queries_within_tolerance(spark, root):
    import math

    from revlens.operators import analytics
    pdf = pd.read_parquet(f"{root}/reviews.parquet")
    pdf = pdf[pdf.job_id.notna()].assign(job=lambda d: d.job_id.str.strip(" "))
    q = {r["job_id"]: r for r in rows(analytics.review_rating_quantiles_approx(Tables(spark, root).reviews))}
    d = {r["job_id"]: r for r in rows(analytics.job_distinct_products_approx(Tables(spark, root).reviews))}
    for job, grp in pdf.groupby("job"):
        ratings = sorted(grp.rating.dropna())
        assert q[job]["n_rated"] == len(ratings)
        for p, col in ((0.5, "p50"), (0.9, "p90")):
            if not ratings:
                assert q[job][col] is None
                continue
            exact = math.ceil(p * len(ratings))
            ranks = [i + 1 for i, x in enumerate(ratings) if x == q[job][col]]
            assert ranks and min(abs(rk - exact) for rk in ranks) <= 0.01 * len(ratings) + 1e-9
        n_prod = grp.product_id.dropna().nunique()
        assert d[job]["n_rows"] == len(grp)
        assert abs(d[job]["approx_products"] - n_prod) <= 0.05 * n_prod + 1e-9


def test_keyword_counts_match_python(spark, root):
    import json

    from revlens.operators import analytics
    pdf = pd.read_parquet(f"{root}/reviews.parquet")
    want = {}
    for r in pdf.itertuples(index=False):
        if r.job_id is None or r.keywords is None:
            continue
        try:
            v = json.loads(r.keywords)
        except ValueError:
            continue
        if not isinstance(v, list):
            continue
        for kw in {x for x in v if isinstance(x, str)}:
            k = (r.job_id.strip(" "), kw)
            n, p = want.get(k, (0, 0))
            want[k] = (n + 1, p + (r.sentiment == "긍정"))
    got = {(r["job_id"], r["keyword"]): (r["n_rows"], r["n_positive"])
           for r in rows(analytics.review_keyword_counts(Tables(spark, root).reviews))}
    assert got == want
