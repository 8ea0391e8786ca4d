"""The load workflow end to end: day loads, the error budget and refreshes."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from revlens.operators import handoffs, ingest, stats
from revlens.plans import load as load_plan
from revlens.schemas import REVIEW_COLUMNS
from revlens.sources.tables import Tables
from tests.helpers import rows

DAY = "20240320"


def _same(a, b):
    a, b = a.select(*REVIEW_COLUMNS), b.select(*REVIEW_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_day_load_replaces_by_review_date(spark, root):
    t = Tables(spark, root)
    out, report = load_plan.load_days(spark, t.reviews, t.landing_files, t.review_lines, [DAY])
    assert report.loaded == [DAY] and report.table_path
    batch = ingest.review_lines_parse(t.review_lines.where(
        ingest.in_day_folder(F.col("path"), day=DAY) & ingest.is_data_file(F.col("path"))))
    kept = t.reviews.where(F.col("yyyymmdd").isNull() | (F.col("yyyymmdd") != DAY))
    assert _same(out, kept.unionByName(batch.select(*REVIEW_COLUMNS)))
    assert out.where(F.col("load_date") == DAY).count() >= batch.count()


def test_empty_or_missing_day_leaves_table(spark, root):
    t = Tables(spark, root)
    out, report = load_plan.load_days(spark, t.reviews, t.landing_files, t.review_lines, ["20240323"])
    assert report.loaded == [] and report.skipped_empty == ["20240323"]
    assert out.count() == t.reviews.count()


def test_over_budget_day_is_refused(spark, root):
    t = Tables(spark, root)
    worst = rows(ingest.review_error_budget(t.review_lines).orderBy(F.col("n_rejected").desc()).limit(1))[0]
    day, n_rej = worst["load_date"], worst["n_rejected"]
    assert n_rej >= 1
    out, report = load_plan.load_days(spark, t.reviews, t.landing_files, t.review_lines, [day], max_errors=n_rej)
    assert report.loaded == [] and day in report.over_budget and report.table_path is None
    assert out.count() == t.reviews.count()
    q = spark.read.parquet(report.quarantine_path)
    assert q.where(F.col("load_date") == day).count() == n_rej
    _, ok = load_plan.load_days(spark, t.reviews, t.landing_files, t.review_lines, [day], max_errors=n_rej + 1)
    assert ok.loaded == [day]


def test_load_and_refresh_updates_triggering_jobs(spark, root):
    t = Tables(spark, root)
    docs = load_plan.load_and_refresh(spark, root)
    runs = handoffs.load_run_resolve(t.run_triggers).where(F.col("reject_reason").isNull())
    days = sorted(r.run_date for r in runs.select("run_date").distinct().collect())
    table, _ = load_plan.load_days(spark, t.reviews, t.landing_files, t.review_lines, days, key_column="load_date")
    jobs = [r.job_id for r in runs.select("job_id").distinct().collect()]
    fresh = stats.job_stats_document(stats.keyed_reviews(table).where(F.col("job_key").isin(*jobs)).drop("job_key"),
                                     F.lit(dt.datetime(2024, 4, 1)))
    expected = stats.upsert_documents(t.job_stats_docs, stats.storable(fresh))
    cols = ["job_id", "monthly_stats", "daily_stats"]
    assert docs.select(*cols).exceptAll(expected.select(*cols)).count() == 0
    assert expected.select(*cols).exceptAll(docs.select(*cols)).count() == 0


def test_multi_day_load_equals_sequential_loads(spark, root):
    t = Tables(spark, root)
    days = ["20240325", "20240321", "20240324"]
    together, rep = load_plan.load_days(spark, t.reviews, t.landing_files, t.review_lines, days)
    assert rep.loaded == days
    step = t.reviews
    for d in days:
        step, _ = load_plan.load_days(spark, step, t.landing_files, t.review_lines, [d])
    assert _same(together, step)
