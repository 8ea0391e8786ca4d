"""The Spark jobs agree with the SQL statements kept beside them (DuckDB)."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from revlens.operators import analytics, landing, products, stats
from revlens.operators import requests as request_ops
from revlens.plans import load as load_plan
from revlens.plans import requests as request_plan
from revlens.plans import stats as stats_plan
from tests.conftest import table_dirs

TABLES = ["reviews", "landing_files", "job_runs", "job_stats_docs", "crawl_requests", "crawl_responses"]

CASES = [
    (stats.REVIEW_STATS_MONTHLY_SQL, stats_plan.review_stats_monthly),
    (stats.REVIEW_STATS_DAILY_SQL, stats_plan.review_stats_daily),
    (stats.REVIEW_COUNT_BY_JOB_SQL, stats_plan.review_count_by_job),
    (stats.REVIEW_FILTER_JOB_SQL, stats_plan.review_filter_job),
    (stats.JOB_STATS_LOOKUP_SQL, stats_plan.job_stats_lookup),
    (stats.JOB_STATS_ORPHANS_SQL, stats_plan.job_stats_orphans),
    (products.PRODUCT_HISTORY_SQL, stats_plan.product_history),
    (analytics.RATING_TREND_MONTHLY_SQL, stats_plan.rating_trend_monthly),
    (analytics.SENTIMENT_LABEL_AUDIT_SQL, stats_plan.sentiment_label_audit),
    (analytics.REVIEW_DUPLICATES_REPORT_SQL, stats_plan.review_duplicates_report),
    (landing.RAW_FILE_INVENTORY_SQL, load_plan.raw_file_inventory),
    (landing.RAW_FILE_FILTER_SQL, load_plan.raw_file_filter),
    (landing.RAW_FILES_BY_SIZE_SQL, load_plan.raw_files_by_size),
    (landing.RAW_PARTITION_LOOKBACK_SQL, load_plan.raw_partition_lookback),
    (landing.RAW_LAYOUT_AUDIT_SQL, load_plan.raw_layout_audit),
    (landing.LANDING_DAY_REPORT_SQL, load_plan.landing_day_report),
    (stats.JOB_STATS_VALIDATE_SQL, stats_plan.job_stats_validate),
    (stats.REVIEW_STATS_ORDERED_SQL, stats_plan.review_stats_ordered),
    (stats.REVIEW_STATS_BY_CATEGORY_SQL, stats_plan.review_stats_by_category),
    (request_ops.CRAWL_REQUEST_CLASSIFY_SQL, request_plan.crawl_request_classify),
    (request_ops.CRAWL_RESPONSE_CLASSIFY_SQL, request_plan.crawl_response_classify),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize())
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return v.timestamp()
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.mark.parametrize("sql,job", CASES, ids=[c[1].__name__ for c in CASES])
def test_job_matches_sql_statement(spark, data_dir, sql, job):
    for root in table_dirs(data_dir):
        con = duckdb.connect()
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
        got_df = job(spark, root)
        assert got_df.columns == names
        got = sorted((tuple(_norm(x) for x in r) for r in got_df.collect()), key=_key)
        assert got == want, (root, job.__name__)
