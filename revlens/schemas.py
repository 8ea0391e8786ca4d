"""Declared schemas of the tables the library reads and writes.

Reading with these schemas (never by inference) keeps column types stable
across files, and lets Spark prune columns and push filters to Parquet.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The review table: the 27 loaded columns in load order, then load_date
# (the landing folder a row came from).
REVIEW_FIELDS: list[tuple[str, T.DataType]] = [
    ("review_id", T.StringType()),
    ("sentiment", T.StringType()),
    ("keywords", T.StringType()),
    ("year", T.IntegerType()),
    ("rating", T.DoubleType()),
    ("weekday", T.StringType()),
    ("review_count", T.LongType()),
    ("title", T.StringType()),
    ("crawled_at", T.TimestampType()),
    ("final_price", T.DecimalType(18, 2)),
    ("has_content", T.BooleanType()),
    ("product_id", T.StringType()),
    ("review_help_count", T.LongType()),
    ("clean_text", T.StringType()),
    ("day", T.IntegerType()),
    ("summary", T.StringType()),
    ("is_trial", T.BooleanType()),
    ("review_date", T.DateType()),
    ("month", T.IntegerType()),
    ("job_id", T.StringType()),
    ("yyyymmdd", T.StringType()),
    ("sales_price", T.DecimalType(18, 2)),
    ("is_empty_review", T.BooleanType()),
    ("review_text", T.StringType()),
    ("yyyymm", T.StringType()),
    ("quarter", T.IntegerType()),
    ("category", T.StringType()),
]
LOADED_COLUMNS = [name for name, _ in REVIEW_FIELDS]
REVIEW_COLUMNS = LOADED_COLUMNS + ["load_date"]
REVIEW = T.StructType(
    [T.StructField(n, t, True) for n, t in REVIEW_FIELDS]
    + [T.StructField("load_date", T.StringType(), True)]
)

# Sentiment labels produced by the upstream scorer: positive, negative, neutral.
POSITIVE = "긍정"
NEGATIVE = "부정"
NEUTRAL = "중립"
SENTIMENT_LABELS = (POSITIVE, NEGATIVE, NEUTRAL)


def _period_struct(key: str) -> T.StructType:
    return T.StructType([
        T.StructField(key, T.StringType(), True),
        T.StructField("total_reviews", T.LongType(), True),
        T.StructField("avg_rating", T.DoubleType(), True),
        T.StructField("positive_reviews", T.LongType(), True),
        T.StructField("negative_reviews", T.LongType(), True),
        T.StructField("neutral_reviews", T.LongType(), True),
    ])


MONTHLY_STAT = _period_struct("yyyymm")
DAILY_STAT = _period_struct("yyyymmdd")
JOB_STATS_DOC = T.StructType([
    T.StructField("job_id", T.StringType(), True),
    T.StructField("query_timestamp", T.StringType(), True),
    T.StructField("monthly_stats", T.ArrayType(MONTHLY_STAT, True), True),
    T.StructField("daily_stats", T.ArrayType(DAILY_STAT, True), True),
])

REVIEW_LINES = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("value", T.BinaryType(), True),
])

LANDING_FILES = T.StructType([
    T.StructField("path", T.StringType(), True),
    T.StructField("size", T.LongType(), True),
    T.StructField("last_modified", T.TimestampType(), True),
    T.StructField("load_date", T.StringType(), True),
])

# Spark's Kafka source columns; the control topic replays with this shape.
CONTROL_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

JOB_RUNS = T.StructType([
    T.StructField("job_id", T.StringType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("started_at", T.TimestampType(), True),
    T.StructField("interval_start", T.TimestampType(), True),
])

CRAWL_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType(), True),
    T.StructField("conf", T.StringType(), True),
    T.StructField("requested_at", T.TimestampType(), True),
])

CRAWL_RESPONSES = T.StructType([
    T.StructField("job_id", T.StringType(), True),
    T.StructField("http_status", T.IntegerType(), True),
    T.StructField("body", T.StringType(), True),
    T.StructField("responded_at", T.TimestampType(), True),
])

RUN_TRIGGERS = T.StructType([
    T.StructField("run_id", T.StringType(), True),
    T.StructField("logical_date", T.TimestampType(), True),
    T.StructField("conf", T.StringType(), True),
])

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "reviews": REVIEW,
    "review_lines": REVIEW_LINES,
    "landing_files": LANDING_FILES,
    "control_messages": CONTROL_MESSAGES,
    "summary_requests": CONTROL_MESSAGES,
    "job_runs": JOB_RUNS,
    "crawl_requests": CRAWL_REQUESTS,
    "crawl_responses": CRAWL_RESPONSES,
    "run_triggers": RUN_TRIGGERS,
    "job_stats_docs": JOB_STATS_DOC,
}
