"""Calendar columns of the review table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.plan import computed


def review_calendar_repair(reviews: DataFrame) -> DataFrame:
    """Set every calendar column of a review from one date, so that months and days count it where it belongs.

    The date is ``review_date``, else ``yyyymmdd`` if it is eight digits, else
    year, month and day together; the first that is a real date of the years 1
    to 9999.  ``weekday`` becomes the English name.  Rows without a date stay as
    they are, and repairing twice changes nothing.  No row leaves its partition.
    """
    stored = F.when(F.year("review_date").between(1, 9999), F.col("review_date"))
    # Casting rather than formatting dates: what is no date gives null in every session.
    digits = F.when(F.col("yyyymmdd").rlike(r"\A[0-9]{8}\z"), F.regexp_replace("yyyymmdd", "^(....)(..)(..)$", "$1-$2-$3").try_cast("date"))
    in_range = F.col("year").between(1, 9999) & F.col("month").between(1, 12) & F.col("day").between(1, 31)
    parts = F.when(in_range, F.format_string("%04d-%02d-%02d", "year", "month", "day").try_cast("date"))
    date = F.coalesce(stored, F.when(F.year(digits) >= 1, digits), parts)
    dated = computed(reviews, "_date", date)
    values = {
        "review_date": F.col("_date"), "year": F.year("_date"), "quarter": F.quarter("_date"), "month": F.month("_date"),
        "day": F.day("_date"), "yyyymm": F.date_format("_date", "yyyyMM"), "yyyymmdd": F.date_format("_date", "yyyyMMdd"),
        "weekday": F.date_format("_date", "EEEE"),
    }
    return dated.select(*(F.when(F.col("_date").isNotNull(), values[c]).otherwise(F.col(c)).alias(c) if c in values else c
                          for c in reviews.columns))


# The same result stated as SQL (DuckDB, tables registered as views under their names); tests compare the Spark job with it.
REVIEW_CALENDAR_REPAIR_SQL = r"""
WITH dated AS (
  SELECT *, coalesce(
    CASE WHEN year(review_date) BETWEEN 1 AND 9999 THEN review_date END,
    CASE WHEN regexp_full_match(yyyymmdd, '[0-9]{8}') AND yyyymmdd >= '0001'
         THEN TRY_CAST(yyyymmdd[1:4] || '-' || yyyymmdd[5:6] || '-' || yyyymmdd[7:8] AS DATE) END,
    CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND day BETWEEN 1 AND 31
         THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) END) AS d
  FROM reviews)
SELECT * EXCLUDE (d) REPLACE (
  coalesce(d, review_date) AS review_date,
  CASE WHEN d IS NULL THEN year ELSE year(d) END::INT AS year,
  CASE WHEN d IS NULL THEN quarter ELSE quarter(d) END::INT AS quarter,
  CASE WHEN d IS NULL THEN month ELSE month(d) END::INT AS month,
  CASE WHEN d IS NULL THEN day ELSE day(d) END::INT AS day,
  CASE WHEN d IS NULL THEN yyyymm ELSE printf('%04d%02d', year(d), month(d)) END AS yyyymm,
  CASE WHEN d IS NULL THEN yyyymmdd ELSE printf('%04d%02d%02d', year(d), month(d), day(d)) END AS yyyymmdd,
  CASE WHEN d IS NULL THEN weekday ELSE dayname(d) END AS weekday)
FROM dated
"""
