"""Review analytics beyond the stored statistics.

Quantiles and distinct counts use Spark's mergeable sketches
(``percentile_approx``, HyperLogLog++ in ``approx_count_distinct``), so a job
with a third of all reviews is summarised map-side instead of being
gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import jsonx
from revlens.functions.plan import computed
from revlens.operators.stats import keyed_reviews
from revlens.schemas import NEGATIVE, NEUTRAL, POSITIVE, REVIEW_COLUMNS


def review_rating_quantiles_approx(reviews: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per job: rated rows, approximate median and 90th percentile rating.

    With ``accuracy`` 10000 the returned values lie within 1/10000 of the
    rated count from the exact ranks.
    """
    r = keyed_reviews(reviews).select("job_key", "rating")
    return r.groupBy(F.col("job_key").alias("job_id")).agg(
        F.count("rating").alias("n_rated"),
        F.percentile_approx("rating", 0.5, accuracy).alias("p50"),
        F.percentile_approx("rating", 0.9, accuracy).alias("p90"),
    )


def job_distinct_products_approx(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per job: exact row count and a HyperLogLog estimate of distinct products."""
    r = keyed_reviews(reviews).select("job_key", "product_id")
    return r.groupBy(F.col("job_key").alias("job_id")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products"),
    )


def review_duplicates_report(reviews: DataFrame) -> DataFrame:
    """Review ids stored more than once per job: copies, distinct versions and
    the load dates they came from.

    Duplicated keys are found on a two-column projection first; only their
    rows are then shuffled in full to count distinct versions.
    """
    r = keyed_reviews(reviews).where(F.col("review_id").isNotNull())
    dup_keys = (r.groupBy("job_key", "review_id").agg(F.count(F.lit(1)).alias("copies"))
                .where(F.col("copies") > 1))
    rows = r.join(dup_keys.select("job_key", "review_id"), ["job_key", "review_id"], "left_semi")
    per = rows.groupBy("job_key", "review_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(F.struct(*[F.col(c) for c in REVIEW_COLUMNS])).alias("versions"),
        F.sort_array(F.collect_set("load_date")).alias("load_dates"),
    )
    return per.select(F.col("job_key").alias("job_id"), "review_id", "copies", "versions", "load_dates")


def review_keyword_counts(reviews: DataFrame) -> DataFrame:
    """Per job and keyword: rows mentioning it, and how many are positive."""
    r = keyed_reviews(reviews).select("job_key", "keywords", "sentiment")
    r = computed(r, "_v", jsonx.parse_json_exact(F.col("keywords")))
    elems = F.try_variant_get(F.col("_v"), "$", "array<variant>")
    words = F.filter(elems, lambda e: F.schema_of_variant(e) == "STRING")
    words = F.array_distinct(F.transform(words, lambda e: F.try_variant_get(e, "$", "string")))
    exploded = r.select("job_key", "sentiment", F.explode(words).alias("keyword"))
    return exploded.groupBy(F.col("job_key").alias("job_id"), "keyword").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("sentiment") == POSITIVE, 1)).alias("n_positive"),
    )


def rating_trend_monthly(reviews: DataFrame) -> DataFrame:
    """Month-over-month change of each job's average rating.

    The window runs over the monthly aggregate (one row per job and month),
    never over review rows.
    """
    r = keyed_reviews(reviews).where(F.col("yyyymm").isNotNull())
    m = r.groupBy(F.col("job_key").alias("job_id"), "yyyymm").agg(
        F.count(F.lit(1)).alias("n"), F.avg("rating").alias("avg_rating"))
    w = Window.partitionBy("job_id").orderBy("yyyymm")
    m = m.withColumn("prev_yyyymm", F.lag("yyyymm").over(w)).withColumn("prev_avg", F.lag("avg_rating").over(w))
    return m.select("job_id", "yyyymm", "n", "avg_rating", "prev_yyyymm", "prev_avg",
                    (F.col("avg_rating") - F.col("prev_avg")).alias("delta"))


def sentiment_label_audit(reviews: DataFrame) -> DataFrame:
    """Every stored sentiment value, its row and job counts and the count it feeds."""
    r = reviews.select("sentiment", F.btrim(F.col("job_id"), F.lit(" ")).alias("job_key"))
    s = F.col("sentiment")
    counted = (F.when(s == POSITIVE, "positive").when(s == NEGATIVE, "negative").when(s == NEUTRAL, "neutral"))
    return r.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("job_key").alias("n_jobs"),
    ).withColumn("counted_as", counted)


# The same results stated as SQL (DuckDB, tables registered as views under
# their names); tests compare the Spark jobs with it.
RATING_TREND_MONTHLY_SQL = """
WITH m AS (
  SELECT trim(job_id, ' ') AS job_id, yyyymm, COUNT(*) AS n, AVG(rating) AS avg_rating
  FROM reviews WHERE job_id IS NOT NULL AND yyyymm IS NOT NULL
  GROUP BY 1, 2)
SELECT job_id, yyyymm, n, avg_rating,
       LAG(yyyymm) OVER (PARTITION BY job_id ORDER BY yyyymm) AS prev_yyyymm,
       LAG(avg_rating) OVER (PARTITION BY job_id ORDER BY yyyymm) AS prev_avg,
       avg_rating - LAG(avg_rating) OVER (PARTITION BY job_id ORDER BY yyyymm) AS delta
FROM m
"""

SENTIMENT_LABEL_AUDIT_SQL = """
SELECT sentiment, COUNT(*) AS n_rows, COUNT(DISTINCT trim(job_id, ' ')) AS n_jobs,
       CASE sentiment WHEN '긍정' THEN 'positive' WHEN '부정' THEN 'negative'
                      WHEN '중립' THEN 'neutral' END AS counted_as
FROM reviews GROUP BY sentiment
"""

REVIEW_DUPLICATES_REPORT_SQL = """
SELECT trim(job_id, ' ') AS job_id, review_id, COUNT(*) AS copies,
       COUNT(DISTINCT (review_id, sentiment, keywords, year, rating, weekday, review_count, title, crawled_at,
                       final_price, has_content, product_id, review_help_count, clean_text, day, summary,
                       is_trial, review_date, month, job_id, yyyymmdd, sales_price, is_empty_review,
                       review_text, yyyymm, quarter, category, load_date)) AS versions,
       coalesce(list_sort(list(DISTINCT load_date) FILTER (WHERE load_date IS NOT NULL)), []) AS load_dates
FROM reviews
WHERE job_id IS NOT NULL AND review_id IS NOT NULL
GROUP BY 1, 2
HAVING COUNT(*) > 1
"""
