"""Rating and sentiment statistics per job and period, and job documents.

All jobs are handled in one plan.  Both grains (month and day) come from a
single scan: each review row is fanned out to its two period keys and one
hash aggregation computes every measure; the aggregation is partial, so a
job holding a third of all reviews collapses to one row per period on each
executor before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.text import trim_spaces
from revlens.functions.timefmt import utc_iso_naive
from revlens.schemas import NEGATIVE, NEUTRAL, POSITIVE

MEASURES = ["total_reviews", "avg_rating", "positive_reviews", "negative_reviews", "neutral_reviews"]
GRAINS = {"month": "yyyymm", "day": "yyyymmdd"}


def job_key(c: Column | str = "job_id") -> Column:
    """The job a review row belongs to: job_id without surrounding spaces."""
    return trim_spaces(F.col(c) if isinstance(c, str) else c)


def keyed_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with ``job_key``; rows without a job never count."""
    return reviews.withColumn("job_key", job_key()).where(F.col("job_key").isNotNull())


def _measures() -> list[Column]:
    s = F.col("sentiment")
    return [
        F.count(F.lit(1)).alias("total_reviews"),
        F.avg("rating").alias("avg_rating"),
        F.count(F.when(s == POSITIVE, 1)).alias("positive_reviews"),
        F.count(F.when(s == NEGATIVE, 1)).alias("negative_reviews"),
        F.count(F.when(s == NEUTRAL, 1)).alias("neutral_reviews"),
    ]


def period_stats(reviews: DataFrame, grain: str) -> DataFrame:
    """Five measures per job and period of one grain ('month' or 'day')."""
    key = GRAINS[grain]
    r = keyed_reviews(reviews).select("job_key", key, "rating", "sentiment")
    return (
        r.groupBy("job_key", key).agg(*_measures())
        .withColumnRenamed("job_key", "job_id")
    )


def review_stats_monthly(reviews: DataFrame) -> DataFrame:
    return period_stats(reviews, "month").select("job_id", "yyyymm", *MEASURES)


def review_stats_daily(reviews: DataFrame) -> DataFrame:
    return period_stats(reviews, "day").select("job_id", "yyyymmdd", *MEASURES)


def both_grain_stats(reviews: DataFrame) -> DataFrame:
    """Monthly and daily measures from one scan: (job_id, grain, period, ...)."""
    r = keyed_reviews(reviews).select(
        "job_key", "rating", "sentiment",
        F.explode(F.array(
            F.struct(F.lit("month").alias("grain"), F.col("yyyymm").alias("period")),
            F.struct(F.lit("day").alias("grain"), F.col("yyyymmdd").alias("period")),
        )).alias("_p"),
    )
    return (
        r.groupBy(F.col("job_key").alias("job_id"), F.col("_p.grain").alias("grain"),
                  F.col("_p.period").alias("period"))
        .agg(*_measures())
    )


def review_stats_by_category(reviews: DataFrame) -> DataFrame:
    """The five measures per job, product category and review month (null
    category and month are groups of their own), for category dashboards."""
    r = keyed_reviews(reviews).select("job_key", "category", "yyyymm", "rating", "sentiment")
    return (r.groupBy(F.col("job_key").alias("job_id"), "category", "yyyymm").agg(*_measures())
            .select("job_id", "category", "yyyymm", *MEASURES))


def review_stats_ordered(reviews: DataFrame) -> DataFrame:
    """Both grains, numbered per job and grain by period ascending, null last."""
    st = both_grain_stats(reviews)
    w = Window.partitionBy("job_id", "grain").orderBy(F.col("period").asc_nulls_last())
    return (
        st.withColumn("pos", F.row_number().over(w))
        .select("job_id", "grain", "pos", "period", *MEASURES)
        .orderBy("job_id", "grain", "pos")
    )


def _sorted_list(grain: str, key: str) -> Column:
    """The stats rows of one grain as an array ordered by key, null key last."""
    item = F.struct(
        F.col("period").isNull().alias("_null"),
        F.col("period").alias(key),
        *[F.col(m) for m in MEASURES],
    )
    arr = F.sort_array(F.collect_list(F.when(F.col("grain") == grain, item)))
    return F.transform(arr, lambda x: F.struct(x[key].alias(key), *[x[m].alias(m) for m in MEASURES]))


def documents_from_stats(stats: DataFrame, as_of: Column) -> DataFrame:
    """One document per job from both-grain statistics.

    The lists hold one element per distinct period of the job, so their
    length is bounded by the calendar, not by the number of reviews.
    """
    return stats.groupBy("job_id").agg(
        _sorted_list("month", "yyyymm").alias("monthly_stats"),
        _sorted_list("day", "yyyymmdd").alias("daily_stats"),
    ).select("job_id", utc_iso_naive(as_of).alias("query_timestamp"), "monthly_stats", "daily_stats")


def job_stats_document(reviews: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Statistics document per job: ordered monthly and daily lists."""
    as_of = as_of if as_of is not None else F.current_timestamp()
    return documents_from_stats(both_grain_stats(reviews), as_of)


def review_count_by_job(job_runs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review rows per started job; zero for jobs without reviews."""
    counts = keyed_reviews(reviews).groupBy(F.col("job_key").alias("job_id")).agg(F.count(F.lit(1)).alias("cnt"))
    jobs = job_runs.select("job_id").distinct()
    return jobs.join(counts, "job_id", "left").select("job_id", F.coalesce("cnt", F.lit(0)).cast("long").alias("cnt"))


def review_filter_job(reviews: DataFrame, job: str) -> DataFrame:
    """Rows whose space-trimmed job_id equals ``job`` exactly.

    A pushable range pre-filter lets Parquet skip row groups: a match is
    either ``job`` followed by spaces (inside ``[job, job + '!')``, since a
    space sorts just below '!') or starts with a space.
    """
    jid = F.col("job_id")
    prefilter = ((jid >= F.lit(job)) & (jid < F.lit(job + "!"))) | jid.startswith(" ")
    return reviews.where(prefilter).where(job_key(jid) == F.lit(job))


def job_stats_validate(job_runs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per started job: period counts and whether its document may be stored."""
    st = both_grain_stats(reviews).groupBy("job_id").agg(
        F.count(F.when(F.col("grain") == "month", 1)).alias("n_monthly"),
        F.count(F.when(F.col("grain") == "day", 1)).alias("n_daily"),
    )
    jobs = job_runs.select("job_id").distinct()
    out = jobs.join(st, "job_id", "left").select(
        "job_id", F.coalesce("n_monthly", F.lit(0)).cast("long").alias("n_monthly"),
        F.coalesce("n_daily", F.lit(0)).cast("long").alias("n_daily"),
    )
    return out.withColumn("accepted", (F.col("n_monthly") > 0) | (F.col("n_daily") > 0))


def storable(docs: DataFrame) -> DataFrame:
    """Documents that may be stored: at least one of the two lists is non-empty."""
    return docs.where((F.size("monthly_stats") > 0) | (F.size("daily_stats") > 0))


def upsert_documents(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace stored documents by job_id (whole, never merged); insert new ones."""
    cols = ["job_id", "query_timestamp", "monthly_stats", "daily_stats"]
    kept = stored.join(fresh.select("job_id"), "job_id", "left_anti")
    return kept.select(*cols).unionByName(fresh.select(*cols))


def job_stats_upsert(reviews: DataFrame, stored: DataFrame, as_of: Column | None = None) -> DataFrame:
    return upsert_documents(stored, storable(job_stats_document(reviews, as_of)))


def job_stats_lookup(job_runs: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored documents of the started jobs, once each."""
    return stored.join(job_runs.select("job_id").distinct(), "job_id", "left_semi")


AVG_TOLERANCE = 1e-9


def lists_match(a: Column, b: Column, key: str) -> Column:
    """Two statistics lists are equal element by element, nulls equal to nulls;
    averages match within a relative ``AVG_TOLERANCE`` (summation order may
    differ between the engine that stored a document and this one)."""
    def same_elem(p: Column) -> Column:
        x, y = p["x"], p["y"]
        exact = x[key].eqNullSafe(y[key])
        for m in ("total_reviews", "positive_reviews", "negative_reviews", "neutral_reviews"):
            exact = exact & x[m].eqNullSafe(y[m])
        ax, ay = x["avg_rating"], y["avg_rating"]
        close = (ax.isNull() & ay.isNull()) | (
            F.abs(ax - ay) <= F.lit(AVG_TOLERANCE) * F.greatest(F.lit(1.0), F.abs(ax), F.abs(ay)))
        return exact & F.coalesce(close, F.lit(False))

    pairs = F.arrays_zip(a.alias("x"), b.alias("y"))
    return F.coalesce(
        (F.size(a) == F.size(b)) & F.forall(pairs, same_elem),
        a.isNull() & b.isNull(),
    )


def upsert_audit(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Matched, modified and inserted counts of an upsert, and the final total.

    A matched document is modified unless some stored row with its job_id
    has equal lists (null-safe, element by element; the timestamp ignored).
    """
    s = stored.select("job_id", F.col("monthly_stats").alias("s_m"), F.col("daily_stats").alias("s_d"))
    per_new = (
        fresh.select("job_id", "monthly_stats", "daily_stats")
        .join(s, "job_id", "left")
        .groupBy("job_id")
        .agg(
            F.max(F.col("s_m").isNotNull() | F.col("s_d").isNotNull()).alias("matched"),
            F.max(lists_match(F.col("monthly_stats"), F.col("s_m"), "yyyymm")
                  & lists_match(F.col("daily_stats"), F.col("s_d"), "yyyymmdd")).alias("same"),
        )
    )
    new_rows = per_new.select(
        F.col("matched").cast("long").alias("m"),
        (F.col("matched") & ~F.coalesce(F.col("same"), F.lit(False))).cast("long").alias("x"),
        (~F.col("matched")).cast("long").alias("i"),
        F.lit(1).cast("long").alias("n"),
    )
    kept_rows = stored.join(fresh.select("job_id"), "job_id", "left_anti").select(
        *[F.lit(0).cast("long").alias(c) for c in ("m", "x", "i")], F.lit(1).cast("long").alias("n"),
    )
    return new_rows.unionByName(kept_rows).agg(
        F.coalesce(F.sum("m"), F.lit(0)).alias("matched"),
        F.coalesce(F.sum("x"), F.lit(0)).alias("modified"),
        F.coalesce(F.sum("i"), F.lit(0)).alias("inserted"),
        F.count(F.lit(1)).alias("total"),
    )


def job_stats_audit(reviews: DataFrame, stored: DataFrame, as_of: Column | None = None) -> DataFrame:
    return upsert_audit(stored, storable(job_stats_document(reviews, as_of)))


def job_stats_orphans(stored: DataFrame, reviews: DataFrame, job_runs: DataFrame) -> DataFrame:
    """Stored documents whose job has no review rows (a refresh leaves them)."""
    review_jobs = keyed_reviews(reviews).select(F.col("job_key").alias("job_id")).distinct()
    runs = job_runs.select("job_id").distinct().withColumn("in_job_runs", F.lit(True))
    orphans = stored.join(review_jobs, "job_id", "left_anti")
    return orphans.join(runs, "job_id", "left").select(
        "job_id", "query_timestamp", F.coalesce("in_job_runs", F.lit(False)).alias("in_job_runs"),
        F.size("monthly_stats").alias("n_monthly"), F.size("daily_stats").alias("n_daily"),
    )


# The same results stated as SQL (DuckDB, tables registered as views under
# their names) for the statistics above; tests compare the Spark jobs with it.
_MEASURES_SQL = """
    COUNT(*) AS total_reviews,
    AVG(rating) AS avg_rating,
    COUNT(CASE WHEN sentiment = '긍정' THEN 1 END) AS positive_reviews,
    COUNT(CASE WHEN sentiment = '부정' THEN 1 END) AS negative_reviews,
    COUNT(CASE WHEN sentiment = '중립' THEN 1 END) AS neutral_reviews"""

REVIEW_STATS_MONTHLY_SQL = f"""
SELECT trim(job_id, ' ') AS job_id, yyyymm, {_MEASURES_SQL}
FROM reviews WHERE job_id IS NOT NULL
GROUP BY trim(job_id, ' '), yyyymm
"""

REVIEW_STATS_DAILY_SQL = f"""
SELECT trim(job_id, ' ') AS job_id, yyyymmdd, {_MEASURES_SQL}
FROM reviews WHERE job_id IS NOT NULL
GROUP BY trim(job_id, ' '), yyyymmdd
"""

REVIEW_COUNT_BY_JOB_SQL = """
SELECT j.job_id, COUNT(r.job_id) AS cnt
FROM (SELECT DISTINCT job_id FROM job_runs) j
LEFT JOIN reviews r ON trim(r.job_id, ' ') = j.job_id
GROUP BY j.job_id
"""

REVIEW_FILTER_JOB_SQL = """
SELECT * FROM reviews WHERE trim(job_id, ' ') = 'job-20240215-xl-0001'
"""

JOB_STATS_LOOKUP_SQL = """
SELECT * FROM job_stats_docs WHERE job_id IN (SELECT job_id FROM job_runs)
"""

JOB_STATS_ORPHANS_SQL = """
SELECT d.job_id, d.query_timestamp,
       d.job_id IN (SELECT job_id FROM job_runs) AS in_job_runs,
       CAST(len(d.monthly_stats) AS INTEGER) AS n_monthly, CAST(len(d.daily_stats) AS INTEGER) AS n_daily
FROM job_stats_docs d
WHERE d.job_id NOT IN (SELECT trim(job_id, ' ') FROM reviews WHERE job_id IS NOT NULL)
"""

JOB_STATS_VALIDATE_SQL = """
WITH r AS (SELECT trim(job_id, ' ') AS job_id, yyyymm, yyyymmdd FROM reviews WHERE job_id IS NOT NULL),
g AS (
  SELECT job_id,
         COUNT(DISTINCT yyyymm) + MAX(CASE WHEN yyyymm IS NULL THEN 1 ELSE 0 END) AS n_monthly,
         COUNT(DISTINCT yyyymmdd) + MAX(CASE WHEN yyyymmdd IS NULL THEN 1 ELSE 0 END) AS n_daily
  FROM r GROUP BY job_id)
SELECT j.job_id, coalesce(g.n_monthly, 0) AS n_monthly, coalesce(g.n_daily, 0) AS n_daily,
       coalesce(g.n_monthly, 0) > 0 OR coalesce(g.n_daily, 0) > 0 AS accepted
FROM (SELECT DISTINCT job_id FROM job_runs) j LEFT JOIN g ON g.job_id = j.job_id
"""

REVIEW_STATS_ORDERED_SQL = f"""
WITH r AS (SELECT trim(job_id, ' ') AS job_id, yyyymm, yyyymmdd, rating, sentiment
           FROM reviews WHERE job_id IS NOT NULL),
s AS (
  SELECT job_id, 'month' AS grain, yyyymm AS period, {_MEASURES_SQL} FROM r GROUP BY job_id, yyyymm
  UNION ALL
  SELECT job_id, 'day' AS grain, yyyymmdd AS period, {_MEASURES_SQL} FROM r GROUP BY job_id, yyyymmdd)
SELECT job_id, grain,
       CAST(ROW_NUMBER() OVER (PARTITION BY job_id, grain ORDER BY period ASC NULLS LAST) AS INTEGER) AS pos,
       period, total_reviews, avg_rating, positive_reviews, negative_reviews, neutral_reviews
FROM s
"""

REVIEW_STATS_BY_CATEGORY_SQL = f"""
SELECT trim(job_id, ' ') AS job_id, category, yyyymm, {_MEASURES_SQL}
FROM reviews WHERE job_id IS NOT NULL
GROUP BY trim(job_id, ' '), category, yyyymm
"""
