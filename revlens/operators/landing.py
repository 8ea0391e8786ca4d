"""The landing area: object listings, day folders, look-back and load guards.

The listing has one row per object, so every operator here is a narrow
projection or an aggregation keyed by day folder.  Per-day rankings use
``row_number() <= k``, which Spark plans with a map-side group limit, so a
folder with millions of objects never sorts all of them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.ingest import LANDING_PREFIX, folder_of, in_day_folder, is_data_file

TOP_FILES = 5
LOOKBACK_DAYS = 7
SAMPLE_KEYS = 3
# The run dates the landing reports cover by default.
CALENDAR_START = "2024-01-01"
CALENDAR_END = "2024-03-31"


def raw_file_inventory(files: DataFrame) -> DataFrame:
    """Every object with its folder, day key, file name and data-file flag."""
    p = F.col("path")
    folder = folder_of(p)
    return files.select(
        "path", "size", "last_modified", folder.alias("folder"),
        F.when(folder.rlike(r"^\d{8}$"), folder).alias("load_date"),
        F.regexp_extract(p, r"([^/]*)$", 1).alias("file_name"),
        is_data_file(p).alias("is_data"),
    )


def raw_file_filter(files: DataFrame) -> DataFrame:
    """Only gzip JSON data files, empty ones included."""
    return files.where(is_data_file(F.col("path"))).select("path", "size", "last_modified", "load_date")


def _top_by_size(df: DataFrame, group: str, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(F.col("size").desc(), F.col("path").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def raw_files_by_size(files: DataFrame, k: int = TOP_FILES) -> DataFrame:
    """Per day, the ``k`` largest data files (ties by path)."""
    data = files.where(is_data_file(F.col("path"))).select("load_date", "path", "size")
    return _top_by_size(data, "load_date", k).select("load_date", "rank", "path", "size")


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per run date (YYYYMMDD) from ``start`` to ``end`` inclusive."""
    days = F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return spark.range(1).select(F.explode(days).alias("day")).select(
        F.date_format("day", "yyyyMMdd").alias("run_date"), "day")


def _day_objects(files: DataFrame, prefix: str) -> DataFrame:
    """Objects lying directly in a YYYYMMDD folder, with that folder."""
    return files.where(in_day_folder(F.col("path"), prefix)).withColumn("folder", folder_of(F.col("path")))


def _lookback(cal: DataFrame, day_min: DataFrame, days: int) -> DataFrame:
    """For each run date: nearest earlier day (1..days back) that has objects."""
    back = cal.select("run_date", "day", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("days_back"))
    back = back.withColumn("folder", F.date_format(F.date_sub("day", F.col("days_back")), "yyyyMMdd"))
    hit = back.join(day_min, "folder")
    best = hit.groupBy("run_date").agg(F.min(F.struct("days_back", "folder", "first_path")).alias("b"))
    return best.select("run_date", F.col("b.days_back").alias("days_back"),
                       F.col("b.folder").alias("found_date"), F.col("b.first_path").alias("first_path"))


def raw_partition_lookback(files: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END,
                           prefix: str = LANDING_PREFIX, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Empty run dates with the first object of the nearest earlier non-empty day."""
    cal = calendar(files.sparkSession, start, end)
    day_min = _day_objects(files, prefix).groupBy("folder").agg(F.min("path").alias("first_path"))
    empty = cal.join(day_min.withColumnRenamed("folder", "run_date"), "run_date", "left_anti")
    return empty.join(_lookback(empty, day_min, days), "run_date", "left").select(
        "run_date", F.col("days_back").cast("int").alias("days_back"), "found_date", "first_path")


def raw_layout_audit(files: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END,
                     prefix: str = LANDING_PREFIX, k: int = SAMPLE_KEYS) -> DataFrame:
    """For empty run dates: objects under the compact and dashed folder layouts."""
    spark = files.sparkSession
    cal = calendar(spark, start, end)
    root = prefix.rstrip("/")
    direct = files.where(F.col("path").rlike("^" + root + r"/[^/]+/[^/]+$")).withColumn(
        "folder", folder_of(F.col("path")))
    compact_nonempty = direct.where(F.col("folder").rlike(r"^\d{8}$")).select(
        F.col("folder").alias("run_date")).distinct()
    empty = cal.join(compact_nonempty, "run_date", "left_anti")
    wanted = empty.select("run_date", F.explode(F.array(
        F.struct(F.lit("compact").alias("layout"), F.col("run_date").alias("folder")),
        F.struct(F.lit("dashed").alias("layout"), F.date_format("day", "yyyy-MM-dd").alias("folder")),
    )).alias("w")).select("run_date", "w.layout", "w.folder")
    counts = direct.groupBy("folder").agg(F.count(F.lit(1)).alias("n_objects"))
    w = Window.partitionBy("folder").orderBy("path")
    samples = (direct.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= k)
               .groupBy("folder").agg(F.sort_array(F.collect_list("path")).alias("sample")))
    out = wanted.join(counts, "folder", "left").join(samples, "folder", "left")
    return out.select(
        "run_date", "layout", F.coalesce("n_objects", F.lit(0)).cast("long").alias("n_objects"),
        F.coalesce("sample", F.array().cast("array<string>")).alias("sample"),
    )


def landing_day_report(files: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END,
                       prefix: str = LANDING_PREFIX, k: int = TOP_FILES, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Per run date: objects, data files, bytes, loadability, top files, look-back."""
    cal = calendar(files.sparkSession, start, end)
    objs = _day_objects(files, prefix)
    data = is_data_file(F.col("path"))
    per_day = objs.groupBy("folder").agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count(F.when(data, 1)).alias("n_data"),
        F.sum(F.when(data, F.col("size"))).alias("data_bytes"),
        F.max(data & (F.col("size") > 0)).alias("loadable"),
        F.min("path").alias("first_path"),
    )
    top = (_top_by_size(objs.where(data).select("folder", "path", "size"), "folder", k)
           .groupBy("folder").agg(F.sort_array(F.collect_list(F.struct("rank", "path"))).alias("t"))
           .select("folder", F.transform("t", lambda x: x["path"]).alias("top_files")))
    day_min = per_day.select("folder", "first_path")
    back = _lookback(cal, day_min, days).select("run_date", F.col("first_path").alias("lookback_path"))
    out = (cal.join(per_day.withColumnRenamed("folder", "run_date"), "run_date", "left")
           .join(top.withColumnRenamed("folder", "run_date"), "run_date", "left")
           .join(back, "run_date", "left"))
    empty = F.coalesce(F.col("n_objects"), F.lit(0)) == 0
    return out.select(
        "run_date",
        F.coalesce("n_objects", F.lit(0)).cast("long").alias("n_objects"),
        F.coalesce("n_data", F.lit(0)).cast("long").alias("n_data"),
        F.coalesce("data_bytes", F.lit(0)).cast("long").alias("data_bytes"),
        F.coalesce("loadable", F.lit(False)).alias("loadable"),
        F.coalesce("top_files", F.array().cast("array<string>")).alias("top_files"),
        F.when(empty, F.col("lookback_path")).alias("lookback_path"),
    )


def loadable_files(files: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Non-empty data files lying directly in a day folder, with that day."""
    p = F.col("path")
    return files.where(in_day_folder(p, prefix) & is_data_file(p) & (F.col("size") > 0)).select(
        folder_of(p).alias("run_date"), "path", "size")


def load_guard_for(run_dates: DataFrame, files: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """``load`` and ``n_files`` for each row of ``run_dates`` (column run_date)."""
    n = loadable_files(files, prefix).groupBy("run_date").agg(F.count(F.lit(1)).alias("n_files"))
    j = run_dates.join(n, "run_date", "left")
    return j.withColumn("n_files", F.coalesce("n_files", F.lit(0)).cast("long")).withColumn(
        "load", F.col("n_files") > 0)


# The same results stated as SQL (DuckDB, tables registered as views under
# their names); tests compare the Spark jobs with it.
RAW_FILE_INVENTORY_SQL = r"""
SELECT path, size, last_modified,
       regexp_extract(path, '([^/]+)/[^/]*$', 1) AS folder,
       CASE WHEN regexp_matches(regexp_extract(path, '([^/]+)/[^/]*$', 1), '^\d{8}$')
            THEN regexp_extract(path, '([^/]+)/[^/]*$', 1) END AS load_date,
       regexp_extract(path, '([^/]*)$', 1) AS file_name,
       suffix(path, '.json.gz') AS is_data
FROM landing_files
"""

RAW_FILE_FILTER_SQL = """
SELECT path, size, last_modified, load_date FROM landing_files WHERE suffix(path, '.json.gz')
"""

RAW_FILES_BY_SIZE_SQL = """
SELECT load_date, rank, path, size FROM (
  SELECT load_date, path, size,
         CAST(ROW_NUMBER() OVER (PARTITION BY load_date ORDER BY size DESC, path) AS INTEGER) AS rank
  FROM landing_files WHERE suffix(path, '.json.gz'))
WHERE rank <= 5
"""

RAW_PARTITION_LOOKBACK_SQL = r"""
WITH cal AS (
  SELECT strftime(d, '%Y%m%d') AS run_date, CAST(d AS DATE) AS d
  FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)),
day_min AS (
  SELECT regexp_extract(path, '^/landing/review-rows/(\d{8})/[^/]+$', 1) AS folder, MIN(path) AS first_path
  FROM landing_files WHERE regexp_matches(path, '^/landing/review-rows/\d{8}/[^/]+$')
  GROUP BY 1),
empty AS (SELECT * FROM cal WHERE run_date NOT IN (SELECT folder FROM day_min)),
hits AS (
  SELECT e.run_date, k AS days_back, m.folder, m.first_path,
         ROW_NUMBER() OVER (PARTITION BY e.run_date ORDER BY k) AS rn
  FROM empty e, range(1, 8) r(k)
  JOIN day_min m ON m.folder = strftime(e.d - CAST(k AS INTEGER), '%Y%m%d'))
SELECT e.run_date, CAST(h.days_back AS INTEGER) AS days_back, h.folder AS found_date, h.first_path
FROM empty e LEFT JOIN (SELECT * FROM hits WHERE rn = 1) h ON h.run_date = e.run_date
"""

RAW_LAYOUT_AUDIT_SQL = r"""
WITH cal AS (
  SELECT strftime(d, '%Y%m%d') AS run_date, strftime(d, '%Y-%m-%d') AS dashed
  FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)),
direct AS (
  SELECT path, regexp_extract(path, '([^/]+)/[^/]*$', 1) AS folder
  FROM landing_files WHERE regexp_matches(path, '^/landing/review-rows/[^/]+/[^/]+$')),
empty AS (SELECT * FROM cal WHERE run_date NOT IN (SELECT folder FROM direct)),
wanted AS (
  SELECT run_date, 'compact' AS layout, run_date AS folder FROM empty
  UNION ALL SELECT run_date, 'dashed', dashed FROM empty),
per AS (
  SELECT folder, COUNT(*) AS n_objects, list_sort(list(path))[1:3] AS sample FROM direct GROUP BY folder)
SELECT w.run_date, w.layout, coalesce(p.n_objects, 0) AS n_objects,
       coalesce(p.sample, []::VARCHAR[]) AS sample
FROM wanted w LEFT JOIN per p ON p.folder = w.folder
"""

LANDING_DAY_REPORT_SQL = r"""
WITH cal AS (
  SELECT strftime(d, '%Y%m%d') AS run_date, CAST(d AS DATE) AS d
  FROM generate_series(DATE '2024-01-01', DATE '2024-03-31', INTERVAL 1 DAY) t(d)),
objs AS (
  SELECT path, size, regexp_extract(path, '^/landing/review-rows/(\d{8})/[^/]+$', 1) AS folder,
         suffix(path, '.json.gz') AS is_data
  FROM landing_files WHERE regexp_matches(path, '^/landing/review-rows/\d{8}/[^/]+$')),
per AS (
  SELECT folder, COUNT(*) AS n_objects, COUNT(CASE WHEN is_data THEN 1 END) AS n_data,
         SUM(CASE WHEN is_data THEN size END) AS data_bytes,
         bool_or(is_data AND size > 0) AS loadable, MIN(path) AS first_path
  FROM objs GROUP BY folder),
ranked AS (
  SELECT folder, path, ROW_NUMBER() OVER (PARTITION BY folder ORDER BY size DESC, path) AS rk
  FROM objs WHERE is_data),
top AS (SELECT folder, list(path ORDER BY rk) AS top_files FROM ranked WHERE rk <= 5 GROUP BY folder),
back AS (
  SELECT c.run_date, m.first_path,
         ROW_NUMBER() OVER (PARTITION BY c.run_date ORDER BY k) AS rn
  FROM cal c, range(1, 8) r(k)
  JOIN per m ON m.folder = strftime(c.d - CAST(k AS INTEGER), '%Y%m%d'))
SELECT c.run_date, coalesce(p.n_objects, 0) AS n_objects, coalesce(p.n_data, 0) AS n_data,
       CAST(coalesce(p.data_bytes, 0) AS BIGINT) AS data_bytes, coalesce(p.loadable, false) AS loadable,
       coalesce(t.top_files, []::VARCHAR[]) AS top_files,
       CASE WHEN coalesce(p.n_objects, 0) = 0 THEN b.first_path END AS lookback_path
FROM cal c
LEFT JOIN per p ON p.folder = c.run_date
LEFT JOIN top t ON t.folder = c.run_date
LEFT JOIN (SELECT * FROM back WHERE rn = 1) b ON b.run_date = c.run_date
"""
