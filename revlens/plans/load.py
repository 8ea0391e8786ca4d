"""Load workflow jobs: landing reports, parsing, day replacement, refresh.

The load replaces one landing day in the review table.  Decisions that gate
a write (is there a non-empty file, is the day under its error budget) are
taken from tiny aggregates; only day keys and counts reach the driver.
Every write goes to new folders under the shared checkpoint root.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import handoffs, ingest, landing, stats
from revlens.plans.snapshots import publish, read_snapshot, write_snapshot
from revlens.schemas import JOB_STATS_DOC, REVIEW_COLUMNS
from revlens.session import scratch_path
from revlens.sources.daytable import DayTable
from revlens.sources.landing import list_objects, read_lines
from revlens.sources.tables import Tables, table_path

log = logging.getLogger(__name__)

# Run date used when a load job is started without one.
DEFAULT_RUN_DATE = "20240320"


# ------------------------------------------------------------ landing area

def raw_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    return landing.raw_file_inventory(Tables(spark, root).landing_files)


def raw_file_filter(spark: SparkSession, root: str) -> DataFrame:
    return landing.raw_file_filter(Tables(spark, root).landing_files)


def raw_files_by_size(spark: SparkSession, root: str) -> DataFrame:
    return landing.raw_files_by_size(Tables(spark, root).landing_files)


def raw_partition_lookback(spark: SparkSession, root: str) -> DataFrame:
    return landing.raw_partition_lookback(Tables(spark, root).landing_files)


def raw_layout_audit(spark: SparkSession, root: str) -> DataFrame:
    return landing.raw_layout_audit(Tables(spark, root).landing_files)


def landing_day_report(spark: SparkSession, root: str) -> DataFrame:
    return landing.landing_day_report(Tables(spark, root).landing_files)


def load_guard(spark: SparkSession, root: str, prefix: str = ingest.LANDING_PREFIX) -> DataFrame:
    t = Tables(spark, root)
    return handoffs.load_guard(t.run_triggers, t.landing_files, prefix)


def run_date_key(spark: SparkSession, root: str) -> DataFrame:
    return handoffs.run_date_key(Tables(spark, root).run_triggers)


def trigger_normalize(spark: SparkSession, root: str) -> DataFrame:
    return handoffs.trigger_normalize(Tables(spark, root).run_triggers)


def load_run_resolve(spark: SparkSession, root: str) -> DataFrame:
    return handoffs.load_run_resolve(Tables(spark, root).run_triggers)


# ----------------------------------------------------------- landing lines

def review_repair_text(spark: SparkSession, root: str) -> DataFrame:
    return ingest.review_repair_text(Tables(spark, root).review_lines)


def review_lines_parse(spark: SparkSession, root: str) -> DataFrame:
    """Parse every landing line once; rejected lines go to a quarantine
    snapshot with their reason, accepted rows are returned."""
    parsed = write_snapshot(ingest.parse_review_lines(Tables(spark, root).review_lines), "parsed-lines")
    staged = spark.read.parquet(parsed)
    publish(staged.where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "column"), "quarantine")
    return staged.where(F.col("reason").isNull()).select(*REVIEW_COLUMNS, "path", "line_no")


def review_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return ingest.review_quarantine(Tables(spark, root).review_lines)


def review_parse_dates(spark: SparkSession, root: str) -> DataFrame:
    return ingest.review_parse_dates(Tables(spark, root).review_lines)


def review_error_budget(spark: SparkSession, root: str) -> DataFrame:
    return ingest.review_error_budget(Tables(spark, root).review_lines)


def raw_file_job_id(spark: SparkSession, root: str) -> DataFrame:
    return ingest.raw_file_job_id(Tables(spark, root).review_lines)


def load_reconcile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.load_reconcile(t.review_lines, t.reviews)


def review_table(spark: SparkSession, root: str, key_column: str = "yyyymmdd") -> DayTable:
    """The stored review table, ready to have days replaced; the stored files stay as they are."""
    return DayTable.create(spark, scratch_path(spark, "reviews"), table_path(root, "reviews"), key_column)


def review_replace_day(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                       key_column: str = "yyyymmdd") -> DataFrame:
    """Replace one day and return the new version of the table."""
    batch = ingest.day_batch(Tables(spark, root).review_lines, run_date).where(F.col("reason").isNull())
    return review_table(spark, root, key_column).replace([run_date], batch).rows()


# --------------------------------------------------------------- day load

@dataclass
class LoadReport:
    run_dates: list[str]
    loaded: list[str] = field(default_factory=list)
    skipped_empty: list[str] = field(default_factory=list)
    over_budget: dict[str, int] = field(default_factory=dict)
    rejected: dict[str, int] = field(default_factory=dict)
    table_path: str | None = None
    quarantine_path: str | None = None

    def days(self) -> list[tuple[str, str, int]]:
        """Each day with 'loaded', 'skipped' (nothing to load) or 'failed' (too many errors), and its rejected lines."""
        how = dict.fromkeys(self.loaded, "loaded") | dict.fromkeys(self.over_budget, "failed")
        return [(d, how.get(d, "skipped"), self.rejected.get(d, 0)) for d in self.run_dates]


def load_days(spark: SparkSession, reviews: DataFrame | DayTable, files: DataFrame, lines: DataFrame,
              run_dates: list[str], key_column: str = "yyyymmdd",
              max_errors: int = ingest.MAX_ERRORS, prefix: str = ingest.LANDING_PREFIX) -> tuple[DataFrame, LoadReport]:
    """Load landing days into the review table; returns the rows of its new version.

    ``prefix`` is the folder or bucket path that holds the day folders.
    ``reviews`` is a table of days, whose own key column then counts; any other
    DataFrame is written once to begin one.

    Per day: the day's ``.json.gz`` files are selected; without a non-empty
    one nothing happens.  The selected lines are parsed once into a staging
    snapshot; rejected lines go to a quarantine snapshot; a day with
    ``max_errors`` or more rejects is refused whole.  Accepted days replace
    their rows in one pass, which writes only their own rows, with the same
    result as loading them one after another in the given order: by
    ``yyyymmdd`` a later day's delete also removes earlier batches' rows
    dated that day.
    """
    current = reviews.rows() if isinstance(reviews, DayTable) else reviews
    report = LoadReport(run_dates=list(dict.fromkeys(run_dates)))
    days = spark.createDataFrame([(d,) for d in report.run_dates], "run_date string")
    guard = landing.load_guard_for(days, files, prefix).where("load").select("run_date").collect()
    loadable_set = {r.run_date for r in guard}
    loadable = [d for d in report.run_dates if d in loadable_set]
    report.skipped_empty = [d for d in report.run_dates if d not in loadable]
    if not loadable:
        return current, report

    p = F.col("path")
    selected = files.where(ingest.in_day_folder(p, prefix) & ingest.is_data_file(p)
                           & ingest.folder_of(p).isin(*loadable)).select("path")
    # The range of the paths reaches the scan, which then skips what lies before and after these days.
    folders = f"{prefix.rstrip('/')}/{min(loadable)}/", f"{prefix.rstrip('/')}/{max(loadable)}0"
    day_lines = lines.where((p >= folders[0]) & (p < folders[1])).join(selected, "path", "left_semi")
    staged_path = write_snapshot(ingest.parse_review_lines(day_lines), "staged-lines")
    staged = spark.read.parquet(staged_path)

    rejects = staged.where(F.col("reason").isNotNull())
    report.quarantine_path = write_snapshot(
        rejects.select("load_date", "path", "line_no", "reason", "column"), "quarantine")
    counts = {r.load_date: r.n for r in
              rejects.groupBy("load_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    report.rejected = counts
    report.over_budget = {d: n for d, n in counts.items() if n >= max_errors}
    for d, n in report.over_budget.items():
        log.error("load of %s refused: %d rejected lines (limit %d)", d, n, max_errors)
    ok_days = [d for d in loadable if d not in report.over_budget]
    report.loaded = ok_days
    if not ok_days:
        return current, report

    if not isinstance(reviews, DayTable):
        base = write_snapshot(reviews.select(*REVIEW_COLUMNS), "reviews-base")
        reviews = DayTable.create(spark, scratch_path(spark, "reviews"), base, key_column)
    # A batch row survives unless a later day's delete matches its key.
    order = F.broadcast(spark.createDataFrame(list(zip(ok_days, range(len(ok_days)))), "replaced_by string, place int"))
    batch = (staged.where(F.col("reason").isNull())
             .join(order.select(F.col("replaced_by").alias("load_date"), F.col("place").alias("loaded")), "load_date")
             .join(order, F.col(reviews.key_column) == F.col("replaced_by"), "left")
             .where(F.col("place").isNull() | (F.col("place") <= F.col("loaded"))))
    table = reviews.replace(ok_days, batch)
    report.table_path = table.path
    return table.rows(), report


def review_day_load(spark: SparkSession, root: str, run_date: str = DEFAULT_RUN_DATE,
                    prefix: str = ingest.LANDING_PREFIX) -> DataFrame:
    """Load one run date's landing folder, replacing that day (by yyyymmdd)."""
    t = Tables(spark, root)
    df, report = load_days(spark, review_table(spark, root), t.landing_files, t.review_lines, [run_date], prefix=prefix)
    log.info("day load report: %s", report)
    return df


def load_every_day(spark: SparkSession, reviews: DataFrame | DayTable, files: DataFrame, lines: DataFrame,
                   prefix: str = ingest.LANDING_PREFIX, max_errors: int = ingest.MAX_ERRORS) -> tuple[DataFrame, LoadReport]:
    """Load all days found under ``prefix``, in their order, each with its own guard and error limit.

    Returns the table and a report, whose ``days()`` tells how each day went.
    """
    folder = ingest.folder_of(F.col("path"))
    found = files.where(ingest.in_day_folder(F.col("path"), prefix) & F.try_to_date(folder, "yyyyMMdd").isNotNull())
    run_dates = [r.day for r in found.select(folder.alias("day")).distinct().orderBy("day").collect()]
    return load_days(spark, reviews, files, lines, run_dates, max_errors=max_errors, prefix=prefix)


def landing_backfill(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Load the whole landing area into the review table, day after day.

    Without ``prefix`` the stored listing and lines are loaded, else the real
    ``.json.gz`` files under that folder or bucket.  Writes the rejected lines
    and a report with one row for each day beside the table.
    """
    t = Tables(spark, root)
    if prefix is None:
        table, report = load_every_day(spark, review_table(spark, root), t.landing_files, t.review_lines)
    else:
        files = list_objects(spark, prefix)
        lines = read_lines(spark, prefix, names="*.json.gz")
        table, report = load_every_day(spark, review_table(spark, root), files, lines, prefix)
    write_snapshot(spark.createDataFrame(report.days(), "run_date string, status string, n_rejected long"), "backfill-report")
    return table


# ----------------------------------------------------------- refresh docs

@dataclass
class RefreshReport:
    matched: int
    modified: int
    inserted: int
    total: int
    refused_path: str
    path: str


def refresh_documents(stored: DataFrame, reviews: DataFrame, as_of: Column | None = None,
                      jobs: DataFrame | None = None) -> tuple[DataFrame, RefreshReport]:
    """Compute fresh documents (optionally only for ``jobs``), upsert them into
    the stored ones and write the result as a new snapshot."""
    spark = stored.sparkSession
    r = reviews
    if jobs is not None:
        r = stats.keyed_reviews(reviews).join(
            jobs.select(F.col("job_id").alias("job_key")).distinct(), "job_key", "left_semi").drop("job_key")
    fresh_path = write_snapshot(stats.job_stats_document(r, as_of), "fresh-docs")
    fresh_all = read_snapshot(spark, fresh_path, JOB_STATS_DOC)
    fresh = stats.storable(fresh_all)
    refused_path = write_snapshot(fresh_all.join(fresh, "job_id", "left_anti").select("job_id"), "refused-docs")
    audit = stats.upsert_audit(stored, fresh).first()
    path = write_snapshot(stats.upsert_documents(stored, fresh), "job-stats")
    report = RefreshReport(audit.matched, audit.modified, audit.inserted, audit.total, refused_path, path)
    log.info("document refresh: %s", report)
    return read_snapshot(spark, path, JOB_STATS_DOC), report


def job_stats_refresh(spark: SparkSession, root: str, as_of: Column | None = None) -> DataFrame:
    """Refresh every job's document; ``as_of`` is the time they carry (default: now)."""
    t = Tables(spark, root)
    return refresh_documents(t.job_stats_docs, t.reviews, as_of)[0]


def job_stats_upsert(spark: SparkSession, root: str) -> DataFrame:
    return job_stats_refresh(spark, root)


def load_and_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The load workflow for every trigger: resolve run dates, load those
    days (in trigger order, replacing by landing folder so reruns are
    idempotent), then refresh the triggering jobs' documents.  Returns the
    document store after the refresh."""
    t = Tables(spark, root)
    runs = handoffs.load_run_resolve(t.run_triggers).where(F.col("reject_reason").isNull())
    firsts = runs.join(t.run_triggers.select("run_id", "logical_date"), "run_id").groupBy("run_date").agg(
        F.min("logical_date").alias("first_at"))
    run_dates = [r.run_date for r in firsts.orderBy("first_at", "run_date").collect()]
    # Replacing by landing folder makes a day triggered twice load once.
    table, report = load_days(spark, review_table(spark, root, "load_date"), t.landing_files, t.review_lines, run_dates)
    log.info("load report: %s", report)
    jobs = runs.select("job_id").where(F.col("job_id").isNotNull())
    docs, _ = refresh_documents(t.job_stats_docs, table, jobs=jobs)
    return docs
