"""One current row per job and review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import trim_spaces
from revlens.schemas import REVIEW_COLUMNS


def review_current(reviews: DataFrame) -> DataFrame:
    """The review table without reloads and re-crawls, ``job_id`` without surrounding spaces.

    Of the rows with the same job and ``review_id`` the one crawled last stays,
    then the one of the latest landing folder, then the greatest value column by
    column, so the order of the rows never matters.  Rows without a job or a
    ``review_id`` all stay.  Copies are reduced before rows are shuffled.
    """
    trimmed = reviews.select(*REVIEW_COLUMNS).withColumn("job_id", trim_spaces(F.col("job_id")))
    matched = F.col("job_id").isNotNull() & F.col("review_id").isNotNull()
    keys = ["job_id", "review_id"]
    rest = [c for c in REVIEW_COLUMNS if c not in keys]
    newest = F.max(F.struct("crawled_at", "load_date", *(c for c in rest if c not in ("crawled_at", "load_date"))))
    current = trimmed.where(matched).groupBy(*keys).agg(newest.alias("row")).select(*keys, "row.*")
    return current.select(*REVIEW_COLUMNS).unionByName(trimmed.where(~matched))
