"""Reading the stored review table with its declared schema, and checking it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schemas import REVIEW, REVIEW_COLUMNS


def review_table_read(spark: SparkSession, path: str) -> DataFrame:
    """The review table read with the fixed 28-column schema (no inference)."""
    return spark.read.schema(REVIEW).parquet(path).select(*REVIEW_COLUMNS)


def null_counts(reviews: DataFrame) -> DataFrame:
    """One row: the null count of every column, computed in a single pass."""
    return reviews.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in reviews.columns])
