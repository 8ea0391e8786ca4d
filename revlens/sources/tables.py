"""Batch readers for the pipeline tables, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from revlens.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a data folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one pipeline table with its fixed schema.

    Columns missing from the files read as null and extra ones are ignored,
    so a schema drift upstream never changes a column's type here.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables of one data folder: ``Tables(spark, root).reviews``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
