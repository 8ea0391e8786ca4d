"""Snapshot writes: every table version is a new folder, never an overwrite.

Plain Parquet has no DELETE or MERGE, so a replaced table or an upserted
document store is written whole to a new folder under the shared checkpoint
root; readers switch to it only after the write succeeded.  Reading the
snapshot back also cuts the lineage of the plan that produced it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.session import scratch_path


def write_snapshot(df: DataFrame, name: str, path: str | None = None, partition_by: list[str] | None = None,
                   ) -> str:
    """Write ``df`` as a new Parquet snapshot and return its folder."""
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def publish(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new snapshot (an outbox, a quarantine) and return the
    written rows, read back with the same schema."""
    target = write_snapshot(df, name, path)
    return df.sparkSession.read.schema(df.schema).parquet(target)
