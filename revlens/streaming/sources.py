"""Streaming sources over the pipeline tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.schemas import TABLE_SCHEMAS
from revlens.sources.tables import table_path


def table_files(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Where the files of table ``name`` lie, and the pattern of their names.

    ``<folder>/<name>.parquet`` may be a folder of part files or one file.  If
    there is neither, the files ``<name>-*.parquet`` that arrive in ``folder``
    are the table.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(path):
        return folder, f"{name}-*.parquet"
    return (table_path(folder, name), "*") if files.getFileStatus(path).isDirectory() else (folder, f"{name}.parquet")


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in arrival order; ``max_files`` bounds each micro-batch."""
    path, names = table_files(spark, folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("pathGlobFilter", names)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def run_available(stream: DataFrame, fn, checkpoint: str) -> None:
    """Process everything available now through ``fn(batch_df, batch_id)``."""
    q = (stream.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
