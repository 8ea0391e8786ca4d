"""Readers for a real landing area: object listing and raw JSON lines.

These produce the same shapes as the ``landing_files`` and ``review_lines``
tables, so every landing and ingest operator runs directly on the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.ingest import folder_of


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` (recursively) with size, modification time and
    its folder name as ``load_date``.

    Only file metadata is read: the ``content`` column of the ``binaryFile``
    source is pruned.  Like any Spark file source it skips names starting
    with ``_`` or ``.``; list those with the object store's own inventory.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("last_modified")))
    path = F.regexp_replace(F.col("path"), r"^file:", "")
    return files.select(path.alias("path"), "size", "last_modified", folder_of(path).alias("load_date"))


def read_lines(spark: SparkSession, paths: list[str] | str, strip_prefix: str = "file:",
               names: str | None = None) -> DataFrame:
    """Raw lines of text files (gzip read transparently) as (path, line_no, value).

    With ``names``, a pattern such as ``*.json.gz``, all files so named anywhere below ``paths``.

    ``value`` keeps the line's bytes exactly (no decoding), so invalid UTF-8
    reaches the repair step untouched.  A gzip file is one split, so lines
    keep their order inside a task; ``line_no`` is the position within the
    file, computed from a per-file offset (a small aggregate), not a sort.
    """
    reader = spark.read.option("lineSep", "\n")
    if names:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", names)
    df = (reader.text(paths)
          .select(F.col("_metadata.file_path").alias("path"), F.col("value").cast("binary").alias("value"),
                  F.monotonically_increasing_id().alias("_id")))
    first = df.groupBy("path").agg(F.min("_id").alias("_first"))
    out = df.join(first, "path").select(
        F.regexp_replace("path", "^" + strip_prefix, "").alias("path"),
        (F.col("_id") - F.col("_first") + 1).alias("line_no"), "value")
    return out
