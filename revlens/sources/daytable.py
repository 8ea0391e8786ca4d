"""The review table as folders of days, so that replacing a day writes that day alone.

A table is a folder with numbered versions of a short list.  The list names the
table it began with (the base, which stays as it is), the days that have been
replaced since, and the folders that hold what was loaded for them, one for each
day.  A replacement writes folders for the new rows and a new list; nothing else
is touched, and earlier versions can still be read.  Two writers that start from
the same version cannot both succeed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.schemas import REVIEW, REVIEW_COLUMNS

LIST = "kind string, day string, path string"
#: Folder of the rows whose key is no day; they are never replaced.
NO_DAY = "none"


class DayTable:
    """One version of a review table kept in ``path``; ``key_column`` decides which day a row belongs to."""

    def __init__(self, spark: SparkSession, path: str, key_column: str, version: int, entries: list[tuple[str, str, str]]):
        self.spark, self.path, self.key_column, self.version, self.entries = spark, path, key_column, version, entries

    @classmethod
    def create(cls, spark: SparkSession, path: str, base: str, key_column: str = "yyyymmdd") -> DayTable:
        """A new table in the folder ``path`` that begins with the rows of the Parquet table ``base``."""
        if key_column not in ("yyyymmdd", "load_date"):
            raise ValueError(f"key_column must be 'yyyymmdd' or 'load_date', not {key_column!r}")
        return cls(spark, path.rstrip("/"), key_column, 0, [])._next([("base", key_column, base)])

    @classmethod
    def open(cls, spark: SparkSession, path: str, version: int | None = None) -> DayTable:
        """The newest version of the table in ``path``, or the given one."""
        lists = spark.read.schema(f"{LIST}, version int").parquet(f"{path}/lists")
        newest = version or lists.agg(F.max("version")).first()[0]
        entries = [tuple(r) for r in lists.where(F.col("version") == newest).select("kind", "day", "path").collect()]
        key_column = next(day for kind, day, _ in entries if kind == "base")
        return cls(spark, path.rstrip("/"), key_column, newest, entries)

    def _next(self, entries: list[tuple[str, str, str]]) -> DayTable:
        number = self.version + 1
        self.spark.createDataFrame(entries, LIST).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.path}/lists/version={number}")
        return DayTable(self.spark, self.path, self.key_column, number, entries)

    def _paths(self, kind: str) -> list[str]:
        return [path for found, _, path in self.entries if found == kind]

    def rows(self) -> DataFrame:
        """The table's rows; a filter on columns reaches the files."""
        replaced = [day for kind, day, _ in self.entries if kind == "replaced"]
        key = F.col(self.key_column)
        base = self.spark.read.schema(REVIEW).parquet(*self._paths("base"))
        if replaced:
            base = base.where(key.isNull() | ~key.isin(*replaced))
        loaded = self._paths("loaded")
        return base.unionByName(self.spark.read.schema(REVIEW).parquet(*loaded)) if loaded else base

    def replace(self, days: Iterable[str], rows: DataFrame) -> DayTable:
        """Take out all rows of ``days`` and add ``rows``, whatever their days; returns the new version."""
        days = set(days)
        target = f"{self.path}/rows/version={self.version + 1}"
        key = F.col(self.key_column)
        folder = F.when(key.rlike(r"^\d{8}$"), key).otherwise(NO_DAY)
        rows.select(*REVIEW_COLUMNS, folder.alias("folder")).hint("rebalance", "folder").write.mode("errorifexists").partitionBy("folder").parquet(target)
        written = self.spark.read.schema("folder string").parquet(target).distinct().collect()
        kept = [e for e in self.entries if not (e[0] in ("loaded", "replaced") and e[1] in days)]
        return self._next(kept + [("replaced", day, "") for day in sorted(days)]
                          + [("loaded", r.folder, f"{target}/folder={r.folder}") for r in written])
