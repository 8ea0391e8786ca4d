"""Every version of every statistics document, in files that are only ever added to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from revlens.schemas import JOB_STATS_DOC

KEYS = ["job_id", "query_timestamp"]


class DocumentHistory:
    """Documents kept in ``path``, one folder for each run, after those of the Parquet table ``first``."""

    def __init__(self, spark: SparkSession, path: str, first: str):
        self.spark, self.path, self.first = spark, path.rstrip("/"), first

    def _added(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{JOB_STATS_DOC.toDDL()}, run int").parquet(f"{self.path}/runs")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def add(self, documents: DataFrame) -> None:
        """Keep ``documents``, each in place of one with its job and time; of two writers at once, one fails."""
        added = self._added()
        number = 1 + ((added.agg(F.max("run")).first()[0] or 0) if added else 0)
        documents.select(*JOB_STATS_DOC.names).write.mode("errorifexists").parquet(f"{self.path}/runs/run={number}")

    def rows(self) -> DataFrame:
        """All kept documents with ``previous_timestamp``, the time of the job's next older one."""
        kept, added = self.spark.read.schema(JOB_STATS_DOC).parquet(self.first), self._added()
        if added is not None:
            last = added.groupBy(*KEYS).agg(F.max_by(F.struct("monthly_stats", "daily_stats"), "run").alias("doc"))
            last = last.select(*KEYS, "doc.*")
            kept = kept.join(last.select(*KEYS), KEYS, "left_anti").unionByName(last)
        # Of documents with the same time only the first sees an older one; the others take over what it saw.
        by_time = Window.partitionBy("job_id").orderBy("query_timestamp")
        before = F.lag("query_timestamp").over(by_time)
        kept = kept.withColumn("older", F.when(before < F.col("query_timestamp"), before))
        return kept.withColumn("previous_timestamp", F.max("older").over(by_time)).select(
            *JOB_STATS_DOC.names, "previous_timestamp")
