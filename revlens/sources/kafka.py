"""Kafka edges of the pipeline: the control topic in, summary requests out.

Both need Spark's Kafka connector (``spark-sql-kafka``) on the classpath;
the streaming jobs accept any DataFrame with the Kafka source columns, so
offline they run on file streams of the same shape.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTROL_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def control_topic_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                         ) -> DataFrame:
    """The control topic as a stream with Kafka's columns (value as bytes)."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*CONTROL_COLUMNS)


def publish_batch(messages: DataFrame, bootstrap_servers: str, topic: str | None = None) -> None:
    """Write (key, value[, topic]) rows to Kafka; keys and values as UTF-8."""
    out = messages.select(F.col("key").cast("string"), F.col("value").cast("string"),
                          *(["topic"] if topic is None and "topic" in messages.columns else []))
    writer = out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()
