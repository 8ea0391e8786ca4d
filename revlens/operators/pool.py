"""How many workers the monitor's waits keep busy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.control import wait_attempts

HOUR, MINUTE = 3_600_000_000, 60_000_000


def _since(micros: Column, unit: int) -> Column:
    return micros - F.pmod(micros, F.lit(unit))


def open_by_hour(waits: DataFrame) -> DataFrame:
    """Per UTC hour, how many of ``waits`` (``start``, ``end``, exclusive) were open, and the greatest number at once.

    Each wait is cut at full hours, so that every hour can be counted by itself.
    Openings and endings are first added up per moment and then per minute; only
    the moments of one minute are put in order in one task, however busy the hour.
    """
    at = waits.select(F.unix_micros("start").alias("start"), F.unix_micros("end").alias("end")).where("start < end")
    hours = F.sequence(_since(F.col("start"), HOUR), _since(F.col("end") - 1, HOUR), F.lit(HOUR))
    cut = at.withColumn("hour", F.explode(hours)).select(
        "hour", F.greatest("start", "hour").alias("start"), F.least("end", F.col("hour") + HOUR).alias("end"))
    totals = cut.groupBy("hour").agg(F.count(F.lit(1)).alias("waits"), (F.sum(F.col("end") - F.col("start")) / 1e6).alias("open_seconds"))

    change = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change")))
    moments = cut.select("hour", F.inline(change)).where(F.col("at") < F.col("hour") + HOUR).groupBy("hour", "at").agg(
        F.sum("change").alias("change")).withColumn("minute", _since(F.col("at"), MINUTE))
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = moments.groupBy("hour", "minute").agg(F.sum("change").alias("change")).select(
        "hour", "minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy("hour", "minute").orderBy("at"))
    opened = moments.withColumn("so_far", so_far).join(minutes, ["hour", "minute"])
    peaks = opened.groupBy("hour").agg(F.max(F.struct((F.col("before") + F.col("so_far")).alias("n"), (-F.col("at")).alias("back"))).alias("peak"))
    return totals.join(peaks, "hour").select(
        F.timestamp_micros("hour").alias("hour"), "waits", F.col("peak.n").alias("peak"),
        F.timestamp_micros(-F.col("peak.back")).alias("peak_at"), "open_seconds")


def wait_pool_usage(job_runs: DataFrame, messages: DataFrame) -> DataFrame:
    """Stage waits open in each hour, second attempts included, to size the pool of workers that hold them."""
    attempts = wait_attempts(job_runs, messages)
    return open_by_hour(attempts.select(F.col("started_at").alias("start"), F.coalesce("decided_at", "deadline").alias("end")))
