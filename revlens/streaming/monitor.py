"""The streaming monitor: stage outcomes, status board, hand-offs and
summary waits computed continuously from the control topic.

Each micro-batch is decoded once for all stages.  Decisive reports (fresh
``done`` and any failure, plus summary-step reports) join the monitor's open
state; unreadable messages go to a quarantine.  The batch operators then
judge the open job stages, and a decision is emitted once it can no longer
change:

* 'done'/'failed' once the stream clock has passed the winning report, so
  no earlier report can still arrive;
* 'timed_out' once the clock has passed the deadline.

The stream clock is the largest broker timestamp seen minus ``lateness_s``
(the out-of-order tolerance).  ``finalize`` judges what remains once every
deadline has passed.

State stays proportional to the jobs in flight, not to the history: a stage
whose deadline lies before the previous batch's clock was necessarily
decided by then, so its reports and its emitted marker are dropped, and a
summary report older than the clock minus the summary limit can no longer
start a wait.  Emitted rows go to append-only logs (the sinks).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators import control, handoffs
from revlens.schemas import TABLE_SCHEMAS
from revlens.session import scratch_path
from revlens.streaming.sources import run_available, stream_table, table_files
from revlens.streaming.versioned import FINAL_BATCH, BatchTable

REPORTS = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("step", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("detail", T.StringType()), T.StructField("deadline", T.TimestampType()),
])
CLOCK = T.StructType([T.StructField("partition", T.IntegerType()), T.StructField("max_received_at", T.TimestampType())])
QUARANTINE = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("reason", T.StringType()),
    T.StructField("preview", T.StringType()),
])
OUTCOMES = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("step", T.StringType()), T.StructField("outcome", T.StringType()),
    T.StructField("deadline", T.TimestampType()), T.StructField("decided_at", T.TimestampType()),
    T.StructField("detail", T.StringType()),
])
EMITTED = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("step", T.StringType()), T.StructField("deadline", T.TimestampType()),
])
RELEASED = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])
HANDOFFS = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("kind", T.StringType()), T.StructField("execution_time", T.StringType()),
    T.StructField("copy_completion_time", T.StringType()), T.StructField("copy_completed", T.BooleanType()),
    T.StructField("trigger_point", T.StringType()), T.StructField("source_dag", T.StringType()),
])
SUMMARY = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()), T.StructField("outcome", T.StringType()),
    T.StructField("decided_at", T.TimestampType()),
])
BOARD = T.StructType([
    T.StructField("job_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    *[T.StructField(s, T.StringType()) for s in control.STAGES],
    T.StructField("released", T.BooleanType()),
])

DEFAULT_LATENESS_S = 300
# Derived tables the monitor can keep besides the stage outcomes.
ALL_OUTPUTS = frozenset({"handoffs", "summary", "board"})
_US = 1_000_000


@dataclass
class MonitorTables:
    # logs (append-only sinks)
    clock: BatchTable
    quarantine: BatchTable
    outcomes: BatchTable
    handoffs: BatchTable
    summary: BatchTable
    board: BatchTable
    # compacted state snapshots
    open: BatchTable
    emitted: BatchTable
    released: BatchTable
    board_open: BatchTable


class MonitorStream:
    """foreachBatch handler that keeps the monitor's state in ``work_dir``."""

    def __init__(self, spark: SparkSession, job_runs: DataFrame, work_dir: str,
                 lateness_s: int = DEFAULT_LATENESS_S, outputs: frozenset[str] = ALL_OUTPUTS, partitions: int = 1):
        self.outputs = outputs
        self.partitions = partitions
        self.spark = spark
        self.job_runs = job_runs.select("job_id", "run_id", "started_at", "interval_start")
        self.work_dir = work_dir.rstrip("/")
        self.lateness_s = lateness_s
        w = self.work_dir

        def bt(name, schema):
            return BatchTable(spark, f"{w}/{name}", schema)

        self.t = MonitorTables(
            clock=bt("clock", CLOCK), quarantine=bt("quarantine", QUARANTINE), outcomes=bt("outcomes", OUTCOMES),
            handoffs=bt("handoffs", HANDOFFS), summary=bt("summary", SUMMARY), board=bt("board", BOARD),
            open=bt("open", REPORTS), emitted=bt("emitted", EMITTED), released=bt("released", RELEASED),
            board_open=bt("board_open", BOARD),
        )

    # ------------------------------------------------------------- clock
    def _clock_us(self, before: int) -> int | None:
        """The stream clock as of the batches below ``before``.

        Each partition has its own newest time (kept as a snapshot of one row
        each); the slowest sets the clock, and none is set before all
        ``partitions`` have been seen, so a lagging one loses no reports.
        """
        c = self.t.clock.latest(before=before).agg(F.count("*"), F.min(F.unix_micros("max_received_at"))).first()
        return None if c[0] < self.partitions or c[1] is None else c[1] - self.lateness_s * _US

    # ------------------------------------------------------------ ingest
    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several sinks; decode it once.
        decoded = control.decode_control(batch).persist()
        try:
            self._ingest(decoded, batch_id)
        finally:
            decoded.unpersist()

    def _ingest(self, decoded: DataFrame, batch_id: int) -> None:
        self.t.quarantine.write(control.quarantine_from_decoded(decoded), batch_id)
        seen = self.t.clock.latest(before=batch_id).unionByName(
            decoded.groupBy("partition").agg(F.max("received_at").alias("max_received_at")))
        self.t.clock.write(seen.groupBy("partition").agg(F.max("max_received_at").alias("max_received_at")), batch_id)
        routed = control.route_reports(control.decisive(decoded), self.job_runs)
        new_reports = self._stage_reports(routed)
        summary_reports = control.readable_reports(decoded).where(
            (F.col("step") == control.SUMMARY_STEP)
            & ((F.col("status") == control.DONE) | F.col("status").isin(*control.FAILURE_STATUSES))
        ).select(
            "job_id", F.lit(None).cast("string").alias("run_id"), "step",
            F.when(F.col("status") == control.DONE, "done").otherwise("failed").alias("kind"),
            "received_at", "partition", "offset", "text", F.lit(None).cast("string").alias("detail"),
            F.lit(None).cast("timestamp").alias("deadline"),
        )
        cols = REPORTS.fieldNames()
        fresh = new_reports.select(*cols).unionByName(summary_reports.select(*cols))
        clock_us = self._clock_us(before=batch_id + 1)
        as_of = F.lit(None).cast("timestamp") if clock_us is None else F.timestamp_micros(F.lit(clock_us))
        self.decide(batch_id, as_of, fresh)

    @staticmethod
    def _stage_reports(routed: DataFrame) -> DataFrame:
        """Accepted stage reports with the deadline of the stage they decide."""
        limit = F.element_at(F.create_map(*[x for s, n in control.STAGE_LIMITS.items()
                                            for x in (F.lit(s), F.lit(n))]), F.col("step"))
        kinds = control.with_outcome_kind(routed, F.col("started_at")).where(F.col("kind").isNotNull())
        return kinds.withColumn("deadline", control.plus_seconds(F.col("started_at"), limit))

    def finalize(self) -> None:
        """Judge everything still open as if every deadline had passed."""
        self.decide(FINAL_BATCH, None, None)

    # ------------------------------------------------------------ decide
    def decide(self, batch_id: int, as_of: Column | None, fresh: DataFrame | None) -> None:
        """Emit the decisions that became final by ``as_of`` (None: all)."""
        def settled(t: Column) -> Column:
            return F.lit(True) if as_of is None else F.coalesce(t <= as_of, F.lit(False))

        def passed(t: Column) -> Column:
            return F.lit(True) if as_of is None else F.coalesce(t < as_of, F.lit(False))

        # Horizon: the clock of the previous batch.  Stages due before it were
        # decided then; summary reports older than it minus the summary
        # limit can no longer start a wait.
        h_us = self._clock_us(before=batch_id)
        horizon = None if h_us is None else F.timestamp_micros(F.lit(h_us))
        summary_floor = None if h_us is None else F.timestamp_micros(F.lit(h_us - control.SUMMARY_LIMIT_S * _US))

        open_reports = self.t.open.latest(before=batch_id)
        if fresh is not None:
            open_reports = open_reports.unionByName(fresh)
        if horizon is not None:
            keep = F.when(F.col("step") == control.SUMMARY_STEP, F.col("received_at") >= summary_floor).otherwise(
                F.col("deadline") >= horizon)
            open_reports = open_reports.where(keep)
        emitted_prev = self.t.emitted.latest(before=batch_id)

        expected = control.expected_stages(self.job_runs)
        if horizon is not None:
            expected = expected.where(F.col("deadline") >= horizon)
        stage_open = open_reports.where(F.col("step").isin(*control.STAGES))
        first = control.first_by_arrival(stage_open, ["job_id", "run_id", "step"], ["kind", "text", "detail"])
        judged = control.judge(expected, first)
        final = F.when(F.col("decided_at").isNotNull(), settled(F.col("decided_at"))).otherwise(
            passed(F.col("deadline")))
        new = (judged.where(final).join(emitted_prev.select("job_id", "run_id", "step"),
                                        ["job_id", "run_id", "step"], "left_anti")
               .select(*OUTCOMES.fieldNames()))
        self.t.outcomes.write(new, batch_id)
        new = self.t.outcomes.batch(batch_id)

        # Compact the state for the next batch (its horizon is this clock).
        emitted = emitted_prev.unionByName(new.select(*EMITTED.fieldNames()))
        if as_of is not None:
            emitted = emitted.where(F.coalesce(F.col("deadline") >= as_of, F.lit(True)))
        self.t.emitted.write(emitted, batch_id)
        decided_keys = new.select("job_id", "run_id", "step")
        still_open = open_reports.join(decided_keys, ["job_id", "run_id", "step"], "left_anti")
        self.t.open.write(still_open, batch_id)

        if "handoffs" in self.outputs:
            self._handoffs(new, batch_id)
        if "summary" in self.outputs:
            self._summary(new, open_reports, batch_id, settled, passed)
        if "board" in self.outputs:
            self._board(new, batch_id)

    def _handoffs(self, new: DataFrame, batch_id: int) -> None:
        released_new = new.where((F.col("step") == "aggregation") & (F.col("outcome") == "done"))
        runs_new = self.job_runs.join(
            released_new.select("job_id", "run_id", F.col("decided_at").alias("released_at")), ["job_id", "run_id"])
        self.t.handoffs.write(_handoff_rows(runs_new), batch_id)

    def _summary(self, new: DataFrame, open_reports: DataFrame, batch_id: int, settled, passed) -> None:
        released_new = new.where((F.col("step") == "aggregation") & (F.col("outcome") == "done")).select(
            "job_id", "run_id", F.col("decided_at").alias("requested_at"))
        waiting = self.t.released.latest(before=batch_id).unionByName(released_new)
        sreports = open_reports.where(F.col("step") == control.SUMMARY_STEP)
        cand = sreports.drop("run_id").join(waiting, "job_id").where(F.col("received_at") >= F.col("requested_at"))
        sfirst = control.first_by_arrival(cand, ["job_id", "run_id"], ["kind"])
        s = waiting.join(sfirst, ["job_id", "run_id"], "left")
        limit_at = control.plus_seconds(F.col("requested_at"), control.SUMMARY_LIMIT_S)
        in_time = F.col("received_at").isNotNull() & (F.col("received_at") <= limit_at)
        s_final = F.when(in_time, settled(F.col("received_at"))).otherwise(passed(limit_at))
        s_new = s.where(s_final).select(
            "job_id", "run_id", "requested_at",
            F.when(in_time, F.col("kind")).otherwise("timed_out").alias("outcome"),
            F.when(in_time, F.col("received_at")).alias("decided_at"),
        )
        self.t.summary.write(s_new, batch_id)
        done = self.t.summary.batch(batch_id).select("job_id", "run_id")
        self.t.released.write(waiting.join(done, ["job_id", "run_id"], "left_anti"), batch_id)

    def _board(self, new: DataFrame, batch_id: int) -> None:
        """Status rows of the runs that changed in this batch, appended to the
        board log; runs still missing a stage stay in the open board."""
        changed = new.groupBy("job_id", "run_id").agg(
            *[F.max(F.when(F.col("step") == st, F.col("outcome"))).alias(f"_n_{st}") for st in control.STAGES])
        prev = self.t.board_open.latest(before=batch_id)
        base = self.job_runs.join(changed.select("job_id", "run_id"), ["job_id", "run_id"], "left_semi").select(
            "job_id", "run_id", "started_at")
        rows = (base.join(prev.drop("started_at", "released"), ["job_id", "run_id"], "left")
                .join(changed, ["job_id", "run_id"], "left"))
        status = [F.coalesce(F.col(st), F.col(f"_n_{st}")).alias(st) for st in control.STAGES]
        rows = rows.select("job_id", "run_id", "started_at", *status).withColumn(
            "released", F.coalesce(F.col("aggregation") == "done", F.lit(False)))
        self.t.board.write(rows, batch_id)
        rows = self.t.board.batch(batch_id)
        complete = F.lit(True)
        for st in control.STAGES:
            complete = complete & F.col(st).isNotNull()
        kept = prev.join(rows.select("job_id", "run_id"), ["job_id", "run_id"], "left_anti")
        self.t.board_open.write(kept.unionByName(rows.where(~complete)), batch_id)

    # ------------------------------------------------------------ results
    def outcomes(self) -> DataFrame:
        return self.t.outcomes.read().drop("batch")

    def handoff_rows(self) -> DataFrame:
        return self.t.handoffs.read().drop("batch")

    def summary_outcomes(self) -> DataFrame:
        return self.t.summary.read().drop("batch")

    def board(self) -> DataFrame:
        """The status board: every job run with its latest status row."""
        log = self.t.board.read()
        latest = log.groupBy("job_id", "run_id").agg(F.max("batch").alias("batch"))
        rows = log.join(latest, ["job_id", "run_id", "batch"], "left_semi").drop("batch")
        stages = [F.col(st) for st in control.STAGES]
        return self.job_runs.select("job_id", "run_id", "started_at").join(
            rows.drop("started_at"), ["job_id", "run_id"], "left").select(
            "job_id", "run_id", "started_at", *stages,
            F.coalesce(F.col("released"), F.lit(False)).alias("released"))


def _handoff_rows(runs: DataFrame) -> DataFrame:
    load = handoffs.load_trigger_build(runs).select(
        "job_id", F.col("dag_run_id").alias("run_id"), F.lit("load").alias("kind"), "execution_time",
        F.lit(None).cast("string").alias("copy_completion_time"), F.lit(None).cast("boolean").alias("copy_completed"),
        "trigger_point", "source_dag")
    summary = handoffs.summary_trigger_build(runs).select(
        "job_id", "run_id", F.lit("summary").alias("kind"), "execution_time", "copy_completion_time",
        F.col("redshift_copy_completed").alias("copy_completed"), "trigger_point", "source_dag")
    return load.unionByName(summary)


def run_monitor(spark: SparkSession, source_folder: str | None, job_runs: DataFrame, work_dir: str | None = None,
                max_files: int | None = None, lateness_s: int = DEFAULT_LATENESS_S,
                finalize: bool = False, stream: DataFrame | None = None,
                outputs: frozenset[str] = ALL_OUTPUTS, partitions: int | None = None) -> MonitorStream:
    """Run the monitor over everything available now.

    The source is the control table's files in ``source_folder``, or any
    streaming DataFrame with the Kafka columns (``stream``, e.g. from
    ``revlens.sources.kafka.control_topic_stream``).  Calling it again with
    the same ``work_dir`` resumes from the checkpoint.

    ``partitions`` is the topic's number of partitions; by default those that
    the table's files hold now.  A ``stream`` needs it: with too few, reports of
    a partition that lags behind would be lost.  ``finalize`` judges
    what is still open as if every deadline had passed; ask for it only when
    no more messages will come, since what it emits is final.
    """
    if partitions is None and stream is not None:
        raise ValueError("partitions: say how many partitions the stream's topic has")
    if partitions is None:
        path, names = table_files(spark, source_folder, "control_messages")
        partitions = (spark.read.schema(TABLE_SCHEMAS["control_messages"]).option("pathGlobFilter", names).parquet(path)
                      .select("partition").distinct().count())
    work_dir = work_dir or scratch_path(spark, "monitor")
    handler = MonitorStream(spark, job_runs, work_dir, lateness_s, outputs, max(partitions, 1))
    if stream is None:
        stream = stream_table(spark, source_folder, "control_messages", max_files)
    run_available(stream, handler, f"{work_dir}/checkpoint")
    if finalize:
        handler.finalize()
    return handler
