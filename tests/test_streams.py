"""Streams equal their batch counterparts across batch boundaries and restarts."""

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens.operators import control, ingest, stats
from revlens.operators import requests as rq
from revlens.sources.tables import Tables
from revlens.schemas import TABLE_SCHEMAS
from revlens.streaming.monitor import MonitorStream, run_monitor
from revlens.streaming.requests import run_request_stream
from revlens.streaming.reviews import run_daily_stats_stream, run_document_stream, run_review_ingest
from tests.conftest import table_dirs


@pytest.fixture(scope="module")
def root(data_dir):
    dirs = table_dirs(data_dir)
    if not dirs:
        pytest.skip("no tables")
    return dirs[0]


def _split(src_root, name, parts, sort_by=None):
    """Copy a table into ``parts`` files of a fresh folder, in arrival order."""
    pdf = pd.read_parquet(f"{src_root}/{name}.parquet")
    if sort_by:
        pdf = pdf.sort_values(sort_by, kind="stable")
    folder = tempfile.mkdtemp(prefix="revlens-src-")
    size = -(-len(pdf) // parts)
    files = []
    for i in range(parts):
        chunk = pdf.iloc[i * size:(i + 1) * size]
        path = os.path.join(folder, f"{name}-{i:02d}.parquet")
        files.append((path, chunk))
    return folder, files


def _publish(files, upto):
    for path, chunk in files[:upto]:
        if not os.path.exists(path):
            chunk.to_parquet(path, index=False)


def _same(a, b, cols):
    a, b = a.select(*cols), b.select(*cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("parts,lateness", [(4, 300), (7, 0)])
def test_monitor_stream_restart_equals_batch(spark, root, parts, lateness):
    from revlens.operators import handoffs
    t = Tables(spark, root)
    folder, files = _split(root, "control_messages", parts, ["timestamp", "partition", "offset"])
    work = tempfile.mkdtemp(prefix="revlens-mon-")
    _publish(files, parts // 2)
    run_monitor(spark, folder, t.job_runs, work, max_files=1, finalize=False, lateness_s=lateness)
    _publish(files, parts)
    handler = run_monitor(spark, folder, t.job_runs, work, max_files=1, finalize=True, lateness_s=lateness)
    hand_cols = ["job_id", "run_id", "kind", "execution_time", "copy_completion_time", "copy_completed",
                 "trigger_point"]
    assert _same(handler.handoff_rows(), handoffs.job_release_handoffs(t.job_runs, t.control_messages), hand_cols)
    out = handler.outcomes()
    keys = out.groupBy("job_id", "run_id", "step").count()
    assert keys.where("count > 1").count() == 0
    batch = control.stage_outcomes(t.job_runs, t.control_messages)
    assert _same(out, batch, ["job_id", "run_id", "step", "outcome", "deadline", "decided_at", "detail"])
    assert _same(handler.board(), control.job_status_board(t.job_runs, t.control_messages),
                 ["job_id", "run_id", "started_at", *control.STAGES, "released"])
    assert _same(handler.summary_outcomes(), control.summary_await(t.job_runs, t.control_messages),
                 ["job_id", "run_id", "requested_at", "outcome", "decided_at"])


def test_request_stream_once_each(spark, root):
    t = Tables(spark, root)
    folder, files = _split(root, "crawl_requests", 3)
    work = tempfile.mkdtemp(prefix="revlens-req-")
    _publish(files, 1)
    run_request_stream(spark, folder, work, max_files=1)
    _publish(files, 3)
    out = run_request_stream(spark, folder, work, max_files=1).result()
    assert out.count() == t.crawl_requests.count()
    assert _same(out, rq.crawl_request_dispatch(t.crawl_requests), out.columns)


def test_review_streams_equal_batch(spark, root):
    t = Tables(spark, root)
    folder, files = _split(root, "reviews", 3)
    work = tempfile.mkdtemp(prefix="revlens-daily-")
    _publish(files, 2)
    run_daily_stats_stream(spark, folder, work, max_files=1)
    _publish(files, 3)
    daily = run_daily_stats_stream(spark, folder, work, max_files=1).current()
    batch = stats.review_stats_daily(t.reviews)
    cols = ["job_id", "yyyymmdd", "total_reviews", "positive_reviews", "negative_reviews", "neutral_reviews"]
    assert _same(daily, batch, cols)
    j = daily.alias("s").join(batch.alias("b"), F.expr("s.job_id = b.job_id AND s.yyyymmdd <=> b.yyyymmdd"))
    assert j.where(F.abs(F.coalesce(F.col("s.avg_rating"), F.lit(-1.0))
                         - F.coalesce(F.col("b.avg_rating"), F.lit(-1.0))) > 1e-9).count() == 0

    lfolder, lfiles = _split(root, "review_lines", 3)
    lwork = tempfile.mkdtemp(prefix="revlens-ingest-")
    _publish(lfiles, 1)
    run_review_ingest(spark, lfolder, lwork, max_files=1)
    _publish(lfiles, 3)
    h = run_review_ingest(spark, lfolder, lwork, max_files=1)
    got = h.accepted.read().drop("batch")
    want = ingest.review_lines_parse(ingest.day_lines(t.review_lines))
    assert _same(got, want, ["path", "line_no", "review_id", "job_id", "rating", "load_date"])

    dwork = tempfile.mkdtemp(prefix="revlens-docs-")
    docs = run_document_stream(spark, lfolder, t.job_stats_docs, dwork, max_files=1).result()
    accepted = ingest.review_lines_parse(ingest.day_lines(t.review_lines))
    expect = stats.upsert_documents(t.job_stats_docs, stats.storable(stats.job_stats_document(accepted)))
    def flat(df):
        return df.select("job_id", F.explode(F.concat(
            F.transform("monthly_stats", lambda m: F.struct(m["yyyymm"].alias("p"), m["total_reviews"].alias("n"),
                                                            F.round(m["avg_rating"], 9).alias("a"),
                                                            m["positive_reviews"].alias("pos"))),
            F.transform("daily_stats", lambda m: F.struct(m["yyyymmdd"].alias("p"), m["total_reviews"].alias("n"),
                                                          F.round(m["avg_rating"], 9).alias("a"),
                                                          m["positive_reviews"].alias("pos"))))).alias("e"))
    assert docs.count() == expect.count()
    assert _same(flat(docs), flat(expect), ["job_id", "e"])


def test_stream_reads_a_folder_of_part_files_and_no_sibling(spark, data_dir, tmp_path):
    from revlens.streaming.requests import run_request_stream

    table = spark.read.parquet(f"{data_dir}/sf0.01/crawl_requests.parquet")
    table.repartition(3).write.parquet(f"{tmp_path}/crawl_requests.parquet")
    table.write.parquet(f"{tmp_path}/crawl_requests_old.parquet")
    assert run_request_stream(spark, str(tmp_path)).result().count() == \
        run_request_stream(spark, f"{data_dir}/sf0.01").result().count() > 0


def test_monitor_waits_for_a_lagging_partition(spark, data_dir, tmp_path):
    from pyspark.sql import functions as F

    from revlens.operators import control

    messages = spark.read.parquet(f"{data_dir}/sf0.01/control_messages.parquet").withColumn(
        "partition", (F.col("offset") % 2).cast("int")).toPandas()
    messages["timestamp"] = messages["timestamp"].astype("datetime64[us]")
    for n in (0, 1):  # the second partition arrives after the whole of the first
        path = f"{tmp_path}/control_messages-{n}.parquet"
        messages[messages.partition == n].to_parquet(path, index=False)
        os.utime(path, (1_700_000_000 + n, 1_700_000_000 + n))
    runs = spark.read.parquet(f"{data_dir}/sf0.01/job_runs.parquet")
    got = run_monitor(spark, str(tmp_path), runs, max_files=1, finalize=True, outputs=frozenset()).outcomes()
    table = spark.read.schema(TABLE_SCHEMAS["control_messages"]).parquet(str(tmp_path))
    want = control.stage_outcomes(runs, table)
    key = lambda df: sorted((r.job_id, r.run_id, r.step, r.outcome) for r in df.collect())
    assert key(got) == key(want)


def test_state_lookups_do_not_grow_with_the_batches(spark, root, monkeypatch):
    from revlens.streaming.versioned import BatchTable

    t = Tables(spark, root)
    folder, files = _split(root, "control_messages", 6, ["timestamp", "partition", "offset"])
    _publish(files, 6)
    looked, per_batch = BatchTable.committed_attempt, []

    def counted(self, batch_id):
        per_batch[-1] += 1
        return looked(self, batch_id)

    class Counting(MonitorStream):
        def __call__(self, batch, batch_id):
            per_batch.append(0)
            super().__call__(batch, batch_id)

    monkeypatch.setattr(BatchTable, "committed_attempt", counted)
    monkeypatch.setattr("revlens.streaming.monitor.MonitorStream", Counting)
    run_monitor(spark, folder, t.job_runs, max_files=1)
    assert len(per_batch) == 6 and max(per_batch[1:]) == min(per_batch[1:])


def test_a_topic_stream_says_how_many_partitions_it_has(spark, root):
    with pytest.raises(ValueError, match="partitions"):
        run_monitor(spark, None, Tables(spark, root).job_runs, stream=spark.readStream.schema(TABLE_SCHEMAS["control_messages"]).parquet(root))
