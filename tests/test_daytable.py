"""A day is replaced by writing that day alone."""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from revlens.operators import ingest
from revlens.plans import load
from revlens.schemas import REVIEW, REVIEW_COLUMNS
from revlens.sources.daytable import DayTable
from revlens.sources.tables import Tables
from tests.conftest import table_dirs
from tests.test_files import _write_folder


def _rows(spark, keys):
    """Reviews made up for the test: (review_id, yyyymmdd, load_date)."""
    made = spark.createDataFrame(keys, "review_id string, yyyymmdd string, load_date string")
    return made.select(*[F.col(f.name) if f.name in made.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in REVIEW])


def _found(table):
    return sorted((r.review_id, r.yyyymmdd, r.load_date) for r in table.rows().collect())


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


@pytest.mark.parametrize("key_column", ["yyyymmdd", "load_date"])
def test_replaced_days_equal_a_rewrite_and_touch_nothing_else(spark, tmp_path, key_column):
    start = [("a", "20240301", "20240302"), ("b", "20240302", "20240302"), ("c", None, "20240303"), ("d", "no/day=1", None)]
    _rows(spark, start).write.parquet(str(tmp_path / "base"))
    table, want = DayTable.create(spark, str(tmp_path / "table"), str(tmp_path / "base"), key_column), start
    place, versions = {"yyyymmdd": 1, "load_date": 2}[key_column], [sorted(start, key=str)]
    steps = [(["20240302"], [("e", "20240302", "20240302"), ("f", "20240301", "20240302"), ("g", None, "20240302")]),
             (["20240302"], []), (["20240301", "20240305"], [("h", "20240305", "20240305"), ("h", "20240305", "20240305")]),
             (["20240305"], [("i", "a/b c%2F", "20240305"), ("j", "20240301", "20240305")])]
    for days, batch in steps:
        before = _files(tmp_path)
        table = table.replace(days, _rows(spark, batch))
        want = [r for r in want if r[place] not in days] + batch
        after = _files(tmp_path)
        assert before.items() <= after.items()
        assert sorted(_found(table), key=str) == sorted(want, key=str)
        versions.append(sorted(want, key=str))
    for number, rows in enumerate(versions, 1):
        assert sorted(_found(DayTable.open(spark, table.path, number)), key=str) == rows
    assert DayTable.open(spark, table.path).version == len(versions)


def test_second_writer_of_a_version_fails(spark, tmp_path):
    _rows(spark, [("a", "20240301", None)]).write.parquet(str(tmp_path / "base"))
    table = DayTable.create(spark, str(tmp_path / "table"), str(tmp_path / "base"))
    table.replace(["20240301"], _rows(spark, []))
    with pytest.raises(Exception, match="exist"):
        table.replace(["20240301"], _rows(spark, []))
    with pytest.raises(ValueError):
        DayTable.create(spark, str(tmp_path / "other"), str(tmp_path / "base"), "title")


def _same(a, b):
    a, b = a.select(*REVIEW_COLUMNS), b.select(*REVIEW_COLUMNS)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_equals_day_after_day_from_any_root(spark, data_dir):
    root = table_dirs(data_dir)[-1]
    t = Tables(spark, root)
    stored = load.landing_backfill(spark, root)
    days = sorted({r.d for r in t.landing_files.where(ingest.in_day_folder(F.col("path"))).select(
        ingest.folder_of(F.col("path")).alias("d")).collect()})
    table = load.review_table(spark, root)
    for day in days:
        load.load_days(spark, table, t.landing_files, t.review_lines, [day])
        table = DayTable.open(spark, table.path)
    assert table.version > 2 and _same(stored, table.rows())
    base, _ = _write_folder(root)
    assert _same(load.landing_backfill(spark, root, f"{base}/landing/review-rows/"), stored)


def test_each_day_has_its_own_verdict(spark, data_dir):
    base = tempfile.mkdtemp(prefix="revlens-landing-")
    made_up = {"20240301/a.json.gz": [b'{"review_id": "1", "yyyymmdd": "20240302"}'] * 2,  # lines made up for the test
               "20240302/a.json.gz": [b"broken", b'{"review_id": "2"}'], "20240303/a.json.gz": [b"broken"] * 3,
               "20240230/a.json.gz": [b'{"review_id": "no such date"}'], "20240304/a.txt": [b"{}"]}
    for name, lines in made_up.items():
        os.makedirs(os.path.dirname(f"{base}/{name}"), exist_ok=True)
        with (gzip.open if name.endswith("gz") else open)(f"{base}/{name}", "wb") as file:
            file.write(b"\n".join(lines))
    files, lines = load.list_objects(spark, base), load.read_lines(spark, base, names="*.json.gz")
    table, report = load.load_every_day(spark, _rows(spark, []), files, lines, base, max_errors=3)
    assert report.days() == [("20240301", "loaded", 0), ("20240302", "loaded", 1), ("20240303", "failed", 3), ("20240304", "skipped", 0)]
    assert [r.review_id for r in table.collect()] == ["2"]  # the second day's delete took the first day's rows
