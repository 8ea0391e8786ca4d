import datetime as dt

import pytest

from revlens.operators import handoffs, landing
from tests.helpers import rows

R = "/landing/review-rows"
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _files(spark, items):
    """A made-up object listing: (path, size)."""
    return spark.createDataFrame(
        [(p, s, T0, p.split("/")[-2]) for p, s in items],
        "path string, size bigint, last_modified timestamp, load_date string")


@pytest.fixture()
def files(spark):
    return _files(spark, [
        (f"{R}/20240115/a.json.gz", 10), (f"{R}/20240115/b.json.gz", 30), (f"{R}/20240115/c.txt", 99),
        (f"{R}/20240116/c.txt", 5),
        (f"{R}/20240118/x.json.gz", 0), (f"{R}/20240118/_SUCCESS", 0),
        (f"{R}/2024-01-20/y.json.gz", 7),
        (f"{R}/20240110/old.json", 1),
    ])


def test_inventory_and_filter(spark, files):
    inv = {r["path"]: r for r in rows(landing.raw_file_inventory(files))}
    assert inv[f"{R}/2024-01-20/y.json.gz"]["load_date"] is None
    assert inv[f"{R}/20240115/a.json.gz"]["is_data"] and not inv[f"{R}/20240110/old.json"]["is_data"]
    kept = {r["path"] for r in rows(landing.raw_file_filter(files))}
    assert kept == {f"{R}/20240115/a.json.gz", f"{R}/20240115/b.json.gz", f"{R}/20240118/x.json.gz",
                    f"{R}/2024-01-20/y.json.gz"}


def test_top_files_order(spark, files):
    got = [(r["load_date"], r["rank"], r["path"]) for r in rows(landing.raw_files_by_size(files))
           if r["load_date"] == "20240115"]
    assert sorted(got) == [("20240115", 1, f"{R}/20240115/b.json.gz"), ("20240115", 2, f"{R}/20240115/a.json.gz")]


def test_lookback(spark, files):
    got = {r["run_date"]: r for r in rows(landing.raw_partition_lookback(files, "2024-01-15", "2024-01-26"))}
    assert "20240115" not in got and "20240116" not in got
    assert (got["20240117"]["days_back"], got["20240117"]["first_path"]) == (1, f"{R}/20240116/c.txt")
    assert (got["20240120"]["days_back"], got["20240120"]["found_date"]) == (2, "20240118")
    assert got["20240126"]["days_back"] is None


def test_layout_audit(spark, files):
    got = {(r["run_date"], r["layout"]): r for r in rows(landing.raw_layout_audit(files, "2024-01-19", "2024-01-20"))}
    assert got[("20240120", "dashed")]["n_objects"] == 1
    assert got[("20240120", "dashed")]["sample"] == [f"{R}/2024-01-20/y.json.gz"]
    assert got[("20240120", "compact")]["n_objects"] == 0 and got[("20240120", "compact")]["sample"] == []


def test_day_report(spark, files):
    got = {r["run_date"]: r for r in rows(landing.landing_day_report(files, "2024-01-15", "2024-01-19"))}
    d = got["20240115"]
    assert (d["n_objects"], d["n_data"], d["data_bytes"], d["loadable"]) == (3, 2, 40, True)
    assert d["top_files"] == [f"{R}/20240115/b.json.gz", f"{R}/20240115/a.json.gz"]
    assert got["20240118"]["loadable"] is False and got["20240118"]["lookback_path"] is None
    assert got["20240117"]["lookback_path"] == f"{R}/20240116/c.txt"
    assert got["20240116"]["loadable"] is False and got["20240116"]["n_data"] == 0


def test_load_guard(spark, files):
    trig = spark.createDataFrame([
        ("a", T0, '{"execution_time": "2024-01-15T09:00:00+09:00"}'),
        ("b", T0, '{"execution_time": "2024-01-18T09:00:00+09:00"}'),
        ("c", T0, '{"execution_time": "nope"}'),
    ], "run_id string, logical_date timestamp, conf string")
    got = {r["run_id"]: (r["run_date"], r["load"], r["n_files"]) for r in rows(handoffs.load_guard(trig, files))}
    assert got == {"a": ("20240115", True, 2), "b": ("20240118", False, 0), "c": (None, False, 0)}
