"""Round trip: real gzip landing files are listed and read back exactly."""

import gzip
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from revlens.operators import ingest, landing
from revlens.plans import load
from revlens.sources.landing import list_objects, read_lines
from revlens.sources.tables import Tables
from tests.conftest import table_dirs
from tests.helpers import rows


def _write_folder(src_root):
    """Rebuild the landing files of a table folder as real gzip files."""
    lines = pd.read_parquet(f"{src_root}/review_lines.parquet").sort_values(["path", "line_no"])
    base = tempfile.mkdtemp(prefix="revlens-landing-")
    for path, grp in lines.groupby("path"):
        target = base + path
        os.makedirs(os.path.dirname(target), exist_ok=True)
        payload = b"\n".join(bytes(v) for v in grp["value"]) + b"\n"
        if target.endswith(".gz"):
            with gzip.open(target, "wb") as fh:
                fh.write(payload)
        else:
            with open(target, "wb") as fh:
                fh.write(payload)
    return base, lines


def test_gzip_round_trip(spark, data_dir):
    root = table_dirs(data_dir)[-1]
    base, lines = _write_folder(root)
    got = read_lines(spark, base + "/landing/review-rows/*/*")
    got = got.select(F.regexp_replace("path", "^" + base, "").alias("path"), "line_no", "value")
    want = {(r.path, int(r.line_no)): bytes(r.value) for r in lines.itertuples(index=False)}
    have = {(r["path"], r["line_no"]): bytes(r["value"]) for r in rows(got)}
    assert have == want
    parsed = ingest.review_lines_parse(got).count()
    assert parsed == ingest.review_lines_parse(spark.read.parquet(f"{root}/review_lines.parquet")).count()


def test_listing(spark, data_dir):
    root = table_dirs(data_dir)[-1]
    base, _ = _write_folder(root)
    listed = list_objects(spark, base)
    names = {r["path"][len(base):] for r in rows(listed)}
    assert all(n.startswith("/landing/review-rows/") for n in names)
    inv = landing.raw_file_inventory(listed.select(
        F.regexp_replace("path", "^" + base, "").alias("path"), "size", "last_modified", "load_date"))
    assert inv.where("is_data").count() == sum(1 for n in names if n.endswith(".json.gz"))


def test_day_loads_from_any_landing_root(spark, data_dir):
    root = table_dirs(data_dir)[-1]
    t = Tables(spark, root)
    base, _ = _write_folder(root)
    prefix = f"{base}/landing/review-rows"
    day = t.landing_files.where("path like '%.json.gz' and size > 0 and load_date is not null").agg(F.min("load_date")).first()[0]
    files, lines = list_objects(spark, base), read_lines(spark, f"{prefix}/*/*")
    got, report = load.load_days(spark, t.reviews, files, lines, [day], prefix=prefix)
    want, _ = load.load_days(spark, t.reviews, t.landing_files, t.review_lines, [day])
    assert report.loaded == [day]
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
