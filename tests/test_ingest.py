import datetime as dt
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revlens.operators import ingest
from revlens.sources.tables import Tables
from tests import rules
from tests.conftest import table_dirs
from tests.helpers import close, rows

P = "/landing/review-rows/20240320/rows-0.json.gz"


def _lines(spark, values, path=P):
    return spark.createDataFrame([(path, i + 1, v) for i, v in enumerate(values)],
                                 "path string, line_no bigint, value binary")


def _compare(spark, lines_pdf, lines_df):
    expected = {}
    for r in lines_pdf.itertuples(index=False):
        res = rules.parse_line(r.value)
        if res is not None:
            expected[(r.path, r.line_no)] = res
    parsed = {(g["path"], g["line_no"]): g for g in rows(ingest.parse_review_lines(lines_df))}
    assert set(parsed) == set(expected)
    for k, (acc, reason, column) in expected.items():
        g = parsed[k]
        assert (g["reason"], g["column"]) == (reason, column), (k, g["reason"], g["column"])
        if acc is None:
            continue
        for name, val in acc.items():
            gv = g[name]
            if isinstance(val, float):
                assert close(gv, val), name
            elif isinstance(val, Decimal):
                assert Decimal(gv) == val, name
            else:
                assert gv == val, (name, gv, val)


def test_parse_matches_rules_on_tables(spark, data_dir):
    for root in table_dirs(data_dir) + [f"{data_dir}/sf0.1"]:
        pdf = pd.read_parquet(f"{root}/review_lines.parquet")
        _compare(spark, pdf, Tables(spark, root).review_lines)


# Raw lines made up for the test: dirty numbers, dates, bytes and shapes.
CASES = [
    b'{"review_id": "r1", "rating": "4", "year": 2024, "title": "  ", "summary": " a "}',
    b'{"review_id": "r2", "rating": "\xeb\x8b\xa4\xec\x84\xaf"}',
    b'{"review_id": "r3", "final_price": "278,400"}',
    b'{"review_id": "r4", "final_price": 278400, "has_content": "TRUE", "is_trial": false}',
    b'{"review_id": "r5", "review_date": "2024-02-30", "crawled_at": "2024-03-01 10:00:00"}',
    b'{"review_id": "r6", "review_date": "2024.03.01", "crawled_at": "2024-03-01T10:00:00+09:00"}',
    b'{"review_id": "r7", "review_date": "20240301 12:00", "year": "2024.0"}',
    b'{"review_id": "r8", "year": 2024.5}',
    b'{"review_id": "r9"}{"review_id": "r10"}',
    b'[{"review_id": "r11"}]',
    b'{"review_id": "r12", "title": "bad \xff byte"}',
    b'{"review_id": "r13", "title": "lit \xef\xbf\xbd and bad \xc3"}',
    b'   ',
    b'',
    b'{"review_id": "r14", "rating": ',
    b'{"review_id": "r15", "has_content": 1}',
    b'{"review_id": "r16", "keywords": ["a", "b"], "review_count": null, "day": " "}',
    b'{"review_id": "r17", "rating": true}',
]


def test_parse_edge_cases(spark):
    pdf = pd.DataFrame({"path": P, "line_no": range(1, len(CASES) + 1), "value": CASES})
    _compare(spark, pdf, _lines(spark, CASES))
    got = {g["review_id"]: g for g in rows(ingest.review_lines_parse(_lines(spark, CASES)))}
    assert got["r1"]["rating"] == 4.0 and got["r1"]["title"] is None and got["r1"]["summary"] == " a "
    assert "r2" not in got and "r3" not in got
    assert got["r5"]["review_date"] is None and got["r6"]["review_date"] == dt.date(2024, 3, 1)
    assert got["r12"]["title"] == "bad ? byte"
    assert got["r13"]["title"] == "lit � and bad ?"
    assert got["r16"]["keywords"] == '["a","b"]'
    assert got["r1"]["load_date"] == "20240320"


def test_repair_text_keeps_literal_replacement_char(spark):
    odd = "x\ue000\uffff\ue000y"
    df = _lines(spark, [b"ok", b"a\xffb", "x�y".encode(), b"\xef\xbf\xbd\xff", b"", odd.encode() + b"\xff\xef\xbf\xbd"])
    got = [(r["text"], r["had_invalid"]) for r in sorted(rows(ingest.review_repair_text(df)), key=lambda r: r["line_no"])]
    assert got == [("ok", False), ("a?b", True), ("x�y", False), ("�?", True), ("", False), (odd + "?�", True)]


def test_budget_and_replace_day(spark):
    from revlens.schemas import REVIEW
    lines = _lines(spark, CASES)
    budget = rows(ingest.review_error_budget(lines))[0]
    n_rej = sum(1 for c in CASES if (rules.parse_line(c) or (1, None))[1] is not None)
    assert budget["n_rejected"] == n_rej and budget["n_lines"] == len(CASES) and budget["within_budget"]
    assert rows(ingest.review_error_budget(lines, max_errors=n_rej))[0]["within_budget"] is False

    base = spark.createDataFrame([
        tuple({"review_id": "old", "yyyymmdd": "20240320", "load_date": "20240301"}.get(f.name) for f in REVIEW.fields),
        tuple({"review_id": "keep", "yyyymmdd": None, "load_date": "20240320"}.get(f.name) for f in REVIEW.fields),
    ], REVIEW)
    out = ingest.review_replace_day(base, lines, "20240320")
    ids = sorted(r["review_id"] for r in rows(out))
    assert "old" not in ids and "keep" in ids
    once = ingest.review_replace_day(base, lines, "20240320", key_column="load_date")
    twice = ingest.review_replace_day(once, lines, "20240320", key_column="load_date")
    assert sorted(map(str, rows(once))) == sorted(map(str, rows(twice)))
    with pytest.raises(ValueError):
        ingest.replace_day(base, base, "20240320", key_column="title")


def test_file_job_id(spark):
    df = spark.createDataFrame([
        ("/a", 2, b'{"job_id": "second"}'), ("/a", 1, b'{"job_id": " j1 "}'),
        ("/b", 1, b'{"job_id": 12}'), ("/c", 1, b'{"x": 1}'), ("/d", 1, b'not json'), ("/e", 1, b'{"job_id": null}'),
    ], "path string, line_no bigint, value binary")
    got = {r["path"]: r["job_id"] for r in rows(ingest.raw_file_job_id(df))}
    assert got == {"/a": " j1 ", "/b": "12", "/c": "unknown", "/d": "unknown", "/e": None}


def test_first_line_keeps_the_text_of_a_numeric_job_id(spark):
    # Job ids made up for the test.
    ids = {"a": "0.0", "b": "1" * 40, "c": '"  x "', "d": "null", "e": '{"k": [1, 0.50]}', "f": "true"}
    lines = spark.createDataFrame([(p, 1, f'{{"job_id": {v}, "z": 1}}'.encode()) for p, v in ids.items()] + [("g", 1, b"[]"), ("h", 1, b"{}")],
                                  "path string, line_no long, value binary")
    got = {r.path: r.job_id for r in ingest.raw_file_job_id(lines).collect()}
    assert got == {"a": "0.0", "b": "1" * 40, "c": "  x ", "d": None, "e": '{"k":[1,0.5]}', "f": "true", "g": "unknown", "h": "unknown"}


def test_offsets_need_a_colon(spark):
    from revlens.functions.timefmt import parse_iso_instant

    texts = {"2024-01-01T09:00:00+09:00": True, "2024-01-01T09:00:00+0900": False, "2024-01-01T00:00:00Z": True, "2024-01-01+09": False}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_iso_instant(F.col("t")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in found.collect()} == texts


def test_repeated_keys_are_valid_in_any_session(spark):
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    line = [("/landing/review-rows/20240301/a.json.gz", 1, b'{"review_id": "1", "rating": 2, "rating": 3}')]
    parsed = ingest.review_lines_parse(spark.createDataFrame(line, "path string, line_no long, value binary"))
    assert [(r.review_id, r.rating) for r in parsed.collect()] == [("1", 3.0)]
