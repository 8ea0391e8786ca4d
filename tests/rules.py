"""A plain-Python statement of the pipeline's rules, row by row.

It is deliberately naive (loops over rows, no Spark) and serves as an
independent check of the Spark jobs on small tables.
"""

from __future__ import annotations

import codecs
import datetime as dt
import json
import re

import pandas as pd

UTC = dt.timezone.utc
STAGE_LIMITS = {"collection": 180, "transform": 180, "analysis": 300, "aggregation": 300}
FAILS = {"fail", "failed", "error"}
POS, NEG, NEU = "긍정", "부정", "중립"
ISO = re.compile(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}:\d{2})?$")


def _no_const(name):
    raise ValueError(name)


_MISSING = object()


def loads(text):
    """Exactly one JSON value, or _MISSING (NaN refused)."""
    if text is None:
        return _MISSING
    try:
        return json.loads(text, parse_constant=_no_const)
    except (ValueError, RecursionError):
        return _MISSING


def micros(t):
    if t is None or (isinstance(t, float) and pd.isna(t)) or t is pd.NaT:
        return None
    if isinstance(t, pd.Timestamp):
        t = t.to_pydatetime()
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def parse_iso(s):
    if not isinstance(s, str) or not ISO.match(s):
        return None
    t = s
    if len(t) == 10:
        t += "T00:00:00"
    try:
        d = dt.datetime.fromisoformat(t.replace("Z", "+00:00"))
    except ValueError:
        return None
    if d.tzinfo is None:
        d = d.replace(tzinfo=UTC)
    return micros(d)


def decode(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def decoded_messages(msgs: pd.DataFrame) -> list[dict]:
    out = []
    for r in msgs.itertuples(index=False):
        text = decode(r.value)
        v = loads(text)
        obj = isinstance(v, dict)
        g = (lambda k: v.get(k) if obj and isinstance(v.get(k), str) else None)
        out.append(dict(
            partition=r.partition, offset=r.offset, received_at=micros(r.timestamp), text=text,
            is_json=v is not _MISSING, is_object=obj, v=v if obj else None,
            job_id=g("job_id"), step=g("step"),
            status=g("status").lower() if g("status") is not None else None,
            event_time=parse_iso(g("timestamp")), error_message=g("error_message"),
        ))
    return out


def _kind(m, start):
    st = m["status"]
    if st in FAILS:
        return "failed"
    if st == "done":
        et = m["event_time"]
        if et is not None and start is not None and et < start and max(m["received_at"], start) - et > 300_000_000:
            return None
        return "done"
    return None


def _detail(m):
    e = m["error_message"]
    return e if isinstance(e, str) and e != "" else m["text"]


def first_accepted(msgs, job_id, step, start, after=None):
    best = None
    for m in msgs:
        if m["job_id"] != job_id or m["step"] != step:
            continue
        if after is not None and not m["received_at"] > after:
            continue
        k = _kind(m, start)
        if k is None:
            continue
        key = (m["received_at"], m["partition"], m["offset"])
        if best is None or key < best[0]:
            best = (key, k, m)
    return best


def stage_outcomes(runs: pd.DataFrame, msgs: list[dict]) -> dict:
    out = {}
    for r in runs.itertuples(index=False):
        start = micros(r.started_at)
        for step, lim in STAGE_LIMITS.items():
            deadline = start + lim * 1_000_000
            b = first_accepted(msgs, r.job_id, step, start)
            if b and b[0][0] <= deadline:
                out[(r.job_id, r.run_id, step)] = (b[1], deadline, b[0][0], _detail(b[2]) if b[1] == "failed" else None)
            else:
                out[(r.job_id, r.run_id, step)] = ("timed_out", deadline, None, None)
    return out


def stage_with_retry(runs, msgs):
    out = {}
    first = stage_outcomes(runs, msgs)
    for (job, run, step), (o, deadline, dec, det) in first.items():
        if o == "done":
            out[(job, run, step)] = (o, deadline, dec, det, 1)
            continue
        e = dec if dec is not None else deadline
        s2 = e + 300_000_000
        d2 = s2 + STAGE_LIMITS[step] * 1_000_000
        b = first_accepted(msgs, job, step, s2, after=e)
        if b and b[0][0] <= d2:
            out[(job, run, step)] = (b[1], d2, b[0][0], _detail(b[2]) if b[1] == "failed" else None, 2)
        else:
            out[(job, run, step)] = ("timed_out", d2, None, None, 2)
    return out


def summary_await(runs, msgs):
    oc = stage_outcomes(runs, msgs)
    out = {}
    for r in runs.itertuples(index=False):
        o = oc[(r.job_id, r.run_id, "aggregation")]
        if o[0] != "done":
            continue
        req = o[2]
        best = None
        for m in msgs:
            if m["job_id"] != r.job_id or m["step"] != "summary":
                continue
            if not (m["status"] == "done" or m["status"] in FAILS):
                continue
            if m["received_at"] < req:
                continue
            key = (m["received_at"], m["partition"], m["offset"])
            if best is None or key < best[0]:
                best = (key, "done" if m["status"] == "done" else "failed")
        if best and best[0][0] <= req + 1800 * 1_000_000:
            out[(r.job_id, r.run_id)] = (req, best[1], best[0][0])
        else:
            out[(r.job_id, r.run_id)] = (req, "timed_out", None)
    return out


# ------------------------------------------------------------ statistics

def period_stats(reviews: pd.DataFrame, key: str) -> dict:
    acc = {}
    for r in reviews.itertuples(index=False):
        if r.job_id is None:
            continue
        job = r.job_id.strip(" ")
        period = getattr(r, key)
        period = None if period is None or (isinstance(period, float) and pd.isna(period)) else period
        a = acc.setdefault((job, period), [0, 0.0, 0, 0, 0, 0])
        a[0] += 1
        if r.rating is not None and not pd.isna(r.rating):
            a[1] += r.rating
            a[2] += 1
        a[3] += r.sentiment == POS
        a[4] += r.sentiment == NEG
        a[5] += r.sentiment == NEU
    return {k: (a[0], a[1] / a[2] if a[2] else None, a[3], a[4], a[5]) for k, a in acc.items()}


# ------------------------------------------------------------- requests

def dispatch(conf: str):
    v = loads(conf)
    if not isinstance(v, dict):
        return (None, None, None, "invalid_json")
    if isinstance(v.get("url_list", None), list) and "url_list" in v:
        if len(v["url_list"]) == 0:
            return ("multi", None, None, "empty_url_list")
        return ("multi", "/crawl/product_multi", {"url_list": v["url_list"], "job_id": v.get("job_id")}, None)
    url = v.get("url")
    if not isinstance(url, str) or url == "":
        return ("single", None, None, "missing_url")
    body = {"url": url, "job_id": v.get("job_id"), "review_cnt": v.get("review_cnt", 0)}
    p = v.get("product_id")
    if isinstance(p, str) and p != "":
        body["product_id"] = p
    return ("single", "/crawl/product_one", body, None)


def run_date(conf: str, logical_date) -> str | None:
    v = loads(conf)
    if not isinstance(v, dict):
        v = {}
    et = v.get("execution_time", None)
    if et is None or et == "":
        d = dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros(logical_date))
        return d.strftime("%Y%m%d")
    if isinstance(et, str) and parse_iso(et) is not None:
        return et[0:4] + et[5:7] + et[8:10]
    return None


# ------------------------------------------------------------- landing lines

codecs.register_error("rules-qmark", lambda e: ("?", e.end))
BLANK = " \t\n\r\f\v"
NUMBER = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
DATE = [re.compile(p) for p in (r"^(\d{4})-(\d{2})-(\d{2})([ T].*)?$", r"^(\d{4})\.(\d{2})\.(\d{2})([ T].*)?$",
                                r"^(\d{4})/(\d{2})/(\d{2})([ T].*)?$", r"^(\d{4})(\d{2})(\d{2})([ T].*)?$")]
NUMERIC = {"year": "int", "rating": "double", "review_count": "long", "final_price": "dec", "has_content": "bool",
           "review_help_count": "long", "day": "int", "is_trial": "bool", "month": "int", "sales_price": "dec",
           "is_empty_review": "bool", "quarter": "int"}
ORDER = ["review_id", "sentiment", "keywords", "year", "rating", "weekday", "review_count", "title", "crawled_at",
         "final_price", "has_content", "product_id", "review_help_count", "clean_text", "day", "summary",
         "is_trial", "review_date", "month", "job_id", "yyyymmdd", "sales_price", "is_empty_review",
         "review_text", "yyyymm", "quarter", "category"]


def repair(b: bytes) -> str:
    return bytes(b).decode("utf-8", "rules-qmark")


def _json_text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    return json.dumps(x, ensure_ascii=False, separators=(",", ":"))


def _number(raw, kind):
    if isinstance(raw, bool):
        return _MISSING
    if isinstance(raw, (int, float)):
        s = repr(raw)
    else:
        s = raw.strip()
    if kind == "bool":
        if isinstance(raw, bool):
            return raw
        low = s.lower() if isinstance(s, str) else ""
        return {"true": True, "false": False}.get(low, _MISSING)
    if not NUMBER.match(s):
        return _MISSING
    from decimal import Decimal, InvalidOperation
    try:
        d = Decimal(s)
    except InvalidOperation:
        return _MISSING
    if kind in ("int", "long"):
        if d != d.to_integral_value():
            return _MISSING
        n = int(d)
        lim = 2 ** 31 if kind == "int" else 2 ** 63
        return n if -lim <= n < lim else _MISSING
    if kind == "dec":
        q = d.quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
        return q if abs(q) < Decimal(10) ** 16 else _MISSING
    return float(d)


def review_date(s):
    if not isinstance(s, str):
        return None
    for p in DATE:
        m = p.match(s)
        if m:
            try:
                return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
            except ValueError:
                return None
    return None


def parse_line(value: bytes):
    """(accepted: dict | None, reason, column) or None for a blank line."""
    text = repair(value)
    if not text.strip(BLANK):
        return None
    v = loads(text)
    if not isinstance(v, dict):
        return (None, "not_one_object", None)
    out = {}
    for name in ORDER:
        x = v.get(name)
        if name in NUMERIC:
            if x is None or (isinstance(x, str) and not x.strip(BLANK)):
                out[name] = None
                continue
            if isinstance(x, bool) and NUMERIC[name] == "bool":
                out[name] = x
                continue
            if not isinstance(x, (str, int, float)) or isinstance(x, bool):
                return (None, "bad_value", name)
            n = _number(x, NUMERIC[name])
            if n is _MISSING:
                return (None, "bad_value", name)
            out[name] = n
        elif name == "review_date":
            out[name] = review_date(x)
        elif name == "crawled_at":
            out[name] = parse_iso(x) if isinstance(x, str) and len(x.strip()) > 10 else None
        else:
            t = _json_text(x)
            out[name] = t if t is not None and t.strip(BLANK) else None
    return (out, None, None)
