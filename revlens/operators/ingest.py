"""Landing lines to typed review rows: repair, parse, validate, quarantine.

Raw review files are JSON lines.  The load maps keys to the 27 review
columns by name, turns blank text into null, reads numbers and booleans
from JSON values or from text holding one, accepts several date layouts,
and rejects a line only when it is not exactly one JSON object or when a
numeric or boolean column holds something unreadable.  Rejected lines keep
their path, line number and reason.

Everything here is a narrow per-row projection (no shuffle): it scales with
the number of executors, and the parse runs once per line.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions import jsonx
from revlens.functions.text import blank_to_null, decode_utf8, has_text, repair_utf8
from revlens.functions.plan import computed
from revlens.functions.timefmt import parse_iso_instant
from revlens.schemas import LOADED_COLUMNS, REVIEW_COLUMNS, REVIEW_FIELDS

LANDING_PREFIX = "/landing/review-rows"
MAX_ERRORS = 1000

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Characters stripped around a number or boolean written as text.
_EDGE_SPACE = " \t\n\r\f\x0b"
# Accepted review_date layouts: yyyy-MM-dd, yyyy.MM.dd, yyyy/MM/dd or
# yyyyMMdd (one separator throughout), optionally followed by a space or 'T'
# and a time that is ignored.
_DATE = r"^(\d{4})([-./]?)(\d{2})\2(\d{2})([ T].*)?$"


# ------------------------------------------------------------------ paths

def folder_of(path: Column) -> Column:
    """The last directory name of an object path."""
    return F.regexp_extract(path, r"([^/]+)/[^/]*$", 1)


def in_day_folder(path: Column, prefix: str = LANDING_PREFIX, day: Column | str | None = None) -> Column:
    """True when ``path`` lies directly in ``<prefix>/<YYYYMMDD>/`` (or that day)."""
    direct = path.rlike("^" + re.escape(prefix.rstrip("/")) + r"/\d{8}/[^/]+$")
    if day is None:
        return direct
    day_col = F.lit(day) if isinstance(day, str) else day
    return direct & (folder_of(path) == day_col)


def is_data_file(path: Column) -> Column:
    return path.endswith(".json.gz")


# ------------------------------------------------------------- repair/parse

def review_repair_text(lines: DataFrame) -> DataFrame:
    """Each raw line as valid text, invalid UTF-8 replaced by '?'."""
    text, bad = repair_utf8(F.col("value"))
    return lines.select("path", "line_no", text.alias("text"), bad.alias("had_invalid"))


def _read_value(raw: Column, shape_ok: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(value, bad) for a numeric or boolean column.

    ``raw`` is the value as text (JSON numbers and booleans included) and
    ``shape_ok`` is false for objects and arrays.  Blank or missing is null;
    anything present but unreadable is bad.
    """
    s = F.btrim(raw, F.lit(_EDGE_SPACE))
    blank = raw.isNull() | (s == "")
    if isinstance(dtype, T.BooleanType):
        low = F.lower(s)
        value = F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    elif isinstance(dtype, (T.IntegerType, T.LongType)):
        num = F.when(s.rlike(_NUMBER), s.try_cast("decimal(38,9)"))
        whole = (num == F.floor(num)) & (s.try_cast("double") == F.floor(s.try_cast("double")))
        value = F.when(whole, num.try_cast(dtype.simpleString()))
    else:
        value = F.when(s.rlike(_NUMBER) & (F.abs(s.try_cast("double")) < float("inf")), s.try_cast(dtype.simpleString()))
    bad = ~shape_ok | (~blank & value.isNull())
    return F.when(~blank, value), bad


def _crawl_time(text: Column) -> Column:
    """An instant; a date without a time of day is none."""
    return F.when(F.length(F.trim(text)) > 10, parse_iso_instant(text))


def _review_date(text: Column) -> Column:
    iso = F.regexp_replace(text, _DATE, "$1-$3-$4")
    return F.when(text.rlike(_DATE), F.try_to_date(iso, "yyyy-MM-dd"))


def _variant_string(c: Column) -> Column:
    return F.when(F.schema_of_variant(c) == "STRING", c.cast("string"))


def _scalar(c: Column) -> Column:
    """False for a present JSON object or array (never readable as a scalar)."""
    return c.isNull() | F.is_variant_null(c) | F.try_variant_get(c, "$", "string").isNotNull()


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with its typed columns, ``reason`` and ``column``.

    ``reason`` is null for accepted lines, 'not_one_object' or 'bad_value'
    (with the first failing column, in column order) for rejected ones.
    The work is staged so each step reads the previous one's columns: the
    repaired text, one JSON parse, the 27 field values, their texts, and
    finally the typed values.
    """
    text, _ = repair_utf8(F.col("value"))
    df = computed(lines.select("path", "line_no", "value"), "text", text).drop("value")
    df = df.where(has_text(F.col("text")))
    df = computed(df, "_v", jsonx.parse_json_exact(F.col("text")))
    v = F.col("_v")
    # Read with an all-string schema, numbers keep the digits that the line has (0.0, 50-digit ids).
    spelled = T.StructType([T.StructField(n, T.StringType()) for n in LOADED_COLUMNS])
    df = computed(df, "_s", F.from_json(F.col("text"), spelled))
    fields = df.select("path", "line_no", "_s", F.inline(F.array(F.struct(
        jsonx.text_is_object(F.col("text"), v).alias("_obj"),
        *[F.try_variant_get(v, f"$.{name}", "variant").alias(name) for name, t in REVIEW_FIELDS
          if not isinstance(t, T.StringType)],
    ))))
    numeric = [n for n, t in REVIEW_FIELDS if not isinstance(t, (T.StringType, T.DateType, T.TimestampType))]
    texts = fields.select("path", "line_no", F.inline(F.array(F.struct(
        F.col("_obj"),
        *[(_variant_string(F.col(n)) if isinstance(t, (T.DateType, T.TimestampType))
           else F.when(F.col("_obj"), F.col(f"_s.{n}"))).alias(n) for n, t in REVIEW_FIELDS],
        *[_scalar(F.col(n)).alias(f"_ok_{n}") for n in numeric],
    ))))
    cols: list[Column] = []
    bad_flags: list[tuple[str, Column]] = []
    for name, dtype in REVIEW_FIELDS:
        c = F.col(name)
        if isinstance(dtype, T.StringType):
            cols.append(blank_to_null(c).alias(name))
        elif isinstance(dtype, T.DateType):
            cols.append(_review_date(c).alias(name))
        elif isinstance(dtype, T.TimestampType):
            cols.append(_crawl_time(c).alias(name))
        else:
            value, bad = _read_value(c, F.col(f"_ok_{name}"), dtype)
            cols.append(value.alias(name))
            bad_flags.append((name, bad))
    first_bad = None
    for name, bad in bad_flags:
        first_bad = F.when(bad, F.lit(name)) if first_bad is None else first_bad.when(bad, F.lit(name))
    parsed = texts.select("path", "line_no", F.inline(F.array(F.struct(
        F.col("_obj"), *cols, first_bad.alias("_bad")))))
    reason = F.when(~F.col("_obj"), "not_one_object").when(F.col("_bad").isNotNull(), "bad_value")
    return parsed.select(
        *LOADED_COLUMNS,
        folder_of(F.col("path")).alias("load_date"),
        "path", "line_no",
        reason.alias("reason"),
        F.when(F.col("_obj"), F.col("_bad")).alias("column"),
    )


def review_lines_parse(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed review rows (28 columns plus path, line_no)."""
    return parse_review_lines(lines).where(F.col("reason").isNull()).select(*REVIEW_COLUMNS, "path", "line_no")


def review_quarantine(lines: DataFrame) -> DataFrame:
    """Rejected lines with the reason and, for bad values, the column."""
    return parse_review_lines(lines).where(F.col("reason").isNotNull()).select("path", "line_no", "reason", "column")


def review_parse_dates(lines: DataFrame) -> DataFrame:
    """The review date and crawl time of every line that is one JSON object."""
    text, _ = repair_utf8(F.col("value"))
    df = computed(lines.select("path", "line_no", "value"), "text", text)
    df = computed(df, "_v", jsonx.parse_json_exact(F.col("text")))
    v = F.col("_v")
    df = df.where(jsonx.text_is_object(F.col("text"), v))
    rd = jsonx.get_string(v, "$.review_date")
    ca = jsonx.get_string(v, "$.crawled_at")
    return df.select(
        "path", "line_no", rd.alias("review_date_text"), _review_date(rd).alias("review_date"),
        ca.alias("crawled_at_text"), _crawl_time(ca).alias("crawled_at"),
    )


def raw_file_job_id(lines: DataFrame) -> DataFrame:
    """Each file labelled with the job_id of its first line ('unknown' when the
    line is not a JSON object or lacks the key)."""
    # Line numbers alone are compared first, so only one line of each file is shuffled.
    at = lines.groupBy("path").agg(F.min("line_no").alias("first_no")).withColumnRenamed("path", "of_path")
    first = lines.join(at, F.col("path").eqNullSafe(F.col("of_path")) & F.col("line_no").eqNullSafe(F.col("first_no")))
    first = first.groupBy("path").agg(F.min("value").alias("value"))
    first = computed(first, "text", decode_utf8(F.col("value")))
    first = computed(first, "_v", jsonx.parse_json_exact(F.col("text")))
    vv = F.col("_v")
    known = jsonx.text_is_object(F.col("text"), vv) & jsonx.has_key(vv, "$.job_id")
    # Read as text, a number keeps the digits that the line has.
    job_id = F.when(known, F.from_json("text", "job_id string")["job_id"]).otherwise(F.lit("unknown"))
    return first.select("path", job_id.alias("job_id"))


def day_lines(lines: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Lines of data files lying directly in a YYYYMMDD day folder."""
    p = F.col("path")
    return lines.where(in_day_folder(p, prefix) & is_data_file(p))


def review_error_budget(lines: DataFrame, prefix: str = LANDING_PREFIX, max_errors: int = MAX_ERRORS) -> DataFrame:
    """Per day folder: lines, rejects, accepted, and whether the load may write."""
    dl = day_lines(lines, prefix)
    totals = dl.groupBy(folder_of(F.col("path")).alias("load_date")).agg(F.count(F.lit(1)).alias("n_lines"))
    parsed = parse_review_lines(dl).groupBy("load_date").agg(
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_accepted"),
    )
    out = totals.join(parsed, "load_date", "left").select(
        "load_date", "n_lines",
        F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
        F.coalesce("n_accepted", F.lit(0)).cast("long").alias("n_accepted"),
    )
    return out.withColumn("within_budget", F.col("n_rejected") < max_errors)


def load_reconcile(lines: DataFrame, reviews: DataFrame, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Per day: lines and accepted rows in the folder against rows in the table."""
    folders = lines.where(in_day_folder(F.col("path"), prefix)).select(
        folder_of(F.col("path")).alias("load_date"))
    table = reviews.where(F.col("load_date").isNotNull()).groupBy("load_date").agg(
        F.count(F.lit(1)).alias("n_table"))
    days = folders.unionByName(table.select("load_date")).distinct()
    budget = review_error_budget(lines, prefix).select("load_date", "n_lines", "n_accepted")
    j = days.join(budget, "load_date", "left").join(table, "load_date", "left")
    return j.select(
        "load_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_lines", "n_accepted", "n_table")],
    ).withColumn("diff", F.col("n_table") - F.col("n_accepted"))


# ----------------------------------------------------------------- replace

def day_batch(lines: DataFrame, run_date: str, prefix: str = LANDING_PREFIX) -> DataFrame:
    """Parsed lines of the run date's data files (all lines, with reasons)."""
    p = F.col("path")
    return parse_review_lines(lines.where(in_day_folder(p, prefix, run_date) & is_data_file(p)))


def replace_day(reviews: DataFrame, batch: DataFrame, run_date: str, key_column: str = "yyyymmdd") -> DataFrame:
    """Delete the rows keyed to ``run_date`` (null keys survive), then append.

    ``key_column='yyyymmdd'`` deletes by the review's date as the original
    load did; ``'load_date'`` deletes by landing folder, which makes a rerun
    idempotent.
    """
    if key_column not in ("yyyymmdd", "load_date"):
        raise ValueError(f"key_column must be 'yyyymmdd' or 'load_date', not {key_column!r}")
    k = F.col(key_column)
    kept = reviews.where(k.isNull() | (k != F.lit(run_date))).select(*REVIEW_COLUMNS)
    return kept.unionByName(batch.select(*REVIEW_COLUMNS))


def review_replace_day(reviews: DataFrame, lines: DataFrame, run_date: str, key_column: str = "yyyymmdd",
                       prefix: str = LANDING_PREFIX) -> DataFrame:
    batch = day_batch(lines, run_date, prefix).where(F.col("reason").isNull())
    return replace_day(reviews, batch, run_date, key_column)


def review_blank_to_null(reviews: DataFrame) -> DataFrame:
    """Every string column with blank values as null; nothing else changes."""
    out = []
    for f in reviews.schema.fields:
        c = F.col(f.name)
        out.append(blank_to_null(c).alias(f.name) if isinstance(f.dataType, T.StringType) else c)
    return reviews.select(*out)
