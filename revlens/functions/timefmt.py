"""ISO 8601 parsing and rendering that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, optionally 'T' or space and HH:mm[:ss[.fraction]], then 'Z',
# an offset +HH:MM / -HH:MM, or nothing (read as UTC).
ISO_INSTANT = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)
_HAS_TIME = r"^\d{4}-\d{2}-\d{2}[T ]"
_HAS_ZONE = r"(Z|[+-]\d{2}:\d{2})$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def parse_iso_instant(text: Column) -> Column:
    """ISO 8601 text to an instant; a missing offset means UTC, a bare date
    its midnight.  Empty, malformed and impossible values give null."""
    t = F.when(text.rlike(_HAS_TIME), text).otherwise(F.concat(text, F.lit("T00:00:00")))
    t = F.when(t.rlike(_HAS_ZONE), t).otherwise(F.concat(t, F.lit("+00:00")))
    return F.when(text.rlike(ISO_INSTANT), t.try_cast("timestamp"))


def iso_wall_date_key(text: Column) -> Column:
    """YYYYMMDD of a valid ISO text in its own offset (the wall-clock date)."""
    return F.when(
        parse_iso_instant(text).isNotNull(),
        F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2), F.substring(text, 9, 2)),
    )


def _local_micros(ts: Column, offset_hours: int) -> Column:
    return F.unix_micros(ts) + F.lit(offset_hours * MICROS_PER_HOUR)


def local_date(ts: Column, offset_hours: int = 0) -> Column:
    """Calendar date of an instant at a fixed UTC offset."""
    m = _local_micros(ts, offset_hours)
    return F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).cast("int"))


def date_key(ts: Column, offset_hours: int = 0) -> Column:
    """YYYYMMDD of an instant at a fixed UTC offset."""
    return F.replace(local_date(ts, offset_hours).cast("string"), F.lit("-"), F.lit(""))


def iso_text(ts: Column, offset_hours: int = 0, suffix: str | None = None) -> Column:
    """``yyyy-MM-ddTHH:mm:ss[.ffffff]`` plus ``suffix`` for an instant at a fixed
    offset.  Microseconds are printed only when non-zero, as Python's
    ``datetime.isoformat`` does."""
    m = _local_micros(ts, offset_hours)
    sod = F.pmod(m, F.lit(MICROS_PER_DAY))
    hh = (sod / F.lit(MICROS_PER_HOUR)).cast("long")
    mi = (sod / F.lit(60_000_000)).cast("long") % 60
    ss = (sod / F.lit(1_000_000)).cast("long") % 60
    us = sod % 1_000_000

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    frac = F.when(us != 0, F.concat(F.lit("."), F.lpad(us.cast("string"), 6, "0"))).otherwise(F.lit(""))
    parts = [local_date(ts, offset_hours).cast("string"), F.lit("T"), two(hh), F.lit(":"), two(mi),
             F.lit(":"), two(ss), frac]
    if suffix:
        parts.append(F.lit(suffix))
    return F.when(ts.isNotNull(), F.concat(*parts))


def seoul_iso(ts: Column) -> Column:
    """An instant as ISO text in Korea Standard Time (UTC+09:00, no DST)."""
    return iso_text(ts, 9, "+09:00")


def utc_iso_naive(ts: Column) -> Column:
    """An instant as UTC ISO text without an offset."""
    return iso_text(ts, 0, None)
