"""Text decoding and cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"
# The six white-space characters a blank value may consist of:
# space, tab, newline, carriage return, form feed, vertical tab.
NON_BLANK = r"[^ \t\n\r\f\x0B]"


def decode_utf8(value: Column) -> Column:
    """Bytes to text; each maximal invalid UTF-8 subsequence becomes U+FFFD.

    Spark's ``make_valid_utf8`` follows the same substitution practice as
    Python's ``bytes.decode("utf-8", "replace")``.
    """
    return F.make_valid_utf8(value.cast("string"))


# Stand-ins for a literal U+FFFD while invalid bytes are substituted: a
# noncharacter between two private-use characters, all valid UTF-8.  The
# second is used for the rare line that already holds the first.
_SENTINEL_A = "\ue000\uffff\ue000"
_SENTINEL_B = "\ue001\ufffe\ue001"


def repair_utf8(value: Column) -> tuple[Column, Column]:
    """Bytes to text with each invalid UTF-8 subsequence replaced by ``?``.

    Returns ``(text, had_invalid)``.  Literal U+FFFD characters in the input
    must survive, so they are swapped for a sentinel, invalid subsequences are
    substituted natively (``make_valid_utf8``, which follows Unicode's
    maximal-subpart practice) and turned into ``?``, and the sentinel is
    swapped back.  The swap keeps every lead byte in place, so substitution
    boundaries do not move.  Exact unless an invalid line contains both
    sentinels.
    """
    raw = value.cast("string")
    valid = F.is_valid_utf8(raw)
    sentinel = F.when(F.contains(raw, F.lit(_SENTINEL_A)), F.lit(_SENTINEL_B)).otherwise(F.lit(_SENTINEL_A))
    swapped = F.replace(raw, F.lit(REPLACEMENT_CHAR), sentinel)
    repaired = F.replace(
        F.replace(F.make_valid_utf8(swapped), F.lit(REPLACEMENT_CHAR), F.lit("?")),
        sentinel, F.lit(REPLACEMENT_CHAR),
    )
    return F.when(valid, raw).otherwise(repaired), ~valid


def blank_to_null(c: Column) -> Column:
    """Null for values made only of white space (or empty); others unchanged."""
    return F.when(c.rlike(NON_BLANK), c)


def has_text(c: Column) -> Column:
    """True when the value holds at least one non-white-space character."""
    return F.coalesce(c.rlike(NON_BLANK), F.lit(False))


def trim_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 only (tabs and other space stay)."""
    return F.btrim(c, F.lit(" "))
