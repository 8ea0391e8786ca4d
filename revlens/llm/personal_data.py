"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Runs on built-in functions alone, one text at a time, so it needs no
shuffle.  Every span carries a score from 0 to 1: what its pattern is worth
by itself, plus what a passed checksum adds, plus what a telling word among
the 40 characters before it, other matches left out, adds.

The plain kinds ``email``, ``ip``, ``card`` and ``phone`` are always reported
once their own checks pass (an address part is at most 255, a card number
passes Luhn, a phone number has 9 to 15 digits).  The ambiguous kinds
``iban`` (mod-97 check), ``national_id`` and ``local_phone`` are reported only
from a score of 0.5 on, and only where no plain kind was found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.plan import computed
from revlens.llm.spans import SPANS, find_spans, without_overlaps
from revlens.llm.texts import documents_of

PLAIN_KINDS = ("email", "ip", "card", "phone")
MIN_SCORE = 0.5

# Possessive quantifiers, and starts only where a run begins or the last match
# ended, keep matching linear in texts with very long runs of digits or letters.
# The look-behind follows the first character, so that most places fail before it.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9]){12,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Characters of an account number by country, so that words behind a number are not taken for a part of it.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = (r"(?=[A-Z]{2}[0-9]{2})(?<![A-Za-z0-9])(?:"
        + "|".join(f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{chars - 4}}}" for chars, codes in IBAN_COUNTRIES.items())
        + ")(?![A-Za-z0-9])")
NATIONAL_ID = r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])"
LOCAL_PHONE = r"[0-9](?<![0-9+.-][0-9])[0-9]{1,3}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9-]|\.[0-9])"

#: Words that make a kind likelier when they stand just before a match.
CONTEXT = {
    "email": "mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": "card|visa|master|credit|payment",
    "phone": "phone|tel|call|mobile|fax",
    "iban": "iban|account|bank|konto|cuenta|compte",
    "national_id": "ssn|social security|national id|identity",
    "local_phone": "phone|tel|call|mobile|fax",
}


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mod_97(value: Column) -> Column:
    """Remainder of an account number with its first four characters moved last and A-Z read as 10-35."""
    compact = F.replace(value, F.lit(" "))
    moved = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))
    codes = F.transform(F.split(moved, ""), lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1)
    return F.aggregate(F.filter(codes, lambda n: n >= 0), F.lit(0),
                       lambda rest, n: (rest * F.when(n < 10, 10).otherwise(100) + n) % 97)



def _found(text: Column, kind: str, pattern: str, rate) -> Column:
    def score(value: Column, before: Column) -> Column:
        return rate(value) + F.when(F.lower(before).rlike(CONTEXT[kind]), 0.2).otherwise(0.0)

    return find_spans(text, kind, pattern, score)


def _enough(text: Column, kind: str, pattern: str, rate) -> Column:
    return F.filter(_found(text, kind, pattern, rate), lambda s: s["score"] >= MIN_SCORE)


def plain_spans(text: Column) -> Column:
    """Spans of the plain kinds, in the order of ``PLAIN_KINDS``, then of position."""
    parts_ok = lambda v: F.forall(F.split(v, r"\."), lambda p: F.coalesce(p.try_cast("int"), F.lit(256)) <= 255)
    return F.concat(
        F.when(text.contains("@"), _found(text, "email", EMAIL, lambda v: F.lit(0.7))).otherwise(F.array().cast(SPANS)),
        _found(text, "ip", IP, lambda v: F.when(parts_ok(v), 0.6)),
        _found(text, "card", CARD, lambda v: F.when((F.length(_digits(v)) <= 19) & F.call_function("luhn_check", _digits(v)), 0.8)),
        _found(text, "phone", PHONE, lambda v: F.when(F.length(_digits(v)).between(9, 15), 0.6)))


def find_personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, value, score) for every row of ``df``.

    Null and empty texts give an empty array, repeated rows one row each.
    """
    docs = computed(documents_of(df, id_col, text_col), "plain", plain_spans(F.col("text")))
    text = F.col("text")
    added = F.concat(
        _enough(text, "iban", IBAN, lambda v: F.lit(0.2) + F.when(_mod_97(v) == 1, 0.6).otherwise(-0.2)),
        _enough(text, "national_id", NATIONAL_ID, lambda v: F.lit(0.4)),
        _enough(text, "local_phone", LOCAL_PHONE, lambda v: F.lit(0.3)))
    docs = computed(computed(docs, "added", added).select("doc_id", "plain", "added"), "spans",
                    F.concat("plain", without_overlaps(F.col("added"), F.col("plain"))))
    return docs.select("doc_id", "spans")
