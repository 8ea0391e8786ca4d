"""Secrets in texts: known shapes, and strings too random to be writing.

Known shapes are assignments to telling names (``assign``), cloud access keys
(``access``) and long hexadecimal strings (``hex``).  Beyond them every string
of 20 or more letters, digits and ``+/_-`` that holds a letter is put through a
battery of randomness tests over the alphabet it seems to be written in
(hexadecimal, letters alone, base 32, lower-case or upper-case base 36, base 64):

* chi-squared: are all parts of the alphabet used alike?
* runs: does it cross the alphabet's middle as often as chance would?
* serial correlation: does a character tell anything about the next one?

Each test gives a p-value for "this is random"; the smallest, corrected for
the number of tests, stands for the string.  Strings for which that holds no longer
are ordinary text.  Many long words and names of variables pass, however, so the
rest has to show that it is no writing: its letters must be rarer ones than
writing has.  That is decided for all strings of a text together, so that at most
1 % of what is reported is expected to be writing, however many strings
there are; longer strings weigh more since they tell more.  They are reported as ``random``.

All of it is built-in functions on one text at a time, without a shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.plan import computed
from revlens.llm.spans import find_spans, without_overlaps
from revlens.llm.texts import documents_of

SHAPES = ("assign", "access", "hex")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
#: Strings whose p-value for randomness is smaller are text.
LEAST_RANDOM = 0.01
#: Share of writing expected among the strings that are reported.
FALSE_DISCOVERIES = 0.01

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Alphabets from narrow to wide; a string is read in the first that holds all its characters.
ENCODINGS = (
    ("^[0-9a-f]+$", DIGITS + LOWER[:6]),
    ("^[0-9A-F]+$", DIGITS + UPPER[:6]),
    ("^[a-z]+$", LOWER),
    ("^[A-Z]+$", UPPER),
    ("^[A-Za-z]+$", UPPER + LOWER),
    ("^[A-Z2-7]+$", UPPER + "234567"),
    ("^[0-9a-z]+$", DIGITS + LOWER),
    ("^[0-9A-Z]+$", DIGITS + UPPER),
)
BASE_64 = UPPER + LOWER + DIGITS + "+/"

#: Per cent of a to z in writing, roughly averaged over English, German, Spanish and French.
LETTER_SHARES = (8.5, 1.6, 3.2, 4.5, 14.0, 1.4, 1.9, 3.0, 6.8, 0.4, 0.6, 4.5, 2.8, 7.6, 6.1, 1.9, 0.6, 6.6, 7.4, 6.8, 4.0, 1.2,
                 1.1, 0.2, 0.8, 0.5)
_ALL = sum(LETTER_SHARES)
#: How much each letter speaks for writing, and the mean and spread of that in writing.
WRITTEN = [math.log(share) for share in LETTER_SHARES]
MEAN = sum(share * x for share, x in zip(LETTER_SHARES, WRITTEN)) / _ALL
SPREAD = math.sqrt(sum(share * (x - MEAN) ** 2 for share, x in zip(LETTER_SHARES, WRITTEN)) / _ALL)
#: Share of a to f in writing.
FIRST_SIX = sum(LETTER_SHARES[:6]) / _ALL


def _upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z`` (logistic approximation)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def writing(value: Column) -> Column:
    """p-value from 0 to 1 for the claim that ``value``, which holds a letter, is made of words.

    Hexadecimal strings are judged by having no letter after f.
    """
    letters = F.split(F.regexp_replace(F.lower(value), "[^a-z]", ""), "")
    total = F.aggregate(letters, F.lit(0.0), lambda s, c: s + F.get(F.lit(WRITTEN), F.instr(F.lit(LOWER), c) - 1))
    rarer = _upper_tail((MEAN * F.size(letters) - total) / (SPREAD * F.sqrt(F.size(letters))))
    return F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.pow(F.lit(FIRST_SIX), F.size(letters))).otherwise(rarer)


def randomness(value: Column) -> Column:
    """p-value from 0 to 1 for the claim that the characters of ``value`` were drawn at random."""
    alphabet = F.lit(BASE_64)
    for shape, letters in reversed(ENCODINGS):
        alphabet = F.when(value.rlike(shape), F.lit(letters)).otherwise(alphabet)
    plain = F.translate(value, "-_", "+/")
    # Places in the alphabet from 0 to 1, taken at the middle of each letter's share.
    places = F.transform(F.split(plain, ""), lambda c: (F.instr(alphabet, c) - 0.5) / F.length(alphabet))

    def tested(x: Column) -> Column:
        n = F.size(x)
        parts = F.sequence(F.lit(0), F.lit(3))
        counts = F.transform(parts, lambda k: F.size(F.filter(x, lambda v: F.floor(v * 4) == k)))
        chi = F.aggregate(counts, F.lit(0.0), lambda s, c: s + (c - n / 4) * (c - n / 4) / (n / 4))
        spread = 2 / (9 * F.lit(3.0))
        uniform = _upper_tail((F.pow(chi / 3, F.lit(1 / 3)) - (1 - spread)) / F.sqrt(spread))
        pairs = F.arrays_zip(F.slice(x, F.lit(1), n - 1).alias("a"), F.slice(x, F.lit(2), n - 1).alias("b"))
        crossings = F.size(F.filter(pairs, lambda p: (p["a"] < 0.5) != (p["b"] < 0.5)))
        runs = 2 * _upper_tail(F.abs(crossings - (n - 1) / 2) / (F.sqrt(n - 1) / 2))
        serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - 0.5) * (p["b"] - 0.5))
        linked = 2 * _upper_tail(F.abs(serial) * 12 / F.sqrt(n - 1))
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, linked))

    return F.element_at(F.transform(F.array(places), tested), 1)


def _no_writing(found: Column) -> Column:
    """The strings that are no writing, at one false-discovery rate for all of ``found``.

    p-values are divided by weights that follow the length and average 1, and
    those up to the largest that is at most ``k * rate / n`` as the k-th smallest are kept.
    """
    total = F.aggregate(found, F.lit(0.0), lambda s, x: s + x["end"] - x["start"])
    weighted = F.transform(found, lambda x: x["score"] * total / ((x["end"] - x["start"]) * F.size(found)))
    ranked = F.transform(F.array_sort(weighted), lambda p, k: F.struct(p.alias("p"), (k + 1).alias("k")))
    limit = F.aggregate(ranked, F.lit(-1.0), lambda most, r: F.when(
        r["p"] <= r["k"] * FALSE_DISCOVERIES / F.size(found), r["p"]).otherwise(most))
    return F.filter(F.arrays_zip(found.alias("span"), weighted.alias("p")), lambda x: x["p"] <= limit)["span"]


def shape_spans(text: Column) -> Column:
    """Spans of the known shapes by position, then in the order of ``SHAPES``."""
    found = F.concat(
        find_spans(text, "assign", ASSIGN, lambda v, _: F.when(F.length(F.regexp_extract(v, ASSIGN, 2)) >= 6, 1.0)),
        find_spans(text, "access", ACCESS, lambda v, _: F.lit(1.0)),
        find_spans(text, "hex", HEX, lambda v, _: F.lit(1.0)))
    rank = lambda s: s["start"] * F.lit(4).cast("long") + F.array_position(F.lit(list(SHAPES)), s["kind"])
    return F.array_sort(found, lambda a, b: F.signum(rank(a) - rank(b)).cast("int"))


def find_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end, value, score) for every row of ``df``, by position.

    ``score`` is 1 for known shapes and for ``random`` the p-value of being writing.
    Null and empty texts give an empty array, repeated rows one row each.
    """
    docs = computed(documents_of(df, id_col, text_col), "known", shape_spans(F.col("text")))
    candidates = find_spans(F.col("text"), "random", CANDIDATE, lambda v, _: F.when(
        v.rlike("[A-Za-z]"), F.when(randomness(v) >= LEAST_RANDOM, writing(v))))
    docs = computed(docs, "tested", candidates).select("doc_id", "known", "tested")
    docs = computed(docs, "random", F.when(F.size("tested") > 0, _no_writing(F.col("tested"))).otherwise(F.col("tested")))
    both = F.concat("known", without_overlaps(F.col("random"), F.col("known")))
    docs = computed(docs, "spans", F.array_sort(both, lambda a, b: F.signum(a["start"] - b["start"]).cast("int")))
    return docs.select("doc_id", "known", "spans")
