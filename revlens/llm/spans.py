"""Positions of pattern matches in long texts, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"
#: Framing character put around matches, and what stands in for it where a text already has it.
FRAME, STAND_IN = "\x01", "\x02"
CONTEXT_CHARS = 40
#: Pieces or spans looked at together; an even number.
PART = 64


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _parts(items: Column) -> Column:
    """``items`` cut into arrays of ``PART``."""
    last = F.greatest(F.floor((F.size(items) - 1) / PART), F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(items, i * PART + 1, F.lit(PART)))


def _before(before: Column, piece: Column) -> Column:
    return F.substring(F.concat(before, piece), -CONTEXT_CHARS, CONTEXT_CHARS)


def find_spans(text: Column, kind: str, pattern: str, score: Callable[[Column, Column], Column]) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` as an array of spans.

    ``score(value, before)`` rates a match from its text and the 40
    characters before it, earlier matches left out, so that what introduces a
    list counts for all of its items; null drops the match.  ``start`` and ``end`` count code points, ``end`` exclusive.

    Spark has no function that returns the positions of all matches, so the
    matches are framed, the text is split at the frames, and the lengths of the
    pieces are added up.  ``pattern`` must not match control characters.

    What ``aggregate`` has found so far is copied at every step.  So a first pass
    finds only where each part of the pieces starts, and each part is then searched by itself.
    """
    framed = F.regexp_replace(F.replace(text, F.lit(FRAME), F.lit(STAND_IN)), pattern, f"{FRAME}$0{FRAME}")

    def further(seen: Column, part: Column) -> Column:
        unmatched = F.array_join(F.filter(part, lambda _, i: i % 2 == 0), "")
        return F.struct((seen["at"] + F.length(F.array_join(part, ""))).alias("at"), _before(seen["before"], unmatched).alias("before"),
                        F.concat(seen["starts"], F.array(F.struct(seen["at"].alias("at"), seen["before"].alias("before")))).alias("starts"))

    def step(seen: Column, piece: Column) -> Column:
        end = seen["at"] + F.length(piece)
        span = F.struct(F.lit(kind).alias("kind"), seen["at"].alias("start"), end.alias("end"),
                        piece.alias("value"), score(piece, seen["before"]).cast("double").alias("score"))
        kept = F.filter(F.array(span), lambda s: s["score"].isNotNull())
        return F.struct(end.alias("at"), (~seen["matched"]).alias("matched"),
                        F.when(seen["matched"], seen["before"]).otherwise(_before(seen["before"], piece)).alias("before"),
                        F.when(seen["matched"], F.concat(seen["found"], kept)).otherwise(seen["found"]).alias("found"))

    def search(start: Column, part: Column) -> Column:
        begin = F.struct(start["at"].alias("at"), F.lit(False).alias("matched"), start["before"].alias("before"),
                         F.array().cast(SPANS).alias("found"))
        return F.aggregate(part, begin, step, lambda seen: seen["found"])

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("before"), F.array().cast("array<struct<at:int,before:string>>").alias("starts"))
    return _named(F.split(framed, FRAME), lambda pieces: _named(_parts(pieces), lambda parts: F.flatten(
        F.zip_with(F.aggregate(parts, begin, further, lambda seen: seen["starts"]), parts, search))))


def without_overlaps(added: Column, spans: Column) -> Column:
    """The spans of ``added`` that touch none of ``spans``, in their order.

    Both are cut into parts, which mostly lie close together, and spans are
    compared only where the ranges of their parts touch.
    """
    touch = lambda a, b: (b["start"] < a["end"]) & (a["start"] < b["end"])
    ranges = lambda of: F.transform(_parts(of), lambda part: F.struct(
        F.array_min(part["start"]).alias("start"), F.array_max(part["end"]).alias("end"), part.alias("part")))

    def clear(part: Column, others: Column) -> Column:
        near = F.flatten(F.filter(others, lambda other: touch(part, other))["part"])
        return _named(near, lambda near: F.filter(part["part"], lambda a: ~F.exists(near, lambda s: touch(a, s))))

    compared = _named(ranges(spans), lambda others: F.flatten(F.transform(ranges(added), lambda part: clear(part, others))))
    return F.when((F.size(added) > 0) & (F.size(spans) > 0), compared).otherwise(added)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
