"""Lines that repeat others, exactly or but for an edit, within and across documents.

Lines are identified by 128 bits of hash, so their texts are not shuffled to
find exact copies.  Near copies are found by an edit join, whose limit follows
the length of the shorter line: of two lines that differ in at most ``k``
characters, one cut into ``k + 1`` segments has a segment that the other holds
unchanged, at most so many places away.  Lines of about the same length are cut
alike, the first segments counted from their start and the last from their end, so
a line that looks for the segments of its own length finds most slightly shorter
lines at the same places.  Each line is indexed by its segments.  Most lines share
none with another, so only the texts of the others are fetched and their letters
counted.  What meets at a segment and has alike letter counts, which few edits hardly change, is
compared piece by piece; what is left is verified by a bit-parallel edit distance
over the band that the limit leaves, without the ends that both lines share.

Linked lines form classes; the first line of a class stays and the others are
repeats.  Everything is built-in functions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.plan import computed
from revlens.llm.components import components
from revlens.llm.texts import documents_of
from revlens.plans.snapshots import publish

#: Lines of this many characters may differ in two edits; every ``LONGER`` times the length allows one more.
TWO_EDITS_FROM, LONGER = 100, 3
#: Edits allowed in a line of 5.9 million characters.
MOST_EDITS = 12
#: Shorter lines, such as brackets, rules and numbers of lists, say too little to be called copies.
MIN_CHARS = 8
#: Letters and digits whose counts are compared, two bits each.
COUNTED = "etaoinshrdlucmfgypwbvk0123456789"
#: Bits in which ids are marked, 8 MB in all, and in one row of them.
MARKS, MARKS_IN_ROW = 1 << 26, 1 << 15


def probes(max_edits: int) -> list[tuple[int, int]]:
    """(segment, shift) of every place where a line looks for a segment, unmoved ones first.

    Some segment is unchanged with at most as many edits before it as segments, and
    likewise after it: take the first whose end has no more edits before it than
    segments.  So it moves by no more than that against the nearer end of its line.
    """
    places = [(segment, shift) for segment in range(max_edits + 1)
              for shift in range(-min(segment, max_edits - segment), min(segment, max_edits - segment) + 1)]
    return sorted(places, key=lambda place: place[1] != 0)


def cut_length(chars: Column) -> Column:
    """Length by which a line of ``chars`` characters is cut: rounded down to four binary digits, as is that of its like."""
    dropped = F.greatest(F.floor(F.log2(chars)) - 3, F.lit(0)).cast("int")
    return chars - chars % F.call_function("shiftleft", F.lit(1), dropped)


def edit_limit(chars: Column) -> Column:
    """Edits in which a line of ``chars`` characters may differ from a longer one and still be its copy."""
    limit = F.when(chars < TWO_EDITS_FROM, 1)
    for more in range(1, MOST_EDITS - 1):
        limit = limit.when(chars < TWO_EDITS_FROM * LONGER ** more, more + 1)
    return limit.otherwise(MOST_EDITS)


def letter_counts(line: Column) -> Column:
    """Counts modulo 4 of ``COUNTED`` in Gray code: one letter more or less changes one bit at most."""
    total = F.lit(0).cast("long")
    for i, letter in enumerate(COUNTED):
        n = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(letter)))
        gray = n.bitwiseXOR(F.shiftright(n, 1)).bitwiseAND(F.lit(3)).cast("long")
        total = total.bitwiseOR(F.shiftleft(gray, 2 * i))
    return total


def end_length(chars: Column) -> Column:
    """Length of the two ends of a line whose letters are counted apart, the same for most lines of about its length."""
    return F.floor(cut_length(chars) / 2).cast("int")


def alike_letters(one: str, other: str, edits: Column) -> Column:
    """Whether the letter counts of two lines, given by their aliases, allow for so few ``edits``.

    An edit changes two counts at most: of letters in the line, and of those in one of its
    ends, where a letter may also move in or out.  Changes in different places so add up
    where their letters would cancel out in the whole line.
    """
    of = lambda name: F.bit_count(F.col(f"{one}.{name}").bitwiseXOR(F.col(f"{other}.{name}")))
    ends_differ = end_length(F.col(f"{one}.chars")) != end_length(F.col(f"{other}.chars"))
    return (of("counts") <= 2 * edits) & (ends_differ | (of("first") + of("last") <= 2 * edits))


def within_edits(one: Column, other: Column, max_edits: int) -> Column:
    """Whether the edit distance of two strings is at most ``max_edits``.

    Works column by column on the differences between neighbouring cells of the
    distance table, kept as bits for the cells at most ``max_edits`` off the
    diagonal, and adds up the distance along the diagonal that ends in the last cell.
    """
    long_first = F.length(one) >= F.length(other)
    letters = F.struct(F.split(F.when(long_first, one).otherwise(other), "").alias("long"),
                       F.split(F.when(long_first, other).otherwise(one), "").alias("short"))
    # A one-element transform names a value, so that it is computed once and not at every use.
    return F.transform(F.array(letters), lambda both: _within(both["long"], both["short"], max_edits))[0]


def _within(a: Column, b: Column, max_edits: int) -> Column:
    width = 2 * max_edits + 1
    full = (1 << width) - 1
    flip = lambda x: x.bitwiseXOR(F.lit(full))
    extra = F.size(a) - F.size(b)
    start = F.struct(F.lit((full << max_edits) & full).alias("up"), F.lit(0).alias("down"), F.lit(0).alias("at"),
                     F.lit(0).alias("missed"))

    def column(seen: Column, letter: Column) -> Column:
        equal = F.lit(0)
        for bit in range(width):
            place = seen["at"] - max_edits + bit
            equal = equal + F.when((place >= 0) & (F.get(a, place) == letter), 1 << bit).otherwise(0)

        def moved(e: Column) -> Column:
            up, down = seen["up"], seen["down"]
            diagonal = (e.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(e).bitwiseOR(down).bitwiseAND(F.lit(full))
            return F.transform(F.array(diagonal), lambda d: step(d, up, down))[0]

        def step(d: Column, up: Column, down: Column) -> Column:
            right = down.bitwiseOR(flip(d.bitwiseOR(up)))
            left = d.bitwiseAND(up)
            below = F.shiftright(d, 1)
            return F.struct(left.bitwiseOR(flip(below.bitwiseOR(right))).alias("up"), below.bitwiseAND(right).alias("down"),
                            (seen["at"] + 1).alias("at"),
                            (seen["missed"] + 1 - F.call_function("getbit", d.cast("long"), extra + max_edits)).cast("int").alias("missed"))

        return F.transform(F.array(equal), moved)[0]

    return F.when(extra <= max_edits, F.aggregate(b, start, column, lambda seen: seen["missed"] + extra <= max_edits)).otherwise(False)


def pieces_survive(one: Column, other: Column, edits: Column) -> Column:
    """Whether all but ``edits`` of the pieces that the shorter line is cut into stand in the other, hardly moved.

    True for all lines within ``edits`` edits of each other, as an edit changes
    one piece at most and moves the others by one place.
    """
    longer = F.length(one) >= F.length(other)
    cut = F.struct(F.when(longer, one).otherwise(other).alias("long"), F.when(longer, other).otherwise(one).alias("short"),
                   F.least(F.length(one), F.length(other)).alias("chars"), (4 * (edits + 1)).alias("n"), edits.alias("edits"))

    def lost(of: Column) -> Column:
        start = lambda i: F.floor(of["chars"] * i / of["n"]).cast("int")

        def missing(i: Column) -> Column:
            size, first = start(i + 1) - start(i), F.greatest(start(i) - of["edits"], F.lit(0))
            near = F.substring(of["long"], first + 1, start(i) + size + of["edits"] - first)
            return ~F.contains(near, F.substring(of["short"], start(i) + 1, size))

        return F.size(F.filter(F.sequence(F.lit(0), of["n"] - 1), missing)) <= of["edits"]

    return F.transform(F.array(cut), lost)[0]


def unlike_parts(one: Column, other: Column) -> Column:
    """Both lines (``a``, ``b``) without the beginning and then the end that they share."""
    def without_common_start(both: Column) -> Column:
        def further(seen: Column, step: Column) -> Column:
            part = lambda side: F.substring(both[side], seen + 1, step)
            return seen + F.when((part("a") == part("b")) & (F.length(part("a")) == step), step).otherwise(0)

        same = F.aggregate(F.array(*(F.lit(1 << n) for n in reversed(range(24)))), F.lit(0), further)
        return F.transform(F.array(same), lambda n: F.struct(*(
            F.reverse(F.substring(both[side], n + 1, F.length(both[side]))).alias(side) for side in "ab")))[0]

    turned = F.transform(F.array(F.struct(one.alias("a"), other.alias("b"))), without_common_start)
    return F.transform(turned, without_common_start)[0]


def _keys(line: Column, chars: Column, limit: Callable[[Column], Column], most: int) -> Column:
    """Hashes of all segments that ``line`` looks for, its own unmoved ones first."""
    # Where each character is a byte, segments are cut from the bytes, without counting characters from the start.
    # Their hashes are the same.
    return F.when(F.octet_length(line) == chars, _segment_keys(line.cast("binary"), chars, limit, most)).otherwise(
        _segment_keys(line, chars, limit, most))


def _segment_keys(line: Column, chars: Column, limit: Callable[[Column], Column], most: int) -> Column:
    # For each limit: the segment, and its shift + 32 in the last six bits.
    table = F.array(*(F.lit([segment * 64 + shift + 32 for segment, shift in probes(k)]) for k in range(1, most + 1)))

    def cut(shorter: Column) -> Column:
        return F.struct(cut_length(chars - shorter).alias("chars"), limit(chars - shorter).alias("edits"))

    def looked_for(of: Column) -> Column:
        return F.transform(F.array(starts(of)), lambda at: F.transform(
            F.get(table, of["edits"] - 1), lambda place: key(of, at, place)))[0]

    def starts(of: Column) -> Column:
        """Where the segments begin, and the end of the last, less what the table adds to shifts."""
        return F.transform(F.sequence(F.lit(0), of["edits"] + 1), lambda n: F.floor(of["chars"] * n / (of["edits"] + 1)).cast("int") - 31)

    def key(of: Column, at: Column, place: Column) -> Column:
        segment = F.shiftright(place, 6)
        start = F.get(at, segment)
        from_end = F.when(2 * segment > of["edits"], chars - of["chars"]).otherwise(0)
        return F.xxhash64(segment, of["edits"], of["chars"], F.substring(
            line, start + from_end + place.bitwiseAND(F.lit(63)), F.get(at, segment + 1) - start))

    # Most lines are cut like all slightly shorter ones; the own cut comes first.
    return F.flatten(F.transform(F.array_distinct(F.transform(F.sequence(F.lit(0), limit(chars)), cut)), looked_for))


def _sharing_a_key(keyed: DataFrame) -> DataFrame:
    """The ``id`` of every line that has one of its ``keys`` in common with another line."""
    held = keyed.select("id", F.explode("keys").alias("key"))
    shared = held.alias("one").join(held.alias("other"), (F.col("one.key") == F.col("other.key")) & (F.col("one.id") != F.col("other.id")), "left_semi")
    return publish(shared.select("id").distinct(), "meeting-ids")


def likely_among(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``lines`` whose ``id`` (a hash) is in ``ids``, and a few others, found where they are read.

    Each id sets one of ``MARKS`` bits, which go to every task.  They take the same
    room for any number of ids; many millions of ids only let more other lines pass.
    """
    mark = F.pmod("id", F.lit(MARKS))
    row, bit = F.floor(mark / MARKS_IN_ROW).cast("int"), mark % MARKS_IN_ROW
    marks = ids.select(row.alias("row"), bit.alias("bit")).repartition("row").groupBy("row").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return lines.join(F.broadcast(marks), (row == F.col("row")) & (F.call_function("getbit", byte, (bit % 8).cast("int")) == 1), "left_semi")


def near_links(lines: DataFrame, max_edits: int | None = None) -> DataFrame:
    """Links (``a``, ``b``) between different lines (``id``, ``line``) within ``max_edits`` edits, or ``edit_limit`` if None."""
    limit = edit_limit if max_edits is None else lambda chars: F.lit(max_edits)
    most = max_edits or MOST_EDITS
    keys = _keys(F.col("line"), F.col("chars"), limit, most).alias("keys")
    sized = computed(lines, "chars", F.length("line"))  # counting characters walks through the whole line
    # A line that stands in very many documents takes part once.
    meeting = _sharing_a_key(publish(sized.select("id", keys).dropDuplicates(["id"]), "segments"))
    # Only the texts of lines that meet others are shuffled; their segments are cut again, as that is cheaper than a join.
    texts = likely_among(lines, meeting).join(meeting, "id").dropDuplicates(["id"])
    once = publish(computed(texts, "chars", F.length("line")).select(
        "id", "line", "chars", letter_counts(F.col("line")).alias("counts"), letter_counts(F.left("line", end_length(F.col("chars")))).alias("first"),
        letter_counts(F.right("line", end_length(F.col("chars")))).alias("last"), keys), "meeting-lines")
    counted = ["id", "chars", "counts", "first", "last"]
    index = once.select(*counted, F.explode(F.slice("keys", F.lit(1), limit(F.col("chars")) + 1)).alias("key")).alias("i")
    probe = once.select(*counted, F.explode("keys").alias("key")).alias("p")
    edits, longer = limit(F.col("i.chars")), F.col("p.chars") - F.col("i.chars")
    # The longer line finds the shorter one; of two equally long ones, that with the larger id does.
    found = ((longer > 0) & (longer <= edits)) | ((longer == 0) & (F.col("i.id") < F.col("p.id")))
    met = index.join(probe, (F.col("i.key") == F.col("p.key")) & found & alike_letters("i", "p", edits))
    pairs = publish(met.select(F.least("i.id", "p.id").alias("a"), F.greatest("i.id", "p.id").alias("b")).distinct(), "pairs")
    one, other = (once.select(F.col("id").alias(side), F.col("line").alias(f"{side}_line")) for side in ("a", "b"))
    both = computed(pairs.join(one, "a").join(other, "b"), "edits", limit(F.least(F.length("a_line"), F.length("b_line"))))
    both = both.where(pieces_survive(F.col("a_line"), F.col("b_line"), F.col("edits")))
    both = computed(both, "unlike", unlike_parts(F.col("a_line"), F.col("b_line")))
    near = F.lit(False)
    for k in range(1, most + 1) if max_edits is None else [max_edits]:
        near = F.when(F.col("edits") == k, within_edits(F.col("unlike.a"), F.col("unlike.b"), k)).otherwise(near)
    return both.where(near).select("a", "b")


def line_classes(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int | None = None) -> DataFrame:
    """Every line with copies: ``key``, ``doc_id``, ``line_no`` (from 0), ``first_doc``, ``links`` and ``repeated``.

    ``repeated`` is false for the first line of a class, which stays.

    ``key`` is a hash of id and text; rows equal in both are one document.
    Earlier means a smaller id (null first), then a smaller line number.
    ``links`` is the number of different lines within ``max_edits`` edits of this one, or ``edit_limit`` if None.
    Blank and short lines never count as repeats.
    """
    docs = documents_of(df, id_col, text_col)
    lines = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.where((F.length("line") >= MIN_CHARS) & (F.length(F.trim("line")) > 0))
    hashes = publish(lines.select("doc_id", "key", "line_no", F.xxhash64("line").alias("id"),
                                  F.xxhash64(F.lit("second"), "line").alias("id2")), "lines")
    links = publish(near_links(lines.select(F.xxhash64("line").alias("id"), "line"), max_edits), "line-links")
    counted = links.union(links.select("b", "a")).groupBy(F.col("a").alias("id")).agg(F.count("*").alias("links"))
    classes = components(links).join(counted, F.col("node") == F.col("id")).select("id", "component", "links")
    # Most lines stand alone: they are left out before the costlier search for the first of each.
    often = hashes.groupBy("id", "id2").count().where("count > 1").select("id", "id2")
    linked = hashes.join(classes, "id", "left_semi").select("id", "id2")
    hashes = hashes.join(often.union(linked).distinct(), ["id", "id2"], "left_semi")
    distinct = hashes.groupBy("id", "id2").agg(F.min(F.struct("doc_id", "line_no", "key")).alias("first"))
    member = distinct.join(classes, "id", "left").select(
        "id", "id2", "first", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("class"),
        F.when(F.col("component").isNull(), F.col("id2")).otherwise(0).alias("class2"))
    firsts = member.groupBy("class", "class2").agg(F.min("first").alias("kept"))
    named = member.join(firsts, ["class", "class2"]).select("id", "id2", "links", "kept")
    found = hashes.join(named, ["id", "id2"])
    return found.select("key", "doc_id", "line_no", F.col("kept.doc_id").alias("first_doc"), "links",
                        ((F.col("kept.key") != F.col("key")) | (F.col("kept.line_no") != F.col("line_no"))).alias("repeated"))


def drop_repeated_lines(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_edits: int | None = None) -> DataFrame:
    """``df`` with repeated lines taken out of its texts; documents stay even if nothing is left of them."""
    dropped = line_classes(df, id_col, text_col, max_edits).where("repeated").groupBy(F.col("key").alias("_key")).agg(
        F.collect_set("line_no").alias("_dropped"))
    joined = df.join(dropped, F.xxhash64(df[id_col], F.coalesce(df[text_col], F.lit(""))) == F.col("_key"), "left")
    kept = F.array_join(F.filter(F.split(df[text_col], "\n"), lambda line, n: ~F.array_contains("_dropped", n)), "\n")
    return joined.select(*(F.when(F.col("_dropped").isNull(), df[c]).otherwise(kept).alias(c) if c == text_col else df[c]
                           for c in df.columns))
