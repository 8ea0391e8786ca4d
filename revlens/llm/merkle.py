"""Document fingerprints: Merkle trees over passages, paragraphs and sections.

Sections end at blank lines, paragraphs at line ends, and passages of about
four words at words that their own checksum picks, or after eight, so that an edit
moves few cuts elsewhere.  A passage's digest comes from its text and any other node's
from its children's digests.  A fingerprint is the root's digest followed by
the tree: ``root section;section``, a section being ``digest=paragraph,paragraph``
and a paragraph the first digits of its passages' digests.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain
from zlib import crc32

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import ship_package

SECTION, PIECE = re.compile(r"(?<=\n)(?=[ \t\r]*\n)"), re.compile(rb"\s*\S{1,64}|\s+")
#: Hexadecimal digits kept of a passage's digest.
DIGITS = 6


def _passages(paragraph: bytes) -> list[bytes]:
    found, begin, at, words = [], 0, 0, 0
    for piece in PIECE.findall(paragraph):
        at += len(piece)
        words += 1
        if not crc32(piece.strip()) & 3 or words == 8:
            found.append(paragraph[begin:at])
            begin, words = at, 0
    return [*found, paragraph[begin:]] if begin < len(paragraph) else found


def fingerprint(text: str) -> str:
    """The fingerprint of a text; equal texts have equal ones."""
    digest = lambda parts: xxhash.xxh3_128_digest(b"".join(parts))
    sections, tree = [], []
    for section in SECTION.split(text):
        paragraphs, branches = [], []
        for paragraph in section.encode().split(b"\n"):
            passages = [xxhash.xxh3_128_digest(p) for p in _passages(paragraph)]
            paragraphs.append(digest(passages))
            branches.append("".join(p.hex()[:DIGITS] for p in passages))
        sections.append(digest(paragraphs))
        tree.append(f"{sections[-1].hex()[:16]}={','.join(branches)}")
    return f"{digest(sections).hex()} {';'.join(tree)}"


def likeness(one: str, other: str) -> float:
    """Share of passages that two fingerprints have in common, 0 to 1.

    Equal roots and equal sections are not opened; only differing branches are.
    """
    if one.split(" ", 1)[0] == other.split(" ", 1)[0]:
        return 1.0
    sides = [Counter(f.split(" ", 1)[1].split(";")) for f in (one, other)]
    count = lambda section: (len(section) - 17 - section.count(",")) // DIGITS
    size = sum(count(s) * n for side in sides for s, n in side.items())
    same = sum(count(s) * n for s, n in (sides[0] & sides[1]).items())
    leaves = []
    for side, rest in ((sides[0], sides[0] - sides[1]), (sides[1], sides[1] - sides[0])):
        found: Counter = Counter()
        for section, n in rest.items():
            for paragraph in section.split("=", 1)[1].split(","):
                for i in range(0, len(paragraph), DIGITS):
                    found[paragraph[i:i + DIGITS]] += n
        leaves.append(found)
    return 2 * (same + (leaves[0] & leaves[1]).total()) / size if size else 0.0


def fingerprint_versions(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         others: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the ``fingerprint`` of each text, and for each further text column
    ``<name>_fingerprint`` and ``near_<name>``, its likeness to the text's own.

    Null texts count as empty ones, whose fingerprints are all equal; repeated
    rows give one row each.
    """
    ship_package(df.sparkSession)
    id_type = df.schema[id_col].dataType.simpleString()
    texts = df.select(df[id_col].alias("doc_id"), *(F.coalesce(df[c], F.lit("")).alias(f"text_{i}")
                                                    for i, c in enumerate((text_col, *others))))
    names = ["doc_id", "fingerprint", *(n for c in others for n in (f"{c}_fingerprint", f"near_{c}"))]

    def run(batches):
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                sides = [column.to_pylist() for column in part.columns[1:]]
                known = {text: fingerprint(text) for text in set(chain.from_iterable(sides))}
                own, *rest = [[known[text] for text in side] for side in sides]
                columns = [part.column(0), pa.array(own, pa.string())]
                for other in rest:
                    columns += [pa.array(other, pa.string()), pa.array(map(likeness, own, other), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, names)

    return texts.mapInArrow(run, f"doc_id {id_type}, fingerprint string" + "".join(
        f", `{c}_fingerprint` string, `near_{c}` double" for c in others))
