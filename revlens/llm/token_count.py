"""Token counts of whole texts, however long.

A tokenizer needs many times a text's size in memory, so very long texts are
encoded in chunks that overlap.  Two chunks are joined at a place inside the
overlap where both have a token starting and which no token can span whatever
surrounds it: white space behind a character that is none.  If an overlap has
no such place it is widened, up to the whole text.

Other texts are cut into the pieces that no token spans, mostly words; a worker
has each distinct piece encoded once and adds up the counts.
"""

from __future__ import annotations

import os
from bisect import bisect_left
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from revlens.llm.texts import documents_of, map_texts
from revlens.llm.word_bpe import LATIN_END

CHUNK_CHARS = 50_000
OVERLAP_CHARS = 400
#: How byte-level vocabularies cut a text before they merge.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
          r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Pieces whose counts a worker keeps for later texts.
KEPT_PIECES = 800_000


def count_in_chunks(text: str, starts_of: Callable[[str], list[int]], chunk: int = CHUNK_CHARS,
                    overlap: int = OVERLAP_CHARS) -> int:
    """Number of tokens of ``text``; ``starts_of`` gives the offset of each token of a string."""
    total, counted, begin, size = 0, 0, 0, chunk
    starts = starts_of(text[:size])
    while begin + size < len(text):
        end, width, joint = begin + size, overlap, None
        while joint is None and width < size:
            after = [end - width + s for s in starts_of(text[end - width:end - width + chunk])]
            common = set(starts[bisect_left(starts, max(end - width, counted) + 1):]).intersection(after)
            joint = min((p for p in common if text[p] in " \n" and not text[p - 1].isspace()), default=None)
            if joint is None:
                width *= 2
        if joint is None:  # nowhere to join: take a longer chunk from the same place
            size *= 2
            starts = [begin + s for s in starts_of(text[begin:begin + size])]
            continue
        total += bisect_left(starts, joint) - bisect_left(starts, counted)
        begin, size, starts, counted = end - width, chunk, after, joint
    return total + len(starts) - bisect_left(starts, counted)


class TokenCounter(dict):
    """Counts the tokens of texts; as a dictionary, holds those of the pieces seen so far."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.pieces = regex.compile(PIECES)

    def __missing__(self, piece: str) -> int:
        n = self[piece] = len(self.starts(piece))
        return n

    def starts(self, text: str) -> list[int]:
        return [start for start, _ in self.tokenizer.encode(text, add_special_tokens=False).offsets]

    def count(self, text: str) -> int:
        if len(text) > CHUNK_CHARS:
            return count_in_chunks(text, self.starts)
        # What counts as a letter elsewhere depends on the Unicode tables that the library has.
        if any(s in text for s in self.special) or not (text.isascii() or max(text) < LATIN_END):
            return len(self.starts(text))
        if len(self) > KEPT_PIECES:
            self.clear()
        return sum(map(self.__getitem__, self.pieces.findall(text)))


@lru_cache(maxsize=1)
def counter_of(definition: str) -> TokenCounter:
    """A worker's counter, kept with all that it has seen."""
    return TokenCounter(definition)


def count_tokens(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row of ``df``.

    ``tokenizer`` is the path of a byte-level BPE file, read on the driver and
    sent to the workers.  No special tokens are added; those whose strings
    stand in a text count as one.  Null and empty texts have 0 tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())

    def work(texts: list[str]) -> dict[str, list]:
        count = counter_of(definition.value).count
        return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": [count(t) for t in texts]}

    return map_texts(documents_of(df, id_col, text_col), "n_bytes long, n_tokens long", work, 300_000)
