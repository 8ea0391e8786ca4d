"""Byte-pair encoding of whole texts with word ends, and decoding.

Each distinct word is encoded once per group of texts.  Sorted, those words
are a trie in depth-first order: a word starts where the prefix that it
shares with the word before it ends.  For every prefix the encoder knows its
tokens; a longer prefix ends in the one token that fits behind the tokens of
what precedes it.  A token fits if no merge crosses the border between the two
neighbours, which is found by undoing their merges from the last to the first.
So no word repeats the work of a prefix that another one had.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from functools import cached_property
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from revlens.llm.texts import documents_of, map_texts

WORD_END = "</w>"
#: Below this letter all versions of Unicode cut and lower-case alike.
LATIN_END = "\u0250"
far_letter = re.compile(f"[{LATIN_END}-\U0010ffff]").search
#: Words whose encodings a worker keeps for later texts.
KEPT_WORDS = 400_000
#: Stands for the merge of a single character, which has none.
LETTER = (-1, "", "")


def _latin_pieces() -> re.Pattern[str]:
    """How the vocabulary cuts lower-case text into words, with the letters and numbers below ``LATIN_END`` spelled out."""
    lower = sorted({c for n in range(ord(LATIN_END)) for c in chr(n).lower()})
    letters, numbers = (re.escape("".join(c for c in lower if unicodedata.category(c)[0] == kind)) for kind in "LN")
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^\\x09-\\x0D\\x20\\x85\\xA0{letters}{numbers}]+")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte: itself if it prints, else the next free one from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printing}
    others = (b for b in range(256) if b not in letters)
    return letters | {b: chr(256 + n) for n, b in enumerate(others)}


class WordEncoder:
    """Encodes words with the vocabulary and merges of a tokenizer file's text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.ids: dict[str, int] = spec["model"]["vocab"]
        self.ranks = {tuple(pair): n for n, pair in enumerate(spec["model"]["merges"])}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.longest = max(len(t.removesuffix(WORD_END)) for t in self.ids)
        self.letters = _byte_letters()
        self.pieces = _latin_pieces()
        self.made = {left + right: (rank, left, right) for (left, right), rank in self.ranks.items()}
        self.whole: dict[str, bool] = {}
        self.tokens = pa.array([t for t, _ in sorted((self.ids | self.special).items(), key=lambda entry: entry[1])])
        self.forget()
        # Only cuts texts into words, so it needs no vocabulary of its own.
        self.splitter = Tokenizer.from_str(json.dumps(spec | {"added_tokens": [], "post_processor": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}))
        self.bytes = {letter: b for b, letter in self.letters.items()}

    def words(self, text: str) -> list[str]:
        """The words of ``text``; special tokens stay whole."""
        found: list[str] = []
        for part in self.at_special.split(text) if self.special else [text]:
            if part in self.special:
                found.append(part)
            elif part.isascii() or not far_letter(part):
                found += self.pieces.findall(unicodedata.normalize("NFC", part).lower())
            else:  # what counts as a letter elsewhere depends on the Unicode tables that the library has
                normal = self.splitter.normalizer.normalize_str(part)
                found += (bytes(map(self.bytes.__getitem__, piece)).decode()
                          for piece, _ in self.splitter.pre_tokenizer.pre_tokenize_str(normal))
        return found

    def merged(self, symbols: list[str]) -> list[str]:
        """Merge neighbours by rank, the leftmost first, until no pair has one."""
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:at], symbols[at] + symbols[at + 1], *symbols[at + 2:]]
        return symbols

    def is_whole(self, token: str) -> bool:
        """Whether the characters of ``token``, alone, merge into it."""
        if token not in self.whole:
            own = [*token.removesuffix(WORD_END)]
            if token.endswith(WORD_END):
                own[-1] += WORD_END
            self.whole[token] = self.merged(own) == [token]
        return self.whole[token]

    def fits(self, before: str, token: str) -> bool:
        """Whether ``before`` and ``token`` stay two tokens side by side.

        Goes back from both to their characters, last merge first (of equal
        ones the right, as the left was first).  What meets at the border must
        not merge by a rank below that of the merge just undone.
        """
        made, left, right, until = self.made, before, token, len(self.ranks)
        left_made, right_made = made.get(left, LETTER), made.get(right, LETTER)
        while self.ranks.get((left, right), until) >= until:
            if left_made[0] > right_made[0]:
                until, _, left = left_made
                left_made = made.get(left, LETTER)
            elif right_made[0] >= 0:
                until, right = right_made[0] + 1, right_made[1]
                right_made = made.get(right, LETTER)
            else:
                return True
        return False

    def last_token(self, word: str, end: int, prefixes: list[tuple[str, ...]], mark: str = "") -> tuple[str, ...]:
        """Tokens of ``word[:end]`` from those of its shorter prefixes."""
        for start in range(max(0, end - self.longest), end):
            token = word[start:end] + mark
            if token in self.ids and self.is_whole(token) and (not start or self.fits(prefixes[start][-1], token)):
                return (*prefixes[start], token)
        raise ValueError(f"no encoding for {word[:end]!r}")

    def forget(self) -> None:
        """Start with the special tokens alone."""
        self.known: dict[str, int] = {}  # the place of each word in the lists below
        self.flat = array("i")  # the token ids of all known words, one after the other
        self.ends = array("q", [0])
        for token, n in self.special.items():
            self.keep(token, [n])

    def keep(self, word: str, ids: list[int]) -> None:
        self.known[word] = len(self.known)
        self.flat.extend(ids)
        self.ends.append(len(self.flat))

    def learn(self, words: set[str]) -> None:
        """Encode ``words`` in depth-first order of their trie."""
        spelled = sorted((("".join(map(self.letters.__getitem__, w.encode())) if not (w.isascii() and w.isprintable()) else w), w)
                         for w in words)
        before, prefixes = "", [()]
        for letters, word in spelled:
            shared = min(len(commonprefix((before, letters))), len(prefixes) - 1)
            del prefixes[shared + 1:]
            for end in range(shared + 1, len(letters)):
                prefixes.append(self.last_token(letters, end, prefixes))
            tokens = self.last_token(letters, len(letters), prefixes, WORD_END)
            self.keep(word, [self.ids[t] for t in tokens])
            before = letters

    def encode(self, texts: list[str]) -> tuple[pa.ListArray, pa.Array]:
        """Token ids and decoded text of each text."""
        split = [self.words(t) for t in texts]
        if len(self.known) > KEPT_WORDS:
            self.forget()
        self.learn(set(chain.from_iterable(split)) - self.known.keys())
        flat, ends = np.array(self.flat), np.array(self.ends)
        places = np.fromiter(map(self.known.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        sizes = (ends[1:] - ends[:-1])[places]
        done = np.concatenate([[0], np.cumsum(sizes)])  # tokens before each word
        ids = pa.array(flat[np.repeat(ends[places] - done[:-1], sizes) + np.arange(done[-1])])
        borders = pa.array(done[np.cumsum([0, *map(len, split)])].astype(np.int32))
        return (pa.ListArray.from_arrays(borders, ids),
                pc.binary_join(pa.ListArray.from_arrays(borders, self.tokens.take(ids)), " "))


class SentEncoder:
    """A tokenizer file's text, to be broadcast, and the encoder that each worker makes of it.

    A worker keeps the encoder, with all that it has learnt, as long as it keeps
    the broadcast: from task to task, but not while it works for other jobs.
    """

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def encoder(self) -> WordEncoder:
        return WordEncoder(self.definition)


def encode_words(df: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, token ``ids`` and the ``decoded`` text of every row of ``df``.

    ``tokenizer`` is the path of a tokenizer file with word ends, read on the
    driver and sent to the workers (its size does not grow with the data).
    The vocabulary has no decoder, so decoding joins its tokens by spaces.
    Null and empty texts have no tokens; repeated rows give one row each.
    """
    with open(tokenizer, encoding="utf-8") as file:
        sent = df.sparkSession.sparkContext.broadcast(SentEncoder(file.read()))

    def work(texts: list[str]) -> dict[str, list]:
        return dict(zip(("ids", "decoded"), sent.value.encoder.encode(texts)))

    return map_texts(documents_of(df, id_col, text_col), "ids array<int>, decoded string", work, 2_000_000)
