"""Quality rules on repetition: how much of a text stands in repeated phrases and lines.

Each word becomes a number; rolling hashes over 5, 7 and 10 words find the
phrases that a text has twice or more, and all characters inside them count,
overlaps once.  Rules look at one text at a time, so nothing is shuffled.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from revlens.llm.texts import documents_of, map_texts

SPACES, SYMBOLS = " \t\n\x0b\x0c\r", "#*$%&|<>"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: Largest share of a text's word characters inside repeated phrases, by their length in words.
MAX_PHRASE_CHARS = {5: 0.20, 7: 0.18, 10: 0.15}
#: Largest share of a text's characters in lines that stood before.
MAX_LINE_CHARS = 0.30
STEP = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: np.ndarray, length: int) -> np.ndarray | None:
    """Mask of the words inside phrases of ``length`` words found twice or more; None without any."""
    if len(words) <= length:
        return None
    count = len(words) - length + 1
    rolling = words[:count].copy()
    for i in range(1, length):
        rolling = (rolling ^ (rolling >> np.uint64(29))) * STEP + words[i:count + i]
    ordered = np.sort(rolling)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return None
    at = np.flatnonzero(np.isin(rolling, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + length, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(text: str) -> dict[str, int | float | bool]:
    words = text.encode().split()  # splits at ASCII white space alone
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    lines, seen, n_dup_lines, line_chars = text.split("\n"), set(), 0, 0
    for line in lines:
        if line in seen and line.strip(SPACES):
            n_dup_lines += 1
            line_chars += len(line)
        seen.add(line)
    word_chars = len(text) - sum(map(text.count, SPACES))
    shares, n_repeat_words = {}, 0
    for length in MAX_PHRASE_CHARS:
        mask = repeated_words(codes, length)
        if mask is None:  # longer phrases cannot repeat either
            break
        sizes = np.fromiter((len(w.decode()) for w in words), np.int64, len(words))
        shares[length] = float(sizes[mask].sum() / word_chars)
        if length == 5:
            n_repeat_words = int(mask.sum())
    failed = len(words) < MIN_WORDS or 100 * n_repeat_words > MAX_REPEAT_PERCENT * len(words)
    line_share = line_chars / len(text) if text else 0.0
    return {
        "n_words": len(words), "word_chars": word_chars, "n_symbols": sum(map(text.count, SYMBOLS)),
        "n_dup_lines": n_dup_lines, "n_repeat_words": n_repeat_words, "base_failed": failed,
        "kept": not failed and line_share <= MAX_LINE_CHARS
        and all(share <= MAX_PHRASE_CHARS[n] for n, share in shares.items()),
        "repeated_phrase_chars": shares.get(5, 0.0), "repeated_line_chars": line_share}


def judge_repetition(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts, shares and the verdict ``kept`` for every row of ``df``.

    Null and empty texts have no words and are not kept; repeated rows give
    one row each.
    """
    def work(texts: list[str]) -> dict[str, list]:
        rows = [measure(t) for t in texts]
        return {k: [r[k] for r in rows] for k in rows[0]}

    return map_texts(
        documents_of(df, id_col, text_col),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "kept boolean, repeated_phrase_chars double, repeated_line_chars double", work)
