"""Token files: ids equal the tokenizer's own, and any place can be read alone."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from revlens.llm.token_files import END, Grammar, compress, encoder_of, read_token_files, rule_lengths, write_token_files

TEXTS = [
    (5, "one two three " * 400, "x"), (3, None, None), (1, "", "y"), (9, "Ünïcode — 漢字   　 مرحبا 👩‍👩‍👧 !!!!! !", "x"),
    (7, "one two three " * 400, "x"), (-2, "a<|endoftext|>b  \n\n\t c's I'LL we'll 1234567", None), (4, "!" * 50, "z"),
    (11, "long " * 60_000, "x"), (12, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 30, "x"),
]


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("shard_ids", [1, 900, 1_000_000])
def test_files_hold_the_tokenizers_ids_in_order(spark, tmp_path, tokenizer_path, shard_ids):
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string, start string").repartition(3)
    write_token_files(docs, tokenizer_path, str(tmp_path / "files"), shard_ids=shard_ids)
    found = {r.doc_id: r for r in read_token_files(spark, str(tmp_path / "files")).collect()}
    library, start = Tokenizer.from_file(tokenizer_path), 0
    assert len(found) == len(TEXTS)
    for doc_id, text, _ in sorted(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, END]
        assert np.frombuffer(found[doc_id].ids, "<u4").tolist() == ids
        assert (found[doc_id].start, found[doc_id].n_tokens) == (start, len(ids))
        start += len(ids)


def test_repeated_rows_and_empty_tables(spark, tmp_path, tokenizer_path):
    docs = spark.createDataFrame([(1, "same"), (1, "same"), (1, "other"), (None, "no id")], "doc_id long, text string")
    write_token_files(docs, tokenizer_path, str(tmp_path / "repeated"))
    found = read_token_files(spark, str(tmp_path / "repeated")).orderBy("start").collect()
    assert [r.doc_id for r in found] == [None, 1, 1, 1]
    assert [r.start for r in found] == [sum(r.n_tokens for r in found[:i]) for i in range(4)]
    write_token_files(docs.limit(0), tokenizer_path, str(tmp_path / "none"))
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_grammar_shortens_and_reads_any_range():
    rng = np.random.default_rng(1)
    phrases = [rng.integers(0, 500, rng.integers(2, 30)) for _ in range(60)]
    ids = np.concatenate([phrases[i] for i in rng.integers(0, 60, 4000)])
    symbols, rules = compress(ids, 500)
    assert len(symbols) + 2 * len(rules) < len(ids) / 4
    grammar = Grammar(rules, rule_lengths(rules, 500), 500)
    assert (grammar.decode(symbols) == ids).all()
    for begin, end in [(0, 1), (0, len(ids)), (17, 17), (len(ids) - 3, len(ids)), *np.sort(rng.integers(0, len(ids), (50, 2)), 1)]:
        assert (grammar.decode_range(symbols, begin, end) == ids[begin:end]).all()
    for few in ([], [3], [3, 3], [0, 0, 0]):
        symbols, rules = compress(np.array(few, np.int64), 500)
        assert Grammar(rules, rule_lengths(rules, 500), 500).decode(symbols).tolist() == few


def test_every_character_is_cut_as_by_the_library(tokenizer_path):
    """The encoder and the library agree on what is a letter, a number and white space."""
    library = Tokenizer.from_file(tokenizer_path)
    with open(tokenizer_path, encoding="utf-8") as file:
        encoder = encoder_of(file.read())
    characters = [chr(c) for c in range(0x30000) if not 0xD800 <= c < 0xE000]
    for first in range(0, len(characters), 500):
        text = "".join(f"a{c}a 1{c}1 !{c}! \n{c}  {c}x" for c in characters[first:first + 500])
        assert encoder.ids(text)[:-1].tolist() == library.encode(text, add_special_tokens=False).ids
    assert zlib.crc32(encoder.ids("").tobytes()) == zlib.crc32(b"\0\0\0\0")
