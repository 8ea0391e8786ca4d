"""Token ids of whole texts in compressed files that can be read from any place.

Texts are encoded, ended by ``END`` and dealt by ascending id to shards of about
``SHARD_IDS`` ids.  Each shard is compressed by a grammar (Re-Pair): pairs of
symbols that occur often are replaced by a new symbol, over and over, and the
file keeps the rules, the length that each new symbol expands to, and the
remaining symbols.  ``END`` is part of no rule, so every document begins at a
symbol of its own, and the lengths lead to any place in a document without
decoding what stands before it.

The files are Parquet, one row a shard, in a folder that the caller names.
Several pairs are replaced in one pass over a shard; where they overlap, the
more frequent one goes first.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.texts import documents_of, ship_package

#: The id that ends a document.
END = 0
#: A shard ends with the document that reaches so many ids.
SHARD_IDS = 1_000_000
#: Passes over a shard at most, and how often a pair must be replaced for a rule to pay.
PASSES, LEAST_USES = 10, 4
PLACE_BITS = 16
#: How the vocabulary cuts a text before it merges bytes.
PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class Encoder:
    """The ids of a byte-level BPE file; merges in its order, so ranks are its ids."""

    def __init__(self, definition: str):
        found = json.loads(definition)
        special = {t["content"]: t["id"] for t in found["added_tokens"]}
        # Such files write each byte as a printable character: itself if it is one, else the next from U+0100.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte_of = {chr(b): b for b in plain}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
        ranks = {bytes(map(byte_of.__getitem__, token)): rank for token, rank in found["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)
        self.n_ids = 1 + max(*ranks.values(), *special.values(), END)

    def ids(self, text: str) -> np.ndarray:
        return np.append(self.encoding.encode_to_numpy(text, allowed_special="all"), END).astype(np.uint32)


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> Encoder:
    return Encoder(definition)


def compress(ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules (rows of two symbols) of ``ids``; rule i is written as symbol ``n_ids + i``."""
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    size, shift = 1 << PLACE_BITS, np.uint32(32 - PLACE_BITS)
    for turn in range(PASSES):
        before = len(symbols)
        left, right = symbols[:-1], symbols[1:]
        # Each pair has a place in a table; of pairs with the same place one is counted, in the next pass maybe another.
        place = ((left * np.uint32(0x9E3779B1 + 2 * turn)) ^ right) * np.uint32(0x85EBCA6B) >> shift
        held = np.zeros((2, size), np.uint32)
        held[0][place], held[1][place] = left, right
        same = (held[0][place] == left) & (held[1][place] == right) & (left != END) & (right != END)
        uses = np.bincount(place[same], minlength=size)
        uses[uses < max(LEAST_USES, uses.max(initial=0) >> 8)] = 0
        ranks = np.where(uses, np.minimum(uses, size - 1) << PLACE_BITS | np.arange(size), 0).astype(np.uint32)
        # Strictly above the pair before and no lower than the pair after: two such pairs never overlap.
        rank = ranks[place] * same
        picked = rank > 0
        picked[1:] &= rank[1:] > rank[:-1]
        picked[:-1] &= rank[:-1] >= rank[1:]
        at = np.flatnonzero(picked)
        paying = np.flatnonzero(np.bincount(place[at], minlength=size) >= LEAST_USES)
        names = np.zeros(size, np.uint32)
        names[paying] = n_ids + sum(map(len, rules)) + np.arange(len(paying))
        named = names[place[at]]
        at = at[named > 0]
        symbols[at] = named[named > 0]
        left_over = np.ones(before, bool)
        left_over[at + 1] = False
        symbols = symbols[left_over]
        rules.append(held[:, paying].T)
        if before - len(symbols) <= before // 50:
            break
    return symbols, np.concatenate(rules)


class Grammar:
    """Decodes symbols of one shard."""

    def __init__(self, rules: np.ndarray, lengths: np.ndarray, n_ids: int):
        self.n_ids = n_ids
        self.lengths = np.concatenate([np.ones(n_ids, np.int64), lengths])
        written = np.arange(n_ids, n_ids + len(rules))
        while (composed := written >= n_ids).any():
            first = np.cumsum(1 + composed) - (1 + composed)
            wider = np.repeat(written, 1 + composed)
            wider[first[composed]], wider[first[composed] + 1] = rules[written[composed] - n_ids].T
            written = wider
        self.table = np.concatenate([np.arange(n_ids), written]).astype(np.uint32)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that ``symbols`` stand for."""
        lengths = self.lengths[symbols]
        ends = np.cumsum(lengths)
        return self.table[np.repeat(self.starts[symbols] - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)]

    def decode_range(self, symbols: np.ndarray, begin: int, end: int) -> np.ndarray:
        """Ids ``begin`` to ``end`` (exclusive) of what ``symbols`` stand for, decoding no others but at the edges."""
        ends = np.cumsum(self.lengths[symbols])
        first, last = np.searchsorted(ends, [begin, end - 1], "right")
        skipped = ends[first - 1] if first else 0
        return self.decode(symbols[first:last + 1])[begin - skipped:end - skipped]


def rule_lengths(rules: np.ndarray, n_ids: int) -> np.ndarray:
    """How many ids each rule expands to; a rule uses only earlier ones."""
    lengths = np.ones(n_ids + len(rules), np.int64)
    for i, (left, right) in enumerate(rules.tolist(), n_ids):
        lengths[i] = lengths[left] + lengths[right]
    return lengths[n_ids:]


def write_token_files(df: DataFrame, tokenizer: str, path: str, id_col: str = "doc_id", text_col: str = "text",
                      shard_ids: int = SHARD_IDS) -> None:
    """Write the token ids of every row of ``df``, each ended by ``END``, to new files in the folder ``path``.

    ``tokenizer`` is the path of a byte-level BPE file, read on the driver.  No
    special tokens are added; those whose strings stand in a text count as one.
    Null and empty texts give ``END`` alone.  Rows are stored by ascending id,
    nulls first, repeated ids in the order of a hash of their texts.  An empty
    table gives a folder without shards.
    """
    ship_package(df.sparkSession)
    with open(tokenizer, encoding="utf-8") as file:
        definition = df.sparkSession.sparkContext.broadcast(file.read())
    docs = documents_of(df, id_col, text_col)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.withColumn("tie", F.xxhash64("text"))
    ordered = docs.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = encoder_of(definition.value), TaskContext.get().partitionId(), 0
        names, found, held = [], [], 0

        def shard() -> pa.RecordBatch:
            symbols, rules = compress(np.concatenate(found), encoder.n_ids)
            owners = pa.chunked_array(names).combine_chunks()
            columns = {
                "part": pa.array([part], pa.int32()), "start": pa.array([start], pa.int64()),
                "n_ids": pa.array([held], pa.int64()), "vocabulary": pa.array([encoder.n_ids], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(owners)], pa.int32()), owners),
                "sizes": [np.array([len(ids) for ids in found], "<u4").tobytes()],
                "rules": [rules.astype("<u4").tobytes()],
                "lengths": [rule_lengths(rules, encoder.n_ids).astype("<u4").tobytes()],
                "symbols": [symbols.astype("<u4").tobytes()]}
            return pa.RecordBatch.from_pydict(columns)

        for batch in batches:
            first = 0
            for row, text in enumerate(batch.column(1)):
                found.append(encoder.ids(text.as_py()))
                held += len(found[-1])
                if held >= shard_ids or row + 1 == batch.num_rows:
                    names.append(batch.column(0).slice(first, row + 1 - first))
                    first = row + 1
                if held >= shard_ids:
                    yield shard()
                    start += held
                    names, found, held = [], [], 0
        if held:
            yield shard()

    ordered.mapInArrow(shards, f"part int, start long, n_ids long, vocabulary int, doc_ids array<{id_type}>, "
                               "sizes binary, rules binary, lengths binary, symbols binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` of every stored document.

    ``ids`` holds little-endian unsigned 32-bit integers, ``END`` included.
    """
    ship_package(spark)
    files = spark.read.parquet(path)
    # One row for each part of the id range, however many documents it holds.
    before = files.groupBy("part").agg(F.sum("n_ids").alias("n_part")).select(
        "part", (F.sum("n_part").over(Window.orderBy("part")) - F.col("n_part")).alias("before"))
    shards = files.join(F.broadcast(before), "part").select(
        "doc_ids", (F.col("before") + F.col("start")).alias("start"), "vocabulary", "sizes", "rules", "lengths", "symbols")
    id_type = files.schema["doc_ids"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                start, vocabulary = batch.column(1)[row].as_py(), batch.column(2)[row].as_py()
                sizes, rules, lengths, symbols = (np.frombuffer(batch.column(i)[row].as_buffer(), "<u4") for i in range(3, 7))
                ids = Grammar(rules.reshape(-1, 2), lengths, vocabulary).decode(symbols)
                begins = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
                stored = pa.Array.from_buffers(pa.binary(), len(sizes), [
                    None, pa.py_buffer((4 * begins).astype("<i4")), pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[row].values, pa.array(start + begins[:-1]), pa.array(sizes.astype(np.int64)), stored],
                    ["doc_id", "start", "n_tokens", "ids"])

    return shards.mapInArrow(documents, f"doc_id {id_type}, start long, n_tokens long, ids binary")
