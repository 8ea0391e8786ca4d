"""Ranked search over whole texts: the documents that match a query's terms best.

``build_index`` cuts the documents into shards and stores, for each term of a
shard, the list of documents that hold it, in blocks of up to ``BLOCK`` that know
their highest count and shortest document.  ``search`` reads only the lists of
the terms asked for and ranks each shard by itself (Block-Max MaxScore): lists
are added up from the highest possible contribution down until those that are
left could not bring a new document among the best.  From then on they only
complete the documents found, and a block is unpacked only if its own maximum
could still lift one of them among the best.  The best of all shards are merged.

Scores are whole numbers, so results never depend on the order of addition.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.texts import documents_of, in_blocks, ship_package
from revlens.session import scratch_path

#: Documents in a block, and documents and words in a shard, at most (a longer text has a shard of its own).
BLOCK, SHARD_DOCS, SHARD_WORDS = 64, 65_536, 3_000_000
#: Queries that are sent to the workers at once.
QUERIES = 10_000
#: ASCII letters in lower case and digits; other ASCII characters part terms, and all others belong to them.
TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text in their order."""
    return text.translate(TERM_BYTES).split()


def _slices(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive parts of ``values``, a row each, as binary."""
    offsets = np.concatenate([[0], ends]) * values.itemsize * (values.size // max(len(values), 1))
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype("<i4")), pa.py_buffer(values)])


def _shard_lists(shard: int, numbers: dict[bytes, int], found: list[np.ndarray]) -> pa.RecordBatch:
    """One row for each term of a shard; ``found`` holds the numbers of each document's terms."""
    lengths = np.array([len(terms) for terms in found])
    keys = np.sort(np.concatenate(found).astype(np.int64) << 16 | np.repeat(np.arange(len(found)), lengths))
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    counts, term, doc = np.diff(starts, append=len(keys)), keys[starts] >> 16, keys[starts] & 0xFFFF
    lists = np.flatnonzero(np.diff(term, prepend=-1))
    n_docs = np.diff(lists, append=len(term))
    blocks = np.flatnonzero((np.arange(len(term)) - np.repeat(lists, n_docs)) % BLOCK == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[blocks] = 0
    maxima = np.stack([doc[blocks], np.maximum.reduceat(counts, blocks), np.minimum.reduceat(lengths[doc], blocks)], 1)
    return pa.RecordBatch.from_pydict({
        "shard": np.full(len(lists), shard), "term": pa.array(list(numbers), pa.binary()).cast(pa.string()),
        "n_docs": n_docs.astype(np.int32), "gaps": _slices(gaps.astype("<u2"), lists + n_docs),
        "counts": _slices(counts.astype("<u4"), lists + n_docs),
        "blocks": _slices(maxima.astype("<u4"), np.cumsum(-(-n_docs // BLOCK)))})


def build_index(df: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                shard_docs: int = SHARD_DOCS) -> None:
    """Index the texts of ``df`` into new files in the folder ``path``.

    Beside its terms' lists, each shard has a row for the empty term, which
    holds its documents and their lengths.  Documents without a term, null
    texts among them, are not stored; repeated rows each count as a document.
    """
    ship_package(df.sparkSession)
    docs = documents_of(df, id_col, text_col)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        numbers, found, owners, held = defaultdict(), [], [], 0
        numbers.default_factory = numbers.__len__

        def finished() -> Iterator[pa.RecordBatch]:
            lengths = np.array([len(terms) for terms in found], "<u4")
            lists = _shard_lists(shard, numbers, found)
            missing = [pa.nulls(len(lists), t) for t in (pa.int64(), pa.list_(owner_type), pa.binary())]
            yield pa.RecordBatch.from_arrays([*lists.columns, *missing], names)
            yield pa.RecordBatch.from_arrays([
                pa.array([shard]), pa.array([""]), pa.array([len(found)], pa.int32()), *(pa.nulls(1, pa.binary()),) * 3,
                pa.array([held]), pa.array([owners], pa.list_(owner_type)), pa.array([lengths.tobytes()])], names)

        names = ["shard", "term", "n_docs", "gaps", "counts", "blocks", "n_words", "doc_ids", "lengths"]
        for batch in batches:
            owner_type = batch.column(0).type
            ids = batch.column(0).to_pylist()
            for doc_id, text in zip(ids, batch.column(1).cast(pa.binary())):
                terms = terms_of(text.as_py())
                if not terms:
                    continue
                if found and (len(found) == shard_docs or held + len(terms) > SHARD_WORDS):
                    yield from finished()
                    shard, held = shard + 1, 0
                    numbers.clear(), found.clear(), owners.clear()
                found.append(np.fromiter(map(numbers.__getitem__, terms), np.int32, len(terms)))
                owners.append(doc_id)
                held += len(terms)
        if found:
            yield from finished()

    docs.mapInArrow(index, "shard long, term string, n_docs int, gaps binary, counts binary, blocks binary, "
                           f"n_words long, doc_ids array<{id_type}>, lengths binary").write.parquet(path)


class Postings:
    """One term's list in one shard, with what it can contribute to a score."""

    def __init__(self, weight: int, gaps: bytes, counts: bytes, blocks: bytes, norms: np.ndarray, norm_of):
        self.weight, self.norms = weight, norms
        self.gaps, self.counts = np.frombuffer(gaps, "<u2"), np.frombuffer(counts, "<u4")
        self.firsts, most, shortest = np.frombuffer(blocks, "<u4").reshape(-1, 3).astype(np.int64).T
        self.bounds = self.value(most, norm_of(shortest))
        self.bound = int(self.bounds.max())

    def value(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return self.weight * (1_000_000_000 * counts // (1000 * counts + 20 * norms))

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents of some blocks and what the term gives each of them."""
        places = blocks[:, None] * BLOCK + np.arange(BLOCK)
        inside = places < len(self.gaps)
        places = np.minimum(places, len(self.gaps) - 1)
        docs = (np.cumsum(self.gaps[places], 1, dtype=np.int64) + self.firsts[blocks, None])[inside]
        return docs, self.value(self.counts[places][inside].astype(np.int64), self.norms[docs])


def best_of_shard(lists: list[Postings], order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents of a shard and their scores; ``order`` gives each document's place by id."""
    lists = sorted(lists, key=lambda p: -p.bound)
    left = np.cumsum([0, *(p.bound for p in reversed(lists))])[::-1]  # what this list and those after it can give
    scores, floor, essential = np.zeros(len(order), np.int64), 1, 0

    def kth(found: np.ndarray) -> int:
        return max(floor, int(np.partition(found, len(found) - k)[len(found) - k])) if len(found) >= k else floor

    while essential < len(lists) and left[essential] >= floor:
        docs, values = lists[essential].unpack(np.arange(len(lists[essential].firsts)))
        scores[docs] += values
        essential += 1
        floor = kth(scores)
    docs = np.flatnonzero((scores > 0) & (scores + left[essential] >= floor))
    for postings, after in zip(lists[essential:], left[essential + 1:]):
        block = np.searchsorted(postings.firsts, docs, "right") - 1
        possible = scores[docs] + np.where(block >= 0, postings.bounds[block], 0) + after >= floor
        docs, block = docs[possible], block[possible]
        held, values = postings.unpack(np.unique(block[block >= 0]))
        place = np.minimum(np.searchsorted(held, docs), max(len(held) - 1, 0))
        if len(held):
            scores[docs] += np.where(held[place] == docs, values[place], 0)
        floor = kth(scores[docs])
    docs = docs[scores[docs] >= floor]
    docs = docs[np.lexsort((order[docs], -scores[docs]))[:k]]
    return docs, scores[docs]


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 50, id_col: str = "item_id",
           text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of the index at ``path`` for each row of ``queries``.

    A document's score adds up, over the query's different terms, the term's
    rarity times how often it occurs, which counts less the longer the document
    is and the more often it has occurred already.  Only documents with a score
    above 0 count; equal scores are ranked by ascending id.

    Returns the query's id as ``item_id``, ``rank``, ``doc_id`` and ``score``.
    Queries without a term, null texts among them, find nothing; queries that
    share an id are one, with the terms of all their texts.
    """
    ship_package(spark)
    index, target = spark.read.parquet(path), scratch_path(spark, "search")
    item_type, id_type = queries.schema[id_col].dataType.simpleString(), index.schema["doc_ids"].dataType.elementType.simpleString()
    result = f"item_id {item_type}, doc_id {id_type}, score long"
    n_docs, n_words = index.where("term = ''").agg(F.sum("n_docs"), F.sum("n_words")).first()
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    for asked in in_blocks(queries.select(id_col, F.coalesce(text_col, F.lit("")).alias("text")), id_col, QUERIES):
        terms: dict[object, set[str]] = {}
        for item, text in zip(asked[0].to_pylist(), asked[1].to_pylist()):
            terms.setdefault(item, set()).update(t.decode() for t in terms_of(text.encode()))
        wanted = spark.createDataFrame(pa.table({"term": pa.array(sorted({"", *(t for own in terms.values() for t in own)}))}))
        lists = index.join(F.broadcast(wanted), "term", "left_semi")
        held = lists.where("term != ''").groupBy("term").agg(F.sum("n_docs")).toArrow()
        weights = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for t, n in zip(*map(pa.ChunkedArray.to_pylist, held))}
        sent = spark.sparkContext.broadcast((terms, weights, asked.schema.field(0).type))

        def rank(shard: pa.Table) -> pa.Table:
            terms, weights, item_type = sent.value
            rows = {row["term"]: row for row in shard.to_pylist()}
            own = rows.pop("")
            doc_ids = pa.array(own["doc_ids"], shard.schema.field("doc_ids").type.value_type)
            order = np.argsort(pa.compute.sort_indices(doc_ids).to_numpy())

            def norm(words: np.ndarray) -> np.ndarray:
                return 50 + 50 * words * n_docs // n_words

            norms = norm(np.frombuffer(own["lengths"], "<u4").astype(np.int64))
            postings = {t: Postings(weights[t], r["gaps"], r["counts"], r["blocks"], norms, norm) for t, r in rows.items()}
            items, docs, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for item, asked_terms in terms.items():
                best, values = best_of_shard([postings[t] for t in asked_terms if t in postings], order, k)
                items += [item] * len(best)
                docs.append(best)
                scores.append(values)
            return pa.table({"item_id": pa.array(items, item_type), "doc_id": doc_ids.take(pa.array(np.concatenate(docs))),
                             "score": np.concatenate(scores)})

        (lists.groupBy("shard").applyInArrow(rank, result).withColumn("rank", place).where(F.col("rank") <= k)
         .select("item_id", "rank", "doc_id", "score").write.mode("append").parquet(target))
    return spark.read.schema(f"item_id {item_type}, rank int, doc_id {id_type}, score long").parquet(target)
