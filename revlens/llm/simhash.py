"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority vote of the document's word
shingles.  Two documents are linked if their fingerprints differ in at most
``radius`` bits; links chain into components.

Comparing all fingerprints with one tree would not scale, so trees are built
for shards: cut into ``radius + 2`` bands, two linked fingerprints agree in two
bands at least, and those that agree in the same two share a shard.  Shards are
small, and a tree travels to its shard's task instead of to all of them.  A
shard that is large after all is cut into blocks, and each pair of blocks gets
a task of its own, so no link is lost and no task grows.  In a tree, children
are keyed by their distance to the parent, and a search follows only the
children whose key is within the radius of its own distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.components import components
from revlens.llm.texts import documents_of, map_texts, ship_package
from revlens.plans.snapshots import publish

SHINGLE_WORDS, RADIUS, SEED = 4, 4, 42
#: Fingerprints of a shard that one task compares with as many others.
BLOCK = 4096


def fingerprint(text: str, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number; 0 without words."""
    words = text.encode().lower().split()  # bytes: A-Z and ASCII white space alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[words_each - 1:].tolist() or [len(joined)]
    first = [0, *(ends[:max(0, len(words) - words_each)] + 1).tolist()]
    votes = np.zeros(64, np.int64)
    for i in range(0, len(last), 65536):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first[i:i + 65536], last[i:i + 65536])]
        votes += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view("<i8")[0])


def tree_components(values: np.ndarray, radius: int) -> np.ndarray:
    """For each of ``values`` (uint64) the position of one it is linked to, directly or over others."""
    group = np.arange(len(values))
    stack = [(group, group)]  # a subtree's values, and the searches that reach it
    while stack:
        tree, searches = stack.pop()
        root = tree[0]
        near = np.bitwise_count(values[searches] ^ values[root]).astype(np.int16)
        for other in np.unique(group[searches[near <= radius]]):
            if other != group[root]:
                group[group == other] = group[root]
        keys = np.bitwise_count(values[tree[1:]] ^ values[root]).astype(np.int16)
        for key in np.unique(keys):
            stack.append((tree[1:][keys == key], searches[np.abs(near - key) <= radius]))
    return group


def _linked(batches, radius: int):
    for batch in batches:
        a, b = [], []
        for shard in batch.column(0):
            values = np.unique(shard.values.to_numpy(zero_copy_only=False)).view(np.uint64)
            if len(values) == 2:
                group = np.array([0, 0 if int(values[0] ^ values[1]).bit_count() <= radius else 1])
            else:
                group = tree_components(values, radius)
            linked = np.flatnonzero(group != np.arange(len(values)))
            a.append(values[linked].view(np.int64))
            b.append(values[group[linked]].view(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x) if x else np.empty(0, np.int64)) for x in (a, b)], ["a", "b"])


def link_fingerprints(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the column ``fingerprint`` within ``radius`` bits."""
    ship_package(fingerprints.sparkSession)
    edges = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    bands = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    signed = lambda n: n - (1 << 64) if n >> 63 else n
    masks = [signed(x | y) for x, y in combinations(bands, 2)]
    value = F.col("fingerprint")
    keyed = fingerprints.select("fingerprint", F.explode(F.array(*(
        F.struct(F.lit(i).alias("bands"), value.bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)))).alias("shard"))
    sizes = keyed.groupBy("shard").count().where("count > 1")
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1), lambda n: F.struct(
        F.least(n, F.col("own")).alias("low"), F.greatest(n, F.col("own")).alias("high")))
    dealt = keyed.join(sizes, "shard").withColumn("own", own).select("fingerprint", "shard", F.explode(pairs).alias("blocks"))
    shards = dealt.groupBy("shard", "blocks").agg(F.collect_list("fingerprint").alias("values"))
    return shards.select("values").mapInArrow(lambda batches: _linked(batches, radius), "a long, b long")


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_each: int = SHINGLE_WORDS,
                    radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest id reachable over links.

    Null and empty texts share fingerprint 0.  A component whose ids are all
    null has a null ``component_id``; repeated rows give one row each.
    """
    docs = publish(map_texts(documents_of(df, id_col, text_col), "fingerprint long",
                             lambda texts: {"fingerprint": [fingerprint(t, words_each) for t in texts]}), "fingerprints")
    distinct = docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    found = components(link_fingerprints(distinct.select("fingerprint"), radius)).withColumnRenamed("node", "fingerprint")
    member = distinct.join(found, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    ids = member.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = member.join(ids, "component").select("fingerprint", "component_id")
    return docs.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_each: int = SHINGLE_WORDS,
                         radius: int = RADIUS) -> DataFrame:
    """The rows of ``df`` whose id is the smallest of their component; rows that share that id all stay."""
    kept = near_duplicates(df, id_col, text_col, words_each, radius).where(
        F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_kept"))
    return df.join(kept, df[id_col].eqNullSafe(F.col("_kept")), "left_semi")
