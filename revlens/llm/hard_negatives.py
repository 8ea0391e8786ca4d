"""Hard negatives: for an anchor and a similar row of its label, rows of other labels that are nearly as similar.

Each positive of an anchor accepts negatives up to its own score, so the windows
of an anchor's positives overlap.  The positives' scores, as upper limits, cut the
scores into slots that do not: slot i lies between the limits of positives i and
i + 1.  Every task keeps the best few rows of each slot, and these are merged over
all tasks.  Since all of a slot scores above all of the next, the best rows of a
window are the first ones of its own slot and those after it, one behind the other.

Anchors are scored in blocks of bounded size, each against all rows, so neither
the driver nor a task ever holds more than one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.texts import in_blocks, ship_package
from revlens.session import scratch_path

#: Anchors that are sent to the workers at once, and rows that they score at once.
BLOCK, ROWS = 4096, 2048


def integer_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector``, its components times ``scale`` rounded down.

    Rows without an id, a label or a vector are left out, and so are those with
    a component that is null or not finite.
    """
    vector = df[vector_col]
    known = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return df.where(df[id_col].isNotNull() & df[label_col].isNotNull() & vector.isNotNull() & known).select(
        df[id_col].cast("long").alias("id"), df[label_col].cast("string").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; missing components are 0, further ones are left out."""
    sizes, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(len(sizes), width)
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rows = np.zeros((len(sizes), width), np.int64)
    rows[np.repeat(np.arange(len(sizes)), sizes)[place < width], place[place < width]] = values[place < width]
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers: exact up to 2^53, in a faster type where that is exact too."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    exact = np.float32 if most < 2 ** 24 else np.float64
    return a.astype(exact) @ b.astype(exact).T


class Slots:
    """The best rows for each anchor in each of its slots, scores high to low, then ids low to high."""

    def __init__(self, least: np.ndarray, most: np.ndarray, keep: int):
        """``least`` and ``most``: the limits of each anchor's slots, both inclusive."""
        self.least, self.most, self.keep = least.copy(), most, keep
        self.last_id = np.full(least.shape, np.iinfo(np.int64).max)
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """``scores``: a row for each anchor, a column for each of ``ids``; ``allowed``: which of them count."""
        found, least, most = [(self.slot, self.score, self.id)], self.least.astype(scores.dtype), self.most.astype(scores.dtype)
        for slot in range(least.shape[1]):
            anchor, row = np.nonzero((scores >= least[:, slot, None]) & (scores <= most[:, slot, None]) & allowed)
            score = scores[anchor, row]
            better = (score > least[anchor, slot]) | (ids[row] < self.last_id[anchor, slot])
            anchor, row, score = anchor[better], row[better], score[better]
            found.append((anchor * least.shape[1] + slot, score.astype(np.int64), ids[row]))
        slot, score, ids = map(np.concatenate, zip(*found))
        if len(slot) == len(self.slot):
            return
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = place < self.keep
        self.slot, self.score, self.id = slot[kept], score[kept], ids[kept]
        full = place == self.keep - 1  # a full slot takes only rows that come before its last one
        self.least.reshape(-1)[slot[full]] = score[full]
        self.last_id.reshape(-1)[slot[full]] = ids[full]


def best_in_slots(rows: DataFrame, anchors: pa.Table, least: np.ndarray, most: np.ndarray, keep: int,
                  same_label: bool) -> DataFrame:
    """``anchor`` (its place in ``anchors``), ``slot``, ``score`` and ``id`` of the best ``keep`` rows of each slot."""
    width = max(map(len, anchors["vector"]), default=0)
    sent = rows.sparkSession.sparkContext.broadcast((
        matrix(anchors["vector"].combine_chunks(), width), anchors["id"].to_numpy(), anchors["label"].to_numpy(), least, most))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, own_ids, own_labels, least, most = sent.value
        slots, number = Slots(least, most, keep), {label: i for i, label in enumerate(dict.fromkeys(own_labels))}
        own = np.array([number[label] for label in own_labels])
        for whole in batches:
            for first in range(0, whole.num_rows, ROWS):
                batch = whole.slice(first, ROWS)
                ids = batch.column(0).to_numpy()
                labels = np.array([number.get(label, -1) for label in batch.column(1).to_pylist()])
                alike = own[:, None] == labels
                allowed = alike & (own_ids[:, None] != ids) if same_label else ~alike
                slots.add(products(vectors, matrix(batch.column(2), width)), allowed, ids)
        n_slots = least.shape[1]
        yield pa.RecordBatch.from_pydict({"anchor": slots.slot // n_slots, "slot": slots.slot % n_slots,
                                          "score": slots.score, "id": slots.id})

    found = rows.select("id", "label", "vector").mapInArrow(score, "anchor long, slot long, score long, id long")
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= keep)


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Hard negatives of ``anchors`` among ``rows``, both as ``integer_vectors`` gives them, with whole-number ids.

    Scores are inner products.  An anchor's positives are the ``positives`` rows
    of its label with the highest scores, ties by smaller id, rows with its own id
    left out.  Each positive gets up to ``negatives`` rows of other labels, the
    highest scores first, that score at most as much as it and at least
    ``least_percent`` of that.  Repeated rows all count; anchors that share an id
    are one, with the least label and vector.  Vectors shorter than the anchors'
    end in zeros, longer ones are cut.  Empty tables give no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.
    """
    spark = rows.sparkSession
    ship_package(spark)
    single = anchors.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.label", "row.vector")
    path = scratch_path(spark, "hard-negatives")
    for own in in_blocks(single, "id", block):
        any_score = np.full((len(own), 1), np.inf)
        near = best_in_slots(rows, own, -any_score, any_score, positives, True).toArrow()
        limits = np.full((len(own), positives + 1), -np.inf)
        limits[near["anchor"].to_numpy(), near["place"].to_numpy() - 1] = near["score"].to_numpy()
        most, after = limits[:, :-1], limits[:, 1:]
        # Below the share of its own limit a row is in no window: all others that reach down to it lie higher.
        least = np.where(most > -np.inf, np.maximum(after + 1, np.ceil(most * least_percent / 100)), np.inf)
        slots = best_in_slots(rows, own, least, most, negatives, False)
        named = spark.createDataFrame(near.append_column("anchor_id", own["id"].take(near["anchor"])))
        in_order = slots.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
            F.col("slot"), (-F.col("score")).alias("below"), F.col("id")))).alias("found"))
        window = F.slice(F.filter("found", lambda s: s["slot"] >= F.col("place") - 1), 1, negatives)
        hard = F.filter(window, lambda s: -100 * s["below"] >= least_percent * F.col("positive_score"))
        (in_order.join(F.broadcast(named.select("anchor", "anchor_id", "place", F.col("id").alias("positive_id"),
                                                F.col("score").alias("positive_score"))), "anchor")
         .select("anchor_id", "positive_id", "positive_score", F.posexplode(hard).alias("at", "negative"))
         .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.id").alias("negative_id"),
                 "positive_score", (-F.col("negative.below")).alias("negative_score"))
         .write.mode("append").parquet(path))
    return spark.read.schema("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                             "negative_score long").parquet(path)
