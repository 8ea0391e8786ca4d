"""Toxicity scores from class-conditional Kneser-Ney models.

Toxic and ordinary documents each get a model of their word pairs.  As in
Kneser-Ney smoothing, a pair counts by how often it occurs, less a discount;
what the discount frees goes to the second word, which counts by the number of
different words it follows, less a discount; and from there to its stem (its
first four letters), and from there to counts that both classes share, taken
over all documents.  So a rare word is judged by its stem, and one that neither
class knows says nothing.

The difference of a text's two log-likelihoods is normalised by length twice:
over the whole text, and over its most telling expression, since a long text
may be toxic in one line only.  Both are taken with and without the pairs, as
words may be harmless singly and toxic together.  A logistic curve, fitted to labelled documents
that the counts did not use, turns these measures into a score.

Counts per class come from a bounded sample of labelled documents, so the tables
that the workers receive are bounded too; the shared counts cover every text.
The tables are arrays over hashes of words and are sent to the workers once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.texts import documents_of, map_texts, ship_package

DISCOUNT, STEM = 0.75, 4
MEASURES = ("mean", "top", "neighbours", "pair_mean", "pair_top")
#: Labelled documents that each class's counts, and the curve, are fitted to at most.
SAMPLE = 1500
THRESHOLD = 0.3
#: Words that a worker remembers the place of.
KEPT_WORDS = 1_000_000
words_of = re.compile(r"[^\W_]+").findall


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _hash(word: str) -> int:
    """What Spark's ``xxhash64`` gives for a text."""
    value = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"), 42)
    return value - (1 << 64) if value >> 63 else value


class Vocabulary(dict):
    """The place of a word among the known words, else of its stem behind them, else the place behind both."""

    def __init__(self, words: np.ndarray, stems: np.ndarray):
        """``words`` and ``stems``: sorted hashes."""
        super().__init__()
        self.words, self.stems = words, stems

    def __missing__(self, word: str) -> int:
        if len(self) > KEPT_WORDS:
            self.clear()
        place, known = 0, False
        for hashes, text in ((self.words, word), (self.stems, word[:STEM])):
            value = _hash(text)
            at = int(np.searchsorted(hashes, value))
            known = at < len(hashes) and int(hashes[at]) == value
            if known:
                place += at
                break
            place += len(hashes)
        self[word] = place
        return place

    def places(self, text: str) -> np.ndarray:
        words = words_of(text.lower())
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


class Ratios:
    """Log ratios of toxic to ordinary likelihood: of pairs, of words and stems, and of what a first word leaves to others."""

    def __init__(self, pairs: dict[str, np.ndarray], shared: np.ndarray):
        """``pairs``: columns ``before``, ``word`` and its ``stem`` (hashes), ``toxic`` and ``ordinary`` (how often); ``shared``: by word."""
        words, at, word = np.unique(pairs["word"], return_index=True, return_inverse=True)
        stems, stem = np.unique(pairs["stem"][at], return_inverse=True)
        self.vocabulary = Vocabulary(words, stems)
        before = np.searchsorted(words, pairs["before"])
        inside = (before < len(words)) & (words[np.minimum(before, len(words) - 1)] == pairs["before"]) if len(words) else before > 0
        first = np.where(inside, before, len(words))  # the beginning of a text is a first word of its own
        counts = [pairs["toxic"], pairs["ordinary"]]
        stem_shared = np.bincount(stem, shared, len(stems))
        all_shared = stem_shared.sum() + 0.5 * len(stems) or 1.0
        of_pair, of_word, of_stem, left_over = [], [], [], []
        for count in counts:
            follows = np.bincount(word, count > 0, len(words))
            stem_follows = np.bincount(stem, follows, len(stems))
            total = follows.sum() or 1
            freed = [DISCOUNT * (level > 0).sum() / total or 1.0 for level in (stem_follows, follows)]
            by_stem = np.maximum(stem_follows - DISCOUNT, 0) / total + freed[0] * (stem_shared + 0.5) / all_shared
            by_word = np.maximum(follows - DISCOUNT, 0) / total + freed[1] * by_stem[stem] * (shared + 0.5) / (stem_shared[stem] + 0.5)
            seen, kinds = (np.bincount(first, w, len(words) + 1) for w in (count, count > 0))
            left = np.where(seen > 0, DISCOUNT * kinds / np.maximum(seen, 1), 1.0)
            of_pair.append(np.maximum(count - DISCOUNT, 0) / np.maximum(seen[first], 1) + left[first] * by_word[word])
            of_word.append(by_word)
            of_stem.append(by_stem)
            left_over.append(left[:-1])
        word_ratio, stem_ratio, after, pair_ratio = (np.log(toxic / ordinary) for toxic, ordinary in (of_word, of_stem, left_over, of_pair))
        self.alone = np.concatenate([word_ratio, stem_ratio, [0.0]]).astype(np.float32)
        self.after = np.concatenate([after, np.zeros(len(stems) + 1)]).astype(np.float32)
        keys = first * len(self.alone) + word
        order = np.flatnonzero(inside)[np.argsort(keys[inside])]
        self.pairs = np.append(keys[order], -1)
        self.pair_ratio = np.append(pair_ratio[order], 0).astype(np.float32)

    def measures(self, text: str) -> tuple[float, ...]:
        """Mean ratio of a text's words, the largest of a word and of two neighbours; mean and largest ratio of its pairs."""
        places = self.vocabulary.places(text)
        if not len(places):
            return (0.0,) * len(MEASURES)
        ratios = self.alone[places]
        keys = places[:-1] * len(self.alone) + places[1:]
        at = np.searchsorted(self.pairs[:-1], keys)
        after = np.where(self.pairs[at] == keys, self.pair_ratio[at], self.after[places[:-1]] + ratios[1:])
        top = ratios.max()
        return tuple(map(float, (
            ratios.mean(), top, (ratios[:-1] + ratios[1:]).max(initial=-np.inf) / 2 if len(places) > 1 else top / 2,
            (ratios[0] + after.sum()) / len(places), (ratios[:-1] + after).max(initial=-np.inf) / 2 if len(places) > 1 else top / 2)))


class ToxicityModel:
    """Ratios that the workers hold, and the curve that turns a text's measures into a score."""

    def __init__(self, ratios):
        """``ratios``: a broadcast of ``Ratios``."""
        self.ratios = ratios
        self.center, self.scale = np.zeros(len(MEASURES)), np.ones(len(MEASURES))
        self.weights = np.array([0.0, 0.0, 1.0, 0.0, 0.0, 0.0])

    def fit_curve(self, measures: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton's method, slightly held back so that clean splits stay finite."""
        self.center, self.scale = measures.mean(0), measures.std(0) + 1e-9
        x = np.c_[(measures - self.center) / self.scale, np.ones(len(measures))]
        self.weights = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
            slope = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(self.weights))
            self.weights += np.linalg.solve(slope, x.T @ (toxic - p) - 0.1 * self.weights)

    def scores(self, texts: list[str]) -> list[float]:
        x = (np.array([self.ratios.value.measures(t) for t in texts]).reshape(-1, len(MEASURES)) - self.center) / self.scale
        return (1 / (1 + np.exp(-np.clip(np.c_[x, np.ones(len(x))] @ self.weights, -30, 30)))).tolist()


def _count_words(docs: DataFrame, known: np.ndarray) -> pa.Table:
    """How often each of the ``known`` words (sorted hashes) occurs in all texts, by its ``place`` among them."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(Vocabulary(known, np.zeros(0, np.int64)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(known_words := sent.value.words) + 1, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                places = [sent.value.places(text.as_py()) for text in batch.column(0)[first:first + 500]]
                found += np.bincount(np.concatenate(places), minlength=len(found))
        place = np.flatnonzero(found[:len(known_words)])
        yield pa.RecordBatch.from_pydict({"place": place, "n": found[place]})

    return docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()


def fit_toxicity(df: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model to ``df`` and to the rows of ``labels`` (``id_col``, ``label_col`` 0 or 1).

    At most ``sample`` documents of each class, picked by a hash of the id,
    give the class counts, and as many others of any class the curve.  Null
    labels and labels without a document are left out.  Without documents of
    both classes every text scores 0.5 or by what little is known.
    """
    docs = documents_of(df, id_col, text_col)
    order = F.xxhash64(F.col("doc_id").cast("string"), F.lit("sample"))
    known = labels.select(labels[id_col].alias("doc_id"), labels[label_col].cast("int").alias("toxic")).where(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
    for_curve = F.pmod(order, F.lit(4)) == 0
    parts = [known.where(for_curve).orderBy(order, "doc_id").limit(sample).withColumn("part", F.lit("curve"))]
    parts += [known.where(~for_curve & (F.col("toxic") == t)).orderBy(order, "doc_id").limit(sample)
              .withColumn("part", F.lit("counts")) for t in (0, 1)]
    picked = parts[0].union(parts[1]).union(parts[2])  # 3 * sample ids at most
    read = docs.join(F.broadcast(picked), "doc_id").cache()

    words = _words(F.col("text"))
    lagged = F.concat(F.array(F.lit("")), words)
    pairs = F.arrays_zip(F.slice(lagged, F.lit(1), F.size(words)).alias("before"), words.alias("word"))
    counted = (read.where("part = 'counts'").select("toxic", F.explode(pairs).alias("pair"))
               .groupBy(F.xxhash64("pair.before").alias("before"), F.xxhash64("pair.word").alias("word"))
               .agg(F.sum("toxic").cast("int").alias("toxic"), F.sum(1 - F.col("toxic")).cast("int").alias("ordinary"),
                    F.min(F.xxhash64(F.substring("pair.word", 1, STEM))).alias("stem")).toArrow())
    pair_counts = {name: counted[name].to_numpy() for name in counted.column_names}
    del counted  # one copy of the counts is enough for the driver
    known = np.unique(pair_counts["word"])
    shared = np.zeros(len(known), np.int64)
    everywhere = _count_words(docs, known)
    shared[everywhere["place"].to_numpy()] = everywhere["n"].to_numpy()
    model = ToxicityModel(df.sparkSession.sparkContext.broadcast(Ratios(pair_counts, shared)))

    ratios = model.ratios
    measured = map_texts(read.where("part = 'curve'").select(F.struct("doc_id", "toxic").alias("doc_id"), "text"),
                         ", ".join(f"{name} double" for name in MEASURES),
                         lambda texts: dict(zip(MEASURES, map(list, zip(*map(ratios.value.measures, texts))))))
    curve = measured.select("doc_id.toxic", *MEASURES).collect()
    read.unpersist()
    if len({r["toxic"] for r in curve}) == 2:
        model.fit_curve(np.array([r[1:] for r in curve]), np.array([r[0] for r in curve]))
    return model


def score_toxicity(df: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic) for every row of ``df``.

    Null and empty texts score as one whose words say nothing; repeated rows
    give one row each.
    """
    sent = df.sparkSession.sparkContext.broadcast(model)
    return map_texts(documents_of(df, id_col, text_col), "score double", lambda texts: {"score": sent.value.scores(texts)})


def drop_toxic(df: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``df`` that score below ``threshold``, with all their columns."""
    ship_package(df.sparkSession)
    sent, place = df.sparkSession.sparkContext.broadcast(model), df.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                scores = sent.value.scores([t or "" for t in part.column(place).to_pylist()])
                yield part.filter(pa.array([s < threshold for s in scores]))

    return df.mapInArrow(run, df.schema)
