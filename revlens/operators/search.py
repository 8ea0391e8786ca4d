"""Ranked search in review texts through a stored index.

Korean words change their endings, so texts are compared by pairs of
neighbouring characters and not by words.  The index holds one row for each
text and pair, in folders by pair; a search reads only the folders of its own
pairs, and of the texts only the folders that hold its results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.functions.plan import computed

SATURATION, LENGTH_SHARE = 1.2, 0.75
#: Folders that an index is spread over.
SHARDS = 64

TABLES = {
    "texts": "review_text string, n_rows long, doc binary, shard int",
    "postings": "doc binary, length int, term string, times long, shard int",
    "totals": "terms long, docs long",
}

_CHAR = r"[\p{L}\p{Nd}]"


def terms_of(text: Column) -> Column:
    """All pairs of neighbouring letters or digits, and those that stand alone, in lower case and with repeats."""
    lower = F.lower(text)
    pairs = F.regexp_extract_all(lower, F.lit(f"(?=({_CHAR}{{2}}))"), F.lit(1))
    single = F.regexp_extract_all(lower, F.lit(f"(?<!{_CHAR}){_CHAR}(?!{_CHAR})"), F.lit(0))
    return F.concat(pairs, single)


def _counted(terms: Column) -> Column:
    """Each different one of sorted ``terms`` once, with the number of ``times`` that it occurs."""
    last = F.array_compact(F.transform(terms, lambda t, i: F.when(~t.eqNullSafe(F.get(terms, i + 1)), i)))
    return F.transform(F.array(last), lambda ends: F.transform(ends, lambda end, n: F.struct(
        F.get(terms, end).alias("term"), (end - F.coalesce(F.get(ends, n - 1), F.lit(-1))).cast("long").alias("times"))))[0]


def _shard(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SHARDS)).cast("int")


class ReviewIndex:
    """A search index in the folder ``path``; ``build`` writes it once, ``search`` reads parts of it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _write(self, df: DataFrame, name: str) -> None:
        # Frequent pairs stand in most texts, and tables grow: a folder is written by as many tasks as its size asks for.
        df.hint("rebalance", "shard").write.partitionBy("shard").parquet(f"{self.path}/{name}")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLES[name]).parquet(f"{self.path}/{name}")

    def build(self, reviews: DataFrame) -> ReviewIndex:
        """Index every different ``review_text`` that has a letter or digit."""
        texts = reviews.groupBy("review_text").agg(F.count(F.lit(1)).alias("n_rows"))
        texts = texts.where(F.col("review_text").rlike(_CHAR)).withColumn("doc", F.unhex(F.md5("review_text")))
        self._write(texts.withColumn("shard", _shard(F.col("doc"))), "texts")
        # A text is a row, so its terms are counted where it is read and only the counts are moved.
        terms = computed(self._read("texts"), "terms", F.array_sort(terms_of(F.col("review_text"))))
        postings = terms.select("doc", F.size("terms").alias("length"), F.inline(_counted(F.col("terms"))))
        self._write(postings.withColumn("shard", _shard(F.col("term"))), "postings")
        self._read("postings").agg(F.sum("times").alias("terms")).crossJoin(
            self._read("texts").agg(F.count(F.lit(1)).alias("docs"))).write.parquet(f"{self.path}/totals")
        return self

    def search(self, searches: list[str], k: int = 10) -> DataFrame:
        """The ``k`` best texts for each of ``searches``: ``search``, ``rank``, ``review_text``, ``score`` and ``n_rows``.

        Texts are scored by BM25, equal scores ordered by text.  ``n_rows`` counts
        the reviews with exactly that text.  Repeated searches count once.
        """
        given = self.spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
        wanted = given.select("search", F.explode(F.array_distinct(terms_of(F.col("search")))).alias("term"))
        # As few as the searches have pairs; naming them keeps all other folders unread.
        shards = [r.shard for r in wanted.select(_shard(F.col("term")).alias("shard")).distinct().collect()]
        postings = self._read("postings").where(F.col("shard").isin(shards)).join(
            F.broadcast(wanted.select("term").distinct()), "term", "left_semi")
        totals = self._read("totals").first()
        n = F.col("n")
        weights = postings.groupBy("term").agg(F.count(F.lit(1)).alias("n")).select(
            "term", F.log(1 + (F.lit(totals.docs) - n + 0.5) / (n + 0.5)).alias("weight")).join(wanted, "term")
        relative = F.col("length") / F.lit((totals.terms or 0) / max(totals.docs, 1))
        part = F.col("weight") * (SATURATION + 1) * F.col("times") / (
            F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * relative))
        scored = postings.join(F.broadcast(weights), "term").groupBy("search", "doc").agg(F.round(F.sum(part), 6).alias("score"))
        by_score = Window.partitionBy("search").orderBy(F.desc("score"))
        best = scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= k).withColumn("shard", _shard(F.col("doc")))
        ranked = best.join(self._read("texts"), ["shard", "doc"]).withColumn(
            "rank", F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "review_text")))
        return ranked.where(F.col("rank") <= k).select("search", "rank", "review_text", "score", "n_rows")
