"""Mixing sources to target weights by pivotal rounding.

Every source gets a target in words; its documents would each have to be taken
``target / source size`` times, which is rarely whole.  Pivotal rounding makes
it so without changing the sum: two documents with fractional copies meet, and
words move at random from one to the other until one of them is whole; the other
goes on to the next.  Chances are set so that each document's expected copies
stay what they were.

Documents first meet in small blocks of their source, then what is left of each
block meets in larger ones, up to one remainder per source: a tree of small
groups, so a source that holds most documents is as spread out as any other.
That remainder is rounded to the nearest whole.  Random choices come from hashes of the ids, so repeated runs agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.texts import WORD
from revlens.plans.snapshots import publish

WEIGHTS = (3, 1, 2)
SHARE, MOST_COPIES = 1.5, 2
#: Documents, or remainders of blocks, that meet in one group on average.
BLOCK = 64


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``n_docs`` and ``target`` from rows of ``source`` and ``size``.

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` times all words.  None gets more than ``most_copies`` times its
    own; what is over goes to the others by weight.  That is one common level
    per unit of weight, found by adding up the sources from the first to fill.
    """
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighted = per_source.withColumn("weight", F.element_at(F.lit(list(weights)), turn)).withColumn(
        "limit", (most_copies * F.col("source_size")).cast("double"))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everywhere = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled_before = F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everywhere) - filled_before) / open_weight
    levels = weighted.withColumn("level", level).withColumn("full", F.col("limit") <= F.col("weight") * F.col("level"))
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(everywhere)
    return levels.withColumn("common", common).select(
        "source", "source_size", "n_docs",
        F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * F.col("common")).alias("target"))


def _meet(seen: Column, unit: Column) -> Column:
    """Let the open document of ``seen`` and the next one exchange words until one is whole."""
    a, b = seen["open"], unit
    up = F.least((1 - a["part"]) * a["size"], b["part"] * b["size"])  # words that can move from b to a
    down = F.least(a["part"] * a["size"], (1 - b["part"]) * b["size"])
    chance = F.pmod(F.xxhash64(a["key"], b["key"], F.lit("mix")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    moved = F.when(chance * (up + down) < down, up).otherwise(-down)
    rises = moved > 0
    a_whole = F.when(rises, (1 - a["part"]) * a["size"] <= b["part"] * b["size"]).otherwise(
        a["part"] * a["size"] <= (1 - b["part"]) * b["size"])
    limited = lambda x: F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))
    a_after = a.withField("part", F.when(a_whole, rises.cast("double")).otherwise(limited(a["part"] + moved / a["size"])))
    b_after = b.withField("part", F.when(a_whole, limited(b["part"] - moved / b["size"])).otherwise((~rises).cast("double")))
    return F.when(a.isNull(), F.struct(b.alias("open"), seen["whole"].alias("whole"))).otherwise(F.struct(
        F.when(a_whole, b_after).otherwise(a_after).alias("open"),
        F.concat(seen["whole"], F.array(F.when(a_whole, a_after).otherwise(b_after))).alias("whole")))


def round_copies(units: DataFrame, largest_source: int) -> DataFrame:
    """Make ``unit.part`` 0 or 1 in all rows (``source``, ``block``, ``unit``), keeping each source's words.

    ``largest_source`` is the number of documents of the largest source.
    """
    kind = units.schema["unit"].dataType.simpleString()
    done, blocks = None, -(-largest_source // BLOCK)
    while True:
        start = F.struct(F.lit(None).cast(kind).alias("open"), F.array().cast(f"array<{kind}>").alias("whole"))
        met = F.aggregate(F.array_sort(F.collect_list("unit")), start, _meet)
        level = publish(units.groupBy("source", "block").agg(met.alias("met")), "mixing")
        whole = level.select("source", F.explode("met.whole").alias("unit"))
        done = whole if done is None else done.union(whole)
        units = level.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("met.open").alias("unit"))
        if blocks <= 1:
            break
        blocks = -(-blocks // BLOCK)
    last = units.select("source", F.col("unit").withField("part", F.round("unit.part")).alias("unit"))
    return done.union(last)


def mix_sources(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often to take each document: one row per row of ``df``.

    Returns ``doc_id``, ``source``, ``key`` (a hash of id and text), ``size`` in
    words, ``source_size``, ``target``, ``copies`` and ``taken`` (words).  A null
    source is a source; null and empty texts have size 0 and are taken once if
    their source is taken at least once.
    """
    sized = publish(df.select(
        df[id_col].alias("doc_id"), df[source_col].alias("source"), F.xxhash64(df[id_col], df[text_col]).alias("key"),
        F.coalesce(F.regexp_count(df[text_col], F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    targets = publish(source_targets(sized, weights, share, most_copies), "targets")
    largest = targets.agg(F.coalesce(F.max("n_docs"), F.lit(0))).first()[0]
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    docs = sized.join(targets.withColumnRenamed("source", "of_source"), F.col("source").eqNullSafe(F.col("of_source")))
    docs = docs.withColumn("rate", rate).withColumn("sure", F.floor("rate")).withColumn("part", F.col("rate") - F.col("sure"))
    columns = ["doc_id", "source", "key", "size", "source_size", "target"]
    result = lambda d, copies: d.select(*columns, copies.cast("int").alias("copies"), (F.col("size") * copies).cast("long").alias("taken"))
    whole = (F.col("part") == 0) | (F.col("size") == 0)
    unit = F.struct(F.xxhash64("key").alias("order"), "key", "doc_id", F.col("size").cast("double").alias("size"), "part",
                    "sure", "source_size", "target")
    blocks = F.ceil(F.col("n_docs") / BLOCK)
    units = docs.where(~whole).select("source", F.pmod(F.xxhash64("key", F.lit("block")), blocks).alias("block"), unit.alias("unit"))
    rounded = round_copies(units, largest).select("source", "unit.*").withColumn("size", F.col("size").cast("long"))
    return result(docs.where(whole), F.col("sure")).union(result(rounded, F.col("sure") + F.col("part")))


def repeat_documents(df: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``df``, each as often as ``mix`` says; rows equal in id and text alike."""
    copies = mix.groupBy("key").agg(F.max("copies").alias("_copies")).where("_copies > 0").withColumnRenamed("key", "_key")
    joined = df.join(copies, F.xxhash64(df[id_col], df[text_col]) == F.col("_key"))
    return joined.select(*(df[c] for c in df.columns), F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")).drop("_copy")
