"""What the reviews of each job say, in one text.

Reviews often have no sentences to choose from, so the summary is made of
expressions, up to ``LONGEST`` words in a row that many reviews share.  Only the
``WORDS`` most frequent words of a job can be part of one; the others are gone
before expressions are counted.  Both counts are reduced before the shuffle, and
a busy job's reviews are dealt to several tasks.  The current reviews' words are
written to the checkpoint folder once, as all counts read them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.plan import computed
from revlens.functions.text import has_text
from revlens.operators.current import review_current
from revlens.plans.snapshots import publish
from revlens.schemas import NEGATIVE, POSITIVE

WORDS, LONGEST, THEMES = 200, 3, 5
SHARES = 16


def _top(counted: DataFrame, order: list[Column], k: int) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("job_id").orderBy(*order))
    return counted.withColumn("place", place).where(F.col("place") <= k)


def _expressions() -> Column:
    """All different runs of up to ``LONGEST`` words in ``known``, joined by spaces; none spans a null."""
    def runs(n: int) -> Column:
        # A null word makes every run that it is part of null.
        return F.transform("known", lambda w, i: F.concat(w, *(
            part for k in range(1, n) for part in (F.lit(" "), F.get("known", i + k)))))

    return F.array_distinct(F.array_compact(F.concat(*(runs(n) for n in range(1, LONGEST + 1)))))


def job_overall_summary(reviews: DataFrame, themes: int = THEMES) -> DataFrame:
    """Per job: current reviews, their average rating, the expressions most of them share, and a text that says so.

    Each of ``themes`` tells how many reviews hold it, and how many of those are
    positive and negative.  No theme is part of another.  Jobs whose reviews have
    no text, or share no expression, have no themes.
    """
    text = F.when(has_text(F.col("clean_text")), F.col("clean_text")).otherwise(F.coalesce("review_text", F.lit("")))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
    current = publish(review_current(reviews).where(F.col("job_id").isNotNull()).select(
        "job_id", "rating", (F.col("sentiment") == POSITIVE).alias("positive"), (F.col("sentiment") == NEGATIVE).alias("negative"),
        words.alias("words"), F.pmod(F.xxhash64("review_id", text), F.lit(SHARES)).alias("share")), "review-words")
    totals = current.groupBy("job_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"))

    common = current.select("job_id", F.explode(F.array_distinct("words")).alias("word")).groupBy("job_id", "word").count()
    common = _top(common.where("count > 1"), [F.desc("count"), F.col("word")], WORDS).groupBy("job_id").agg(
        F.collect_set("word").alias("common")).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    # Few of a review's words are common, so each word is compared with those few and not with all of the job's.
    shared = computed(current.where(F.size("words") > 0).join(common, ["job_id", "share"]),
                      "own", F.array_intersect("words", "common"))
    shared = computed(shared, "known", F.transform("words", lambda w: F.when(F.array_contains("own", w), w)))
    counted = (shared.select("job_id", "positive", "negative", F.explode(_expressions()).alias("run"))
               .groupBy("job_id", "run").agg(F.count(F.lit(1)).alias("reviews"), F.count_if("positive").alias("positive"),
                                             F.count_if("negative").alias("negative")).where("reviews > 1")
               .withColumn("length", F.size(F.split("run", " "))))
    # A longer expression counts for more, as it says more.
    weight = F.col("reviews") * F.col("length")
    theme = F.struct(F.col("run").alias("text"), "reviews", "positive", "negative")
    best = _top(counted, [weight.desc(), F.desc("length"), F.col("run")], 20 * themes).groupBy("job_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("place", theme.alias("theme")))), lambda t: t["theme"]).alias("found"))

    def within(a: Column, b: Column) -> Column:
        return F.contains(F.concat(F.lit(" "), a["text"], F.lit(" ")), F.concat(F.lit(" "), b["text"], F.lit(" ")))

    apart = F.aggregate("found", F.slice("found", 1, 0), lambda kept, t: F.when(
        F.exists(kept, lambda k: within(k, t) | within(t, k)), kept).otherwise(F.concat(kept, F.array(t))))
    out = totals.join(best, "job_id", "left").withColumn("themes", F.coalesce(F.slice(apart, 1, themes), F.slice("found", 1, 0)))
    said = F.array_join(F.transform("themes", lambda t: F.format_string("%s (%d)", t["text"], t["reviews"])), ", ")
    rating = F.when(F.col("avg_rating").isNotNull(), F.format_string(", rated %.1f on average", "avg_rating")).otherwise("")
    return out.select(
        "job_id", "reviews", "avg_rating", F.coalesce("themes", F.array().cast(out.schema["themes"].dataType)).alias("themes"),
        F.concat(F.format_string("%d reviews", "reviews"), rating,
                 F.when(F.size("themes") > 0, F.concat(F.lit(". Said most: "), said)).otherwise("")).alias("summary"))
