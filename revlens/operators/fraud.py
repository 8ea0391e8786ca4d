"""Reviews that do not look like the free word of a buyer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters and digits that a text needs before two reviews cannot share it by chance.
LEAST_SHARED = 20
#: A day with at least so many top ratings of a product is a campaign if it is so many standard deviations above its average day.
LEAST_A_DAY, DEVIATIONS = 8, 6
TOP_RATING = 5.0
#: Words with which reviewers tell that they were rewarded: given by, sponsored, trial group, paid for.
REWARDED = "제공받|협찬|체험단|원고료|sponsored|free sample"


def review_fraud_flags(reviews: DataFrame) -> DataFrame:
    """Suspicious reviews with their ``reasons``: one row per ``review_id`` and product.

    ``copied``: another review has the same letters and digits.  ``campaign``: a
    top rating on a day with far more of them than the product has on an average
    day between its first and last review.  ``rewarded``: a trial, or the text
    says so.  Reloads and re-crawls have the ``review_id`` of their original and
    are not copies of it; rows without one cannot be told from reloads and are
    left out.  Reloads are reduced before rows are shuffled.
    """
    letters = F.regexp_replace(F.lower("review_text"), r"[^\p{L}\p{N}]+", "")
    said = F.when(F.length(letters) >= LEAST_SHARED, F.xxhash64(letters, F.length(letters)))
    rewarded = F.coalesce("is_trial", F.lit(False)) | F.coalesce(F.lower("review_text").rlike(REWARDED), F.lit(False))
    known = reviews.where(F.col("review_id").isNotNull()).groupBy("review_id", "product_id").agg(
        F.max(said).alias("said"), F.max("review_date").alias("review_date"), F.max("rating").alias("rating"),
        F.bool_or(rewarded).alias("rewarded"))

    copied = known.where(F.col("said").isNotNull()).groupBy("said").agg(
        F.min("review_id").alias("first"), F.max("review_id").alias("last")).where("first <> last").select("said", F.lit(True).alias("copied"))
    top = known.where((F.col("rating") >= TOP_RATING) & F.col("product_id").isNotNull() & F.col("review_date").isNotNull())
    days = top.groupBy("product_id", "review_date").agg(F.count(F.lit(1)).alias("n"))
    usual = days.groupBy("product_id").agg(
        (F.sum("n") / (F.date_diff(F.max("review_date"), F.min("review_date")) + 1)).alias("usual"))
    campaigns = days.where(F.col("n") >= LEAST_A_DAY).join(usual, "product_id").where(
        F.col("n") > F.col("usual") + DEVIATIONS * F.sqrt("usual")).select("product_id", "review_date", F.lit(True).alias("campaign"))

    found = known.join(copied, "said", "left").join(campaigns, ["product_id", "review_date"], "left")
    reasons = F.array_compact(F.array(
        F.when(F.col("copied"), "copied"), F.when(F.col("campaign") & (F.col("rating") >= TOP_RATING), "campaign"),
        F.when(F.col("rewarded"), "rewarded")))
    return found.select("review_id", "product_id", "review_date", reasons.alias("reasons")).where(F.size("reasons") > 0)
