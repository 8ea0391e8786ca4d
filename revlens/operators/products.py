"""What the crawls tell about products over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACTS = ["title", "category", "sales_price", "final_price"]


def product_history(reviews: DataFrame) -> DataFrame:
    """Periods in which a product's title, category, list price and sale price all stayed as they were.

    Reviews crawled at the same moment give one value each, the greatest.  A
    moment that knows nothing of a column keeps what was known before, so nulls
    never end a period.  The last period of a product is open (``valid_to`` null).
    Rows are reduced to one for each product and moment before they are shuffled.
    """
    moments = reviews.where(F.col("product_id").isNotNull() & F.col("crawled_at").isNotNull()).groupBy(
        "product_id", "crawled_at").agg(*(F.max(c).alias(c) for c in FACTS))
    in_time = Window.partitionBy("product_id").orderBy("crawled_at")
    known = moments.select("product_id", "crawled_at", *(F.last(c, ignorenulls=True).over(in_time).alias(c) for c in FACTS))
    before = F.lag(F.struct(*FACTS)).over(in_time)
    begins = known.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before").eqNullSafe(F.struct(*FACTS)))
    return begins.select("product_id", F.col("crawled_at").alias("valid_from"),
                         F.lead("crawled_at").over(in_time).alias("valid_to"), *FACTS)


# The same result stated as SQL (DuckDB, tables registered as views under their names); tests compare the Spark job with it.
PRODUCT_HISTORY_SQL = """
WITH moments AS (
  SELECT product_id, crawled_at, max(title) AS title, max(category) AS category,
         max(sales_price) AS sales_price, max(final_price) AS final_price
  FROM reviews WHERE product_id IS NOT NULL AND crawled_at IS NOT NULL GROUP BY ALL),
known AS (
  SELECT product_id, crawled_at,
         last_value(title IGNORE NULLS) OVER w AS title, last_value(category IGNORE NULLS) OVER w AS category,
         last_value(sales_price IGNORE NULLS) OVER w AS sales_price, last_value(final_price IGNORE NULLS) OVER w AS final_price
  FROM moments WINDOW w AS (PARTITION BY product_id ORDER BY crawled_at)),
compared AS (
  SELECT *, row_number() OVER w = 1 OR title IS DISTINCT FROM lag(title) OVER w
            OR category IS DISTINCT FROM lag(category) OVER w OR sales_price IS DISTINCT FROM lag(sales_price) OVER w
            OR final_price IS DISTINCT FROM lag(final_price) OVER w AS begins
  FROM known WINDOW w AS (PARTITION BY product_id ORDER BY crawled_at))
SELECT product_id, crawled_at AS valid_from,
       lead(crawled_at) OVER (PARTITION BY product_id ORDER BY crawled_at) AS valid_to,
       title, category, sales_price, final_price
FROM compared WHERE begins
"""
