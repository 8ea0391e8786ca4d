"""revlens: Spark-native analytics for a product-review pipeline.

The library turns the raw artefacts of a review-crawling workflow into
tables: crawl requests and crawler replies, the control topic that reports
each job stage, landing folders of JSON review lines, the loaded review
table and the per-job statistics documents.  Every operator is a
``DataFrame -> DataFrame`` function that handles all jobs in one plan;
``job_id`` is a column, never a loop variable.
"""

__all__ = ["schemas", "session"]
