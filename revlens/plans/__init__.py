"""Runnable jobs: each function takes ``(spark, root)`` where ``root`` is the
folder holding the pipeline tables, reads them and returns a DataFrame."""
