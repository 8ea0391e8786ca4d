"""Structured Streaming jobs.

Sources are file streams (``readStream``) over the landing tables; on a
cluster the control topic would come from the Kafka source with the same
columns.  Stateful logic runs in ``foreachBatch`` against batch-versioned
tables in the shared checkpoint folder: a replayed micro-batch writes a newer
attempt that supersedes its earlier output instead of duplicating it, so a
restart from the checkpoint neither loses nor repeats results.
"""
