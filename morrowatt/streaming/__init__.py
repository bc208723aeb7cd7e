"""Streaming jobs that incrementally update tables as data arrives.

Readings can arrive weeks late and be revised long after that, and late data must never be dropped. No
watermark could safely evict such state, so it is stored in :class:`~morrowatt.sources.keyed_table.KeyedTable`
tables rather than on the executors, and each micro-batch writes only rows for its own keys. Every upsert
is idempotent, so Spark can safely replay an unfinished batch.
"""
