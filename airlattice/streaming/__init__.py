"""Structured Streaming jobs.

No job uses a watermark, because backfills deliver months-old readings that must not be dropped.
Small state, such as one row per location, is kept in Spark's state store. State that grows with
the readings is kept in tables, where each batch accesses only the months and buckets it affects.
"""
