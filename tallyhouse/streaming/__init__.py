"""Structured Streaming jobs that ingest the feeds as they arrive.

These jobs accept arbitrarily late data, so a watermark cannot bound per-row state. They keep that
state in their stored tables and rewrite only the monthly partitions that a micro-batch affects.
Spark's state store is used where state size is bounded by the date range.
"""
