"""Structured Streaming jobs that incrementally update tables as files land.

API retries and daily backfills can arrive arbitrarily late, so the jobs use no watermarks and never
drop late data. Every micro-batch is applied idempotently.
"""
