"""Structured Streaming versions of the incremental jobs.

Sale rows arrive as files in extraction order. Every job checkpoints its
progress, so a stopped query restarts where it left off, and its sink is
exactly-once: either Spark's file sink (a commit log) or a ``foreachBatch``
upsert that is idempotent when a micro-batch is replayed.
"""
