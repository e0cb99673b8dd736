"""Structured Streaming jobs that update tables incrementally as files arrive.

Each call processes all available files and returns; rerun or schedule it to pick up new ones.
Spark may replay the last micro-batch after a failure, so every write here is idempotent.
"""
