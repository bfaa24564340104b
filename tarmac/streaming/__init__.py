"""Structured Streaming jobs.

Every job reads a stream, keeps its progress in a checkpoint folder (so a
restart resumes without loss or double counting) and writes idempotently:
file sinks use Spark's own commit log, and ``foreachBatch`` sinks write each
micro-batch to a folder named after its batch id with overwrite, so a batch
replayed after a failure replaces its own output instead of adding to it.
"""
