"""Incremental loads with Structured Streaming.

Every stream keeps its progress in a checkpoint folder, so a stopped query
resumes where it left off. Writes are idempotent per micro-batch: a batch
that is replayed after a failure overwrites its own output folder instead
of adding rows twice.
"""
